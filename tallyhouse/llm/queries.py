"""Queries that run each corpus operator on a full table in a data directory, with results easy to compare and audit.

The ``*_SQL`` constants are DuckDB reference queries that define the expected results for some of them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit, sha2, size

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.bpe import decode, encode
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard_join import similarity_components
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.packing import split_into_chunks, pack_chunks
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.llm.suffix_tree import train_suffix_tree, score_texts
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.top_k import quantize, top_k
from tallyhouse.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from tallyhouse.llm.vocabulary import resolve_tokenizer_path
from tallyhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tallyhouse.sinks.folders import resolve_output_folder

SHINGLE_WORDS, SIMILARITY_PERCENT = 4, 85
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string is ``fold`` modulo ``num_folds``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, holding out one of five folds."""
    return read_table(spark, data_dir, "labels").where(~in_fold(0, 5))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences and return the position of each chunk."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return pack_chunks(
        split_into_chunks(
            docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, with_ids=False
        ),
        SEQUENCE_TOKENS,
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.85 on four-word shingles)."""
    return similarity_components(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMILARITY_PERCENT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree and its add-one unigram baseline, trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    tree = train_suffix_tree(docs.where(~held_out))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return score_texts(docs, tree).select(columns)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    n_bytes = "cast(coalesce(octet_length(text), 0) as long) as n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} as over_limit"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into as few 1024-token sequences as can be found, and return each chunk's position."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        rows = RaggedArray.of_lists(id_lists, null_item=0)
        return pa.array(
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in rows], pa.string()
        )

    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    digests_df = decode(
        encode(read_table(spark, data_dir, "documents"), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return checkpoint_step(digests_df)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.selectExpr(
        "page_id", "url", "text", "cast(char_length(text) as long) as n_chars"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product among all quantised embeddings, for every fiftieth id."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_k(
        vectors_df.where(col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one that exact deduplication keeps: the largest id with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, and summarise what is read back."""
    warc_dir = (resolve_output_folder(spark, output_dir) / "warc").path
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    return resolve_revisits(read_warc(spark, warc_dir), **payload_columns)


_WORDS_SQL = r"""
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
with recursive texts as ({_WORDS_SQL}),
shingles as (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(words) - {SHINGLE_WORDS}, 0) + 2),
        lambda i: array_to_string(words[i : i + {SHINGLE_WORDS - 1}], ' ')
    )) as shingle
    from texts where len(words) > 0
),
sizes as (select doc_id, count(shingle) as n from texts left join shingles using (doc_id) group by doc_id),
common as (
    select x.doc_id as a, y.doc_id as b, count(*) as n from shingles x join shingles y using (shingle) group by all
),
links as (
    select a, b from common join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * common.n >= {SIMILARITY_PERCENT} * (x.n + y.n - common.n)
),
reached(doc_id, other) as (
    select doc_id, doc_id from sizes union select doc_id, b from reached join links on a = other
)
select doc_id, n as n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
"""

ADD_ONE_SCORES_SQL = f"""
with tokens as (select doc_id, unnest(list_append(words, ' ')) as token from ({_WORDS_SQL})),
counts as (select token, count(*) as c from tokens where doc_id in (from training_ids) group by token)
select doc_id, count(*) as n_tokens, count(c) as n_known, (select sum(c) from counts)::bigint as train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (select sum(c) + count(*) + 1 from counts))) as base_score
from tokens left join counts using (token) group by doc_id
"""

NEAREST_VECTORS_SQL = f"""
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::double)) as v from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores as (
    select q.vec_id as query_id, c.vec_id, list_dot_product(q.v, c.v)::bigint as score
    from vectors q join vectors c on q.vec_id != c.vec_id where q.vec_id % {QUERY_EVERY} = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores qualify rank <= {NEIGHBOURS}
"""

EXACT_DUPLICATES_SQL = """
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
    doc_id = max(doc_id) over copies as kept, sha256(coalesce(text, '')) as text_sha256
from documents window copies as (partition by coalesce(text, ''))
"""

WARC_ROUND_TRIP_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest,
        case when strlen(html) >= 100 then nullif(min(page_id) over (partition by html), page_id) end as refers_to
    from pages
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from payloads
"""
