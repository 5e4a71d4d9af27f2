"""Tests for the suffix tree model against a dict-based reference implementation and on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf, xxhash64

from tallyhouse.llm import key_filter, word_grams
from tallyhouse.llm.queries import ADD_ONE_SCORES_SQL, language_model_scores
from tallyhouse.llm.suffix_tree import SuffixTreeConfig, train_suffix_tree, score_texts
from tests.llm.corpus import documents, connect_duckdb, random_words
from tests.support import assert_same_rows

END_TOKEN = b" "


def tokens_of(text):
    return [
        END_TOKEN,
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        END_TOKEN,
    ]


class ReferenceSuffixTree:
    def __init__(self, texts, config):
        self.depth = config.depth
        self.states = {}
        next_token_counts = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for depth in range(min(i, config.depth) + 1):
                    next_token_counts[tuple(tokens[i - depth : i])][tokens[i]] += 1
        self.root = next_token_counts.pop(())
        self.root_total = self.root.total() + len(self.root) + 1
        for context in sorted(next_token_counts, key=len):
            counts = next_token_counts[context]
            total = counts.total()
            probs = {
                token: (n - config.discount) / total
                for token, n in counts.items()
                if n >= config.min_count
            }
            parent_probs = {
                token: self.probability(context[1:], token) for token in probs
            }
            remaining_mass = 1 - sum(probs.values())
            backoff = remaining_mass / (1 - sum(parent_probs.values()))
            divergence = sum(
                p * math.log(p / parent_probs[token]) for token, p in probs.items()
            ) + remaining_mass * math.log(backoff)
            if probs and total * divergence >= config.min_divergence * len(probs):
                self.states[context] = probs, backoff

    def probability(self, context, token):
        while context and context not in self.states:
            context = context[1:]
        if not context:
            return (self.root[token] + 1) / self.root_total
        probs, backoff = self.states[context]
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def describe(self, text):
        tokens = tokens_of(text)
        ngrams = [
            (tuple(tokens[max(i - self.depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        base_score = sum(math.log10(self.probability((), token)) for _, token in ngrams)
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(token in self.root for _, token in ngrams),
            base_score,
            score,
        )


def random_text(rng):
    phrases = ["a b c d", "x b c e", "y z b f", "The", "the", *random_words(1, 30, 40)]
    return " ".join(rng.choices(phrases, k=rng.randrange(15)))


@pytest.mark.parametrize(
    "filter_bits", [1 << 29, 64], ids=["sharp filter", "saturated filter"]
)
def test_scores_use_longest_matching_suffix(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(key_filter, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    texts = [random_text(rng) for _ in range(400)] + [None, "", " \n"] * 3
    train_rows = [*enumerate(texts), (None, "a b"), (None, "a b")]
    held_out_rows = [
        (-1, "never seen before"),
        (-2, "x b c d a\xa0b"),
        (-3, " ".join(random_words(2, 100_000, 60))),
    ]
    reference = ReferenceSuffixTree(
        [text for _, text in train_rows], SuffixTreeConfig()
    )

    tree = train_suffix_tree(documents(spark, train_rows))
    actual = score_texts(documents(spark, train_rows + held_out_rows), tree).collect()

    assert_same_rows(
        actual,
        [
            (doc_id, *reference.describe(text))
            for doc_id, text in train_rows + held_out_rows
        ],
    )
    assert Counter(row.depth for row in tree.states.collect()) == Counter(
        map(len, reference.states)
    )
    assert (b"a", b"b", b"c") in reference.states and (
        b"b",
        b"c",
    ) not in reference.states
    for state in reference.states:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.root, b"unknown"]
        ) == pytest.approx(1)


def test_chunk_keys_are_independent_of_row_order():
    chunk = pa.table({"doc_id": [2, None, 1, None], "text": ["a b", "c a", "d", "b e"]})
    saturated_filter = key_filter.KeyFilter(np.full(8, 255, np.uint8))
    keys, reordered_keys = (
        word_grams._chunk_keys(rows, saturated_filter, 3)[1]
        for rows in (chunk, chunk.take([3, 2, 1, 0]))
    )
    assert keys.tolist() == reordered_keys.tolist()


def test_input_is_not_rescanned_per_level_or_iteration(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    rng = random.Random(2)
    rows = [(doc_id, random_text(rng)) for doc_id in range(60)]
    docs_df = documents(spark, rows).withColumn("text", count_reads("text"))

    tree = train_suffix_tree(docs_df)
    assert read_count.value == len(rows)
    assert score_texts(docs_df, tree).count() == len(rows)
    assert read_count.value <= 3 * len(rows)


def test_scores_are_independent_of_batch_and_chunk_boundaries(spark, monkeypatch):
    def split_into_three_row_chunks(batches, sizes):
        return (
            pa.table(batch[start : start + 3])
            for batch in batches
            for start in range(0, len(batch), 3)
        )

    monkeypatch.setattr(word_grams, "_chunks", split_into_three_row_chunks)
    rng = random.Random(3)
    config = SuffixTreeConfig(depth=2)
    rows = [(doc_id % 90 or None, random_text(rng)) for doc_id in range(200)]
    rows.append((-1, " ".join(f"w{i}" for i in range(70_000))))
    reference = ReferenceSuffixTree([text for _, text in rows], config)
    docs_df = documents(spark, rows)

    actual = score_texts(docs_df, train_suffix_tree(docs_df, config)).collect()
    assert_same_rows(
        actual, [(doc_id, *reference.describe(text)) for doc_id, text in rows]
    )


def test_chunks_span_batches_and_preserve_all_rows():
    row_sizes_mb = [[1], [], [1, 1], [1, 1, 9, 2], [2, 3]]
    batches = [
        pa.record_batch({"size": pa.array(sizes, pa.int64())}) for sizes in row_sizes_mb
    ]
    chunks = word_grams._chunks(batches, lambda rows: rows["size"].to_numpy() << 20)
    assert [chunk["size"].to_pylist() for chunk in chunks] == [
        [1, 1, 1, 1],
        [1],
        [9],
        [2, 2],
        [3],
    ]


@pytest.mark.parametrize("count", [0, 300_000])
def test_key_filter_builders_produce_identical_bits(spark, count):
    keys_df = spark.range(count).select(xxhash64("id").alias("key"))
    assert np.array_equal(
        key_filter.KeyFilter.of_many(keys_df).bits,
        key_filter.KeyFilter.of(keys_df).bits,
    )


def test_empty_input(spark):
    tree = train_suffix_tree(documents(spark, []), SuffixTreeConfig(depth=1))
    assert score_texts(documents(spark, []), tree).collect() == []
    assert score_texts(documents(spark, [(1, "two words")]), tree).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_baseline_matches_sql_and_model_improves_held_out_scores(spark, sample_dir):
    actual = language_model_scores(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in actual
    )

    connection = connect_duckdb(sample_dir("sf0.01"))
    training_ids = [row.doc_id for row in actual if not row.held_out]
    connection.execute(f"create table training_ids as select unnest({training_ids})")
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in actual],
        connection.sql(ADD_ONE_SCORES_SQL).fetchall(),
    )

    gains = [row.score - row.base_score for row in actual if row.held_out]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.8 * len(gains)
