"""Tests comparing token counts, encoding and decoding with the tokenizers library."""

import hashlib
import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import decode, encode
from tallyhouse.llm.queries import bpe_round_trip, token_counts
from tallyhouse.llm.segment_trees import merge_by_segment_trees
from tallyhouse.llm.token_counts import count_tokens, merge_in_lockstep
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    edge_case_texts,
    byte_tokenizer,
    documents,
    connect_duckdb,
    word_tokenizer,
)
from tests.support import assert_same_rows


@pytest.fixture(params=[byte_tokenizer, word_tokenizer])
def path(request):
    return request.param()


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def altered(tmp_path, mutate_spec):
    spec = json.loads(Path(byte_tokenizer()).read_text(encoding="utf-8"))
    mutate_spec(spec)
    (tmp_path / "altered.json").write_text(json.dumps(spec))
    return str(tmp_path / "altered.json")


@pytest.mark.parametrize("merge", [merge_in_lockstep, merge_by_segment_trees])
def test_merge_algorithms_match_reference_across_unicode_scripts(path, merge):
    chars = [
        chr(code_point)
        for code_point in range(0x33000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(chars[start : start + 64]) for start in range(0, len(chars), 64)
    ] + edge_case_texts()[1:]
    actual = Vocabulary.load(path).tokenize(pa.array(texts), merge).ids()
    assert [ids.tolist() for ids in actual] == reference_token_ids(path, texts)


def test_count_encode_and_decode_match_reference_on_edge_cases(spark, path):
    rows = [
        *enumerate(edge_case_texts(200)),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'old' as n_tokens", "'old' as ids", "0 as decoded"
    )
    result_df = decode(encode(count_tokens(docs_df, path), path), path)
    actual = result_df.collect()
    expected_ids = reference_token_ids(path, [row.text for row in actual])

    assert result_df.columns == docs_df.columns
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    assert [row.ids for row in actual] == expected_ids
    assert [row.n_tokens for row in actual] == list(map(len, expected_ids))
    assert [row.decoded for row in actual] == Tokenizer.from_file(path).decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, path):
    rng = random.Random(2)
    id_lists = [[rng.randrange(256) for _ in range(12)] for _ in range(300)] + [
        [64, 999_999, 65],
        [169, 254, 222],
    ]
    expected = Tokenizer.from_file(path).decode_batch(
        [*id_lists, [64], []], skip_special_tokens=False
    )
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [None, 64, -5], None]], "ids array<int>"
    )
    assert [row.decoded for row in decode(ids_df, path).collect()] == expected


def test_empty_input(spark, path):
    assert (
        decode(encode(count_tokens(documents(spark, []), path), path), path).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_options(tmp_path):
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Vocabulary.load(
            altered(
                tmp_path,
                lambda spec: spec["pre_tokenizer"].update(add_prefix_space=True),
            )
        )


def test_shuffled_merges_are_supported_by_segment_trees_but_not_lockstep(
    spark, tmp_path
):
    tokenizer_path = altered(
        tmp_path, lambda spec: random.Random(3).shuffle(spec["model"]["merges"])
    )
    texts = edge_case_texts(300)[1:]
    actual = (
        Vocabulary.load(tokenizer_path)
        .tokenize(pa.array(texts), merge_by_segment_trees)
        .ids()
    )
    assert [ids.tolist() for ids in actual] == reference_token_ids(
        tokenizer_path, texts
    )
    with pytest.raises(ValueError, match="ranks before"):
        count_tokens(documents(spark, []), tokenizer_path)


def test_queries_match_reference_on_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    doc_ids, texts = zip(
        *connect_duckdb(data_dir).sql("select doc_id, text from documents").fetchall()
    )
    counts = list(map(len, reference_token_ids(byte_tokenizer(), texts)))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert_same_rows(token_counts(spark, data_dir).collect(), expected)

    id_lists = reference_token_ids(word_tokenizer(), texts)
    decoded = Tokenizer.from_file(word_tokenizer()).decode_batch(
        id_lists, skip_special_tokens=False
    )
    id_digests = [
        hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        for ids in id_lists
    ]
    text_digests = [hashlib.sha256(text.encode()).hexdigest() for text in decoded]
    expected = list(zip(doc_ids, map(len, id_lists), id_digests, text_digests))
    assert_same_rows(bpe_round_trip(spark, data_dir).collect(), expected)
