"""Tests comparing bin completion with exhaustive search and packed sequences with the tokenizers library."""

import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bin_completion import best_fit_decreasing, minimize_bins
from tallyhouse.llm.packing import split_into_chunks, pack_chunks
from tallyhouse.llm.queries import packed_sequences
from tests.llm.corpus import edge_case_texts, byte_tokenizer, documents
from tests.support import assert_same_rows


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count by minimizing (bin count, last bin's load) for every subset of items."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def count_valid_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [0, *accumulate(lengths)][:-1] == list(offsets) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
def test_small_instances_are_packed_optimally(sizes):
    bins = minimize_bins(sizes, 30, max_steps=1_000_000)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == optimal_bin_count(sizes, 30)


def test_search_improves_on_best_fit_and_falls_back_at_step_limit():
    rng = random.Random(1)
    for sizes, capacity in (
        ([5, 4, 3, 3, 3, 2], 10),
        ([rng.randint(100, 400) for _ in range(4000)], 1024),
    ):
        best_fit_bins = best_fit_decreasing(sizes, capacity)
        bins = minimize_bins(sizes, capacity, max_steps=200_000)
        assert len(bins) < len(best_fit_bins)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert minimize_bins(sizes, capacity, max_steps=0) == best_fit_bins


def test_chunks_and_packs_edge_case_rows_without_token_loss(spark):
    rows = [
        *enumerate([*edge_case_texts(300), " a" * 63, " a" * 64]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    chunks_df = split_into_chunks(
        documents(spark, rows), byte_tokenizer(), capacity=64, end_id=2
    )
    actual = pack_chunks(
        chunks_df.selectExpr("*", "'old' as sequence_id"), 64, shard_pieces=3000
    ).collect()

    tokenizer = Tokenizer.from_file(byte_tokenizer())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            chunk = ids[max(end - 64, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), checksum, chunk)
            )
    assert_same_rows([row[:6] for row in actual], expected)
    assert (
        count_valid_sequences(actual, 64) <= sum(row.length for row in actual) / 64 + 6
    )


def test_empty_input(spark):
    assert (
        pack_chunks(
            split_into_chunks(documents(spark, []), byte_tokenizer(), 64, 2), 64
        ).collect()
        == []
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        ).collect()


def test_sample_packing_overhead_is_within_one_percent(spark, sample_dir):
    chunks = packed_sequences(spark, sample_dir("sf0.01")).collect()
    assert (
        count_valid_sequences(chunks, 1024)
        <= 1.01 * sum(chunk.length for chunk in chunks) / 1024
    )
