"""Test the cuckoo index against an in-memory reference, and exact deduplication against grouping by text."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallyhouse.llm.cuckoo import DigestIndex
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.corpus import documents, connect_duckdb
from tests.support import assert_same_rows, collect_sorted_rows


def entry(doc_id):
    return hashlib.sha256(content := str(doc_id).encode()).digest(), content


def test_index_tracks_inserts_and_deletes_across_resizes():
    rng, index, indexed_ids = random.Random(1), DigestIndex(buckets=1), set()
    for _ in range(30_000):
        doc_id = rng.randrange(8000)
        assert index.find(*entry(doc_id)) == (doc_id if doc_id in indexed_ids else None)
        if doc_id in indexed_ids:
            assert index.delete(entry(doc_id)[0]) == [(entry(doc_id)[1], doc_id)]
        else:
            index.insert(*entry(doc_id), doc_id)
        indexed_ids ^= {doc_id}
    assert len(index) == len(indexed_ids) == sum(map(len, index.filter.buckets))
    assert len(index.filter.buckets) <= 2048
    assert (
        sum(
            entry(doc_id)[0] in index.filter
            for doc_id in set(range(8000)) - indexed_ids
        )
        < 10
    )


def test_index_resolves_digest_collisions_by_content():
    index, digest = DigestIndex(), entry(0)[0]
    for doc_id in range(20):
        assert index.find(digest, entry(doc_id)[1]) is None
        index.insert(digest, entry(doc_id)[1], doc_id)
    assert [index.find(digest, entry(doc_id)[1]) for doc_id in range(20)] == list(
        range(20)
    )


@pytest.mark.parametrize("index_bytes", [20_000, 32 << 20])
def test_duplicate_groups_are_independent_of_index_size(spark, index_bytes):
    rng = random.Random(2)
    texts = ["hot"] * 1000 + [f"text {rng.randrange(900)}" for _ in range(2000)]
    texts += [
        None,
        "",
        " ",
        "A",
        "a",
        "\xe9",
        "é",
        "long " * 400_000,
        "long " * 400_000,
        "long " * 400_000 + ".",
    ]
    rows = list(
        zip(rng.sample(range(-5000, 5000), len(texts)), rng.sample(texts, len(texts)))
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (key, max(ids), len(ids), key == max(ids), digest)
        for digest, ids in groups.items()
        for key in ids
    ]
    assert_same_rows(
        find_exact_duplicates(
            documents(spark, rows), index_bytes=index_bytes
        ).collect(),
        expected,
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    df = documents(
        spark,
        [
            (1, "a"),
            (None, "a"),
            (1, "a"),
            (None, "b"),
            (None, "b"),
            (1, "c"),
            (2, "c"),
            (3, None),
        ],
    )
    assert collect_sorted_rows(
        find_exact_duplicates(df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[
            (None, None, 2, False),
            (None, None, 2, True),
            (None, 1, 3, False),
            (1, 1, 3, False),
            (1, 1, 3, True),
        ],
        *[(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)],
    ]
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "b"),
        (1, "a"),
        (2, "c"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    folder = sample_dir("sf0.01")
    assert_same_rows(
        exact_copies(spark, folder).collect(),
        connect_duckdb(folder).sql(EXACT_DUPLICATES_SQL).fetchall(),
    )
