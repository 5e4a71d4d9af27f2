"""Test PartEnum's recall guarantee, and the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest

from tallyhouse.llm.arrays import RaggedArray, mix64
from tallyhouse.llm.jaccard_join import drop_near_duplicates, similarity_components
from tallyhouse.llm.partenum import PartEnum
from tallyhouse.llm.queries import NEAR_DUPLICATE_COMPONENTS_SQL, near_copy_components
from tests.llm.corpus import documents, connect_duckdb, random_words
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, x in shingles.items():
        for b, y in shingles.items():
            if (
                labels[a] != labels[b]
                and x
                and 100 * len(x & y) >= threshold_pct * len(x | y)
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id, _ in rows]


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(6)}"
        ] * rng.randrange(2)
    return words


def compute_signatures(scheme, sets):
    return [
        set(row.tolist())
        for row in scheme.signatures(
            RaggedArray.of(np.concatenate(sets), list(map(len, sets)))
        )
    ]


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(85),
        PartEnum(80),
        PartEnum(100),
        PartEnum(30),
        PartEnum(85, 1, 0),
        PartEnum(70, 5, 2),
    ],
)
def test_sets_at_threshold_always_share_a_signature(scheme):
    rng, sets = random.Random(1), []
    for trial in range(6000):
        union_size = rng.choice([rng.randint(1, 40), rng.randint(1, 600)])
        diff_size = union_size - -(-union_size * scheme.percent // 100)
        offset = rng.choice([0, diff_size // 2, rng.randint(0, diff_size)])
        elements = mix64(np.arange(union_size) + trial * 1000)
        sets += [elements[offset:], elements[: union_size - diff_size + offset]]
    signatures = compute_signatures(scheme, sets)
    assert all(x & y for x, y in zip(signatures[::2], signatures[1::2]))


def test_disjoint_sets_rarely_share_a_signature():
    signatures = compute_signatures(
        PartEnum(85), [mix64(np.arange(100 + n % 400) + n * 1000) for n in range(3000)]
    )
    assert len(set().union(*signatures)) == sum(map(len, signatures))


@pytest.mark.parametrize("block_shingles", [400, 250_000])
def test_components_match_brute_force(spark, block_shingles):
    rng, texts = random.Random(2), []
    for seed in range(30):
        base_words = random_words(seed, rng.choice([8, 30, 66, 130]))
        texts += [
            apply_random_edits(base_words, rng, rng.randrange(5))
            for _ in range(rng.choice([1, 2, 6]))
        ]
    texts += [
        apply_random_edits(random_words(100, 90), rng, rng.randrange(1, 6))
        for _ in range(120)
    ]
    texts += [
        random_words(101, 80) + random_words(200 + n, rng.choice([4, 7, 9, 30]))
        for n in range(50)
    ]
    texts += [random_words(102, 400)[start : start + 60] for start in range(0, 160, 4)]
    texts += [random_words(103, 50)] * 60
    rng.shuffle(texts)
    rows = [(7 * i - 300, " ".join(words)) for i, words in enumerate(texts)]
    components_df = similarity_components(
        documents(spark, rows), 4, 85, block_shingles=block_shingles
    )
    assert_same_rows(components_df.collect(), brute_force(rows, 4, 85))


def test_handles_edge_case_texts_and_ids(spark):
    long_doc = random_words(1, 300_000)
    short_doc = [f"n{i}" for i in range(23)]
    texts = [
        None,
        "",
        " \t\n",
        " \t\n",
        "One two",
        "one\vTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "x x x x x",
        "x x x x",
        *map(
            " ".join, (long_doc, long_doc[5:], short_doc, short_doc[:20], short_doc[4:])
        ),
    ]
    rows = list(enumerate(texts))
    null_and_duplicate_rows = [(None, "one two"), (40, "a b"), (40, "a b")]
    actual = similarity_components(
        documents(spark, rows + null_and_duplicate_rows), 4, 85
    ).collect()
    assert_same_rows(
        actual, brute_force(rows, 4, 85) + [(None, 1, None), (40, 1, 10), (40, 1, 10)]
    )
    assert (16, 17, 15) in actual and (17, 16, 17) in actual


def test_keeps_one_document_per_component(spark):
    text = " ".join(random_words(1, 100))
    df = documents(
        spark,
        [
            (3, text),
            (3, text),
            (5, f"{text} more"),
            (6, None),
            (7, ""),
            (None, text),
            (9, "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (6,),
        (7,),
        (9,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    folder = sample_dir("sf0.01")
    expected = connect_duckdb(folder).sql(NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    assert_same_rows(near_copy_components(spark, folder).collect(), expected)
