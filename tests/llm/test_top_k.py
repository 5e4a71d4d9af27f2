"""Tests comparing top-k vector search with brute-force scoring of all pairs."""

import numpy as np
import pytest

from tallyhouse.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tallyhouse.llm.top_k import quantize, segment_statistics, top_k
from tests.llm.corpus import connect_duckdb, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def brute_force(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def test_smaller_segments_give_tighter_distance_bounds():
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 500, 64))
    bounds = [
        np.linalg.norm(segment_statistics(a, n) - segment_statistics(b, n), axis=1)
        for n in (32, 8, 2)
    ]
    assert (np.diff([*bounds, np.linalg.norm(a - b, axis=1)], axis=0) >= 0).all()


@pytest.mark.parametrize(
    "dimensions, spread",
    [(3, 2), (70, 50), (4, 2**30)],
    ids=["ties", "wide", "beyond doubles"],
)
def test_blocked_search_with_pruning_matches_brute_force(spark, dimensions, spread):
    matrix = np.random.default_rng(2).integers(-spread, spread, (900, dimensions))
    matrix[::3] = matrix[0]
    matrix[::6, 0] += 1
    rows = list(enumerate(matrix.tolist(), -100))
    result_df = top_k(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        5,
        query_block=40,
        candidate_block=400,
    )
    assert_same_rows(result_df.collect(), brute_force(rows[::10], rows, 5))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (None, [9, 9]),
        (5, [None, -1, 7]),
        (6, [2**62] * 2),
    ]
    result_df = top_k(
        make_vectors_df(spark, rows[:1] * 2), make_vectors_df(spark, rows), 5
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 2, 6),
        (1, 3, 3, 0),
        (1, 4, 5, -1),
    ]


def test_no_queries_or_no_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_k(empty_df, single_df, 5).collect()
        == top_k(single_df, empty_df, 5).collect()
        == top_k(single_df, single_df, 5).collect()
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")], [3e38]]
    )
    quantized_df = quantize(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<float>"), 256
    )
    assert collect_sorted_rows(quantized_df) == [
        (0, [128, -1]),
        (1, []),
        (6, [2**63 - 1]),
    ]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    assert_same_rows(
        nearest_vectors(spark, data_dir).collect(),
        connect_duckdb(data_dir).sql(NEAREST_VECTORS_SQL).fetchall(),
    )
