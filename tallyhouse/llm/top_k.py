"""Exact top-k inner product search, pruned using segment means and standard deviations.

For two vectors split into the same segments, the squared distance is at least the sum over all segments of
``width * ((mean - mean') ** 2 + (std - std') ** 2)``, and finer segments give a tighter bound (Hwang, Han and Ahn,
CVPR 2012). The segment statistics preserve a vector's norm, so this lower bound on the distance yields an upper
bound on the inner product: the inner product of the statistics themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tallyhouse.llm.arrays import RaggedArray, run_start_mask, concat_ranges

_HIT_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)

# Components per segment, coarse to fine.
_SEGMENT_WIDTHS = (32, 8, 2)
# Query and candidate batch sizes within a task.
_QUERY_STEP, _CANDIDATE_STEP = 256, 1024
# Bounds are relaxed by this fraction of the product of the norms, well above any floating-point error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(
    vectors: DataFrame,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` to ``floor(scale * x)``.

    Components are clamped to the range of a long. Vectors that are null or contain a null or non-finite component
    are dropped.
    """
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    quantized = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    return vectors.where(is_finite).select(
        col(id_col).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 8192,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.
    Rows with a null id or vector are dropped, duplicate rows are removed, and different vectors with the same query
    id share one ranking. Missing and null components are treated as 0. Scores are clamped to the range of a long.

    Neither side is broadcast. Both are hash-partitioned into blocks of roughly ``query_block`` and
    ``candidate_block`` rows, and each task searches one candidate block for one query block.
    """
    queries, candidates = (
        df.select("vec_id", "vector").dropna() for df in (queries, candidates)
    )
    n_query_blocks = queries.count() // query_block + 1
    n_candidate_blocks = candidates.count() // candidate_block + 1

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k)

    query_df = _replicate_to_blocks(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    candidate_df = _replicate_to_blocks(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    block_keys = ["query_block", "candidate_block"]
    hits = (
        query_df.groupBy(block_keys)
        .cogroup(candidate_df.groupBy(block_keys))
        .applyInArrow(search, _HIT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Compute per-segment means and standard deviations, scaled to preserve each vector's norm."""
    segments = vectors.astype(np.float64).reshape(
        len(vectors), vectors.shape[1] // width, width
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(width)


def _replicate_to_blocks(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    return df.distinct().select(
        col("vec_id").alias("id"),
        col("vector").cast("array<long>").alias("components"),
        pmod(F.hash("vec_id"), lit(n_blocks)).alias(block_col),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_col),
    )


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> _VectorBlock:
        vectors = RaggedArray.of_lists(
            table["components"].combine_chunks(), null_item=0
        )
        components = np.zeros((len(vectors), dimensions), np.int64)
        components.ravel()[
            concat_ranges(np.arange(len(vectors)) * dimensions, vectors.lengths)
        ] = vectors.values
        statistics = [
            segment_statistics(components, width) for width in _SEGMENT_WIDTHS
        ]
        return cls(
            table["id"].to_numpy(),
            components,
            np.linalg.norm(statistics[0], axis=1),
            statistics,
        )


class _TopKBuffer:
    """Tracks the running top-k hits for a batch of queries and the minimum score a new hit must reach."""

    def __init__(self, queries: _VectorBlock, k: int) -> None:
        self.queries, self.k = queries, k
        self.rows = self.ids = self.scores = np.zeros(0, np.int64)
        self.needed = np.full(len(queries.ids), -np.inf)

    def offer(self, candidates: _VectorBlock) -> None:
        rows, columns = self._survivors(candidates)
        scores = self._exact_scores(rows, candidates, columns)
        is_hit = (scores >= self.needed[rows]) & (
            self.queries.ids[rows] != candidates.ids[columns]
        )
        self._keep_best(
            np.concatenate([self.rows, rows[is_hit]]),
            np.concatenate([self.ids, candidates.ids[columns[is_hit]]]),
            np.concatenate([self.scores, scores[is_hit]]),
        )

    def _survivors(self, candidates: _VectorBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of query-candidate pairs whose upper bound reaches the score threshold.

        Each level only evaluates queries and candidates that still have an unpruned pair after the coarser levels.
        """
        rows = np.arange(len(self.needed))
        columns = np.arange(len(candidates.ids))
        thresholds = (
            self.needed
            - _ROUNDING_TOLERANCE * self.queries.norms * candidates.norms.max()
        )
        unpruned = np.ones((len(rows), len(columns)), bool)
        for query_stats, candidate_stats in zip(
            self.queries.statistics, candidates.statistics
        ):
            rows = rows[unpruned.any(axis=1)]
            columns = columns[unpruned.any(axis=0)]
            unpruned = (
                query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
            )
        row_idx, column_idx = np.nonzero(unpruned)
        return rows[row_idx], columns[column_idx]

    def _exact_scores(
        self, rows: np.ndarray, candidates: _VectorBlock, columns: np.ndarray
    ) -> np.ndarray:
        dtype = (
            np.int64
            if self.queries.norms.max() * candidates.norms.max() < 2.0**62
            else object
        )
        query_vecs, candidate_vecs = (
            side.components.astype(dtype, copy=False)
            for side in (self.queries, candidates)
        )
        scores = np.zeros(len(rows), dtype)
        starts = np.flatnonzero(run_start_mask(rows)).tolist()
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            scores[start:end] = (
                candidate_vecs[columns[start:end]] @ query_vecs[rows[start]]
            )
        return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.rows, self.ids, self.scores = rows[top_idx], ids[top_idx], scores[top_idx]
        self.needed[rows[kth_idx]] = scores[kth_idx]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    max_lengths = [
        pc.max(pc.list_value_length(side["components"])).as_py()
        for side in (queries, candidates)
    ]
    dimensions = (
        -(-max(length or 1 for length in max_lengths) // _SEGMENT_WIDTHS[0])
        * _SEGMENT_WIDTHS[0]
    )
    batch_starts = range(0, len(queries), _QUERY_STEP)
    buffers = [
        _TopKBuffer(_VectorBlock.of(queries.slice(start, _QUERY_STEP), dimensions), k)
        for start in batch_starts
    ]

    # Start with small batches, since nothing can be pruned until each query has k hits.
    candidates, start = candidates.sort_by("id"), 0
    while start < len(candidates):
        batch = _VectorBlock.of(
            candidates.slice(start, min(max(start, 4 * k), _CANDIDATE_STEP)), dimensions
        )
        for buffer in buffers:
            buffer.offer(batch)
        start += len(batch.ids)

    hits = [
        np.stack([buffer.queries.ids[buffer.rows], buffer.ids, buffer.scores])
        for buffer in buffers
    ]
    return pa.table(
        list(np.hstack([np.zeros((3, 0), np.int64), *hits])),
        ["query_id", "vec_id", "score"],
    )
