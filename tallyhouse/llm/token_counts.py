"""BPE token counting with vectorised, rank-ordered merges over ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import RaggedArray, text_slices
from tallyhouse.llm.steps import PortableBroadcast, sanitize_text
from tallyhouse.llm.vocabulary import NO_MERGE, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE tokenizer, without a shuffle.

    No BOS or EOS token is added; a special token inside a text counts as one token. Null and empty texts have 0
    tokens. All rows and columns are preserved, including duplicate rows; an existing ``n_tokens`` is replaced.
    """
    vocabulary = broadcast_for_parallel_merge(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            vocabulary.value.tokenize(texts[rows], merge_in_lockstep).counts()
            for rows in text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_batch_tokens(sanitize_text(text)))


def broadcast_for_parallel_merge(
    spark: SparkSession, tokenizer_path: str
) -> PortableBroadcast[Vocabulary]:
    """Broadcast a vocabulary after validating that parallel and sequential merges of a pair give the same result."""
    vocabulary = Vocabulary.load(tokenizer_path)
    if not vocabulary.merges_ascend:
        raise ValueError(
            f"{tokenizer_path}: a merge ranks before one that makes its parts"
        )
    return PortableBroadcast(spark, vocabulary)


def merge_in_lockstep(sequences: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    """Apply BPE merges to a batch of non-empty sequences and return the resulting symbols.

    Each iteration merges every occurrence of each sequence's lowest-ranked pair. Sequences with no mergeable pair
    are dropped from the working arrays, so later iterations process only the unfinished ones.
    """
    result = sequences.values.copy()
    result_mask = np.ones(len(sequences.values), bool)
    symbols = result.copy()
    positions = np.arange(len(result), dtype=np.int32)
    offsets = sequences.offsets
    while len(symbols):
        ranks = np.empty_like(symbols)
        ranks[:-1] = vocabulary.ranks(symbols[:-1], symbols[1:])
        ranks[offsets[1:] - 1] = NO_MERGE
        lengths = np.diff(offsets)
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, lengths)
        is_active = target_ranks != NO_MERGE
        pair_starts = _drop_overlapping_pairs(
            np.flatnonzero((ranks == target_ranks) & is_active)
        )

        symbols[pair_starts] = result[positions[pair_starts]] = vocabulary.merged[
            ranks[pair_starts]
        ]
        is_active[pair_starts + 1] = result_mask[positions[pair_starts + 1]] = False
        pending = RaggedArray(
            positions, np.append(offsets[:-1][min_ranks != NO_MERGE], len(symbols))
        ).filter(is_active)
        positions = pending.values
        offsets = pending.offsets
        symbols = result[positions]
    return RaggedArray(result, sequences.offsets).filter(result_mask)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs such as ``aaaa`` where adjacent pairs share a symbol."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]
