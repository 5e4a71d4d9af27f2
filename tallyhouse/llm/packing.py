"""Pack tokenised documents into fixed-length training sequences, splitting only documents that are too long."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from tallyhouse.llm.bin_completion import minimize_bins
from tallyhouse.llm.steps import checkpoint_step, sanitize_text
from tallyhouse.llm.token_counts import broadcast_for_parallel_merge, merge_in_lockstep


def split_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (the zero-based chunk
    index), ``start``, ``length``, ``ids_crc32`` (over the ids as little-endian 32-bit integers) and, if ``with_ids``
    is set, ``ids``. A null or empty text produces one chunk containing ``end_id``. Every row is processed, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    vocabulary = broadcast_for_parallel_merge(docs.sparkSession, tokenizer_path)
    fields = "piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )

    @arrow_udf(f"array<struct<{fields}>>")
    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        batches = (
            vocabulary.value.tokenize(texts[row_slice], merge_in_lockstep).ids()
            for row_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [_split_documents(ids, capacity, end_id, with_ids) for ids in batches]
        )

    return docs.select("doc_id", inline(tokenize_and_split(sanitize_text(text))))


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    shard_pieces: int = 50_000,
    steps_per_chunk: int = 40,
) -> DataFrame:
    """Pack chunks into as few sequences as the search can find, adding ``sequence_id`` and ``offset`` columns.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, and each shard is packed by bin completion.
    The search budget is ``steps_per_chunk`` steps per chunk. If it runs out before a packing is proven optimal, the
    best one so far is used, which is never worse than best-fit decreasing. Every row is assigned, including
    duplicates, and keeps its columns; the two new columns replace any with the same name. Chunks of equal length are
    assigned in ``doc_id``, ``piece`` order. A ``length`` outside ``1 .. capacity`` raises an error.
    """
    chunks = checkpoint_step(
        chunks.withColumn("offset", lit(0).cast("long")).withColumn(
            "sequence_id", _row_position_hash()
        )
    )
    num_shards = max(-(-chunks.count() // shard_pieces), 1)

    def pack_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        local_ids, offsets = _assign_sequence_offsets(
            rows["length"].fill_null(0).to_numpy(), capacity, steps_per_chunk
        )
        sequence_ids = pa.array(local_ids * num_shards + key[0].as_py())
        rows = rows.drop_columns(["sequence_id", "offset"])
        return rows.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(offsets)
        )

    schema = (
        chunks.drop("sequence_id", "offset")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = chunks.withColumn("sequence_id", pmod("sequence_id", lit(num_shards)))
    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, schema)


def _row_position_hash() -> Column:
    """Hash each row's position in the input, so that even identical rows are spread across shards."""
    return xxhash64(monotonically_increasing_id())


def _split_documents(
    documents: RaggedArray, capacity: int, end_id: int, with_ids: bool
) -> pa.Array:
    token_counts = documents.lengths + 1
    chunk_counts = -(-token_counts // capacity)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        np.repeat(token_counts - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    ids = RaggedArray.of(
        np.insert(documents.values, documents.offsets[1:], end_id).astype("<i4"),
        lengths,
    )
    fields = {
        "piece": chunk_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids_crc32": np.fromiter(map(zlib.crc32, ids), np.int64, len(ids)),
    } | ({"ids": ids.to_arrow()} if with_ids else {})
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(chunk_counts), pa.int32()), chunks
    )


def _assign_sequence_offsets(
    lengths: np.ndarray, capacity: int, steps_per_chunk: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk. ``lengths`` must be sorted in ascending order."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    bins = minimize_bins(
        lengths.tolist(), capacity, steps_per_chunk * max(len(lengths), 5_000)
    )
    slots = RaggedArray.of(
        np.array([size for bin_items in bins for size in bin_items]),
        list(map(len, bins)),
    )
    prefix_sums = lengths_to_offsets(slots.values)
    offsets = prefix_sums[:-1] - prefix_sums[slots.offsets[:-1]][slots.owners]
    size_order = np.argsort(slots.values, kind="stable")
    return slots.owners[size_order], offsets[size_order]
