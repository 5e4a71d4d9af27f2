"""Count word n-grams across a corpus and sum their weights per document, using 64-bit keys.

An n-gram's key is the hash of two (n-1)-gram keys: its ``context`` (all but the last token) and its ``suffix`` (all
but the first). An n-gram can be frequent only if both are, so longer keys are generated only when both pass a filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, bounded_slices, pair_hash, run_start_mask
from tallyhouse.llm.key_filter import KeyFilter
from tallyhouse.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack,
    build_records,
    unpack_records,
)
from tallyhouse.llm.steps import estimate_num_partitions, stacked, checkpoint_step
from tallyhouse.llm.words import TokenizedWords
from tallyhouse.session import with_defaults
from tallyhouse.sinks.tables import short_lived_scratch

# Key of the end-of-text token. It is also prepended to each text as the context of the first word.
END_TOKEN = 1

# Bytes of text a task converts to arrays at a time. Each partition holds the output of this much text.
_CHUNK_BYTES = 4 << 20
# Added to the size of each text so that empty texts also count toward the chunk limit.
_ROW_OVERHEAD_BYTES = 16
# Keys are computed for about this many tokens at a time so that intermediate arrays fit in the CPU cache.
_BLOCK_TOKENS = 1 << 15

# Shuffles several times the corpus size run in multiple passes, each freeing its disk space for the next.
# This applies to bigram counting, where filtering removes little, and to the weight lookups during scoring.
_PAIR_TURNS, _SCORING_TURNS = 2, 3

# A stored chunk is a single row of several megabytes. By default, Parquet buffers hundreds of rows or more.
_SMALL_BATCH_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "parquet.page.size.row.check.min": "1",
}

# Keys are high-cardinality hashes, so Parquet would build a dictionary only to discard it.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_COUNT_DTYPE = np.dtype(
    [("context", np.int64), ("suffix", np.int64), ("count", np.int32)]
)
_LOOKUP_RESULT_DTYPE = np.dtype([("weight", np.float64), ("count", np.int64)])
_WEIGHT_DTYPE = np.dtype([("key", np.int64), *_LOOKUP_RESULT_DTYPE.descr])


@dataclass(frozen=True)
class _NGrams:
    """N-grams of one length. ``keys`` has one row per text, and the other arrays are aligned with its values."""

    contexts: np.ndarray
    suffixes: np.ndarray
    keys: RaggedArray

    @classmethod
    def by_length(
        cls, tokens: RaggedArray, frequent_filter: KeyFilter | None, max_length: int
    ) -> Iterator[_NGrams]:
        keys, offsets = tokens.values, tokens.offsets
        is_adjacent = np.ones(len(keys) - 1, bool)
        is_adjacent[offsets[1:-1] - 1] = False
        for _ in range(1, max_length):
            if frequent_filter:
                is_candidate = frequent_filter.passes(keys)
                is_adjacent &= is_candidate[:-1] & is_candidate[1:]
            starts = np.flatnonzero(is_adjacent)
            contexts = keys.take(starts)
            suffixes = keys[1:].take(starts)
            keys = pair_hash(contexts, suffixes)
            offsets = np.searchsorted(starts, offsets)
            is_adjacent = np.diff(starts) == 1
            yield cls(contexts, suffixes, RaggedArray(keys, offsets))


@dataclass(frozen=True)
class _ChunkTokens:
    """A tokenized chunk. Each row of ``texts`` holds one text's indices into ``keys``, wrapped in ``END_TOKEN``."""

    keys: np.ndarray
    texts: RaggedArray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> _ChunkTokens:
        words = TokenizedWords.of(texts.combine_chunks())
        token_ids = words.texts
        end_token_id = len(words.distinct)
        vocabulary = TokenizedWords(
            words.distinct,
            RaggedArray(np.arange(end_token_id), np.array([0, end_token_id])),
        )
        padded_ids = np.insert(
            token_ids.values, np.repeat(token_ids.offsets, 2)[1:-1], end_token_id
        )
        return cls(
            np.append(vocabulary.hashes().values, END_TOKEN),
            RaggedArray.of(padded_ids, token_ids.lengths + 2),
        )

    @classmethod
    def each_in(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_ChunkTokens]:
        """Deserialize the chunks stored by ``tokenize_chunks``."""
        for batch in batches:
            for keys, positions, offsets in zip(
                batch["keys"], batch["positions"], batch["offsets"]
            ):
                yield cls(
                    np.frombuffer(keys.as_py(), np.int64), _decoded(positions, offsets)
                )

    def longer_grams(
        self, frequent_filter: KeyFilter | None, max_length: int
    ) -> Iterator[list[_NGrams]]:
        """Yield the n-grams of lengths 2 through ``max_length`` for each block of whole texts."""
        for block in _iter_blocks(self.texts):
            yield list(
                _NGrams.by_length(
                    RaggedArray(self.keys.take(block.values), block.offsets),
                    frequent_filter,
                    max_length,
                )
            )


def tokenize_chunks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Tokenize the texts once for all counts. Return one checkpointed row per chunk and the key partition count."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, _text_sizes):
            tokens = _ChunkTokens.of(chunk["text"])
            size = int(_text_sizes(chunk).sum())
            yield pa.record_batch(
                {
                    "size": [size],
                    "keys": [tokens.keys.tobytes()],
                    **_encode_positions(tokens.texts),
                }
            )

    chunks = _checkpoint_chunks(
        texts.select("text").mapInArrow(
            tokenize_batches, "size long, keys binary, positions binary, offsets binary"
        )
    )
    return chunks, estimate_num_partitions(chunks, col("size"), _CHUNK_BYTES)


def count_ngrams(
    chunks: DataFrame,
    length: int,
    min_count: int,
    frequent_filter: KeyFilter | None,
    num_partitions: int,
) -> DataFrame:
    """Return ``key``, ``context``, ``suffix`` and ``count`` for each n-gram occurring at least ``min_count`` times.

    ``chunks`` comes from ``tokenize_chunks``. ``frequent_filter`` must accept all shorter n-grams that meet the same
    threshold. Counts are pre-aggregated per chunk before the shuffle, so frequent n-grams do not cause skew.
    """
    filter_bits = (
        chunks.sparkSession.sparkContext.broadcast(frequent_filter.bits)
        if frequent_filter
        else None
    )
    num_passes = _PAIR_TURNS if length == 2 else 1

    def count_unigrams(tokens: _ChunkTokens) -> pa.RecordBatch:
        counts = np.bincount(np.delete(tokens.texts.values, tokens.texts.offsets[:-1]))
        keys = tokens.keys[counts > 0]
        return pack(
            build_records(_COUNT_DTYPE, np.zeros_like(keys), keys, counts[counts > 0]),
            _fast_mod(keys, num_partitions),
        )

    def count_higher_order_ngrams(tokens: _ChunkTokens, pass_id: int) -> pa.RecordBatch:
        block_columns = []
        for *_, ngrams in tokens.longer_grams(
            KeyFilter(filter_bits.value) if filter_bits else None, length
        ):
            pass_indices = np.flatnonzero(
                _fast_mod(ngrams.keys.values, num_passes) == pass_id
            )
            block_columns.append(
                [
                    column.take(pass_indices)
                    for column in (ngrams.keys.values, ngrams.contexts, ngrams.suffixes)
                ]
            )
        keys, contexts, suffixes = map(np.concatenate, zip(*block_columns))
        block_columns.clear()
        indices, counts = _totals(keys, np.ones(len(keys), np.int8))
        return pack(
            build_records(_COUNT_DTYPE, contexts[indices], suffixes[indices], counts),
            _fast_mod(keys, num_partitions)[indices],
        )

    def compute_partial_counts(
        pass_id: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tokens in _ChunkTokens.each_in(batches):
            yield (
                count_higher_order_ngrams(tokens, pass_id)
                if length > 1
                else count_unigrams(tokens)
            )

    def merge_counts(packed_counts: pa.Table) -> pa.Table:
        records = unpack_records(packed_counts, _COUNT_DTYPE).values
        keys = (
            pair_hash(records["context"], records["suffix"])
            if length > 1
            else records["suffix"]
        )
        indices, counts = _totals(keys, records["count"])
        indices = indices[counts >= min_count]
        counts = counts[counts >= min_count]
        columns = [
            keys[indices],
            records["context"][indices],
            records["suffix"][indices],
            counts,
        ]
        return pa.table(columns, ["key", "context", "suffix", "count"])

    output_schema = "key long, context long, suffix long, count long"
    grouped_passes = (
        chunks.mapInArrow(
            partial(compute_partial_counts, pass_id), PACKED_RECORDS_SCHEMA
        ).groupBy("part")
        for pass_id in range(num_passes)
    )
    return stacked(
        [
            _checkpoint_chunks(grouped.applyInArrow(merge_counts, output_schema))
            for grouped in grouped_passes
        ]
    )


def sum_weights(docs: DataFrame, weights: DataFrame, max_length: int) -> DataFrame:
    """Join the n-grams of each ``(doc_id, text)`` row to their ``(key, weight, count)`` and sum per row.

    Returns ``doc_id``, ``n_tokens``, the total ``weight``, and two unigram statistics: ``n_known``, the number of
    tokens with a positive count, and ``log_counts``, the sum of ``log10(count + 1)``. The weights are not broadcast.
    Each chunk requests every distinct key that may have a weight once, and stores an index from its n-grams to those
    requests. The partitions that own the keys respond in request order, and the responses are cogrouped with the
    index, so the texts do not need to be reread.
    """
    num_partitions = estimate_num_partitions(
        docs, octet_length("text") + _ROW_OVERHEAD_BYTES, _CHUNK_BYTES
    )
    filter_bits = docs.sparkSession.sparkContext.broadcast(
        KeyFilter.of_many(weights).bits
    )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, _text_sizes):
            doc_ids, keys, positions = _chunk_keys(
                chunk, KeyFilter(filter_bits.value), max_length
            )
            partition_ids = _fast_mod(keys, num_partitions)
            response_indices = np.empty(len(keys), np.uint32)
            response_indices[np.argsort(partition_ids, kind="stable")] = np.arange(
                len(keys)
            )
            list_columns = {
                "doc_ids": doc_ids,
                "questions": pack(keys, partition_ids).to_struct_array(),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(items)], items)
                for name, items in list_columns.items()
            }
            yield pa.record_batch(
                row
                | _encode_positions(
                    RaggedArray(response_indices[positions.values], positions.offsets)
                )
            )

    def partition_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(
            batches, lambda rows: np.full(len(rows), _WEIGHT_DTYPE.itemsize)
        ):
            records = build_records(
                _WEIGHT_DTYPE, *(chunk[name].to_numpy() for name in _WEIGHT_DTYPE.names)
            )
            yield pack(records, _fast_mod(records["key"], num_partitions))

    def look_up_weights(requests: pa.Table, packed_weights: pa.Table) -> pa.Table:
        keys = unpack_records(requests, np.int64)
        weight_records = unpack_records(packed_weights, _WEIGHT_DTYPE).values
        lookup_table = build_records(
            _LOOKUP_RESULT_DTYPE,
            *(
                np.append(weight_records[name], 0)
                for name in _LOOKUP_RESULT_DTYPE.names
            ),
        )
        results = RaggedArray(
            lookup_table.take(
                pd.Index(weight_records["key"].copy()).get_indexer(keys.values)
            ),
            keys.offsets,
        )
        return requests.set_column(1, "parcel", results.to_binary())

    def sum_per_document(chunk: pa.Table, packed_responses: pa.Table) -> pa.Table:
        doc_ids = chunk["doc_ids"][0].values
        ngrams = _decoded(chunk["positions"][0], chunk["offsets"][0])
        responses = unpack_records(
            packed_responses.sort_by("part"), _LOOKUP_RESULT_DTYPE
        ).values
        tokens = RaggedArray(
            ngrams.values[: ngrams.offsets[len(doc_ids)]],
            ngrams.offsets[: len(doc_ids) + 1],
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": tokens.lengths,
                "n_known": _sum_per_row(tokens, responses["count"] > 0),
                "log_counts": _sum_per_row(tokens, np.log10(responses["count"] + 1)),
                "weight": sum(
                    _sum_per_row(ngrams, responses["weight"].copy()).reshape(
                        max_length, -1
                    )
                ),
            }
        )

    def run_scoring_pass(rows: DataFrame, packed_weights: DataFrame) -> DataFrame:
        request_schema = f"doc_ids array<long>, questions array<struct<{PACKED_RECORDS_SCHEMA}>>, positions binary, offsets binary"
        output_schema = (
            "doc_id long, n_tokens long, n_known long, log_counts double, weight double"
        )
        with short_lived_scratch():
            chunks = _checkpoint_chunks(
                rows.mapInArrow(build_requests, request_schema).withColumn(
                    "chunk", monotonically_increasing_id()
                )
            )
            requests = chunks.selectExpr("inline(questions)", "chunk as asker")
            responses = (
                requests.groupBy("part")
                .cogroup(packed_weights.groupBy("part"))
                .applyInArrow(look_up_weights, requests.schema)
            )
            chunk_index = chunks.drop("questions").groupBy("chunk")
            return _checkpoint_chunks(
                chunk_index.cogroup(responses.groupBy("asker")).applyInArrow(
                    sum_per_document, output_schema
                ),
                outlive=True,
            )

    pass_id_col = pmod(xxhash64("doc_id"), lit(_SCORING_TURNS))
    docs_by_pass = (
        docs.select("doc_id", "text").where(pass_id_col == pass_id)
        for pass_id in range(_SCORING_TURNS)
    )
    with short_lived_scratch():
        packed_weights = checkpoint_step(
            weights.select(*_WEIGHT_DTYPE.names).mapInArrow(
                partition_weights, PACKED_RECORDS_SCHEMA
            )
        )
        return checkpoint_step(
            stacked([run_scoring_pass(rows, packed_weights) for rows in docs_by_pass]),
            outlive=True,
        )


def _checkpoint_chunks(rows: DataFrame, outlive: bool = False) -> DataFrame:
    """Checkpoint a step that reads or writes one row per chunk."""
    with with_defaults(rows.sparkSession, _SMALL_BATCH_OPTIONS | NO_DICTIONARY_OPTIONS):
        return checkpoint_step(rows, outlive)


def _chunks(
    batches: Iterable[pa.RecordBatch], get_row_sizes: Callable[[pa.Table], np.ndarray]
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into non-empty chunks that are as full as possible, regardless of Spark's batch size."""
    remainder = []
    for batch in batches:
        rows = pa.concat_tables([*remainder, pa.table(batch)])
        *full_chunks, last_chunk = (
            rows[row_slice]
            for row_slice in bounded_slices(get_row_sizes(rows), _CHUNK_BYTES)
        )
        yield from full_chunks
        remainder = [last_chunk]
    yield from filter(len, remainder)
    # An idle worker would otherwise retain the memory Arrow allocated for tokenization.
    pa.default_memory_pool().release_unused()


def _iter_blocks(rows: RaggedArray) -> Iterator[RaggedArray]:
    for block in bounded_slices(rows.lengths, _BLOCK_TOKENS):
        offsets = rows.offsets[block.start : block.stop + 1]
        yield RaggedArray(rows.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def _sum_per_row(positions: RaggedArray, values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.sums(values.take(block.values)) for block in _iter_blocks(positions)]
    )


def _fast_mod(keys: np.ndarray, divisor: int) -> np.ndarray:
    """Return ``keys % divisor`` in the smallest dtype. In NumPy, division by a constant is much faster than modulo."""
    multiples = keys // divisor
    multiples *= divisor
    return np.subtract(keys, multiples, out=multiples).astype(
        np.min_scalar_type(divisor)
    )


def _text_sizes(rows: pa.Table) -> np.ndarray:
    return pc.binary_length(rows["text"]).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def _chunk_keys(
    chunk: pa.Table, weight_filter: KeyFilter, max_length: int
) -> tuple[pa.Array, np.ndarray, RaggedArray]:
    """Return a chunk's document IDs, its distinct keys, and indices into those keys (a row per text for each length).

    Input order can vary between runs, so rows are sorted to make the key order deterministic.
    """
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    tokens = _ChunkTokens.of(chunk["text"])
    keys = [tokens.keys]
    lengths = [tokens.texts.lengths - 1]
    positions = [np.delete(tokens.texts.values, tokens.texts.offsets[:-1])]
    blocks = tokens.longer_grams(None, max_length)
    filtered_blocks = [
        [
            ngrams.keys.filter(weight_filter.passes(ngrams.keys.values))
            for ngrams in block
        ]
        for block in blocks
    ]
    for same_length_ngrams in zip(*filtered_blocks):
        codes, distinct_keys = pd.factorize(
            np.concatenate([rows.values for rows in same_length_ngrams])
        )
        positions.append(codes.astype(np.int32) + sum(map(len, keys)))
        lengths.extend(rows.lengths for rows in same_length_ngrams)
        keys.append(distinct_keys)
    rows = RaggedArray.of(np.concatenate(positions), np.concatenate(lengths))
    return chunk["doc_id"].combine_chunks(), np.concatenate(keys), rows


def _encode_positions(positions: RaggedArray) -> dict[str, list[bytes]]:
    """Serialize positions as two columns of one row. Low bytes come first so the mostly zero high bytes compress."""
    byte_planes = (
        positions.values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    )
    return {
        "positions": [np.concatenate(list(byte_planes)).tobytes()],
        "offsets": [positions.offsets.tobytes()],
    }


def _decoded(positions: pa.Scalar, offsets: pa.Scalar) -> RaggedArray:
    byte_planes = np.frombuffer(positions.as_buffer(), np.uint8).reshape(4, -1)
    return RaggedArray(
        np.stack(list(byte_planes), axis=1).ravel().view("<u4"),
        np.frombuffer(offsets.as_py(), np.int64),
    )


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)
