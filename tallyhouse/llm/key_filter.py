"""Bitmap prefilters that drop most non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tallyhouse.llm.parcels import PACKED_RECORDS_SCHEMA, pack, unpack_records
from tallyhouse.llm.steps import PortableBroadcast

_FILTER_BITS_PER_KEY = 32
_MOST_FILTER_BITS = 1 << 29
_KEYS_PER_PAGE, _BATCHES_PER_PARCEL = 1 << 17, 32


@dataclass(frozen=True)
class KeyFilter:
    """An approximate membership filter that sets one bit per key in a bitmap of at most 64 MB.

    The false positive rate rises as the bitmap fills. This increases shuffle volume but does not affect results.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        size = _filter_size_bits(keys.count())
        page_bits = min(size, 1 << 16)

        def build_page(positions: pa.Table) -> pa.Table:
            page = np.zeros(page_bits, bool)
            page[positions["bit"].to_numpy() % page_bits] = True
            return pa.table(
                {
                    "page": positions["page"][:1],
                    "bits": [np.packbits(page, bitorder="little").tobytes()],
                }
            )

        bit_positions = (
            keys.selectExpr(f"key & {size - 1} as bit")
            .distinct()
            .selectExpr("*", f"bit div {page_bits} as page")
        )
        pages = (
            bit_positions.groupBy("page")
            .applyInArrow(build_page, "page long, bits binary")
            .toArrow()
        )
        return cls._of_pages(pages, size, page_bits)

    @classmethod
    def of_many(cls, keys: DataFrame) -> KeyFilter:
        """Build the same filter as ``of`` for millions of mostly distinct keys, shuffling packed batches, not rows."""
        num_keys = keys.count()
        size = _filter_size_bits(num_keys)
        page_bits = max(
            size >> (num_keys // _KEYS_PER_PAGE).bit_length(), min(size, 1 << 10)
        )

        def partition_by_page(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_group in batched(batches, _BATCHES_PER_PARCEL):
                bit_positions = (
                    pa.Table.from_batches(batch_group)["key"].to_numpy() & size - 1
                ).astype(np.uint32)
                yield pack(bit_positions, bit_positions // page_bits)

        def build_page(packed_records: pa.Table) -> pa.Table:
            page = np.zeros(page_bits, bool)
            page[unpack_records(packed_records, np.uint32).values % page_bits] = True
            return pa.table(
                {
                    "page": packed_records["part"][:1],
                    "bits": [np.packbits(page, bitorder="little").tobytes()],
                }
            )

        packed_positions = keys.select("key").mapInArrow(
            partition_by_page, PACKED_RECORDS_SCHEMA
        )
        pages = (
            packed_positions.groupBy("part")
            .applyInArrow(build_page, "page long, bits binary")
            .toArrow()
        )
        return cls._of_pages(pages, size, page_bits)

    @classmethod
    def _of_pages(cls, pages: pa.Table, size: int, page_bits: int) -> KeyFilter:
        bits = np.zeros((size // page_bits, page_bits // 8), np.uint8)
        for page_index, page_bytes in zip(pages["page"].to_pylist(), pages["bits"]):
            bits[page_index] = np.frombuffer(page_bytes.as_buffer(), np.uint8)
        return cls(bits.ravel())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return (
            self.bits[keys >> 3 & len(self.bits) - 1] >> (keys.astype(np.uint8) & 7) & 1
            == 1
        )


def _filter_size_bits(keys: int) -> int:
    return min(1 << (keys * _FILTER_BITS_PER_KEY + 63).bit_length(), _MOST_FILTER_BITS)


def build_doc_id_prefilter(target_docs: DataFrame) -> Column:
    """Build a predicate that matches every ``doc_id`` in ``target_docs``, with few false positives.

    Applying it does not shuffle the rows being filtered.
    """
    key = xxhash64(col("doc_id").cast("long"))
    broadcast_filter = PortableBroadcast(
        target_docs.sparkSession, KeyFilter.of(target_docs.select(key.alias("key")))
    )

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.passes(keys.to_numpy()))

    return might_contain(key)
