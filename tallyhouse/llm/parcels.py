"""Packing of many small NumPy records into few Spark rows for shuffling.

A corpus has hundreds of words or signatures per document. Records in a batch that go to the same partition of the
key space are packed into one binary value (the ``parcel`` column) to avoid per-row overhead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import RaggedArray, run_start_mask

PACKED_RECORDS_SCHEMA = "part long, parcel binary"


def pack(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty partition, sorted by partition id and keeping order within each."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids = partition_ids[order]
    starts = np.flatnonzero(run_start_mask(partition_ids))
    packed = RaggedArray(records.take(order), np.append(starts, len(partition_ids)))
    return pa.record_batch(
        {
            "part": pa.array(partition_ids[starts], pa.int64()),
            "parcel": packed.to_binary(),
        }
    )


def unpack_records(table: pa.Table, record_dtype: np.dtype) -> RaggedArray:
    """Unpack the ``parcel`` column into a ragged array with one row of records per input row."""
    data = RaggedArray.of_bytes(
        table["parcel"].cast(pa.large_binary()).combine_chunks()
    )
    return RaggedArray(
        data.values.view(record_dtype), data.offsets // np.dtype(record_dtype).itemsize
    )


def build_records(record_dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), record_dtype)
    for name, values in zip(record_dtype.names, fields, strict=True):
        records[name] = values
    return records
