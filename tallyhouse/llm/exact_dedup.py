"""Exact deduplication with cuckoo-filter indexes, in two stages to limit skew from large duplicate groups.

Each task first aggregates the duplicates in its partition into local groups. One text per local group is then
shuffled by digest, and a second index merges local groups with the same text. Both stages compare texts byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.cuckoo import DigestIndex
from tallyhouse.llm.key_filter import build_doc_id_prefilter
from tallyhouse.llm.steps import (
    deduplicate_by_keys,
    estimate_num_partitions,
    checkpoint_step,
)
from tallyhouse.sinks.tables import short_lived_scratch

INDEX_BYTES = 32 << 20

# Memory overhead per index entry and per document id, excluding the text.
_ENTRY_BYTES, _ID_BYTES = 400, 40
_BATCH_BYTES = 4 << 20

_LOCAL_GROUP_SCHEMA = pa.schema(
    {"digest": pa.binary(), "content": pa.binary(), "members": pa.list_(pa.int64())}
)
_GROUP_RESULT_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "wins": pa.bool_(),
    }
)


def find_exact_duplicates(
    docs: DataFrame, text: str = "text", index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per distinct text: the one
    with the largest ``doc_id`` (nulls last), or a single copy if that row is duplicated. Other columns are ignored.
    ``index_bytes`` is the approximate memory limit for each task's index and does not affect the result.
    """

    def group_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _group_within_partition(batches, index_bytes)

    content = coalesce(col(text), lit("")).cast("binary")
    rows = docs.select(col("doc_id").cast("long"), content.alias("content"))
    local_groups = rows.mapInArrow(
        group_partition, from_arrow_schema(_LOCAL_GROUP_SCHEMA)
    )
    local_groups = checkpoint_step(
        local_groups.selectExpr(
            "monotonically_increasing_id() as group",
            "digest",
            "content",
            "length(content) as bytes",
            "sort_array(members, false) as members",
        )
    )

    num_partitions = estimate_num_partitions(
        local_groups, col("bytes") + _ENTRY_BYTES, index_bytes
    )
    representatives = local_groups.selectExpr(
        f"pmod(xxhash64(digest), {num_partitions}) as part",
        "digest",
        "content",
        "group",
        "members[0] as best",
        "size(members) as size",
    )
    group_results = representatives.groupBy("part").applyInArrow(
        _merge_local_groups, from_arrow_schema(_GROUP_RESULT_SCHEMA)
    )
    members = local_groups.select("group", "digest", "members").join(
        group_results, "group"
    )
    return members.selectExpr(
        "*", "posexplode(members) as (position, doc_id)"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "wins and position = 0 as kept",
        "lower(hex(digest)) as text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns. Unique rows are not shuffled again."""
    with short_lived_scratch():
        results = checkpoint_step(find_exact_duplicates(docs, text), outlive=True)
    is_candidate = build_doc_id_prefilter(results.where("group_size > 1"))
    digest = sha2(coalesce(docs[text], lit("")), 256)
    kept = results.where("kept").where(is_candidate).select("keep_id", "text_sha256")
    is_kept = docs["doc_id"].eqNullSafe(kept["keep_id"]) & (
        digest == kept["text_sha256"]
    )
    return docs.where(~is_candidate).union(
        deduplicate_by_keys(
            docs.where(is_candidate).join(kept, is_kept, "left_semi"), [digest]
        )
    )


def _group_within_partition(
    batches: Iterable[pa.RecordBatch], index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group a partition's document ids by text.

    When the index is full, the least recently used digests are evicted and emitted, so frequent texts stay indexed.
    """
    index, used_bytes = DigestIndex(), 0

    def evict_batch() -> pa.RecordBatch:
        nonlocal used_bytes
        groups, target_bytes = [], used_bytes - min(_BATCH_BYTES, index_bytes // 4 + 1)
        while index and used_bytes > target_bytes:
            for content, members in index.delete(digest := index.stalest()):
                groups.append(
                    {"digest": digest, "content": content, "members": members}
                )
                used_bytes -= len(content) + _ENTRY_BYTES + _ID_BYTES * len(members)
        return pa.RecordBatch.from_pylist(groups, _LOCAL_GROUP_SCHEMA)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["content"]):
            digest = hashlib.sha256(content := text.as_py()).digest()
            if (members := index.find(digest, content)) is None:
                index.insert(digest, content, members := [])
                used_bytes += len(content) + _ENTRY_BYTES
            members.append(doc_id)
            used_bytes += _ID_BYTES
            if used_bytes > index_bytes:
                yield evict_batch()
    while index:
        yield evict_batch()


def _merge_local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge local groups with the same text and flag the one with the largest document id.

    Ties are broken by group id, so the result does not depend on input order.
    """
    index, results = DigestIndex(), []
    for batch in batches:
        columns = [
            batch[name].to_pylist() for name in ("digest", "best", "group", "size")
        ]
        for text, digest, max_doc_id, group_id, size in zip(batch["content"], *columns):
            if (groups := index.find(digest, content := text.as_py())) is None:
                index.insert(digest, content, groups := [])
            groups.append((max_doc_id is not None, max_doc_id, group_id, size))
    while index:
        for _, groups in index.delete(index.stalest()):
            _, keep_id, keep_group_id, _ = max(groups)
            summary = {
                "keep_id": keep_id,
                "group_size": sum(size for *_, size in groups),
            }
            results += [
                summary | {"group": group_id, "wins": group_id == keep_group_id}
                for _, _, group_id, _ in groups
            ]
    yield pa.RecordBatch.from_pylist(results, _GROUP_RESULT_SCHEMA)
