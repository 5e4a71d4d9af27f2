"""Parquet table sinks with exactly-once writes for streaming jobs.

Each micro-batch is written to a hidden staging folder and committed by renaming it to ``batch=<id>``. Readers
therefore see only complete batches, and a batch that Spark replays after a restart is skipped because its folder
already exists. Like Spark's own checkpoints, this requires a file system with atomic folder renames.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tallyhouse.operators.joins import KeySet
from tallyhouse.operators.latest import last_row_per_key
from tallyhouse.session import cached
from tallyhouse.sinks.folders import Folder, ManagedFolder
from tallyhouse.sinks.tables import create_empty_df, write_parquet

# Every SNAPSHOT_EVERY batches, compact a keyed table if its new changes reach SNAPSHOT_RATIO of the snapshot size.
SNAPSHOT_EVERY = 32
SNAPSHOT_RATIO = 0.05
# Force compaction after this many changelog batches since the last snapshot, regardless of their size.
MAX_LAYERS = 512
# Target bucket size for snapshots, which are hash-partitioned by lookup key.
BUCKET_BYTES = 8 << 20

# Maximum number of new batch IDs to check individually before falling back to a full folder listing.
_MAX_PROBES = 16


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage options. Tables with a ``key`` take upserts; others are append-only.

    Attributes:
        found_by: the subset of key columns used for lookups; defaults to the full key.
        lineage: additional upsert columns that are visible only to changelog consumers.
        keep_changelog: retain changelog batches after compaction, because a downstream job may consume them.
        window: the column that identifies a window, for tables where each window is appended once.
    """

    name: str
    columns: str | StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()
    lineage: str = ""
    keep_changelog: bool = True
    window: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def under(self, parent: Folder) -> AppendTable | PartitionedTable | KeyedTable:
        if self.key:
            return KeyedTable(parent / self.name, self)
        if self.partition_by:
            return PartitionedTable(parent / self.name, self)
        return AppendTable(parent / self.name, self.schema)


class AppendTable:
    """An append-only table whose folder can be read by any Parquet reader."""

    def __init__(
        self, folder: Folder, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> None:
        self.folder = folder
        self.columns = schema.fieldNames()
        self.partition_by = partition_by
        data_fields = [field for field in schema if field.name not in partition_by]
        self._schema = StructType(
            [
                *data_fields,
                StructField("batch", LongType()),
                *(schema[c] for c in partition_by),
            ]
        )
        self._written: dict[int, ManagedFolder] = {}
        self._known_ids: list[int] = []

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``.

        Batches are committed in order, so the writer only needs to check for IDs added since its last call.
        """
        ids = self._known_ids
        if before is not None and ids and before - ids[-1] <= _MAX_PROBES:
            ids = ids + [
                new_id
                for new_id in range(ids[-1] + 1, before)
                if self.batch_folder(new_id).exists()
            ]
        else:
            ids = sorted(
                int(name[len("batch=") :])
                for name in self.folder.names()
                if name.startswith("batch=")
            )
        self._known_ids = ids
        return ids[: len(ids) if before is None else bisect_left(ids, before)]

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def size(self, batch_ids: list[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(self.batch_folder(batch_id).size() for batch_id in batch_ids)

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        arranged: bool = False,
        note: str | None = None,
    ) -> None:
        """Append a batch with optional ``note`` metadata, skipping it if it is already committed.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by the partition columns.
        """
        if self.batch_folder(batch_id).exists():
            return
        staging_folder = ManagedFolder(self.folder, "_draft")
        write_parquet(
            df.selectExpr(*self.columns), staging_folder, self.partition_by, arranged
        )
        if note is not None:
            staging_folder.add_note("_note", note)
        staging_folder.move_to(self.batch_folder(batch_id))
        self._written[batch_id] = staging_folder

    def note(self, batch_id: int) -> str:
        return self.batch_folder(batch_id).note("_note")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before a given batch so that the batch is safe to replay."""
        return self.read_batches(self.batch_ids(before)).selectExpr(*self.columns)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        return self.read_folders(
            [self.batch_folder(batch_id) for batch_id in batch_ids]
        )

    def read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given batch or partition folders without listing the rest of the table."""
        if not folders:
            return create_empty_df(self.folder.spark, self._schema)
        reader = self.folder.spark.read.schema(self._schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders))

    def stream(self) -> DataFrame:
        """Read the table as a streaming source for a downstream job, including the ``batch`` column."""
        return self.folder.spark.readStream.schema(self._schema).parquet(
            self.folder.create().path
        )

    def discard(self, before: int, exclude: Collection[int] = ()) -> None:
        """Delete superseded batches, limited to those written by this instance."""
        superseded_ids = {
            batch_id
            for batch_id in self._written
            if batch_id < before and batch_id not in exclude
        }
        for batch_id in superseded_ids:
            self._written.pop(batch_id).remove()
        self._known_ids = [
            batch_id for batch_id in self._known_ids if batch_id not in superseded_ids
        ]

    def discard_partition(self, batch_id: int, name: str) -> None:
        """Delete a superseded partition of a batch if this instance wrote it."""
        if batch_id in self._written:
            self._written[batch_id].remove_entry(name)

    def partitions(self) -> list[tuple[int, str]]:
        """Return (batch ID, partition folder name) pairs, oldest batch first."""
        path_parts = (
            path.split("/")[-2:]
            for path in self.folder.matching(f"batch=*/{self.partition_by[0]}=*")
        )
        return sorted(
            (int(batch_name[len("batch=") :]), name) for batch_name, name in path_parts
        )


class PartitionedTable(AppendTable):
    """An append table whose partitions, such as days, can be overwritten without resetting stream progress.

    Each rewrite is committed to the ``rewrites`` table as a batch with one atomic rename. It replaces its partitions
    in all batches up to and including the batch ID in its note; later batches append to it. Once a table has
    rewrites, use ``read``, because a plain Parquet reader does not see them.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        super().__init__(folder, spec.schema, spec.partition_by)
        self.rewrites = AppendTable(
            folder / "_rewrites" / "versions", spec.schema, spec.partition_by
        )
        self._window = spec.window

    def rewrite(self, df: DataFrame, through: int, arranged: bool = False) -> None:
        """Overwrite the partitions present in ``df`` for all batches up to and including ``through``."""
        self.rewrites.write(
            df,
            max(self.rewrites.batch_ids(), default=-1) + 1,
            arranged,
            note=str(through),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows. For a window still open during a rewrite, later stream output takes precedence."""
        if not self.rewrites.batch_ids():
            return super().read(before)
        rewritten, appended = self.current_partitions()
        return self.read_partitions(
            rewritten, [part for part in appended if before is None or part[0] < before]
        )

    def read_partitions(
        self, rewritten: list[tuple[int, str]], appended: list[tuple[int, str]]
    ) -> DataFrame:
        rewritten_df, appended_df = (
            table.read_folders(
                [table.batch_folder(batch_id) / name for batch_id, name in parts]
            ).select(self.columns)
            for table, parts in ((self.rewrites, rewritten), (self, appended))
        )
        if self._window:
            rewritten_df = rewritten_df.join(
                appended_df.select(self._window).distinct(), self._window, "left_anti"
            )
        return appended_df.unionByName(rewritten_df)

    def current_partitions(self) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """Return the partitions visible to readers as two lists: rewritten, and appended by the stream."""
        latest_versions = {
            name: version for version, name in self.rewrites.partitions()
        }
        cutoff_by_version = {
            version: int(self.rewrites.note(version))
            for version in set(latest_versions.values())
        }
        appended = [
            (batch_id, name)
            for batch_id, name in self.partitions()
            if name not in latest_versions
            or batch_id > cutoff_by_version[latest_versions[name]]
        ]
        return [(version, name) for name, version in latest_versions.items()], appended

    def discard_replaced(self) -> list[str]:
        """Delete superseded partitions written by this instance and return the others' paths for a retention job."""
        tables = (self.rewrites, self)
        stored_parts = [set(table.partitions()) for table in tables]
        superseded_folders = []
        for table, parts, current_parts in zip(
            tables, stored_parts, self.current_partitions()
        ):
            for batch_id, name in sorted(parts - set(current_parts)):
                table.discard_partition(batch_id, name)
                superseded_folders.append(table.batch_folder(batch_id) / name)
        return [folder.path for folder in superseded_folders if folder.exists()]


class SnapshotTable(AppendTable):
    """A table in which each batch is a full snapshot that replaces the previous one."""

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        arranged: bool = False,
        note: str | None = None,
    ) -> None:
        super().write(df, batch_id, arranged, note)
        self.discard(before=max(self.batch_ids(batch_id), default=batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batch_ids(before)[-1:]).selectExpr(*self.columns)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog and periodic snapshots.

    Each batch writes only changed rows; ``read`` merges the changes with the latest snapshot.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.spec = spec
        self.columns = spec.schema.fieldNames()
        self._found_by = spec.found_by or spec.key
        lineage_fields = StructType.fromDDL(spec.lineage) if spec.lineage else []
        changelog_schema = StructType(
            [*spec.schema, *lineage_fields, StructField("deleted", BooleanType())]
        )
        self.changelog = AppendTable(
            folder / "changelog", changelog_schema, spec.partition_by
        )
        snapshot_schema = StructType(
            [*spec.schema, StructField("bucket", StringType())]
        )
        self.snapshots = SnapshotTable(
            folder / "snapshots", snapshot_schema, ("bucket", *spec.partition_by)
        )

    def batch_ids(self, before: int | None = None) -> list[int]:
        return self.changelog.batch_ids(before)

    def write(self, df: DataFrame, batch_id: int, retain: str = "true") -> None:
        """Upsert ``df``, which must have at most one row per key. Set the optional ``deleted`` column to delete a key.

        Compaction may drop rows that fail the SQL predicate ``retain``; readers must not rely on their removal.
        """
        self.changelog.write(
            df if "deleted" in df.columns else df.withColumn("deleted", lit(False)),
            batch_id,
        )
        self.compact_if_due(batch_id, retain)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current row for each key, optionally as it was before a given batch."""
        snapshot_ids, delta_ids = self._layers(before)
        snapshot_df = (
            self.snapshots.read_batches(snapshot_ids) if snapshot_ids else None
        )
        return self._overlaid(
            snapshot_df, self.changelog.read_batches(delta_ids), len(delta_ids)
        )

    def rows_for(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        """Like ``read``, but only for the keys in ``keys_df``. Scans only the snapshot buckets for those keys."""
        snapshot_ids, delta_ids = self._layers(before)
        if not snapshot_ids + delta_ids:
            return create_empty_df(keys_df.sparkSession, self.spec.schema)
        keys = KeySet(keys_df, self._found_by)
        snapshot_df = (
            keys.keep(self._buckets_of(keys_df, *snapshot_ids))
            if snapshot_ids
            else None
        )
        return self._overlaid(
            snapshot_df,
            keys.keep(self.changelog.read_batches(delta_ids)),
            len(delta_ids),
        )

    def cached_rows_for(
        self, keys_df: DataFrame, before: int
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager for the ``rows_for`` result, cached unless there are no earlier batches."""
        return (cached if self.batch_ids(before) else nullcontext)(
            self.rows_for(keys_df, before)
        )

    def compact(self, retain: str = "true") -> None:
        """Write a snapshot with exactly one row per key."""
        snapshot_ids, delta_ids = self._layers(None)
        if not delta_ids:
            return
        buckets = (
            self.snapshots.size(snapshot_ids) + self.changelog.size(delta_ids)
        ) // BUCKET_BYTES + 1
        compacted_df = (
            self.read(before=delta_ids[-1] + 1)
            .where(retain)
            .withColumn("bucket", self._bucket(buckets))
        )
        self.snapshots.write(compacted_df, delta_ids[-1], note=str(buckets))
        if snapshot_ids and not self.spec.keep_changelog:
            self.changelog.discard(before=snapshot_ids[0])

    def compact_if_due(self, batch_id: int, retain: str = "true") -> None:
        """Compact only when changes reach the size ratio or batch count threshold, to limit write amplification."""
        snapshot_ids, delta_ids = self._layers(batch_id + 1)
        if not delta_ids or len(delta_ids) % SNAPSHOT_EVERY:
            return
        if len(delta_ids) >= MAX_LAYERS or self.changelog.size(
            delta_ids
        ) >= SNAPSHOT_RATIO * self.snapshots.size(snapshot_ids):
            self.compact(retain)

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._found_by), lit(buckets)).cast("string")

    def _buckets_of(self, keys_df: DataFrame, snapshot_id: int) -> DataFrame:
        buckets = int(self.snapshots.note(snapshot_id))
        folder = self.snapshots.batch_folder(snapshot_id)
        ids = (
            [
                row[0]
                for row in keys_df.select(self._bucket(buckets)).distinct().collect()
            ]
            if buckets > 1
            else [0]
        )
        bucket_names = {f"bucket={bucket_id}" for bucket_id in ids} & set(
            folder.names()
        )
        return self.snapshots.read_folders(
            [folder / name for name in sorted(bucket_names)]
        )

    def _overlaid(
        self, snapshot_df: DataFrame | None, changes_df: DataFrame, num_batches: int
    ) -> DataFrame:
        latest_df = (
            last_row_per_key(changes_df, self.spec.key, ["batch"])
            if num_batches > 1
            else changes_df
        )
        upserts_df = latest_df.where("not deleted").selectExpr(*self.columns)
        if snapshot_df is None:
            return upserts_df
        return upserts_df.union(
            KeySet(changes_df, self.spec.key)
            .drop(snapshot_df)
            .selectExpr(*self.columns)
        )

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.batch_ids(before)[-1:]
        batch_ids = self.batch_ids(before)
        return snapshot_ids, (
            batch_ids[bisect_right(batch_ids, snapshot_ids[0]) :]
            if snapshot_ids
            else batch_ids
        )
