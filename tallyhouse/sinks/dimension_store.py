"""Dimension tables that are created, truncated and dropped by routing rules."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, broadcast, concat_ws, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_last_writes
from tallyhouse.operators.latest import (
    apply_cell_changes,
    apply_cell_images,
    as_changes,
)
from tallyhouse.session import cached
from tallyhouse.sinks.batch_tables import KeyedTable, SnapshotTable, TableSpec
from tallyhouse.sinks.folders import Folder, ManagedFolder, sanitize_folder_name
from tallyhouse.sinks.tables import materialize, create_empty_df, write_parquet

# The catalog is held in driver memory. Exceeding this limit is treated as a rule error and fails the job.
MAX_TABLES = 10_000

_TABLE = TableSpec(
    "dimension",
    "row_key string, cells map<string,string>",
    key=("row_key",),
    keep_changelog=False,
)
_HISTORY = TableSpec(
    "history",
    "sink_table string, row_key string, seq bigint, cells map<string,string>, is_delete boolean",
    key=("sink_table", "row_key", "seq"),
    found_by=("sink_table", "row_key"),
    keep_changelog=False,
)
_STATE_SCHEMA = "sink_table string, present boolean, reset_ct bigint, drop_ct bigint, emptyings array<bigint>, folder string"
_KEY = ["folder", "row_key"]
_SEED_BATCH = -1
_CELL_WRITE_TEMPLATE = "if(is_delete or cells[{0!r}] is not null, struct(seq, if(is_delete, null, cells[{0!r}]) as value), null)"


class DimensionStore:
    """One keyed table of ``row_key`` and ``cells`` per ``sink_table``, plus a catalog of table states.

    A table that is truncated, or dropped and recreated, gets a new folder so that readers of the old rows
    are unaffected. The store does not delete folders that the catalog no longer references;
    ``retired_folders`` lists them for an external retention job.

    A seeded store holds complete dimensions and serves lookups. It also retains the full change history, so facts
    can be enriched with dimension values as of their arrival.
    """

    def __init__(self, folder: Folder) -> None:
        self._tables = folder / "tables"
        self._opened: dict[str, KeyedTable] = {}
        self._history = _HISTORY.under(folder)
        self._last_read: tuple[list[int], dict[str, dict]] = ([], {})
        self.catalog = SnapshotTable(
            folder / "catalog", StructType.fromDDL(_STATE_SCHEMA)
        )

    @property
    def is_seeded(self) -> bool:
        return (self._tables / "_seeded").exists()

    def names(self) -> list[str]:
        """Return the sorted names of the active tables."""
        return sorted(self._present())

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows, or raise ``KeyError`` if it does not exist."""
        return self._open(self._present()[name]).read()

    def rows(self) -> DataFrame:
        """Return the current rows of all tables with a ``sink_table`` column."""
        tables = {
            name: self._open(folder).read() for name, folder in self._present().items()
        }
        return self._labelled(tables, "sink_table")

    def retired_folders(self) -> list[str]:
        """Return the paths of obsolete folders left by truncated or dropped tables."""
        retired = set(self._tables.names()) - set(self._present().values())
        return [
            f"{self._tables.path}/{name}"
            for name in sorted(retired)
            if not name.startswith("_")
        ]

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Load initial tables of ``row_key`` and ``cells`` before any changes. No-op if already seeded."""
        if self.is_seeded:
            return
        if set(self.catalog.batch_ids()) - {_SEED_BATCH}:
            raise ValueError(
                "a dimension store can be seeded only before it takes its first change"
            )
        initial_state = (
            "true as present",
            "0L as reset_ct",
            "0L as drop_ct",
            "cast(array() as array<bigint>) as emptyings",
        )
        names_df = self._tables.spark.createDataFrame(
            pa.table({"sink_table": list(tables)})
        )
        seed_df = as_changes(
            self._labelled(tables, "sink_table").dropDuplicates(
                ["sink_table", "row_key"]
            )
        )
        non_empty_df = seed_df.where("size(array_compact(map_values(cells))) > 0")
        self.merge(names_df.selectExpr("*", *initial_state), non_empty_df, _SEED_BATCH)
        self._tables.add_note("_seeded", "the tables began as the given dimensions")

    def merge(
        self,
        states_df: DataFrame,
        changes_df: DataFrame,
        batch_id: int,
        null_clears: bool = False,
    ) -> None:
        """Upsert ``states_df`` into the catalog and merge a batch of changes into the tables."""
        folder_col = concat_ws(
            ".since.", sanitize_folder_name("sink_table"), array_max("emptyings")
        )
        arrow_table = _states_to_arrow(states_df.withColumn("folder", folder_col))
        old_states = self._states(batch_id)
        new_states = old_states | {
            state["sink_table"]: state for state in arrow_table.to_pylist()
        }
        catalog_df = states_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(new_states.values()), arrow_table.schema)
        )

        with (cached if old_states else nullcontext)(changes_df):
            if batch_id == _SEED_BATCH or self.is_seeded:
                self._history.write(
                    changes_df.withColumnRenamed("deleted", "is_delete"), batch_id
                )
            active_changes_df = (
                changes_df.join(broadcast(catalog_df.where("present")), "sink_table")
                .where("size(emptyings) = 0 or seq >= array_max(emptyings)")
                .select(*_KEY, "cells", "seq", "deleted")
            )
            affected_folders = (
                [
                    row.folder
                    for row in active_changes_df.select("folder").distinct().collect()
                ]
                if old_states
                else []
            )
            existing_dfs = {
                name: self._open(name).rows_for(
                    active_changes_df.where(active_changes_df.folder == name), batch_id
                )
                for name in affected_folders
            }
            # The seed batch has one change per key, so no cell-level merge is needed.
            apply_changes = (
                apply_cell_images
                if null_clears or batch_id == _SEED_BATCH
                else apply_cell_changes
            )
            self._write(
                apply_changes(
                    self._labelled(existing_dfs, "folder"), active_changes_df, _KEY
                ),
                batch_id,
            )

        if new_states != old_states:
            for missing_folder in set(_get_active_folders(new_states).values()) - set(
                self._tables.names()
            ):
                (self._tables / missing_folder).create()
            self.catalog.write(catalog_df.coalesce(1), batch_id)

    def look_up_as_of(
        self, df: DataFrame, table_name: str, join_key: str, **cells: str
    ) -> DataFrame:
        """Add dimension cells, given as ``column="cell"``, by ``join_key`` as of just before each row's ``seq``.

        ``df`` must be cached or materialized. The history of its keys is read once, and the latest write to each
        cell is used unless the table was truncated between that write and the row's ``seq``.
        """
        keys_df = df.select(
            lit(table_name).alias("sink_table"), df[join_key].alias("row_key")
        )
        history_df = self._history.rows_for(keys_df, before=None)
        write_exprs = (
            f"{_CELL_WRITE_TEMPLATE.format(cell)} as {column}"
            for column, cell in cells.items()
        )
        writes_df = materialize(
            history_df.selectExpr(f"row_key as {join_key}", "seq", *write_exprs)
        )
        truncate_seqs = ", ".join(
            f"{seq}L" for seq in self._states().get(table_name, {}).get("emptyings", [])
        )
        last_truncate_expr = f"array_max(filter(cast(array({truncate_seqs}) as array<bigint>), at -> at <= seq))"
        value_exprs = (
            f"if({name}.seq < {last_truncate_expr}, null, {name}.value) as {name}"
            for name in cells
        )
        return join_last_writes(df, writes_df, join_key).selectExpr(
            *df.columns, *value_exprs
        )

    def _states(self, before: int | None = None) -> dict[str, dict]:
        version, (cached_version, states) = (
            self.catalog.batch_ids(before)[-1:],
            self._last_read,
        )
        if version != cached_version:
            arrow_table = _states_to_arrow(
                self.catalog.read_batches(version).drop("batch")
            )
            states = {state["sink_table"]: state for state in arrow_table.to_pylist()}
            self._last_read = version, states
        return states

    def _present(self) -> dict[str, str]:
        return _get_active_folders(self._states())

    def _write(self, df: DataFrame, batch_id: int) -> None:
        """Stage all tables in a single Spark job, then move each partition into its table as a batch."""
        staging_folder = ManagedFolder(self._tables, "_draft")
        write_parquet(df, staging_folder, ["folder"])
        for partition in staging_folder.names():
            table = self._open(partition.removeprefix("folder="))
            if not (target := table.changelog.batch_folder(batch_id)).exists():
                (staging_folder / partition).move_to(target)
            table.compact_if_due(batch_id)
        staging_folder.remove()

    def _open(self, folder: str) -> KeyedTable:
        return self._opened.setdefault(
            folder, KeyedTable(self._tables / folder, _TABLE)
        )

    def _labelled(
        self, tables: Mapping[str, DataFrame], label_column: str
    ) -> DataFrame:
        labelled_dfs = [
            df.withColumn(label_column, lit(name)) for name, df in tables.items()
        ]
        empty_df = create_empty_df(self._tables.spark, _TABLE.schema).withColumn(
            label_column, lit("")
        )
        return reduce(DataFrame.union, labelled_dfs, empty_df)


def _states_to_arrow(states_df: DataFrame) -> pa.Table:
    arrow_table = states_df.limit(MAX_TABLES + 1).toArrow()
    if arrow_table.num_rows > MAX_TABLES:
        raise ValueError(
            f"the routing rules name more than {MAX_TABLES} dimension tables"
        )
    return arrow_table


def _get_active_folders(states: Mapping[str, dict]) -> dict[str, str]:
    return {name: state["folder"] for name, state in states.items() if state["present"]}
