"""Reusable stages for building streaming jobs. Stages exchange data through persisted tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.windows import first_of_day, label_windows
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.batch_tables import TableSpec
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.lookups import TableProvider
from tallyhouse.sources.records import RecordSpec
from tallyhouse.streaming.backlog import process_backlog
from tallyhouse.streaming.warehouse import BatchHandler, Warehouse


def rejects_table(job: str) -> TableSpec:
    """Return the spec of the dead-letter table for a job's invalid messages."""
    return TableSpec(
        f"rejects/{job}", "log_name string, seq bigint, reason string, payload string"
    )


def ingest_stage_name(job: str) -> str:
    return f"{job}/intake"


@dataclass(frozen=True)
class IngestStage:
    """A job's first stage. ``screen`` builds its input stream, where invalid messages have a non-null ``reject``."""

    warehouse: Warehouse
    job: str
    screen: Callable[[Inputs], DataFrame]

    @classmethod
    def of(
        cls, warehouse: Warehouse, job: str, spec: RecordSpec, *columns: str
    ) -> IngestStage:
        """Create a stage that ingests ``columns`` from the log records matching ``spec``."""
        return cls(
            warehouse,
            job,
            lambda inputs: spec.screen(inputs.stream(spec.log), *columns),
        )

    @cached_property
    def _stream(self) -> DataFrame:
        return self.screen(self.warehouse.inputs)

    @property
    def schema(self) -> StructType:
        """The schema of the valid rows passed downstream."""
        return StructType(
            [field for field in self._stream.schema if field.name != "reject"]
        )

    def run(self, handle: BatchHandler) -> None:
        """Write invalid messages to the rejects table and pass valid rows to ``handle``.

        A large backlog is processed in chunks first.
        """
        rejects = self.warehouse.table(rejects_table(self.job))

        def write_rejects(rejected_df: DataFrame, batch_id: int) -> None:
            if rejected_df.count():
                rejects.write(rejected_df, batch_id)

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            run_concurrently(
                batch.sparkSession,
                lambda: write_rejects(
                    batch.where("reject is not null").select("reject.*"), batch_id
                ),
                lambda: handle(batch.where("reject is null").drop("reject"), batch_id),
            )

        process_backlog(
            self.warehouse, ingest_stage_name(self.job), self.screen, route_batch
        )
        self.warehouse.run(ingest_stage_name(self.job), self._stream, route_batch)


def consume(
    warehouse: Warehouse,
    job: str,
    spec: RecordSpec,
    columns: Sequence[str],
    handle: BatchHandler,
) -> None:
    """Stream a log, parsing each message once. Store malformed messages and pass matching records to ``handle``."""
    IngestStage.of(warehouse, job, spec, *columns).run(handle)


def land_records(
    warehouse: Warehouse, job: str, spec: RecordSpec, columns: Sequence[str]
) -> DataFrame:
    """Like ``consume``, but write matching rows to a landing table and return it as a stream for the next stage."""
    ingest_stage = IngestStage.of(warehouse, job, spec, *columns)
    landing_table = warehouse.working_table(
        job, TableSpec("landed", ingest_stage.schema)
    )
    ingest_stage.run(landing_table.write)
    return landing_table.stream().drop("batch")


def deduplicate_daily(
    warehouse: Warehouse,
    job: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("millis",),
) -> DataFrame:
    """Return a stream of the first row per key and day, tracking seen keys in Spark's state store."""
    deduplicated_df = first_of_day(df, keys, order_by)
    staging_table = warehouse.working_table(
        job, TableSpec("firsts", deduplicated_df.schema)
    )
    warehouse.run(
        f"{job}/marks", deduplicated_df, staging_table.write, output_mode="update"
    )
    return staging_table.stream().drop("batch")


def serving_table(name: str, columns: str) -> TableSpec:
    """Return the spec of a summary table: the window columns followed by ``columns``, partitioned by day."""
    window_columns = "stt string, edt string, cur_date string"
    return TableSpec(
        name, f"{window_columns}, {columns}", partition_by=("cur_date",), window="stt"
    )


@dataclass(frozen=True)
class WindowedSummary:
    """A windowed aggregation shared by streaming jobs and backfills.

    Attributes:
        table: the serving table.
        totals: the aggregation per ``window``. On a stream it is stateful and emits each window when it closes.
        finish: batch post-processing of closed windows, such as lookup joins. It runs after the aggregation,
            on far fewer rows, and reloads the lookup tables each time.
    """

    table: TableSpec
    totals: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, TableProvider], DataFrame] = (
        lambda windows_df, tables: windows_df
    )

    def compute(self, df: DataFrame, tables: TableProvider) -> DataFrame:
        """Compute the summary for a batch DataFrame."""
        return self._finished(self.totals(df), tables).selectExpr(
            *self.table.schema.fieldNames()
        )

    def run(self, warehouse: Warehouse, *streams: DataFrame) -> None:
        """Append each window to the serving table once, when the watermarks of all streams have passed it."""
        stage = f"{self.table.name}/windows"
        output_table = warehouse.table(self.table)
        events_df = warehouse.closable(stage, streams[0])
        for stream in streams[1:]:
            events_df = events_df.unionByName(
                warehouse.closable(stage, stream), allowMissingColumns=True
            )

        def write_windows(windows_df: DataFrame, batch_id: int) -> None:
            output_table.write(
                self._finished(windows_df, warehouse.lookups, warehouse.run_date),
                batch_id,
            )

        warehouse.run(stage, self.totals(events_df), write_windows)

    def _finished(
        self, windows_df: DataFrame, tables: TableProvider, run_date: date | None = None
    ) -> DataFrame:
        return label_windows(self.finish(windows_df, tables), run_date)
