"""Runtime for streaming jobs that manages their inputs, tables and checkpoints."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import (
    FINE_GRAINED_TASK_CONF,
    SKEW_JOIN_CONF,
    cached,
    configured,
    with_defaults,
)
from tallyhouse.settings import Settings
from tallyhouse.sinks.batch_tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    TableSpec,
)
from tallyhouse.sinks.dimension_store import DimensionStore
from tallyhouse.sinks.folders import Folder, resolve_output_folder
from tallyhouse.sinks.tables import short_lived_scratch
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.lookups import TableProvider
from tallyhouse.sources.rules import RuleSnapshot
from tallyhouse.sources.synced import SyncedTables

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]
Table = AppendTable | PartitionedTable | KeyedTable

LIVE_TRIGGER = "5 seconds"

# Later than any date that can be written with a four-digit year.
_MAX_TIMESTAMP_MS = 10**15

_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_DEFAULTS = {
    **FINE_GRAINED_TASK_CONF,
    **SKEW_JOIN_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk Hadoop writes its own checksums, and the default manager spawns a process for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# A query copies the session config at startup, so overrides are applied only while it starts, under this lock.
_START_LOCK = threading.Lock()


class RunMode(Enum):
    """Execution mode for streaming jobs. All modes share the same checkpoints."""

    LIVE = "live"
    """Run continuously."""

    CATCH_UP = "catch-up"
    """Process the available input and stop. Open windows remain in checkpointed state for the next run."""

    FINISH = "finish"
    """Process the available input, close every window and stop. Windowed jobs then fail on any further input."""


class Warehouse:
    """Runs streaming queries that read ``inputs`` and write tables under ``output_dir``.

    A job is a function that takes a warehouse and calls ``run`` for each of its stages. Stages run as queries
    in the caller's session. They use RocksDB and a few other defaults, unless that session overrides them.

    Args:
        rule_tables: the initial rule snapshot for each rule feed's job, keyed by feed name.
        run_date: a fixed ``cur_date`` for all summaries, overriding each window's own date.
        synced_lookups: seed the dimension store from the input tables and use it for lookups.
    """

    def __init__(
        self,
        inputs: Inputs,
        output_dir: str | None = None,
        progress_dir: str | None = None,
        mode: RunMode = RunMode.FINISH,
        *,
        rule_tables: Mapping[str, RuleSnapshot] | None = None,
        run_date: date | None = None,
        synced_lookups: bool = False,
    ) -> None:
        self.spark = inputs.spark
        self.settings = Settings.of(self.spark)
        self.inputs = inputs
        self.output = resolve_output_folder(self.spark, output_dir)
        self.progress = (
            Folder(self.spark, progress_dir)
            if progress_dir
            else self.output / "_progress"
        )
        self.mode = mode
        self.rule_tables = rule_tables or {}
        self.run_date = run_date
        self.synced_lookups = synced_lookups
        self.dimensions = DimensionStore(self.output / "dim")
        self.lookups: TableProvider = (
            SyncedTables(self.dimensions, inputs) if synced_lookups else inputs
        )
        self.queries: list[StreamingQuery] = []
        self._live: list[StreamingQuery] = []
        self._tables: dict[str, Table] = {}
        self._reported: dict[str, int] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the output table for ``spec``."""
        return self._opened(spec, self.output)

    def working_table(self, job: str, spec: TableSpec) -> Table:
        """Return an intermediate table private to ``job``, stored alongside its checkpoints."""
        return self._opened(replace(spec, keep_changelog=False), self.progress / job)

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Derive ``event_time`` from ``millis`` and add a watermark with the configured out-of-order delay.

        The watermark is capped at the current time. Otherwise one device whose clock is years ahead would
        make all other rows late. With the cap, a future-dated row stays in state until its own window closes.
        """
        event_time = "timestamp_millis(millis)"
        now = "current_timestamp()"
        capped_time = expr(
            f"if({event_time} > {now} and millis != {_MAX_TIMESTAMP_MS}, {now}, {event_time})"
        )
        delay = f"{self.settings.disorder_seconds} seconds"
        watermarked_df = df.withColumn("_progress", capped_time).withWatermark(
            "_progress", delay
        )
        watermark_metadata = watermarked_df.schema["_progress"].metadata
        # Filter on the watermark column so Spark cannot push the predicate down and drop the end-of-input
        # sentinel before it advances the watermark.
        events_df = watermarked_df.where(
            f"_progress < timestamp_millis({_MAX_TIMESTAMP_MS})"
        )
        return events_df.select(
            *df.columns,
            expr(event_time).alias("event_time", metadata=watermark_metadata),
        )

    def closable(self, stage: str, df: DataFrame) -> DataFrame:
        """Like ``watermarked``, but advance the watermark past every window once end of input is signalled."""
        return self.watermarked(self.with_end_of_input(stage, df))

    def with_end_of_input(self, stage: str, df: DataFrame) -> DataFrame:
        """In ``FINISH`` mode, append a sentinel row with the maximum ``millis`` and all other columns null.

        Spark cannot notify a query that its input has ended, so the sentinel is read from a second source.
        """
        signal_dir = (self.progress / stage / "end_of_input").create()
        if signal_dir.names() and "finished" in (self.progress / stage).names():
            message = f"{stage} has closed all its windows; give new input a new warehouse, or use catch-up mode"
            df = df.withColumn(
                "millis",
                when(col("millis").isNotNull(), raise_error(message)).cast("long"),
            )
        if self.mode is RunMode.FINISH:
            signal_dir.add_note("signal", "end of input")
        signal_df = self.spark.readStream.text(signal_dir.path)
        sentinel_df = signal_df.selectExpr(
            f"if(value is null, null, {_MAX_TIMESTAMP_MS}) as millis"
        )
        return df.unionByName(sentinel_df, allowMissingColumns=True)

    def run(
        self,
        stage: str,
        df: DataFrame,
        handle: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Start or resume a stage, and wait for it to terminate unless in ``LIVE`` mode.

        ``handle`` receives each non-empty micro-batch, cached. A batch may be replayed after a failure.
        """
        live = self.mode is RunMode.LIVE
        query = self._start(
            stage, df, partial(_handle_cached, handle), output_mode, live
        )
        if not live:
            query.awaitTermination()
            self._log_late_groups(query)
        if (
            self.mode is RunMode.FINISH
            and "end_of_input" in (self.progress / stage).names()
        ):
            (self.progress / stage).add_note("finished", "all input was processed")

    def drain(self, stage: str, df: DataFrame, handle: BatchHandler) -> None:
        """Pass a stage's available input to ``handle``, uncached, and block until done, regardless of run mode."""
        self._start(stage, df, handle, "append", live=False).awaitTermination()

    def next_batch_id(self, stage: str) -> int:
        """Return the ID of the first micro-batch that the stage has not started yet."""
        offset_files = (self.progress / stage / "checkpoint" / "offsets").names()
        return (
            max((int(name) for name in offset_files if name.isdigit()), default=-1) + 1
        )

    def await_arrived(self, stage: str) -> None:
        """Block until a live stage of this warehouse has processed the input available at the time of the call."""
        for query in self.queries:
            if query.isActive and query.name == self._query_name(stage):
                current_batch_id = _last_batch_id(query) + 1
                while (
                    query.status["isDataAvailable"]
                    and _last_batch_id(query) <= current_batch_id
                ):
                    if query.awaitTermination(1):
                        break

    def await_failure(self) -> None:
        """Block while the live jobs run; if one of them fails, stop the others and raise its error."""
        try:
            while not any(query.awaitTermination(1) for query in self._live):
                for query in self._live:
                    self._log_late_groups(query)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _opened(self, spec: TableSpec, parent: Folder) -> Table:
        """Return one shared instance per table, since it tracks which batches exist and which this run wrote."""
        path = (parent / spec.name).path
        return self._tables.get(path) or self._tables.setdefault(
            path, spec.under(parent)
        )

    def _query_name(self, stage: str) -> str:
        return f"{stage} in {self.output.path}"

    def _start(
        self,
        stage: str,
        df: DataFrame,
        handle: BatchHandler,
        output_mode: str,
        live: bool,
    ) -> StreamingQuery:
        writer = (
            df.writeStream.queryName(self._query_name(stage))
            .outputMode(output_mode)
            .option("checkpointLocation", (self.progress / stage / "checkpoint").path)
            .foreachBatch(handle)
            .trigger(
                **({"processingTime": LIVE_TRIGGER} if live else {"availableNow": True})
            )
        )
        # No-data micro-batches are needed to emit closed windows, which only happens in append mode.
        no_data_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode == "append"
            ).lower()
        }
        with _START_LOCK, with_defaults(self.spark, self._defaults()), configured(
            self.spark, no_data_conf
        ):
            query = writer.start()
            self.queries.append(query)
            if live:
                self._live.append(query)
        return query

    def _log_late_groups(self, query: StreamingQuery) -> None:
        last_id = self._reported.get(query.runId, -1)
        batches = {
            batch.batchId: batch for batch in query.recentProgress if batch.numInputRows
        }
        self._reported[query.runId] = max(batches, default=last_id)
        operators = (
            op
            for batch_id, batch in batches.items()
            if batch_id > last_id
            for op in batch.stateOperators
        )
        if late := sum(op.numRowsDroppedByWatermark for op in operators):
            logger.warning(
                "%s dropped %d groups of rows that arrived after their window had closed",
                query.name,
                late,
            )

    def _defaults(self) -> dict[str, str]:
        defaults = {
            **_DEFAULTS,
            **(_LOCAL_DISK_DEFAULTS if self.progress.is_local else {}),
        }
        if self.spark.sparkContext.master.startswith("local["):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return defaults


def finished(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *jobs: Callable[[Warehouse], None],
) -> Warehouse:
    """Run ``jobs`` sequentially over all input in ``data_dir`` and return the warehouse."""
    warehouse = Warehouse(Inputs(spark, data_dir), output_dir)
    for job in jobs:
        job(warehouse)
    return warehouse


def _handle_cached(handle: BatchHandler, batch: DataFrame, batch_id: int) -> None:
    """Cache the batch and, if it is non-empty, call ``handle`` with adaptive query execution (AQE) enabled.

    Spark disables AQE for stateful queries, but the handler's own joins and writes need it.
    """
    with cached(batch):
        if batch.count():
            aqe_conf = {
                "spark.sql.adaptive.enabled": "true",
                _INITIAL_PARTITION_NUM_KEY: str(_get_batch_partition_count(batch)),
            }
            with configured(batch.sparkSession, aqe_conf), short_lived_scratch():
                handle(batch, batch_id)


def _get_batch_partition_count(batch: DataFrame) -> int:
    """Return the number of shuffle partitions for a batch.

    This is at least the batch's input partition count, so task size does not grow with batch size.
    """
    conf = batch.sparkSession.conf
    default_partitions = conf.get(_INITIAL_PARTITION_NUM_KEY, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    return max(int(default_partitions), batch.rdd.getNumPartitions())


def _last_batch_id(query: StreamingQuery) -> int:
    return query.lastProgress.batchId if query.lastProgress else -1
