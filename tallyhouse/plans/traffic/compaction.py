"""Small-file compaction for the daily partitions of the traffic fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.plans.traffic.facts import FACT_SPECS, run_traffic_split
from tallyhouse.sinks.compaction import compact_tables
from tallyhouse.sources.behaviour import VALID_LOGS
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.replay import ChunkedLog, compute_chunk_boundaries
from tallyhouse.streaming.warehouse import RunMode, Warehouse


def compact_traffic_facts(warehouse: Warehouse) -> list[str]:
    """Compact partitions with new data in all five fact tables. Return the superseded folders that still exist."""
    return compact_tables(
        warehouse.spark, [warehouse.table(spec.table) for spec in FACT_SPECS.values()]
    )


def traffic_storage_report(warehouse: Warehouse) -> DataFrame:
    """Report row statistics and file counts for the data visible to readers, per fact type and day."""
    columns = "dt", "seq", "mid", "input_file_name() as file"
    facts = (
        warehouse.table(spec.table).read().selectExpr(f"'{name}' as kind", *columns)
        for name, spec in FACT_SPECS.items()
    )
    return aggregate(
        reduce(DataFrame.union, facts),
        ["kind", "dt"],
        row_ct="count(*)",
        log_ct="count(distinct seq)",
        device_ct="count(distinct mid)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        file_ct="count(distinct file)",
    )


def traffic_facts_compaction(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = "2024-03-10 12:00:00",
    num_chunks: int = 4,
) -> DataFrame:
    """Replay the log in chunks up to ``stop_at``, compact, resume, compact again and return the storage report."""
    inputs = Inputs(spark, data_dir)
    arrival_expr = "unix_millis(arrived_at)"
    stop_ms = inputs.clock.millis_at(stop_at)
    arrivals = inputs.table(VALID_LOGS.log).selectExpr(f"{arrival_expr} as seq")
    bounds_before, bounds_after = (
        compute_chunk_boundaries(arrivals.where(f"seq {op} {stop_ms}"), num_chunks)
        for op in ("<", ">=")
    )
    chunked_log = ChunkedLog(
        spark,
        data_dir,
        VALID_LOGS.log,
        arrival_expr,
        [*bounds_before, stop_ms, *bounds_after],
    )
    warehouse = Warehouse(chunked_log.inputs, mode=RunMode.CATCH_UP)
    for bounds in (bounds_before, bounds_after):
        for _ in range(len(bounds) + 1):
            chunked_log.deliver_next()
            run_traffic_split(warehouse)
        compact_traffic_facts(warehouse)
    return traffic_storage_report(warehouse)
