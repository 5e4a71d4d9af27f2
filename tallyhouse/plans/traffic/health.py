"""Daily metrics for app reach, app health and log ingestion latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr, lit

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.sinks.folders import resolve_output_folder
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.behaviour import LOG_RECORDS, PAGE_VIEWS, VALID_LOGS
from tallyhouse.sources.changes import CHANGES
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.order_lines import LINE_MESSAGES

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ROLLING_DAYS = (1, 7, 30)


def app_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate, affected devices and most frequent error code per day and app version."""
    logs = Inputs(spark, data_dir).select_once(
        VALID_LOGS, "dt", "vc", "mid", "has_err", "error_code"
    )
    # Grouping sets count per device and per error code in one pass; the per-code rows have a null mid.
    counts = logs.groupingSets(
        [["dt", "vc", "mid"], ["dt", "vc", "error_code"]],
        "dt",
        "vc",
        "mid",
        "error_code",
    ).agg(expr("count(*) as logs"), expr("count_if(has_err) as errors"))
    totals = aggregate(
        counts,
        ["dt", "vc"],
        log_ct="sum(if(mid is null, 0, logs))",
        err_ct="sum(if(mid is null, 0, errors))",
        device_ct="count(mid)",
        err_device_ct="count_if(mid is not null and errors > 0)",
        top="min(if(error_code is null, null, struct(-logs, error_code)))",
    )
    return totals.selectExpr(
        "*", "err_ct / log_ct as err_rate", "top.error_code as top_error_code"
    ).drop("top")


def load_daily_traffic(messages: DataFrame, load_no: int, output_dir: str) -> DataFrame:
    """Load a batch of behaviour messages into the daily summary, overwriting only the affected date partitions.

    Each load persists its view counts per device and day, so earlier messages are never reparsed. Rerunning the
    latest load is idempotent because it overwrites its own rows.
    """
    views = PAGE_VIEWS.select(messages, "dt", "ch", "mid", f"{load_no} as load_no")
    per_device = aggregate(views, ["ch", "mid", "dt", "load_no"], pv_ct="count(*)")
    stored_counts = write_table(
        per_device,
        output_dir,
        "daily_device_views",
        ["dt", "load_no"],
        replace="dynamic",
    )
    affected_dates = [
        row.dt
        for row in stored_counts.where(f"load_no = {load_no}")
        .select("dt")
        .distinct()
        .collect()
    ]
    summary = aggregate(
        stored_counts.where(col("dt").isin(affected_dates)),
        ["dt", "ch"],
        pv_ct="sum(pv_ct)",
        uv_ct="count(distinct mid)",
    )
    return write_table(
        summary.withColumn("load_no", lit(load_no)),
        output_dir,
        "daily_traffic",
        ["dt"],
        "dynamic",
    )


def daily_traffic_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_until: str = "2024-03-10 12:00:00",
) -> DataFrame:
    """Build and return the daily traffic summary in two loads, split by arrival time at ``first_load_until``."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir).path
    messages = inputs.messages(PAGE_VIEWS.log)
    in_first_load = expr(
        f"arrived_at < timestamp_millis({inputs.clock.millis_at(first_load_until)})"
    )
    load_daily_traffic(messages.where(in_first_load), 1, output_path)
    return load_daily_traffic(messages.where(~in_first_load), 2, output_path)


def estimate_rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active devices over each rolling window using only the daily HLL sketches."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(ROLLING_DAYS) - 1})) as age"
    )
    estimate_exprs = {
        f"uv_{days}d": f"hll_sketch_estimate(hll_union_agg(if(age < {days}, devices, null)))"
        for days in ROLLING_DAYS
    }
    rolling_counts = aggregate(
        exploded.withColumn("dt", date_add("dt", "age")),
        ["dt", "ch"],
        pv_ct="sum(if(age = 0, pv_ct, 0))",
        **estimate_exprs,
    )
    return rolling_counts.where("pv_ct > 0")


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch of devices per day and channel, and estimate daily, weekly and monthly active devices."""
    views = Inputs(spark, data_dir).select(PAGE_VIEWS, "dt", "ch", "mid")
    sketch_expr = f"hll_sketch_agg(xxhash64(mid), {HLL_LG_CONFIG_K})"
    daily_sketches = aggregate(
        views, ["dt", "ch"], pv_ct="count(*)", devices=sketch_expr
    )
    return estimate_rolling_visitors(
        write_table(daily_sketches, output_dir, "daily_device_sketches")
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell times per page and app version."""
    views = Inputs(spark, data_dir).select(
        PAGE_VIEWS.where("during_time >= 0"), "page_id", "vc", "during_time"
    )
    return aggregate(
        views,
        ["page_id", "vc"],
        view_ct="count(*)",
        **_quantile_exprs("during_time", 50, 90, 99),
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival lag per log and day, to help choose watermark delays for streaming jobs."""
    inputs = Inputs(spark, data_dir)
    arrival_expr = "unix_millis(arrived_at)"
    lags = [
        inputs.select(
            spec.having("ts"),
            f"'{spec.log}' as log_name",
            f"{inputs.clock.day(arrival_expr)} as dt",
            f"{arrival_expr} - millis as lag_ms",
        )
        for spec in (LOG_RECORDS, CHANGES, LINE_MESSAGES)
    ]
    return aggregate(
        reduce(DataFrame.unionByName, lags),
        ["log_name", "dt"],
        record_ct="count(*)",
        over_5s_ct="count_if(lag_ms > 5000)",
        max_ms="max(lag_ms)",
        **_quantile_exprs("lag_ms", 50, 95, 99),
    )


def _quantile_exprs(millis_col: str, *percentiles: int) -> dict[str, str]:
    """Build ``p<percentile>_ms`` aggregate expressions; Spark computes one sketch for all of them."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx({millis_col}, array({fractions}), {QUANTILE_ACCURACY})"
    )
    return {
        f"p{percentile}_ms": f"{quantiles_expr}[{index}]"
        for index, percentile in enumerate(percentiles)
    }
