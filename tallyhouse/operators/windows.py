"""Event-time windows and daily deduplication for both batch and streaming DataFrames.

The ``millis`` column holds event time in epoch milliseconds. Streams need a watermark on ``event_time`` first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, timestamp_millis

from tallyhouse.functions.clock import DAY_MS
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.settings import Settings


def with_event_time(df: DataFrame) -> DataFrame:
    """Add the ``event_time`` timestamp if missing. An existing column is kept because it may carry a watermark."""
    return (
        df
        if "event_time" in df.columns
        else df.withColumn("event_time", timestamp_millis("millis"))
    )


def window_totals(
    df: DataFrame,
    keys: Sequence[str] = (),
    *,
    sums: Mapping[str, str],
    maxima: Sequence[str] = (),
    length: str | None = None,
    slide: str | None = None,
) -> DataFrame:
    """Compute ``sums`` (treating null as 0) and the maximum of each ``maxima`` column per ``window`` and keys.

    Defaults to tumbling windows of the configured length; override with ``length`` and ``slide``. For an exact
    distinct count on a stream, add the value to the keys and count the groups of each closed window; collecting
    the values instead would put a hot group into a single row.
    """
    window = F.window(
        "event_time",
        length or f"{Settings.of(df.sparkSession).window_seconds} seconds",
        slide,
    )
    sum_exprs = {name: f"try_sum(coalesce({value}, 0))" for name, value in sums.items()}
    return aggregate(
        with_event_time(df),
        [window, *keys],
        **sum_exprs,
        **{name: f"max({name})" for name in maxima},
    )


def label_windows(windows: DataFrame, run_date: date | None = None) -> DataFrame:
    """Replace ``window`` with ``stt``, ``edt`` and ``cur_date`` in shop-local time; ``run_date`` overrides ``cur_date``."""
    clock = Settings.of(windows.sparkSession).clock
    start = clock.text("unix_millis(window.start)")
    end = clock.text("unix_millis(window.end)")
    date_expr = f"'{run_date}'" if run_date else f"left({start}, 10)"
    return windows.selectExpr(
        f"{start} as stt", f"{end} as edt", f"{date_expr} as cur_date", "*"
    ).drop("window")


def first_of_day(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("millis",)
) -> DataFrame:
    """Return the first row per key and day, in shop-local time.

    Streams must run in update mode. Each key is emitted once per day, using its first row in the first
    micro-batch that contains it. Spark gives all rows of a micro-batch the same processing timestamp, so a group
    is new while its minimum and maximum timestamps match. Unlike ``dropDuplicates``, this respects ``order`` and
    pre-aggregates hot keys before the shuffle. A watermark on ``event_time`` evicts the state once the day ends.
    """
    offset_ms = Settings.of(df.sparkSession).clock.offset_ms
    day_window = F.window(
        "event_time", "1 day", "1 day", f"{-offset_ms % DAY_MS} milliseconds"
    )
    value_columns = [
        column for column in df.columns if column not in (*keys, *order, "event_time")
    ]
    first_row_expr = expr(
        f"min(struct({', '.join([*order, *value_columns])})) as _first"
    )
    grouped = (
        with_event_time(df)
        .withColumn("_stamp", current_timestamp())
        .groupBy(day_window, *keys)
    )
    if df.isStreaming:
        first_rows = grouped.agg(
            first_row_expr, expr("min(_stamp) = max(_stamp) as _is_new")
        ).where("_is_new")
    else:
        first_rows = grouped.agg(first_row_expr)
    return first_rows.select(*keys, "_first.*")
