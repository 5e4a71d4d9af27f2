"""Joins with at most one match per row, so duplicate keys on both sides never cause fan-out."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from tallyhouse.operators.latest import last_row_per_key
from tallyhouse.operators.ordered import with_running_values, last_non_null
from tallyhouse.settings import Settings


@dataclass(frozen=True)
class DimensionLookup:
    """A lookup against a dimension table that has one row per ``table_key``.

    Attributes:
        key: join key column in the input DataFrame.
        fields: dimension columns to add, as names or ``"name as alias"``.
        required: drop unmatched rows instead of leaving the fields null.
    """

    table: DataFrame
    key: str
    fields: Sequence[str]
    table_key: str = "id"
    required: bool = False


@dataclass(frozen=True)
class TimeRange:
    """Inclusive bounds on a match's timestamp, in seconds relative to the row's. Negative offsets are earlier."""

    earliest: int
    latest: int


def enrich(df: DataFrame, *lookups: DimensionLookup) -> DataFrame:
    """Apply dimension lookups in order; each may use columns added by earlier ones.

    Spark broadcasts small dimensions and otherwise uses a shuffle join, splitting hot keys.
    """
    for lookup in lookups:
        dimension = lookup.table.selectExpr(
            f"{lookup.table_key} as _lookup_key", *lookup.fields
        )
        how = "inner" if lookup.required else "left"
        df = df.join(dimension, expr(f"{lookup.key} = _lookup_key"), how).drop(
            "_lookup_key"
        )
    return df


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to an aggregate with one row per key while allowing Spark's skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an
    aggregate on the join keys does not. Adding a hash of the keys to the join forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_hash", key_hash).join(
        agg_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within the limit; otherwise let Spark choose the join strategy."""
    return (
        broadcast(df)
        if df.count() <= Settings.of(df.sparkSession).broadcast_rows
        else df
    )


class KeySet:
    """Distinct keys of a DataFrame, including nulls. Small sets are broadcast to filter a table without a shuffle."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = broadcast_if_small(
            df.selectExpr(*(f"{key} as _wanted_{key}" for key in keys)).distinct()
        )
        self._matches = expr(" and ".join(f"{key} <=> _wanted_{key}" for key in keys))

    def keep(self, df: DataFrame) -> DataFrame:
        return df.join(self._keys, self._matches, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        return df.join(self._keys, self._matches, "left_anti")


def join_latest_within(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_range: TimeRange | None,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Add the highest-``seq`` right row with the same key and a ``ts`` within range as the struct ``output_col``.

    Right rows are deduplicated per key and second, then collected into an array for each time bucket they can
    match. An array is therefore never longer than twice the range, even for hot keys. If ``time_range`` is None,
    timestamps are ignored.
    """
    right_df = right_df.where(f"{key} is not null")
    match_struct = f"struct(seq, {', '.join(column for column in right_df.columns if column not in ('seq', key))})"
    if time_range is None:
        latest = last_row_per_key(right_df, [key], ["seq"]).selectExpr(
            key, f"{match_struct} as {output_col}"
        )
        return join_aggregate(left_df, latest, [key], how)

    bucket_width = time_range.latest - time_range.earliest + 1
    buckets_expr = f"sequence(floor((ts - ({time_range.latest})) / {bucket_width}), floor((ts - ({time_range.earliest})) / {bucket_width}))"
    candidates = (
        last_row_per_key(right_df, [key, "ts"], ["seq"])
        .selectExpr(
            key, f"explode({buckets_expr}) as _bucket", f"{match_struct} as _partner"
        )
        .groupBy(key, "_bucket")
        .agg(expr("collect_list(_partner) as _nearby"))
    )
    latest_match_expr = f"array_max(filter(_nearby, p -> p.ts - ts between {time_range.earliest} and {time_range.latest}))"
    joined = (
        join_aggregate(
            left_df.withColumn("_bucket", expr(f"floor(ts / {bucket_width})")),
            candidates,
            [key, "_bucket"],
            how,
        )
        .withColumn(output_col, expr(latest_match_expr))
        .drop("_bucket", "_nearby")
    )
    return joined.where(f"{output_col} is not null") if how == "inner" else joined


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's latest event at or before each row's ``time_col`` as the struct ``output_col``; null if none.

    Both sides must have ``seq``, which breaks ties between events. The inputs are unioned and the latest event is
    forward-filled per key, so the cost is a sort rather than a cross product of rows and events.
    """
    event_fields = ", ".join(column for column in events.columns if column not in keys)
    events = events.dropna(subset=list(keys)).selectExpr(
        *keys, time_col, "seq", f"struct({event_fields}) as _event"
    )
    merged = df.withColumn("_is_row", lit(True)).unionByName(
        events.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    filled = with_running_values(
        merged,
        keys,
        [time_col, "_is_row", "seq"],
        **{output_col: last_non_null("_event")},
    )
    return filled.where("_is_row").drop("_is_row", "_event")


def join_last_writes(df: DataFrame, writes: DataFrame, key: str) -> DataFrame:
    """For each value column of ``writes``, add the key's last non-null value before the row's ``seq``.

    Both sides must be cached or materialized. If ``writes`` is small, it is broadcast as a sorted array per key and
    binary-searched, so ``df`` is neither shuffled nor sorted. Otherwise, the two are unioned and forward-filled by key.
    """
    settings = Settings.of(df.sparkSession)
    value_cols = [column for column in writes.columns if column not in (key, "seq")]
    total_writes, max_writes_per_key = (
        writes.groupBy(key)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if (
        total_writes > settings.broadcast_rows
        or max_writes_per_key > settings.slice_rows
    ):
        merged = df.withColumn("_is_write", lit(False)).unionByName(
            writes.selectExpr(
                key,
                "seq",
                "true as _is_write",
                *(f"{name} as _written_{name}" for name in value_cols),
            ),
            allowMissingColumns=True,
        )
        forward_fills = {name: last_non_null(f"_written_{name}") for name in value_cols}
        filled = with_running_values(
            merged, [key], ["seq", "_is_write"], reread=True, **forward_fills
        )
        return filled.where("not _is_write").selectExpr(*df.columns, *value_cols)

    running_window = f"over (partition by {key} order by seq rows between unbounded preceding and current row)"
    state_fields = ", ".join(
        f"last({name}, true) {running_window} as {name}" for name in value_cols
    )
    versions = (
        writes.selectExpr(f"{key} as _key", f"struct(seq, {state_fields}) as _version")
        .groupBy("_key")
        .agg(expr("sort_array(collect_list(_version)) as _versions"))
    )
    joined = df.join(broadcast(versions), expr(f"{key} <=> _key"), "left").withColumn(
        "_last", lit(-1)
    )
    for power in reversed(range(max_writes_per_key.bit_length())):
        step = 2**power
        joined = joined.withColumn(
            "_last",
            expr(f"_last + if(get(_versions, _last + {step}).seq < seq, {step}, 0)"),
        )
    # The generator is an optimizer barrier; without it, later expressions could copy the whole array into each row.
    matched = joined.selectExpr(
        *df.columns, "explode(array(get(_versions, _last))) as _version"
    )
    return matched.selectExpr(*df.columns, *(f"_version.{name}" for name in value_cols))
