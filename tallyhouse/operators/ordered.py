"""Skew-tolerant window functions that stay parallel when a key is too large for one task.

A standard window sends all rows of a key to one task, and in these logs one placeholder device or one SKU can
account for a third of the data. ``with_running_values`` detects such hot keys in a small sample and splits their
rows into contiguous slices. Each slice is windowed independently; one summary row per slice then carries counts,
sums and adjacent values across slice boundaries. Sampling only picks the boundaries, so results are always exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.settings import Settings
from tallyhouse.sinks.tables import materialize

SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 4

_OVER_THROUGH_CURRENT = (
    "over ({window} rows between unbounded preceding and current row)"
)
_OVER_PRECEDING = "over ({window} rows between unbounded preceding and 1 preceding)"
_OVER = "over ({window})"


@dataclass(frozen=True)
class RunningExpression:
    """SQL templates for each stage of evaluating a window function over a sliced key.

    Attributes:
        local: the window function evaluated within a slice.
        summary: the aggregate that summarizes a whole slice.
        carried: the window function over a key's ``{summary}`` rows that gives each slice's carry value.
        merged: the final result, combining ``{local}`` and ``{carried}``; the latter is null for an unsplit key.
    """

    local: str
    summary: str
    carried: str
    merged: str


def running_row_number() -> RunningExpression:
    """Build an expression for the 1-based row number."""
    return running_sum("1L")


def running_sum(value: str) -> RunningExpression:
    """Build an expression for the cumulative sum of a non-null value, including the current row."""
    return RunningExpression(
        f"sum({value}) {_OVER_THROUGH_CURRENT}",
        f"sum({value})",
        f"sum({{summary}}) {_OVER_PRECEDING}",
        "{local} + coalesce({carried}, 0)",
    )


def max_before(value: str) -> RunningExpression:
    """Build an expression for the maximum value over all preceding rows."""
    return RunningExpression(
        f"max({value}) {_OVER_PRECEDING}",
        f"max({value})",
        f"max({{summary}}) {_OVER_PRECEDING}",
        "greatest({local}, {carried})",
    )


def last_non_null(value: str) -> RunningExpression:
    """Build an expression for the last non-null value up to and including the current row (forward fill)."""
    return RunningExpression(
        f"last({value}, true) {_OVER_THROUGH_CURRENT}",
        f"max_by({value}, if(({value}) is null, null, {{place}}))",
        f"last({{summary}}, true) {_OVER_PRECEDING}",
        "coalesce({local}, {carried})",
    )


def lag_value(value: str) -> RunningExpression:
    """Build an expression for the previous row's value; null for the first row."""
    return _adjacent_value(value, "lag", "max_by")


def lead_value(value: str) -> RunningExpression:
    """Build an expression for the next row's value; null for the last row."""
    return _adjacent_value(value, "lead", "min_by")


def first_value(value: str) -> RunningExpression:
    """Build an expression for the value in the key's first row. The value must be non-null."""
    return RunningExpression(
        f"first({value}) {_OVER_THROUGH_CURRENT}",
        f"min_by({value}, {{place}})",
        f"first({{summary}}) {_OVER_THROUGH_CURRENT}",
        "coalesce({carried}, {local})",
    )


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    reread: bool = False,
    **outputs: RunningExpression,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``; with no keys, the window is global.

    The order columns must be non-null and uniquely identify a row within its key. The input is scanned more than
    once, so it is materialized first; set ``reread`` to skip this if it is already cached or stored.
    """
    columns = df.columns
    if not keys:
        df = df.withColumn("_all", lit(0))
        keys = ["_all"]
    if not reread:
        df = materialize(df)
    sort_key = f"struct({', '.join(order)})"
    boundaries = _find_slice_boundaries(df, keys, sort_key)
    if boundaries is None:
        df, carry_template = _apply_local_windows(df, keys, order, outputs), "null"
    else:
        df = _assign_slices(df, boundaries, keys, sort_key)
        carry_values = _compute_carry_values(df, keys, sort_key, outputs)
        df = _join_slice_values(
            _apply_local_windows(df, [*keys, "_slice"], order, outputs),
            carry_values,
            [*keys, "_slice"],
        )
        carry_template = "_carried_{}"
    merged_exprs = [
        f"{output.merged.format(local=f'_local_{name}', carried=carry_template.format(name))} as {name}"
        for name, output in outputs.items()
    ]
    return df.selectExpr(*columns, *merged_exprs)


def _adjacent_value(
    value: str, offset_function: str, boundary_function: str
) -> RunningExpression:
    value_struct = f"struct({value} as value)"
    return RunningExpression(
        f"{offset_function}({value_struct}) {_OVER}",
        f"{boundary_function}({value_struct}, {{place}})",
        f"{offset_function}({{summary}}) {_OVER}",
        "coalesce({local}, {carried}).value",
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries per hot key: ``_cuts`` holds the ordered sort keys at which a new slice begins."""

    table: DataFrame
    most_per_key: int


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: str
) -> _SliceBoundaries | None:
    """Sample the input to choose slice boundaries for hot keys; return None if no key needs splitting.

    The sample size, and therefore the number of boundaries, scales with the cluster rather than the data volume.
    """
    spark = df.sparkSession
    row_count = df.count()
    slice_rows = max(
        Settings.of(spark).slice_rows,
        row_count // (SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    if row_count <= slice_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    boundary_table = (
        df.selectExpr(*keys, f"{sort_key} as _place")
        .sample(samples_per_slice / slice_rows, seed=0)
        .selectExpr(
            "*",
            f"row_number() over (partition by {', '.join(keys)} order by _place) as _rank",
        )
        .where(f"_rank % {samples_per_slice} = 0")
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(_place)) as _cuts"))
        .toArrow()
    )
    if not boundary_table.num_rows:
        return None
    return _SliceBoundaries(
        spark.createDataFrame(boundary_table),
        max(len(bounds) for bounds in boundary_table["_cuts"]),
    )


def _assign_slices(
    df: DataFrame, boundaries: _SliceBoundaries, keys: Sequence[str], sort_key: str
) -> DataFrame:
    """Assign each row a slice index by binary search over its key's boundaries; unsplit keys get slice 0."""
    df = _join_slice_values(df, boundaries.table, keys).selectExpr(
        "*", "_cuts is not null as _is_cut", "0 as _slice"
    )
    for power in reversed(range(boundaries.most_per_key.bit_length())):
        step = 2**power
        df = df.withColumn(
            "_slice",
            expr(
                f"_slice + if(get(_cuts, _slice + {step - 1}) <= {sort_key}, {step}, 0)"
            ),
        )
    return df.drop("_cuts")


def _apply_local_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, RunningExpression],
) -> DataFrame:
    window = f"partition by {', '.join(keys)} order by {', '.join(order)}"
    return df.selectExpr(
        "*",
        *(
            f"{output.local.format(window=window)} as _local_{name}"
            for name, output in outputs.items()
        ),
    )


def _compute_carry_values(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: str,
    outputs: Mapping[str, RunningExpression],
) -> DataFrame:
    """Compute the values carried into each slice from the other slices of the same key."""
    window = f"partition by {', '.join(keys)} order by _slice"
    summary_exprs = [
        expr(f"{output.summary.format(place=sort_key)} as _summary_{name}")
        for name, output in outputs.items()
    ]
    carry_exprs = [
        f"{output.carried.format(summary=f'_summary_{name}', window=window)} as _carried_{name}"
        for name, output in outputs.items()
    ]
    slice_summaries = df.where("_is_cut").groupBy(*keys, "_slice").agg(*summary_exprs)
    return slice_summaries.selectExpr(*keys, "_slice", *carry_exprs)


def _join_slice_values(
    df: DataFrame, slice_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join a table with at most one row per slice, using null-safe equality on the keys."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        broadcast(slice_values.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())
