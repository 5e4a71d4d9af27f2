"""Global quantile scoring without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.ordered import with_running_values, running_sum


def quantile_scores(
    df: DataFrame, measures: Mapping[str, str], grades: int
) -> DataFrame:
    """Add a score from 1 to ``grades`` per measure: ``1 + floor(grades * fraction of rows with a smaller value)``.

    Measures must be non-null numbers with at most two decimal places. Only the lower bound of each quantile
    bucket is collected to the driver. ``df`` is scanned more than once.
    """
    value_exprs = {
        name: f"cast({measure} as decimal(38,2))" for name, measure in measures.items()
    }
    measure_structs = ", ".join(
        f"struct('{name}' as measure, {value} as value)"
        for name, value in value_exprs.items()
    )
    value_counts = aggregate(
        df.selectExpr(f"inline(array({measure_structs}))"),
        ["measure", "value"],
        row_ct="count(*)",
    )
    bucketed = with_running_values(
        value_counts, ["measure"], ["value"], up_to=running_sum("row_ct")
    ).selectExpr(
        "measure",
        "value",
        f"1 + {grades} * (up_to - row_ct) div {max(df.count(), 1)} as grade",
    )
    lower_bounds = sorted(
        aggregate(bucketed, ["grade", "measure"], floor="min(value)").collect(),
        reverse=True,
    )

    def build_score_expr(name: str) -> str:
        when_clauses = "".join(
            f"when {value_exprs[name]} >= {row.floor}BD then {row.grade} "
            for row in lower_bounds
            if row.measure == name
        )
        return (
            f"case {when_clauses}else 1 end as {name}"
            if when_clauses
            else f"1 as {name}"
        )

    return df.selectExpr("*", *map(build_score_expr, measures))
