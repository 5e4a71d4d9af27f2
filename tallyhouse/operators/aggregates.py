"""Aggregation helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(
    input_df: DataFrame, keys: Sequence[str | Column], **measures: str
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` with each measure given as ``name="SQL aggregate"``."""
    return input_df.groupBy(*keys).agg(
        *(F.expr(f"{sql} as {name}") for name, sql in measures.items())
    )


def money(expr: str) -> str:
    """Return SQL that casts an amount to a decimal wide enough for any total, treating null as 0."""
    return f"cast(coalesce({expr}, 0) as decimal(38,2))"


def money_sum(expr: str) -> str:
    """Return SQL for the exact sum of monetary amounts, treating null as 0."""
    return money(f"sum({expr})")


def integer_sum(expr: str) -> str:
    """Return SQL for an integer sum, treating null as 0. Overflow yields null instead of failing the job."""
    return f"try_sum(coalesce({expr}, 0))"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``rnk``. Spark applies the limit in each task before the shuffle."""
    ranked = df.selectExpr(
        "*",
        f"row_number() over (partition by {', '.join(keys)} order by {order_by}) as rnk",
    )
    return ranked.where(f"rnk <= {n}")
