"""Compact the order line changelog to its current state, or convert it to additive deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate, money, money_sum
from tallyhouse.operators.deltas import amount_deltas
from tallyhouse.operators.ordered import with_running_values, lag_value
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.order_lines import (
    FIELDS,
    LINE_VERSIONS,
    LIST_VALUE,
    get_current_lines,
)


def order_line_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each order line, excluding keys whose latest record is a tombstone."""
    lines = get_current_lines(
        Inputs(spark, data_dir), *(name for name in FIELDS if name != "id")
    )
    return write_table(
        lines.selectExpr("* except (seq)", "seq as last_seq"), output_dir, "order_lines"
    )


def order_line_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four amounts of each order line version to deltas, so sums do not double-count updated lines."""
    amount_exprs = {
        "original_delta": LIST_VALUE,
        "activity_delta": "split_activity_amount",
        "coupon_delta": "split_coupon_amount",
        "order_delta": "split_total_amount",
    }
    versions = Inputs(spark, data_dir).select(
        LINE_VERSIONS.having("sku_id"),
        "seq",
        "id",
        "sku_id",
        "ts",
        *(f"{sql} as {name}" for name, sql in amount_exprs.items()),
    )
    deltas = amount_deltas(versions, "id", ["ts", "seq"], list(amount_exprs))
    return deltas.selectExpr(
        "seq", "id", "sku_id", "ts", "int(version_no) as version_no", *amount_exprs
    )


def order_line_deltas_expiring(
    spark: SparkSession, data_dir: str, state_ttl_seconds: int = 30
) -> DataFrame:
    """Compute the revenue that would be double-counted if each line's state expired after ``state_ttl_seconds``."""
    versions = Inputs(spark, data_dir).select(
        LINE_VERSIONS,
        "id",
        "seq",
        "unix_micros(arrived_at) as arrival",
        f"{money('split_total_amount')} as amount",
    )
    with_previous = with_running_values(
        versions,
        ["id"],
        ["arrival", "seq"],
        earlier=lag_value("struct(arrival, amount)"),
    )
    is_expired = f"arrival - earlier.arrival >= {state_ttl_seconds * 1_000_000}"
    latest_expr = "max_by(amount, struct(arrival, seq))"
    excess_expr = money_sum(f"if({is_expired}, earlier.amount, null)")
    return aggregate(
        with_previous,
        ["id"],
        version_ct="count(*)",
        expired_ct=f"count_if({is_expired})",
        counted_amount=f"{latest_expr} + {excess_expr}",
        last_amount=latest_expr,
        excess_amount=excess_expr,
    )
