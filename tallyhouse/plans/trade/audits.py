"""Order lifecycle tracking and reconciliation against order lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate, money_sum
from tallyhouse.operators.latest import last_row_per_key
from tallyhouse.sources.changes import LIVE_TYPES, PAYMENT_SUCCEEDED, filter_changes
from tallyhouse.sources.inputs import Inputs

ORDER_STATUS_CODES = {
    "paid": "1002",
    "cancelled": "1003",
    "received": "1004",
    "refunded": "1005",
}

_AUDIT_STATUS_SQL = """
    case when header_amount is null then 'no_header'
         when line_ct = 0 then 'no_lines'
         when line_amount != header_amount then 'lines_differ'
         when payment_ct = 0 then 'unpaid'
         when payment_ct > 1 then 'paid_twice'
         when paid_amount != header_amount then 'payment_differs'
         else 'ok' end
"""


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its current status and the time it first reached each milestone."""
    changes = Inputs(spark, data_dir).select(
        filter_changes("order_info", types=["insert", "update"]).having("id", "ts"),
        "id as order_id",
        *"ts seq change_type user_id total_amount order_status".split(),
    )
    milestones = {
        "placed_ts": "min(if(change_type = 'insert', ts, null))",
        **{
            f"{name}_ts": f"min(if(order_status = '{code}', ts, null))"
            for name, code in ORDER_STATUS_CODES.items()
        },
    }
    latest_state_expr = (
        "max_by(struct(user_id, total_amount, order_status), struct(ts, seq))"
    )
    return aggregate(
        changes, ["order_id"], latest=latest_state_expr, **milestones
    ).selectExpr(
        "order_id",
        "latest.*",
        *milestones,
        "paid_ts - placed_ts as pay_seconds",
        "received_ts - paid_ts as delivery_seconds",
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its line and successful payment totals, reporting the first discrepancy."""
    payment_succeeded = f"payment_status = '{PAYMENT_SUCCEEDED}'"
    changes = Inputs(spark, data_dir).select(
        filter_changes(
            "order_info", "order_detail", "payment_info", types=LIVE_TYPES
        ).having("id"),
        *"source_table id seq".split(),
        "if(source_table = 'order_info', id, order_id) as order_id",
        "coalesce(if(source_table = 'order_detail', split_total_amount, total_amount), 0) as amount",
        f"change_type != 'delete' and (source_table != 'payment_info' or {payment_succeeded}) as counts",
    )
    current_records = last_row_per_key(changes, ["source_table", "id"], ["seq"]).where(
        "counts and order_id is not null"
    )
    orders = aggregate(
        current_records,
        ["order_id"],
        header_amount="max(if(source_table = 'order_info', amount, null))",
        line_ct="count_if(source_table = 'order_detail')",
        line_amount=money_sum("if(source_table = 'order_detail', amount, null)"),
        payment_ct="count_if(source_table = 'payment_info')",
        paid_amount=money_sum("if(source_table = 'payment_info', amount, null)"),
    )
    return orders.selectExpr("*", f"{_AUDIT_STATUS_SQL} as verdict")
