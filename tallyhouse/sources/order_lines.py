"""The keyed changelog of order lines. A null payload is a tombstone that deletes the line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.json_fields import amount, epoch_seconds, integer, text
from tallyhouse.operators.latest import last_row_per_key
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.records import RecordSpec

FIELDS = {
    **{
        name: text(name)
        for name in "id order_id sku_id user_id province_id activity_id activity_rule_id coupon_id sku_name".split()
    },
    "order_price": amount("order_price"),
    "sku_num": integer("sku_num"),
    "create_time": text("create_time"),
    **{
        name: amount(name)
        for name in (
            "split_total_amount",
            "split_activity_amount",
            "split_coupon_amount",
        )
    },
    "ts": epoch_seconds("ts"),
}

LINE_MESSAGES = RecordSpec(
    "order_line_log",
    FIELDS,
    checks=(("not_object", "payload is not null and not is_record"),),
)
LINE_VERSIONS = LINE_MESSAGES.having("id", "ts")

LIST_VALUE = "order_price * sku_num"


def get_current_lines(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the latest version of each non-deleted order line, with its ``line_id`` and ``seq``."""
    messages_df = inputs.select(
        LINE_MESSAGES,
        "msg_key as line_id",
        "seq",
        "payload is null as deleted",
        *columns,
    )
    return (
        last_row_per_key(messages_df, ["line_id"], ["seq"])
        .where("not deleted")
        .drop("deleted")
    )
