"""The CDC log: inserts, updates and deletes for all business tables in one topic."""

from __future__ import annotations

from collections.abc import Sequence

from tallyhouse.functions.json_fields import (
    PresenceField,
    MapField,
    amount,
    epoch_seconds,
    integer,
    text,
)
from tallyhouse.sources.records import RecordSpec, sql_in

_ROW_TEXT_FIELDS = """
    id user_id sku_id spu_id tm_id category3_id province_id order_id order_detail_id
    activity_id activity_rule_id coupon_id source_type source_id
    login_name nick_name email user_level sku_name sku_desc is_sale is_checked is_ordered
    order_status payment_type payment_status appraise comment_txt
    create_time operate_time order_time callback_time
""".split()
_ROW_AMOUNT_FIELDS = """
    price cart_price order_price total_amount split_total_amount split_activity_amount split_coupon_amount
    refund_amount
""".split()

FIELDS = {
    "database": text("database"),
    "source_table": text("table"),
    "change_type": text("type"),
    "ts": epoch_seconds("ts"),
    "has_data": PresenceField("data"),
    "data": MapField("data", keep_nested=True),
    "old": MapField("old", keep_nested=True),
    "cells": MapField("data"),
    "old_cells": MapField("old"),
    **{name: text(f"data.{name}") for name in _ROW_TEXT_FIELDS},
    **{name: amount(f"data.{name}") for name in _ROW_AMOUNT_FIELDS},
    "sku_num": integer("data.sku_num"),
    "old_sku_num": integer("old.sku_num"),
    "refund_num": integer("data.refund_num"),
    "old_order_status": text("old.order_status"),
    "old_payment_status": text("old.payment_status"),
}

INSERTS = ("insert",)
LIVE_TYPES = ("insert", "update", "delete")
ROW_TYPES = (*LIVE_TYPES, "bootstrap-insert")

CHANGES = RecordSpec("topic_db", FIELDS)

_IS_BOOTSTRAP_MARKER = sql_in("change_type", ["bootstrap-start", "bootstrap-complete"])

ROW_CHANGES = CHANGES.where(
    f"own_database and has_data and ({_IS_BOOTSTRAP_MARKER}) is not true"
)

CLEAN_CHANGES = (
    CHANGES.rejecting("other_database", "not own_database")
    .rejecting("bootstrap_marker", _IS_BOOTSTRAP_MARKER)
    .rejecting("no_data", "cells is null or size(cells) = 0")
)


def filter_changes(*tables: str, types: Sequence[str]) -> RecordSpec:
    """Return a spec that selects the given tables and change types from the configured database."""
    condition = f"own_database and {sql_in('source_table', tables)} and {sql_in('change_type', types)}"
    return CHANGES.where(condition, mentions=tables)


IS_CART_ADD = (
    "source_table = 'cart_info' and (change_type = 'insert' or sku_num > old_sku_num)"
)
CART_ADDS = filter_changes("cart_info", types=["insert", "update"]).where(IS_CART_ADD)

PAYMENT_SUCCEEDED = "1602"
IS_PAYMENT = (
    "source_table = 'payment_info' and change_type = 'update' "
    f"and old_payment_status is not null and payment_status = '{PAYMENT_SUCCEEDED}'"
)
PAYMENTS = (
    filter_changes("payment_info", types=["update"]).where(IS_PAYMENT).having("ts")
)

PLACED_ORDERS = filter_changes("order_info", types=INSERTS).having("id", "ts")
SKU_CHANGES = filter_changes("sku_info", types=ROW_TYPES).having("id")
USER_CHANGES = filter_changes("user_info", types=ROW_TYPES).having("id")
