"""Tests for routing rules, the dimension store and the SKU dimension, using hand-computed expected results."""

import json

import pytest
from tallyhouse.plans.dimensions.landing import cdc_land_by_table
from tallyhouse.plans.dimensions.preload import rule_preload_start
from tests.support import NOON, change, dimension_rule, collect_sorted_rows, rule_event


def test_rule_preload_routes_backlog_and_applies_later_rule_events(spark, inputs):
    fact_rule = {
        "source_table": "t",
        "source_type": "insert",
        "sink_table": "out",
        "sink_columns": "id,a",
    }
    inputs.send(
        "topic_db",
        change("t", id=1, a=None),
        change("late", id=1),
        change("gone", id=1),
    )
    inputs.send(
        "dim_rule_feed", dimension_rule("c", "t", "a"), dimension_rule("u", "t", "id,a")
    )
    for op, table in [("c", "old"), ("d", "old"), ("c", "gone")]:
        inputs.send("dim_rule_feed", dimension_rule(op, table, "id"))
    inputs.send("dwd_rule_feed", rule_event("c", **fact_rule))
    next_day = NOON + 86_400
    inputs.send(
        "dim_rule_feed",
        dimension_rule("r", "late", "id"),
        dimension_rule("d", "gone", "id"),
        after=next_day,
    )
    inputs.send("topic_db", change("t", id=2, a=5), change("late", id=2))
    assert collect_sorted_rows(rule_preload_start(spark, inputs.path)) == [
        ("dim", "dim_gone", True, 0, 0),
        ("dim", "dim_late", False, 1, 1),
        ("dim", "dim_t", True, 2, 3),
        ("dwd", "out", True, 2, 3),
    ]


def test_cdc_landing_preserves_unknown_fields_and_decimal_precision(
    spark, inputs, tmp_path
):
    data = '{"id": 1, "price": 12345678901234567.890, "size": {"w": 1}}'
    inputs.send(
        "topic_db",
        f'{{"database": "shop", "table": "t", "ts": 0, "data": {data}, "old": {{"price": null}}}}',
    )
    cdc_land_by_table(spark, inputs.path, str(tmp_path))
    landed_df = spark.read.parquet(
        str(tmp_path / "changes" / "source_table=t" / "dt=1970-01-01")
    )
    expected_data = {"id": "1", "price": "12345678901234567.890", "size": '{"w":1}'}
    assert collect_sorted_rows(landed_df, "data", "old") == [
        (expected_data, {"price": None})
    ]
