"""Tests for cart, order and payment jobs against manually computed results."""

from datetime import date
from decimal import Decimal

import pytest
from tallyhouse.plans.trade.line_log import order_line_deltas
from tallyhouse.plans.warehouse.jobs import JOBS, run_jobs, with_dependencies
from tallyhouse.streaming.warehouse import RunMode
from tests.support import NOON, change, millis, collect_sorted_rows

YEAR_2099 = millis("2099-01-01 00:00:00") // 1000


def line(line_id, amount, ts=NOON, province_id="1", order_id="o"):
    return {
        "id": line_id,
        "order_id": order_id,
        "sku_id": "s",
        "province_id": province_id,
        "split_total_amount": amount,
        "ts": ts,
    }


def checkout(order_id, ts=NOON, amount=10):
    line_fields = {
        "id": f"{order_id}.1",
        "order_id": order_id,
        "sku_id": "s",
        "split_total_amount": amount,
    }
    return change("order_info", ts=ts, id=order_id, province_id=1), change(
        "order_detail", ts=ts, **line_fields
    )


def payment(order_id, ts):
    return change(
        "payment_info",
        "update",
        ts,
        {"payment_status": 1601},
        order_id=order_id,
        payment_status=1602,
    )


@pytest.fixture
def deliver(inputs, warehouse):
    """Return a helper that sends CDC events arriving `seconds` after noon and restarts the warehouse to process them."""

    def send_and_run(job, *changes, seconds=0, mode=RunMode.CATCH_UP, **options):
        inputs.send("topic_db", *changes, after=NOON + seconds)
        run_jobs(
            restarted_warehouse := warehouse(mode, **options), with_dependencies([job])
        )
        return JOBS[job].written(restarted_warehouse)

    return send_and_run


def test_far_future_timestamp_does_not_trigger_alerts_for_other_orders(deliver):
    assert deliver(
        "unpaid_orders",
        *checkout("paid"),
        *checkout("unpaid"),
        *checkout("ahead", YEAR_2099),
    ).isEmpty()
    alerts_df = deliver(
        "unpaid_orders",
        payment("paid", NOON + 5),
        *checkout("recent", NOON + 1000),
        seconds=1000,
    )
    assert collect_sorted_rows(alerts_df, "order_id") == [("unpaid",)]


def test_reversals_join_late_arriving_orders_without_timeout(deliver):
    def run_reversal_job(*changes, seconds=0):
        return collect_sorted_rows(
            deliver("dwd_order_reversal", *changes, seconds=seconds),
            "kind",
            "id",
            "province_id",
            "amount",
        )

    def make_cancellation(order_id):
        return change(
            "order_info",
            "update",
            old={"order_status": 1001},
            id=order_id,
            order_status=1003,
        )

    refund = change("order_refund_info", id="r", order_id=2, refund_amount=4)
    assert run_reversal_job(*checkout(1), make_cancellation(2), refund) == [
        ("refund", "r", None, 4)
    ]
    duplicate_refund = change("order_refund_info", id="r", order_id=1, refund_amount=99)
    delay_seconds = 30 * 86_400
    expected = [
        ("cancel", "1.1", "1", 10),
        ("cancel", "2.1", "1", 10),
        ("refund", "r", "1", 4),
    ]
    assert (
        run_reversal_job(
            make_cancellation(1),
            *checkout(2, NOON + delay_seconds),
            duplicate_refund,
            seconds=delay_seconds,
        )
        == expected
    )


def test_deltas_ignore_tombstones_and_sum_to_latest_version(spark, inputs):
    inputs.send(
        "order_line_log",
        line("a", "10.00"),
        None,
        line("a", "10.00"),
        line("a", "12.50"),
        key="a",
    )
    deltas = collect_sorted_rows(
        order_line_deltas(spark, inputs.path), "version_no", "order_delta"
    )
    assert deltas == [(1, Decimal("10.00")), (2, Decimal("0.00")), (3, Decimal("2.50"))]
