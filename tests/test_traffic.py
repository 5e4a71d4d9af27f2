"""Tests for traffic facts and summaries, using hand-computed cases and approximation error bounds."""

import json
import logging
from collections import Counter

import pytest

from tallyhouse.plans.traffic.compaction import traffic_facts_compaction
from tallyhouse.plans.traffic.facts import FACT_SPECS, run_traffic_split
from tallyhouse.plans.traffic.health import (
    approx_arrival_lag,
    approx_dwell_quantiles,
    approx_rolling_visitors,
    load_daily_traffic,
)
from tallyhouse.session import configured
from tallyhouse.sources.behaviour import PAGE_VIEWS
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.stages import deduplicate_daily, rejects_table
from tallyhouse.streaming.warehouse import RunMode
from tests.support import (
    NOON_MS,
    assert_same_rows,
    query_expected_rows,
    millis,
    collect_sorted_rows,
    view,
)

DAY_MS = 86_400_000


def test_split_preserves_sections_and_routes_by_fact_type(inputs, warehouse):
    extras = {
        "err": {"msg": "oops"},
        "displays": [{"item": 3, "slot": {"x": 1}}],
        "actions": [{"ts": 1}],
        "net": {"rtt": 5},
    }
    inputs.send(
        "topic_log",
        view(trial="b") | extras,
        view() | extras | {"start": {"entry": "icon"}},
        view(mid=None),
    )
    run_traffic_split(active_warehouse := warehouse())
    facts = {
        kind: active_warehouse.table(spec.table).read().orderBy("seq").collect()
        for kind, spec in FACT_SPECS.items()
    }

    assert {kind: [fact.seq for fact in rows] for kind, rows in facts.items()} == {
        "page": [1],
        "start": [2],
        "err": [1, 2],
        "display": [1],
        "action": [1],
    }
    [page], [display], [action] = facts["page"], facts["display"], facts["action"]
    assert json.loads(page.common) == {"mid": "m", "trial": "b"}
    assert (json.loads(page.displays), page.extra) == (
        extras["displays"],
        {"net": '{"rtt":5}'},
    )
    assert (
        not {"err", "actions"} & set(page.asDict())
        and "err" not in facts["start"][0].asDict()
    )
    assert json.loads(display.display) == extras["displays"][0]
    assert (action.common, action.page, action.ts) == (page.common, page.page, NOON_MS)
    assert collect_sorted_rows(
        active_warehouse.table(rejects_table("dwd_traffic_split")).read(),
        "seq",
        "reason",
    ) == [(3, "no_mid")]


def test_split_preserves_json_number_formatting(inputs, warehouse):
    numbers_json = '"n":[12345678901234567.89,12.50,{"e":1e3}]'
    sections = f'"common":{{"mid":"m",{numbers_json}}},"page":{{{numbers_json}}},"err":{{{numbers_json}}},"ts":1,"price":12.50'
    inputs.send(
        "topic_log",
        f'{{{sections},"displays":[{{{numbers_json}}}],"actions":[{{{numbers_json}}}]}}',
    )
    inputs.send("topic_log", f'{{{sections},"start":{{{numbers_json}}}}}')
    run_traffic_split(active_warehouse := warehouse())
    for kind, spec in FACT_SPECS.items():
        stored_rows = set(
            collect_sorted_rows(
                active_warehouse.table(spec.table).read(), "common", kind
            )
        )
        assert stored_rows == {(f'{{"mid":"m",{numbers_json}}}', f"{{{numbers_json}}}")}
    assert collect_sorted_rows(
        active_warehouse.table(FACT_SPECS["page"].table).read(), "extra"
    ) == [({"price": "12.50"},)]


def test_compaction_preserves_facts_and_writes_one_file_per_day(spark, sample_dir):
    aggregates_sql = (
        "count(*), count(distinct seq), count(distinct mid), min(seq), max(seq), 1"
    )
    data_dir = sample_dir("sf0.001")
    date_sql = "epoch_ms(ts + 28800000)::date"
    expected_rows = query_expected_rows(
        data_dir,
        "dwd_traffic_split",
        f"kind, {date_sql}, {aggregates_sql}",
        "group by 1, 2",
    )
    assert_same_rows(traffic_facts_compaction(spark, data_dir).collect(), expected_rows)


def test_first_visit_dates_persist_across_restarts(inputs, warehouse):
    inputs.send("topic_log", view("new", is_new="1"), view("old", is_new="0"))
    run_traffic_split(warehouse(), ["page"])
    inputs.send(
        "topic_log",
        view("new", is_new="1"),
        view("old", is_new="1"),
        view("new", NOON_MS + DAY_MS, is_new=1),
    )
    run_traffic_split(active_warehouse := warehouse(), ["page"])
    facts = (
        active_warehouse.table(FACT_SPECS["page"].table).read().orderBy("seq").collect()
    )
    assert (
        [fact.is_new for fact in facts]
        == [json.loads(fact.common)["is_new"] for fact in facts]
        == list("10100")
    )


def test_deduplicate_daily_emits_each_key_once_per_day_and_evicts_expired_state(
    spark, inputs, warehouse
):
    def send_and_deduplicate(*views):
        inputs.send("topic_log", *views)
        with configured(
            spark,
            {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"},
        ):
            active_warehouse = warehouse(RunMode.CATCH_UP)
        stream = PAGE_VIEWS.select(
            active_warehouse.inputs.stream("topic_log"), "mid", "millis"
        )
        deduplicate_daily(
            active_warehouse, "job", active_warehouse.watermarked(stream), ["mid"]
        )
        first_views_df = spark.read.parquet(
            f"{active_warehouse.progress.path}/job/firsts"
        )
        state_row_count = (
            active_warehouse.queries[0].lastProgress.stateOperators[0].numRowsTotal
        )
        return (
            collect_sorted_rows(first_views_df, "mid", f"millis - {NOON_MS}"),
            state_row_count,
        )

    assert send_and_deduplicate(
        view("a", NOON_MS + 2), view("a", NOON_MS + 1), view("b")
    ) == ([("a", 1), ("b", 0)], 2)
    assert send_and_deduplicate(view("a"), view("a", NOON_MS + DAY_MS)) == (
        [("a", 1), ("a", DAY_MS), ("b", 0)],
        3,
    )
    assert send_and_deduplicate(view("a", NOON_MS + DAY_MS)) == (
        [("a", 1), ("a", DAY_MS), ("b", 0)],
        1,
    )


def test_reload_overwrites_only_affected_date_partitions(spark, inputs, tmp_path):
    inputs.send(
        "topic_log",
        view("a"),
        view("a", NOON_MS + DAY_MS),
        view("a", NOON_MS + DAY_MS),
        view("b", NOON_MS + DAY_MS),
    )
    messages_df = Inputs(spark, inputs.path).table("topic_log")
    unaffected_partition = tmp_path / "daily_traffic" / "dt=2024-03-01"
    load_daily_traffic(messages_df.where("seq <= 2"), 1, str(tmp_path))
    original_files = set(unaffected_partition.iterdir())
    for _ in range(2):
        summary_df = load_daily_traffic(messages_df.where("seq > 2"), 2, str(tmp_path))
        assert collect_sorted_rows(
            summary_df, "day(dt)", "pv_ct", "uv_ct", "load_no"
        ) == [(1, 1, 1, 1), (2, 3, 2, 2)]
    assert set(unaffected_partition.iterdir()) == original_files


def test_rolling_visitors_are_close_to_exact_counts(spark, data_dir):
    views = query_expected_rows(data_dir, "page_views", "dt, ch, mid")
    estimates = approx_rolling_visitors(spark, data_dir).collect()
    assert {(row.dt, row.ch): row.pv_ct for row in estimates} == Counter(
        (dt, ch) for dt, ch, _ in views
    )
    distinct_visits = set(views)
    for row in estimates:
        for days in (1, 7, 30):
            exact_count = len(
                {
                    mid
                    for dt, ch, mid in distinct_visits
                    if ch == row.ch and 0 <= (row.dt - dt).days < days
                }
            )
            assert row[f"uv_{days}d"] == pytest.approx(exact_count, rel=0.05, abs=3)


def _assert_quantiles(row, values, percentiles):
    for percentile in percentiles:
        estimate = row[f"p{percentile}_ms"]
        assert estimate in values
        assert (
            sum(value < estimate for value in values) / len(values)
            <= percentile / 100 + 0.005
        )
        assert (
            sum(value <= estimate for value in values) / len(values)
            >= percentile / 100 - 0.005
        )


def test_dwell_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    expected_groups = query_expected_rows(
        data_dir,
        "page_views",
        "row(page_id, vc), list(during_time)",
        "where during_time >= 0 group by 1",
    )
    actual_by_key = {
        (row.page_id, row.vc): row
        for row in approx_dwell_quantiles(spark, data_dir).collect()
    }
    assert len(actual_by_key) == len(expected_groups)
    for group_key, dwell_times in expected_groups:
        assert actual_by_key[group_key].view_ct == len(dwell_times)
        _assert_quantiles(actual_by_key[group_key], dwell_times, (50, 90, 99))


def test_arrival_lag_counts_are_exact_and_quantiles_are_within_tolerance(
    spark, data_dir
):
    actual_by_key = {
        (row.log_name, row.dt): row
        for row in approx_arrival_lag(spark, data_dir).collect()
    }
    for log_name, table_prefix, ms_per_ts_unit in [
        ("topic_log", "log", 1),
        ("topic_db", "change", 1000),
        ("order_line_log", "line", 1000),
    ]:
        columns = f"epoch_ms(epoch_ms(arrived_at) + 28800000)::date, list(epoch_ms(arrived_at) - ts * {ms_per_ts_unit})"
        for day, lags in query_expected_rows(
            data_dir,
            f"{table_prefix}_messages",
            columns,
            "where ts is not null group by 1",
        ):
            row = actual_by_key.pop((log_name, day))
            assert (row.record_ct, row.over_5s_ct, row.max_ms) == (
                len(lags),
                sum(lag > 5000 for lag in lags),
                max(lags),
            )
            _assert_quantiles(row, lags, (50, 95, 99))
    assert not actual_by_key
