"""Session and navigation path reports. Redelivered log records are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.json_fields import as_integer
from tallyhouse.operators.aggregates import aggregate, integer_sum
from tallyhouse.operators.markov import absorption_probabilities
from tallyhouse.operators.ordered import (
    lead_value,
    with_running_values,
    first_value,
    max_before,
    running_row_number,
    running_sum,
)
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.behaviour import (
    EVENT_ORDER,
    PAGE_VIEWS,
    SESSION_KEY,
    SESSION_VIEWS,
)
from tallyhouse.sources.inputs import Inputs


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's views at entry pages; return each session's length, dwell time, entry and exit page."""
    views = Inputs(spark, data_dir).select_once(
        PAGE_VIEWS,
        "mid",
        "ts",
        "page_id",
        "during_time",
        "last_page_id is null as is_entry",
    )
    sessionized = with_running_values(
        views,
        ["mid"],
        EVENT_ORDER,
        entries=running_sum("int(is_entry)"),
        began_at_entry=first_value("is_entry"),
    ).selectExpr("*", "entries + if(began_at_entry, 0, 1) as session_no")
    return aggregate(
        sessionized,
        ["mid", "session_no"],
        start_ts="min(ts)",
        end_ts="max(ts)",
        entry_page="min_by(page_id, struct(ts, seq))",
        exit_page="max_by(page_id, struct(ts, seq))",
        pv_ct="count(*)",
        dur_sum=integer_sum("during_time"),
    )


def channel_session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, page depth, dwell time and bounces by the day and channel of each session's first view."""
    views = Inputs(spark, data_dir).select_once(
        SESSION_VIEWS, *SESSION_KEY, "ts", "dt", "ch", "during_time"
    )
    sessions = aggregate(
        views,
        SESSION_KEY,
        opening="min(struct(ts, seq, dt, ch))",
        pages="count(*)",
        dwell="sum(double(during_time))",
    )
    return aggregate(
        sessions,
        ["opening.dt", "opening.ch"],
        session_ct="count(*)",
        device_ct="count(distinct mid)",
        bounce_ct="count_if(pages = 1)",
        avg_pages="avg(pages)",
        avg_dur_ms="avg(coalesce(dwell, 0))",
        bounce_rate="count_if(pages = 1) / count(*)",
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page transitions at each session step, for a path diagram; a null ``to_page`` marks a session exit."""
    views = Inputs(spark, data_dir).select_once(
        SESSION_VIEWS.having("page_id"), *SESSION_KEY, "ts", "page_id"
    )
    transitions = with_running_values(
        views,
        SESSION_KEY,
        EVENT_ORDER,
        step=running_row_number(),
        to_page=lead_value("page_id"),
    ).selectExpr("int(step) as step_no", "page_id as from_page", "to_page")
    counts = aggregate(transitions, transitions.columns, move_ct="count(*)")
    return counts.selectExpr(
        "*", "move_ct / sum(move_ct) over (partition by step_no, from_page) as share"
    )


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate per page and position; a click means the displayed product is the next page viewed."""
    views = Inputs(spark, data_dir).select_once(
        SESSION_VIEWS,
        *SESSION_KEY,
        "ts",
        "page_id",
        "if(page_id = 'good_detail', item, null) as opened",
        "filter(display_items, shown -> shown.item_type = 'sku_id' and shown.item is not null) as impressions",
    )
    impressions = (
        with_running_values(
            views, SESSION_KEY, EVENT_ORDER, opened_next=lead_value("opened")
        )
        .selectExpr("page_id", "opened_next", "inline(impressions)")
        .selectExpr(
            "page_id",
            f"{as_integer('pos_id')} as pos_id",
            "item <=> opened_next as clicked",
        )
    )
    counts = aggregate(
        impressions,
        ["page_id", "pos_id"],
        impression_ct="count(*)",
        click_ct="count_if(clicked)",
    )
    return counts.selectExpr("*", "click_ct / impression_ct as click_rate")


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventually reaching payment from each page, using a Markov chain of transitions."""
    views = Inputs(spark, data_dir).select_once(
        SESSION_VIEWS.having("page_id"), *SESSION_KEY, "ts", "page_id as source"
    )
    steps = with_running_values(
        views,
        SESSION_KEY,
        EVENT_ORDER,
        target=lead_value("source"),
        paid=max_before("source = 'payment'"),
    )
    transitions = materialize(
        aggregate(
            steps.where("paid is not true"), ["source", "target"], weight="count(*)"
        )
    )
    return (
        aggregate(transitions, ["source"], view_ct="sum(weight)")
        .withColumnRenamed("source", "node")
        .join(absorption_probabilities(transitions, "payment"), "node")
        .selectExpr("node as page_id", "view_ct", "chance")
    )
