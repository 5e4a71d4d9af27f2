"""Visitor models: session conversion, user retention and traffic forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.clock import DAY_MS, HOUR_MS
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.ordered import with_running_values, running_row_number
from tallyhouse.plans.models.training import TRAINING_END, fit_predict_probability
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.behaviour import (
    EVENT_ORDER,
    PAGE_VIEWS,
    SESSION_KEY,
    SESSION_VIEWS,
)
from tallyhouse.sources.inputs import Inputs

NUM_INITIAL_VIEWS = 3
RETURN_DAYS = 7
FORECAST_HOURS = 7 * 24
# The forecast uses the full history, with daily weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 28


def learn_session_conversion(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict the probability that each post-cutoff session reaches payment, using only its first three views."""
    inputs = Inputs(spark, data_dir)
    views = inputs.select_once(
        SESSION_VIEWS,
        *SESSION_KEY,
        *"ts page_id ch is_new".split(),
        "uid is not null as signed_in",
        "ln(1 + double(greatest(during_time, 0))) as dwell",
        "array_join(sort_array(array_distinct(action_items.action_id)), ' ') as action",
    )
    features = {
        f"{column}_{step}": f"max(if(step = {step}, {column}, null))"
        for step in range(1, NUM_INITIAL_VIEWS + 1)
        for column in (
            "page_id",
            "signed_in",
            "dwell",
            "action",
            *(("ch", "is_new") if step == 1 else ()),
        )
    }
    sessions = aggregate(
        with_running_values(views, SESSION_KEY, EVENT_ORDER, step=running_row_number()),
        SESSION_KEY,
        start_ts="min(ts)",
        steps="count(*)",
        paid_at="min(if(page_id = 'payment', step, null))",
        **features,
    ).where(
        f"steps >= {NUM_INITIAL_VIEWS} and (paid_at is null or paid_at > {NUM_INITIAL_VIEWS})"
    )
    sessions = materialize(sessions.selectExpr("*", "paid_at is not null as converted"))
    before_cutoff = f"start_ts < {inputs.clock.millis_at(training_end)}"
    predictions = fit_predict_probability(
        sessions.where(before_cutoff),
        sessions.where(f"not {before_cutoff}"),
        list(features),
        "converted",
    )
    return predictions.select(*SESSION_KEY, "converted", "score")


def learn_user_return(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict each known user's probability of returning in the week after ``training_end``, with the actual outcome.

    The model trains on the same features computed one week earlier, whose labels are known by the cutoff.
    """
    inputs = Inputs(spark, data_dir)
    day_offset_expr = (
        f"floor((ts - {inputs.clock.millis_at(training_end)}) / {DAY_MS}) as day"
    )
    views = inputs.select(PAGE_VIEWS.having("uid"), "uid", day_offset_expr)
    daily_activity = materialize(aggregate(views, ["uid", "day"], views="count(*)"))
    features = {
        "absence": "ln(min(if(age > 0, age, null)))",
        "tenure": "ln(max(age))",
        "active_days": "ln(count_if(age > 0))",
        "recent_days": f"count_if(age between 1 and {RETURN_DAYS})",
        "page_views": "ln(sum(if(age > 0, views, 0)))",
    }

    def build_user_features(as_of_day: int) -> DataFrame:
        activity_with_age = daily_activity.selectExpr("*", f"{as_of_day} - day as age")
        users = aggregate(
            activity_with_age,
            ["uid"],
            returned=f"bool_or(-age between 0 and {RETURN_DAYS - 1})",
            **features,
        )
        return users.where("absence is not null")

    predictions = fit_predict_probability(
        build_user_features(-RETURN_DAYS),
        build_user_features(0),
        list(features),
        "returned",
    )
    return predictions.select("uid", "returned", "score")


def learn_traffic_forecast(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Return forecast and actual hourly page views per channel for the week after ``training_end``.

    The forecast is the shop's median traffic for that hour of day, which is robust to sale-day spikes, times the
    channel's share of all views. Both use every training day with traffic and weight recent days more heavily.
    """
    inputs = Inputs(spark, data_dir)
    cutoff_millis = inputs.clock.millis_at(training_end)
    views = inputs.select(
        PAGE_VIEWS.having("ch"),
        "ch",
        f"floor((ts - {cutoff_millis}) / {HOUR_MS}) as hour",
    )
    hourly_counts = materialize(aggregate(views, ["ch", "hour"], actual_ct="count(*)"))
    history = hourly_counts.where("hour < 0").selectExpr(
        "*", "pmod(hour, 24) as hour_of_day", "floor(hour / 24) as day"
    )
    last_day = history.selectExpr("coalesce(max(day), 0)").first()[0]
    history = history.selectExpr(
        "*", f"pow(0.5, ({last_day} - day) / {HALF_LIFE_DAYS}) as weight"
    )
    daily_totals = aggregate(history, ["day", "weight"], views="sum(actual_ct)")
    total_weight, total_weighted_views = daily_totals.selectExpr(
        "coalesce(sum(weight), 1)", "coalesce(sum(weight * views), 1)"
    ).first()

    # Weighted median: the highest count whose cumulative weight reaches half the total; hours without views count as 0.
    cumulative_weight = (
        "sum(weight) over (partition by hour_of_day order by views desc) as reached"
    )
    hourly_totals = aggregate(
        history, ["hour", "hour_of_day", "weight"], views="sum(actual_ct)"
    ).selectExpr("*", cumulative_weight)
    hourly_medians = aggregate(
        hourly_totals.where(f"reached >= {total_weight / 2!r}d"),
        ["hour_of_day"],
        typical="max(views)",
    )
    channel_shares = aggregate(
        history, ["ch"], share=f"sum(weight * actual_ct) / {total_weighted_views!r}d"
    )
    return (
        channel_shares.selectExpr(
            "*", f"explode(sequence(0L, {FORECAST_HOURS - 1})) as hour"
        )
        .selectExpr("*", "hour % 24 as hour_of_day")
        .join(hourly_medians, "hour_of_day", "left")
        .join(hourly_counts, ["ch", "hour"], "left")
        .selectExpr(
            "ch",
            f"{inputs.clock.text(f'{cutoff_millis} + hour * {HOUR_MS}')} as hour_start",
            "coalesce(actual_ct, 0) as actual_ct",
            "share * coalesce(typical, 0) as forecast_ct",
        )
    )
