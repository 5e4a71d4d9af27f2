"""User journeys from browsing to purchase, combining the behaviour log and the change log."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.clock import DAY_SECONDS
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import join_as_of
from tallyhouse.operators.latest import first_row_per_key
from tallyhouse.sources.behaviour import PAGE_VIEWS, SEARCHES
from tallyhouse.sources.changes import (
    IS_CART_ADD,
    IS_PAYMENT,
    PLACED_ORDERS,
    filter_changes,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.records import RecordSpec

_BROWSING_STEPS = {"home": "page_id = 'home'", "detail": "page_id = 'good_detail'"}
_BUYING_STEPS = {
    "cart": IS_CART_ADD,
    "order": "source_table = 'order_info' and change_type = 'insert'",
    "pay": IS_PAYMENT,
}


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who reach each funnel step in sequence on the same day: home, product, cart, order and payment."""
    inputs = Inputs(spark, data_dir)
    steps = [*_BROWSING_STEPS, *_BUYING_STEPS]

    def select_events(
        spec: RecordSpec, user_col: str, conditions: dict[str, str]
    ) -> DataFrame:
        step_expr = (
            "case "
            + " ".join(
                f"when {condition} then '{name}'"
                for name, condition in conditions.items()
            )
            + " end"
        )
        events = inputs.select(
            spec,
            f"{user_col} as user_id",
            "dt",
            "millis div 1000 as second",
            f"{step_expr} as step",
        )
        return events.dropna()

    buying_spec = filter_changes(
        "cart_info", "order_info", "payment_info", types=["insert", "update"]
    )
    # Each collected set is bounded by the number of seconds in a day, even for very active users.
    user_days = aggregate(
        select_events(PAGE_VIEWS, "uid", _BROWSING_STEPS).union(
            select_events(buying_spec, "user_id", _BUYING_STEPS)
        ),
        ["user_id", "dt"],
        home_at="min(if(step = 'home', second, null))",
        **{
            f"{step}_seconds": f"collect_set(if(step = '{step}', second, null))"
            for step in steps[1:]
        },
    ).where("home_at is not null")
    for prev_step, step in pairwise(steps):
        user_days = user_days.withColumn(
            f"{step}_at",
            expr(f"array_min(filter({step}_seconds, s -> s >= {prev_step}_at))"),
        )
    return aggregate(
        user_days, ["dt"], **{f"{step}_ct": f"count({step}_at)" for step in steps}
    )


def order_search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the user's last search in the preceding 24 hours, if any."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.select(
        PLACED_ORDERS,
        "id as order_id",
        "user_id",
        "total_amount",
        "ts as second",
        "seq",
    )
    searches = inputs.select(
        SEARCHES, "uid as user_id", "ts div 1000 as second", "ts", "seq", "item", "ch"
    )
    last_search_per_second = aggregate(
        searches, ["user_id", "second"], last="max(struct(ts, seq, item, ch))"
    )
    attributed_orders = join_as_of(
        first_row_per_key(orders, ["order_id"], ["seq"]),
        last_search_per_second.select("user_id", "second", "last.*"),
        ["user_id"],
        "second",
        "search",
    ).withColumn(
        "search", expr(f"if(second - search.second <= {DAY_SECONDS}, search, null)")
    )
    return attributed_orders.selectExpr(
        "order_id",
        "user_id",
        "second as order_ts",
        "total_amount",
        "search.item as phrase",
        "search.ts as search_ts",
        "search.ch",
    )
