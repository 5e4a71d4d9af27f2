"""Sales reports over the order line changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, expr

from tallyhouse.operators.aggregates import (
    aggregate,
    integer_sum,
    money_sum,
    top_n_per_key,
)
from tallyhouse.operators.deltas import amount_deltas
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import enrich
from tallyhouse.operators.windows import label_windows, window_totals
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources import lookups
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.order_lines import LINE_VERSIONS, LIST_VALUE, get_current_lines

ROLLING_DAYS = (1, 7, 30)

# Minimum support: an itemset must appear in at least one in this many baskets, and in at least MIN_BASKETS.
BASKETS_PER_OCCURRENCE = 10_000
MIN_BASKETS = 3


def sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per window, plus cumulative revenue and buyers since midnight, for the live sales dashboard.

    The running sums operate on pre-aggregated windows, so the number of rows per day is bounded.
    """
    versions = Inputs(spark, data_dir).select(
        LINE_VERSIONS, "id", "millis", "seq", "user_id", "split_total_amount as amount"
    )
    deltas = amount_deltas(versions, "id", ["millis", "seq"], ["amount"])
    per_buyer = label_windows(
        window_totals(deltas, ["user_id"], sums={"amount": "amount"})
    ).selectExpr(
        "*",
        "user_id is not null and stt = min(stt) over (partition by cur_date, user_id) as is_first",
    )
    per_window = aggregate(
        per_buyer,
        ["stt", "edt", "cur_date"],
        order_amount="sum(amount)",
        new_buyers="count_if(is_first)",
    )
    day_to_date_window = (
        "over (partition by cur_date order by stt rows unbounded preceding)"
    )
    return per_window.selectExpr(
        "*",
        f"sum(order_amount) {day_to_date_window} as day_amount",
        f"sum(new_buyers) {day_to_date_window} as day_buyer_ct",
    ).drop("new_buyers")


def sales_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lines, orders, buyers and revenue over the category hierarchy; ``depth`` 0 is the grand total."""
    inputs = Inputs(spark, data_dir)
    levels = ["category1_id", "category2_id", "category3_id"]
    lines = enrich(
        get_current_lines(
            inputs, "sku_id", "order_id", "user_id", "split_total_amount"
        ),
        lookups.sku_lookup(inputs, "category3_id"),
        lookups.category(inputs, 3),
        lookups.category(inputs, 2),
    )
    totals = lines.rollup(*levels).agg(
        expr("3 - bit_count(grouping_id()) as depth"),
        expr("count(*) as line_ct"),
        expr("count(distinct order_id) as order_ct"),
        expr("count(distinct user_id) as buyer_ct"),
        expr(f"{money_sum('split_total_amount')} as order_amount"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def sku_top_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` SKUs by revenue for each day and leaf category."""
    inputs = Inputs(spark, data_dir)
    lines = get_current_lines(
        inputs, "dt", "sku_id", "sku_num", "split_total_amount"
    ).dropna(subset=["dt", "sku_id"])
    daily_sales = aggregate(
        lines,
        ["dt", "sku_id"],
        order_amount=money_sum("split_total_amount"),
        unit_ct=integer_sum("sku_num"),
    )
    enriched = enrich(
        daily_sales, lookups.sku_lookup(inputs, "sku_name", "category3_id")
    )
    top_skus = top_n_per_key(
        enriched, ["dt", "category3_id"], "order_amount desc, sku_id", top_n
    )
    return top_skus.select(
        "dt", "category3_id", "rnk", "sku_id", "sku_name", "order_amount", "unit_ct"
    )


def province_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1, 7 and 30-day orders, buyers and revenue per province for every day with sales.

    Each order or buyer is counted once per period, on its latest active day: a day counts only until the next one.
    This allows lines to be pre-aggregated by day and gap before they are exploded across the report dates.
    """
    inputs = Inputs(spark, data_dir)
    max_days = max(ROLLING_DAYS)
    lines = get_current_lines(
        inputs, "dt", "province_id", "order_id", "user_id", "split_total_amount"
    )
    unpivoted = lines.dropna(subset=["dt", "province_id"]).selectExpr(
        "dt",
        "province_id",
        "stack(2, 'order', order_id, split_total_amount, 'buyer', user_id, null) as (kind, id, amount)",
    )
    active_days = aggregate(
        unpivoted, ["province_id", "kind", "id", "dt"], amount="sum(amount)"
    ).selectExpr(
        "*",
        f"least(datediff(lead(dt) over (partition by province_id, kind, id order by dt), dt), {max_days}) as gap",
    )
    exploded = (
        aggregate(
            active_days,
            ["province_id", "kind", "dt", "gap"],
            id_ct="count(id)",
            amount="sum(amount)",
        )
        .selectExpr("*", f"explode(array{ROLLING_DAYS}) as recent_days")
        .selectExpr("*", "explode(sequence(0, recent_days - 1)) as age")
        .withColumn("dt", date_add("dt", "age"))
    )
    rolling_totals = aggregate(
        exploded,
        ["dt", "recent_days", "province_id"],
        **{
            f"{kind}_ct": f"sum(if(kind = '{kind}' and age < gap, id_ct, 0))"
            for kind in ("order", "buyer")
        },
        order_amount=money_sum("amount"),
        sold_that_day="bool_or(age = 0)",
    )
    flagged_totals = rolling_totals.selectExpr(
        "*", "bool_or(sold_that_day) over (partition by dt) as is_report_day"
    )
    return enrich(
        flagged_totals.where("is_report_day"), lookups.province_name(inputs)
    ).select(
        "dt",
        "recent_days",
        "province_id",
        "province_name",
        "order_ct",
        "buyer_ct",
        "order_amount",
    )


def trademark_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's repurchase rate: the share of its buyers who bought it in more than one order."""
    inputs = Inputs(spark, data_dir)
    lines = enrich(
        get_current_lines(inputs, "sku_id", "user_id", "order_id"),
        lookups.sku_lookup(inputs, "tm_id as trademark_id"),
    )
    buyers = aggregate(
        lines.dropna(),
        ["trademark_id", "user_id"],
        came_back="min(order_id) != max(order_id)",
    )
    brands = aggregate(
        buyers,
        ["trademark_id"],
        buyer_ct="count(*)",
        repeat_buyer_ct="count_if(came_back)",
    )
    return enrich(brands, lookups.trademark_name(inputs)).selectExpr(
        "trademark_id",
        "trademark_name",
        "buyer_ct",
        "repeat_buyer_ct",
        "repeat_buyer_ct / buyer_ct as repurchase_rate",
    )


def promotion_subsidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and the subsidy rate (discount as a share of list value) for each activity and coupon."""
    lines = get_current_lines(
        Inputs(spark, data_dir),
        *"order_id activity_id split_activity_amount coupon_id split_coupon_amount".split(),
        f"{LIST_VALUE} as list_value",
    )
    promotions = lines.selectExpr(
        "order_id",
        "list_value",
        "stack(2, 'activity', activity_id, split_activity_amount, 'coupon', coupon_id, split_coupon_amount) "
        "as (promo_kind, promo_id, reduction)",
    )
    totals = aggregate(
        promotions.where("promo_id is not null"),
        ["promo_kind", "promo_id"],
        line_ct="count(*)",
        order_ct="count(distinct order_id)",
        original_amount=money_sum("list_value"),
        reduce_amount=money_sum("reduction"),
    )
    return totals.selectExpr(
        "*",
        "try_divide(double(reduce_amount), double(original_amount)) as subsidy_rate",
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of SKUs ordered together, with their order count and lift."""
    lines = get_current_lines(
        Inputs(spark, data_dir), "order_id as basket", "sku_id as item"
    )
    basket_items = materialize(lines.select("basket", "item").dropna().distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(MIN_BASKETS, -(-basket_count // BASKETS_PER_OCCURRENCE))
    return frequent_itemsets(basket_items, min_count).selectExpr(
        "array_join(sort_array(items.item), ',') as sku_ids",
        "size(items) as sku_ct",
        "basket_ct as order_ct",
        f"aggregate(items, basket_ct / {basket_count}, (lift, sku) -> lift * {basket_count} / sku.support) as lift",
    )
