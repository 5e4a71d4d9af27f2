"""End-to-end pipelines for daily dashboards, in which each warehouse layer reads the previous layer's output."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate, integer_sum, money_sum
from tallyhouse.operators.joins import DimensionLookup, enrich
from tallyhouse.plans.dimensions.products import dim_sku_merge
from tallyhouse.plans.trade.carts import CART_FACTS
from tallyhouse.plans.trade.orders import ORDER_FACTS, run_order_detail
from tallyhouse.plans.trade.payments import PAID_FACTS, run_payment_success
from tallyhouse.plans.trade.reversals import REVERSAL_FACTS
from tallyhouse.plans.traffic.facts import FACT_SPECS, run_traffic_split
from tallyhouse.plans.warehouse.jobs import JOBS, run_jobs
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.batch_tables import TableSpec
from tallyhouse.sinks.folders import resolve_output_folder
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources import lookups
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.warehouse import Warehouse, finished

_TRAFFIC_MEASURES = {
    "dws_traffic_window": (
        "pv_ct",
        "uv_ct",
        "if(is_new = '1', uv_ct, 0) as new_uv_ct",
        "sv_ct",
        "dur_sum",
    ),
    "dws_home_detail_window": ("home_uv_ct", "good_detail_uv_ct"),
    "dws_user_login_window": ("uu_ct", "back_ct"),
    "dws_keyword_window": ("keyword_count",),
}


def traffic_layers_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build page facts and four windowed summaries from the raw logs, and return one row of traffic metrics per day."""
    warehouse = finished(
        spark,
        data_dir,
        output_dir,
        partial(run_traffic_split, kinds=["page"]),
        partial(run_jobs, names=_TRAFFIC_MEASURES),
    )
    summaries = (
        JOBS[job].written(warehouse).selectExpr("date(cur_date) as dt", *measures)
        for job, measures in _TRAFFIC_MEASURES.items()
    )
    windows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return aggregate(
        windows,
        ["dt"],
        **{measure: integer_sum(measure) for measure in windows.drop("dt").columns},
    )


def trade_layers_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SKU dimension and the order and payment facts from CDC events, then write daily sales per brand."""
    output_path = resolve_output_folder(spark, output_dir).path
    sku_dim, warehouse = run_concurrently(
        spark,
        lambda: dim_sku_merge(spark, data_dir, output_path, instalments=1),
        lambda: finished(
            spark, data_dir, output_path, run_order_detail, run_payment_success
        ),
    )
    order_lines = enrich(
        warehouse.table(ORDER_FACTS).read(),
        DimensionLookup(warehouse.table(PAID_FACTS).read(), "id", ["true as is_paid"]),
        DimensionLookup(sku_dim, "sku_id", ["tm_id as trademark_id"]),
    )
    daily_sales = aggregate(
        order_lines.selectExpr(
            "*", f"{warehouse.settings.clock.day('ts * 1000')} as dt"
        ),
        ["dt", "trademark_id"],
        line_ct="count(*)",
        order_ct="count(distinct order_id)",
        order_amount=money_sum("split_total_amount"),
        paid_amount=money_sum("if(is_paid, split_total_amount, null)"),
    )
    brand_sales = enrich(daily_sales, lookups.trademark_name(warehouse.lookups)).select(
        "dt",
        "trademark_id",
        "trademark_name",
        "line_ct",
        "order_ct",
        "order_amount",
        "paid_amount",
    )
    return write_table(brand_sales, output_path, "daily_brand_sales")


def build_daily_sku_metrics(warehouse: Warehouse) -> DataFrame:
    """Aggregate the fact tables into daily SKU funnel metrics, from impressions to sales net of reversals."""

    def read_traffic_facts(
        kind: str, condition: str, visitor_expr: str = "null"
    ) -> DataFrame:
        facts = (
            warehouse.table(FACT_SPECS[kind].table)
            .read()
            .where(f"item_type = 'sku_id' and {condition}")
        )
        party_expr = f"string({visitor_expr}) as party"
        return facts.selectExpr(
            "dt", "item as sku_id", f"'{kind}' as kind", party_expr, "null as amount"
        )

    def read_trade_facts(
        spec: TableSpec, kind_expr: str, order_id_expr: str, amount_expr: str
    ) -> DataFrame:
        date_expr = warehouse.settings.clock.day("ts * 1000")
        return (
            warehouse.table(spec)
            .read()
            .selectExpr(
                date_expr, "sku_id", kind_expr, f"string({order_id_expr})", amount_expr
            )
        )

    fact_dfs = [
        read_traffic_facts("display", "true"),
        read_traffic_facts("page", "page_id = 'good_detail'", visitor_expr="mid"),
        read_traffic_facts("action", "action_id = 'favor_add'"),
        read_trade_facts(CART_FACTS, "'cart'", "null", "null"),
        read_trade_facts(ORDER_FACTS, "'order'", "order_id", "split_total_amount"),
        read_trade_facts(REVERSAL_FACTS, "kind", "null", "amount"),
    ]
    valid_facts = reduce(DataFrame.union, fact_dfs).dropna(subset=["dt", "sku_id"])
    preaggregated = aggregate(
        valid_facts,
        ["dt", "sku_id", "kind", "party"],
        facts="count(*)",
        amount=money_sum("amount"),
    )
    amount_exprs = {
        f"{kind}_amount": money_sum(f"if(kind = '{kind}', amount, 0)")
        for kind in ("order", "cancel", "refund")
    }
    metrics = aggregate(
        preaggregated,
        ["dt", "sku_id"],
        display_ct="sum(if(kind = 'display', facts, 0))",
        view_ct="sum(if(kind = 'page', facts, 0))",
        device_ct="count_if(kind = 'page')",
        favor_ct="sum(if(kind = 'action', facts, 0))",
        cart_add_ct="sum(if(kind = 'cart', facts, 0))",
        order_ct="count_if(kind = 'order')",
        **amount_exprs,
    ).selectExpr("*", "order_amount - cancel_amount - refund_amount as net_amount")
    enriched = enrich(metrics, lookups.sku_lookup(warehouse.lookups, "sku_name"))
    return enriched.select("dt", "sku_id", "sku_name", *metrics.columns[2:])


def sku_daily_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the traffic and trade facts from both raw logs, then write the daily SKU metrics table."""
    warehouse = Warehouse(Inputs(spark, data_dir), output_dir)
    run_jobs(
        warehouse,
        ["dwd_traffic_split", "dwd_cart_add", "dwd_order_detail", "dwd_order_reversal"],
    )
    return write_table(
        build_daily_sku_metrics(warehouse),
        warehouse.output.path,
        "sku_daily_board",
        ["dt"],
    )
