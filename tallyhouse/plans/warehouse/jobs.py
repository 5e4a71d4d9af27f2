"""Streaming job registry and dependency-aware job runner."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.dimensions import products, routing, sync
from tallyhouse.plans.search import keywords
from tallyhouse.plans.trade import carts, chains, comments, orders, payments, reversals
from tallyhouse.plans.trade import summaries as sales
from tallyhouse.plans.traffic import facts, monitors
from tallyhouse.plans.traffic import summaries as traffic
from tallyhouse.plans.users import logins, registrations
from tallyhouse.sinks.batch_tables import TableSpec
from tallyhouse.sinks.compaction import compact_tables
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.warehouse import Warehouse


@dataclass(frozen=True)
class Job:
    """A streaming job with its output and upstream dependencies."""

    run: Callable[[Warehouse], None]
    output: TableSpec | Callable[[Warehouse], DataFrame]
    after: tuple[str, ...] = ()

    def written(self, warehouse: Warehouse) -> DataFrame:
        return (
            self.output(warehouse)
            if callable(self.output)
            else warehouse.table(self.output).read()
        )


_PAGE_FACT_DEPS = ("dwd_traffic_split",)
_ENRICHED_ORDER_DEPS = ("dim_sync", "dwd_order_detail")

# Dimensions (dim), cleaned detail facts (dwd) and windowed summaries (dws), in dependency order.
LAYER_JOBS = {
    "dim_sync": Job(sync.run_dimension_sync, sync.dimension_cells),
    "dwd_traffic_split": Job(facts.run_traffic_split, facts.traffic_fact_index),
    "dwd_routed_facts": Job(routing.run_fact_routing, routing.routed_fields),
    "dwd_comment_info": Job(comments.run_comment_facts, comments.COMMENT_FACTS),
    "dwd_cart_add": Job(carts.run_cart_add, carts.CART_FACTS),
    "dwd_order_detail": Job(orders.run_order_detail, orders.ORDER_FACTS),
    "dwd_payment_success": Job(
        payments.run_payment_success, payments.PAID_FACTS, ("dwd_order_detail",)
    ),
    "dws_keyword_window": Job(
        keywords.run_keyword_window, keywords.KEYWORDS.table, _PAGE_FACT_DEPS
    ),
    "dws_traffic_window": Job(
        traffic.run_traffic_window, traffic.TRAFFIC.table, _PAGE_FACT_DEPS
    ),
    "dws_home_detail_window": Job(
        traffic.run_home_detail_window, traffic.HOME_DETAIL.table, _PAGE_FACT_DEPS
    ),
    "dws_user_login_window": Job(
        logins.run_login_window, logins.LOGINS.table, _PAGE_FACT_DEPS
    ),
    "dws_user_register_window": Job(
        registrations.run_register_window,
        registrations.REGISTRATIONS.table,
        ("dwd_routed_facts",),
    ),
    "dws_cart_add_uu_window": Job(
        carts.run_cart_user_window, carts.CART_USERS.table, ("dwd_cart_add",)
    ),
    "dws_sku_order_window": Job(sales.run_sku_order_window, sales.SKU_SALES.table),
    "dws_province_order_window": Job(
        sales.run_province_order_window, sales.PROVINCE_SALES.table
    ),
}

# Adds optional streaming jobs, which run only when requested by name.
JOBS = {
    **LAYER_JOBS,
    "distinct_logs": Job(monitors.run_log_dedup, monitors.DISTINCT_LOGS),
    "visits": Job(monitors.run_idle_sessions, monitors.VISITS),
    "trending_skus": Job(monitors.run_trending_skus, monitors.TRENDING.table),
    "device_bursts": Job(monitors.run_device_bursts, monitors.BURSTS.table),
    "view_window": Job(monitors.run_view_window, monitors.VIEW_COUNTS.table),
    "visitor_window": Job(traffic.run_visitor_window, traffic.VISITORS),
    "lines_live_sku": Job(products.run_live_sku_enrichment, products.ENRICHED_LINES),
    "open_carts": Job(carts.run_open_carts, carts.OPEN_CARTS),
    "unpaid_orders": Job(payments.run_unpaid_alerts, payments.UNPAID_ALERTS),
    "province_totals": Job(sales.run_province_totals, sales.PROVINCE_TOTALS),
    "dwd_order_reversal": Job(
        reversals.run_order_reversals, reversals.REVERSAL_FACTS, ("dwd_order_detail",)
    ),
    "trade_chain_sku_window": Job(
        chains.run_chain_sku_window, chains.CHAIN_SKU_SALES, _ENRICHED_ORDER_DEPS
    ),
    "trade_chain_province_window": Job(
        chains.run_chain_province_window,
        chains.CHAIN_PROVINCE_SALES,
        _ENRICHED_ORDER_DEPS,
    ),
}


def with_dependencies(names: Iterable[str]) -> set[str]:
    return {
        required_job for name in names for required_job in (name, *JOBS[name].after)
    }


def run_jobs(warehouse: Warehouse, names: Iterable[str] = tuple(LAYER_JOBS)) -> None:
    """Run the named jobs concurrently, each waiting for any of its dependencies that are also in ``names``.

    The dimension sync job counts as a dependency when the warehouse uses synced lookups.
    """
    selected_jobs = {name: JOBS[name] for name in names}
    futures: dict[str, Future] = {}

    def run_after_upstream(job: Job, upstream_futures: list[Future]) -> None:
        for upstream in upstream_futures:
            upstream.result()
        job.run(warehouse)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        for name in (name for name in JOBS if name in selected_jobs):
            dependencies = {
                *selected_jobs[name].after,
                *([sync.SYNC_JOB] if warehouse.synced_lookups else []),
            }
            upstream_futures = [
                futures[dependency] for dependency in dependencies & futures.keys()
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(run_after_upstream),
                selected_jobs[name],
                upstream_futures,
            )
    for future in futures.values():
        future.result()


def compact_summaries(
    warehouse: Warehouse, names: Iterable[str] = tuple(LAYER_JOBS)
) -> list[str]:
    """Compact the closed windows in these jobs' summary tables from per-micro-batch folders into daily files.

    Open windows remain in the checkpointed state, and a serving database reloads the compacted days on its next load.
    Returns the paths of superseded folders that still exist.
    """
    outputs = [JOBS[name].output for name in names]
    summary_specs = [
        spec
        for spec in outputs
        if isinstance(spec, TableSpec) and spec.window and not spec.key
    ]
    return compact_tables(
        warehouse.spark, [warehouse.table(spec) for spec in summary_specs]
    )


def count_output_rows(
    warehouse: Warehouse, names: Iterable[str] = tuple(LAYER_JOBS)
) -> DataFrame:
    """Return each job's output row count."""
    counts = (
        JOBS[name]
        .written(warehouse)
        .selectExpr(f"'{name}' as job", "count(*) as row_ct")
        for name in names
    )
    return reduce(DataFrame.union, counts)


def warehouse_run_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Build every warehouse layer from all available input and return each job's row count."""
    warehouse = Warehouse(Inputs(spark, data_dir), output_dir, progress_dir)
    run_jobs(warehouse)
    return count_output_rows(warehouse).selectExpr(
        "job", "left(job, 3) as layer", "row_ct"
    )
