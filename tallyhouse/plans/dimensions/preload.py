"""Bootstrap the routing jobs for a live shop from rule snapshots instead of replaying the full rule feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.routing import rule_versions
from tallyhouse.plans.dimensions.routing import ROUTED_FACTS, run_fact_routing
from tallyhouse.plans.dimensions.sync import SYNC_JOB, run_dimension_sync
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.folders import resolve_output_folder
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.rules import DIMENSION_RULES, FACT_RULES, RuleFeed, RuleSnapshot
from tallyhouse.streaming.rules import rule_history
from tallyhouse.streaming.warehouse import Warehouse


def get_active_rules(inputs: Inputs, feed: RuleFeed, as_of_millis: int) -> DataFrame:
    """Return one row per active rule, based on the feed events that arrived before ``as_of_millis``."""
    events = feed.events.select(
        inputs.table(feed.log).where(f"unix_millis(arrived_at) < {as_of_millis}"),
        *feed.columns,
    )
    return rule_versions(events, feed.key).where("next_seq is null").select(*feed.names)


def summarize_routing_outputs(warehouse: Warehouse) -> DataFrame:
    """Report row and non-null cell counts per sink table in the rules, and whether a preloaded rule targets it."""

    def summarize_layer(
        layer: str, job: str, feed: RuleFeed, df: DataFrame
    ) -> DataFrame:
        sink_tables = aggregate(
            rule_history(warehouse, job, feed).read(),
            ["sink_table"],
            preloaded="bool_or(op <=> 'r')",
        )
        non_null_count = "size(array_compact(map_values(cells)))"
        counts = aggregate(
            df, ["sink_table"], row_ct="count(*)", cell_ct=f"sum({non_null_count})"
        )
        return (
            sink_tables.join(counts, "sink_table", "left")
            .fillna(0)
            .selectExpr(f"'{layer}' as layer", "*")
        )

    facts = (
        warehouse.table(ROUTED_FACTS)
        .read()
        .selectExpr("*", "from_json(payload, 'map<string,string>') as cells")
    )
    dimension_summary = summarize_layer(
        "dim", SYNC_JOB, DIMENSION_RULES, warehouse.dimensions.rows()
    )
    return dimension_summary.union(
        summarize_layer("dwd", ROUTED_FACTS.name, FACT_RULES, facts)
    )


def rule_preload_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = "2024-03-02 00:00:00",
) -> DataFrame:
    """Route the full CDC log using the rule snapshot at ``start`` plus later rule changes; summarize the outputs."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir).path
    as_of_millis = inputs.clock.millis_at(start)
    rule_tables = {
        feed.log: RuleSnapshot(
            write_table(
                get_active_rules(inputs, feed, as_of_millis), output_path, name
            ),
            as_of_millis,
        )
        for name, feed in (("dim_rules", DIMENSION_RULES), ("dwd_rules", FACT_RULES))
    }
    warehouse = Warehouse(inputs, output_path, rule_tables=rule_tables)
    run_concurrently(
        spark,
        partial(run_dimension_sync, warehouse),
        partial(run_fact_routing, warehouse),
    )
    return summarize_routing_outputs(warehouse)
