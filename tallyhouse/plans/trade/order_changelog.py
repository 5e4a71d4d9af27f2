"""Changelog of the order line facts: the updates emitted to consumers after each input message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import with_running_values, max_before, lag_value
from tallyhouse.plans.trade.orders import (
    ORDER_PARTS,
    PARTNERS,
    SAME_CHECKOUT,
    part_columns,
)
from tallyhouse.sinks.tables import materialize, write_table
from tallyhouse.sources.inputs import Inputs

_COLUMN_SOURCE_TABLES = {
    "user_id": "order_info",
    "province_id": "order_info",
    "activity_id": "order_detail_activity",
    "coupon_id": "order_detail_coupon",
}
_FACT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _COLUMN_SOURCE_TABLES),
        "split_total_amount decimal(16,2)",
    ]
)

# An order line is matched to each lookup table on that table's join key and the line's own timestamp.
_LOOKUP_KEYS = ["source_table", "partner_key", "ts"]
_LINE_LOOKUP_KEYS_SQL = "inline(array({}))".format(
    ", ".join(
        f"struct('{table}' as source_table, {key} as partner_key)"
        for table, (key, _) in PARTNERS.items()
    )
)


def fact_changes(lines: DataFrame, lookup_records: DataFrame) -> DataFrame:
    """Return one row per ``id`` and ``seq`` at which a ``fact`` is inserted or updated; ``replacing`` marks updates.

    Consecutive duplicates are removed from both sides before the join to avoid fan-out.
    """
    lookup_changes = materialize(_get_lookup_changes(lines, lookup_records))
    joined = (
        _get_effective_line_versions(lines, lookup_changes)
        .selectExpr("*", _LINE_LOOKUP_KEYS_SQL)
        .join(lookup_changes, _LOOKUP_KEYS, "left")
    )
    # State resets when a line version takes effect; its lookup records apply from then, or on arrival if later.
    change_points = joined.selectExpr(
        "*",
        "explode(array_distinct(array(leads_from, greatest(leads_from, offered_at)))) as seq",
    )
    state_expr = "struct(leads_from, if(offered_at <= seq, struct(offered_at, fields), null) as offer, split_total_amount)"
    events = aggregate(
        change_points,
        ["id", "seq"],
        **{
            table: f"max(if(source_table = '{table}', {state_expr}, null))"
            for table in PARTNERS
        },
    )
    history = with_running_values(
        events,
        ["id"],
        ["seq"],
        **{f"earlier_{table}": max_before(table) for table in PARTNERS},
    )

    def build_fact_expr(state_template: str) -> str:
        fields = [
            f"{state_template.format(table)}.offer.fields.{name} as {name}"
            for name, table in _COLUMN_SOURCE_TABLES.items()
        ]
        return f"struct({', '.join(fields)}, {state_template.format('order_info')}.split_total_amount as split_total_amount)"

    return (
        history.selectExpr(
            "id",
            "seq",
            f"{build_fact_expr('greatest({0}, earlier_{0})')} as fact",
            f"{build_fact_expr('earlier_{0}')} as earlier",
            "earlier_order_info is not null as replacing",
        )
        .where("not (replacing and fact <=> earlier)")
        .drop("earlier")
    )


def order_detail_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facts as a keyed changelog, emitting each update as a tombstone followed by the new value."""
    columns = part_columns(*_COLUMN_SOURCE_TABLES, "split_total_amount")
    order_records = materialize(
        Inputs(spark, data_dir).select(ORDER_PARTS.having("ts"), *columns)
    )
    changes = fact_changes(
        order_records.where("not is_partner"), order_records.where("is_partner")
    )
    messages = changes.selectExpr(
        "id as key",
        "seq",
        "posexplode(if(replacing, array(null, to_json(fact)), array(to_json(fact)))) as (pos, value)",
    )
    changelog = write_table(
        messages.sortWithinPartitions("key", "seq", "pos"),
        output_dir,
        "order_detail_changelog",
    )
    return changelog.selectExpr(
        "key as id",
        "seq",
        "if(value is null, 'tombstone', 'put') as change_kind",
        f"from_json(value, '{_FACT_SCHEMA}') as fact",
    ).select("id", "seq", "change_kind", "fact.*")


def _get_lookup_changes(lines: DataFrame, lookup_records: DataFrame) -> DataFrame:
    """Return the records that change the lookup result for each lookup key referenced by an order line."""
    candidates = lookup_records.selectExpr(
        "source_table",
        "partner_key",
        f"explode(sequence(ts - ({SAME_CHECKOUT.latest}), ts - ({SAME_CHECKOUT.earliest}))) as ts",
        "seq as offered_at",
        f"struct({', '.join(_COLUMN_SOURCE_TABLES)}) as fields",
    ).join(lines.selectExpr("ts", _LINE_LOOKUP_KEYS_SQL), _LOOKUP_KEYS, "left_semi")
    with_previous = with_running_values(
        candidates, _LOOKUP_KEYS, ["offered_at"], earlier=lag_value("fields")
    )
    return with_previous.where("not fields <=> earlier").drop("earlier")


def _get_effective_line_versions(
    lines: DataFrame, lookup_changes: DataFrame
) -> DataFrame:
    """Return each version that becomes its line's latest with a matching order, dropping consecutive duplicates."""
    order_arrivals = aggregate(
        lookup_changes.where("source_table = 'order_info'"),
        ["partner_key", "ts"],
        since="min(offered_at)",
    )
    matched_lines = join_aggregate(
        lines,
        order_arrivals.withColumnRenamed("partner_key", "order_id"),
        ["order_id", "ts"],
        "inner",
    )
    versions = matched_lines.selectExpr(
        "id",
        "greatest(seq, since) as leads_from",
        "struct(seq, struct(order_id, ts, split_total_amount) as line) as version",
    )
    candidates = aggregate(versions, ["id", "leads_from"], version="max(version)")
    return (
        with_running_values(
            candidates, ["id"], ["leads_from"], leader=max_before("version")
        )
        .where(
            "leader is null or (version.seq > leader.seq and not version.line <=> leader.line)"
        )
        .select("id", "leads_from", "version.line.*")
    )
