"""Validate and repair the behaviour log, then split it into traffic fact tables by event type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.json_fields import as_epoch, parse_json_members
from tallyhouse.operators.ordered import with_running_values, first_value, max_before
from tallyhouse.plans.traffic.devices import (
    FIRST_DAY,
    REPAIRED_FLAG,
    consume_with_first_days,
    repair_new_flag,
)
from tallyhouse.session import cached, run_concurrently, configured
from tallyhouse.sinks.batch_tables import TableSpec
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.behaviour import EVENT_ORDER, PAGE_VIEWS, VALID_LOGS
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.warehouse import Warehouse, finished

_VIEW_FIELDS = "mid uid sid vc ch ar is_new page_id last_page_id item_type item during_time".split()
_CONTEXT_SCHEMA = "seq bigint, ts bigint, mid string, is_new string, common string, page string, dt date"
_EXTRA_SCHEMA = "extra map<string,string>"

_SECTIONS = ("common", "page", "start", "err", "displays", "actions")
_KNOWN_KEYS_SQL = f"array{('ts', *_SECTIONS)}"
_UNKNOWN_SECTIONS = (
    f"map_filter(sections, (name, json) -> not array_contains({_KNOWN_KEYS_SQL}, name))"
)
# Counting the known fields is much cheaper than a set difference, and short-circuits it for nearly every record.
_KNOWN_SECTION_COUNT = " + ".join(
    f"int(sections['{name}'] is not null)" for name in ("ts", *_SECTIONS)
)
_HAS_UNKNOWN_SECTIONS = f"size(sections) > {_KNOWN_SECTION_COUNT} and size(array_except(map_keys(sections), {_KNOWN_KEYS_SQL})) > 0"
_RAW_SECTION_EXPRS = {
    **{name: f"sections['{name}'] as {name}" for name in _SECTIONS},
    "extra": f"if({_HAS_UNKNOWN_SECTIONS}, {_UNKNOWN_SECTIONS}, null) as extra",
}
_REPAIRED_COMMON = """
    if(is_new = '0' and not contains(common, '"is_new":"0"'),
       regexp_replace(common, '"is_new":"?1"?(?=[,}])', '"is_new":"0"'),
       common)
"""
# Without this, Spark would process a whole day in one task because the rows are cached.
_CACHED_PLAN_REPARTITION_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass(frozen=True)
class FactSpec:
    """Specification of one fact table produced by the traffic split.

    Facts retain their sections as raw JSON, and unknown top-level fields in ``extra``. Fields used by
    downstream layers are also stored as typed columns, so those layers never need to parse JSON.

    Attributes:
        condition: SQL predicate selecting the log records for this fact type.
        fields: log fields required in addition to those common to all facts.
        detail: the column that best summarises the event.
        unnest: optional SQL array expression, exploded into one fact per element.
    """

    table: TableSpec
    condition: str
    fields: tuple[str, ...]
    detail: str
    unnest: str | None = None

    def facts(self, repaired_logs: DataFrame) -> DataFrame:
        facts = repaired_logs.where(self.condition)
        if self.unnest:
            exploded = facts.selectExpr(
                "*", f"posexplode({self.unnest}) as (index, element)"
            )
            facts = exploded.selectExpr(
                *"seq ts dt mid is_new common page".split(),
                "index + 1 as pos",
                "element.*",
            )
        return facts


def _daily_partitioned_table(name: str, columns: str) -> TableSpec:
    return TableSpec(name, columns, partition_by=("dt",))


def _array_fact_spec(kind: str, detail: str) -> FactSpec:
    field_names = list(dict.fromkeys([detail, "item_type", "item"]))
    typed_fields = ", ".join(f"typed.{name}" for name in field_names)
    raw_elements = parse_json_members(f"{kind}s", "array")
    columns = ", ".join(f"{name} string" for name in (*field_names, kind))
    return FactSpec(
        _daily_partitioned_table(
            f"dwd_traffic_{kind}", f"{_CONTEXT_SCHEMA}, pos int, {columns}"
        ),
        condition=f"not has_start and size({kind}_items) > 0",
        fields=(f"{kind}s", f"{kind}_items"),
        detail=detail,
        unnest=f"zip_with({kind}_items, {raw_elements}, (typed, json) -> struct({typed_fields}, json as {kind}))",
    )


FACT_SPECS = {
    "page": FactSpec(
        _daily_partitioned_table(
            "dwd_traffic_page",
            f"{_CONTEXT_SCHEMA}, uid string, sid string, vc string, ch string, ar string, page_id string, "
            f"last_page_id string, item_type string, item string, during_time bigint, displays string, {_EXTRA_SCHEMA}",
        ),
        condition="not has_start",
        fields=(*_VIEW_FIELDS, "displays", "extra"),
        detail="page_id",
    ),
    "start": FactSpec(
        _daily_partitioned_table(
            "dwd_traffic_start",
            f"{_CONTEXT_SCHEMA}, entry string, start string, displays string, actions string, {_EXTRA_SCHEMA}",
        ),
        condition="has_start",
        fields=("entry", "start", "displays", "actions", "extra"),
        detail="entry",
    ),
    "err": FactSpec(
        _daily_partitioned_table(
            "dwd_traffic_err", f"{_CONTEXT_SCHEMA}, error_code string, err string"
        ),
        condition="has_err",
        fields=("has_err", "error_code", "err"),
        detail="error_code",
    ),
    "display": _array_fact_spec("display", detail="item"),
    "action": _array_fact_spec("action", detail="action_id"),
}
PAGE_FACTS = FACT_SPECS["page"].table


def repaired_by_day(logs: DataFrame, register: DataFrame) -> DataFrame:
    """Repair the new-visitor flag and rebalance the logs by date, so all outputs share one shuffle."""
    return (
        repair_new_flag(logs, register)
        .withColumn("common", expr(_REPAIRED_COMMON))
        .hint("rebalance", "dt")
    )


def run_traffic_split(
    warehouse: Warehouse, kinds: Sequence[str] = tuple(FACT_SPECS)
) -> None:
    """Validate the behaviour log, repair the new-visitor flag and append facts of the types listed in ``kinds``.

    A fact type added to a running warehouse is not backfilled; it only receives subsequent logs.
    """
    tables = {
        FACT_SPECS[name]: warehouse.table(FACT_SPECS[name].table) for name in kinds
    }

    def process_batch(logs: DataFrame, register: DataFrame, batch_id: int) -> None:
        with configured(logs.sparkSession, _CACHED_PLAN_REPARTITION_CONF), cached(
            repaired_by_day(logs, register)
        ) as repaired_logs:
            repaired_logs.count()
            writes = [
                partial(
                    tables[spec].write,
                    spec.facts(repaired_logs),
                    batch_id,
                    arranged=True,
                )
                for spec in tables
            ]
            run_concurrently(logs.sparkSession, *writes)

    fields = ["common", "page", *(name for spec in tables for name in spec.fields)]
    consume_with_first_days(
        warehouse,
        "dwd_traffic_split",
        [_RAW_SECTION_EXPRS.get(name, name) for name in fields],
        process_batch,
    )


def traffic_fact_index(warehouse: Warehouse) -> DataFrame:
    """Return one summary row per stored fact across all traffic fact tables."""
    indexes = [
        warehouse.table(spec.table)
        .read()
        .selectExpr(
            f"'{name}' as kind",
            "seq",
            "pos" if spec.unnest else "0 as pos",
            "mid",
            "is_new",
            "ts",
            spec.detail,
        )
        .withColumnRenamed(spec.detail, "detail")
        for name, spec in FACT_SPECS.items()
    ]
    return reduce(DataFrame.unionByName, indexes)


def dwd_traffic_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the behaviour log into page, start, error, display and action facts, and return their index."""
    return traffic_fact_index(finished(spark, data_dir, output_dir, run_traffic_split))


def build_page_view_history(inputs: Inputs) -> DataFrame:
    """Return all page views with repaired ``is_new`` and daily first-visit flags, in one ordered pass per device."""
    logs = inputs.select(VALID_LOGS, "seq", "dt", "ts", *_VIEW_FIELDS, "has_start")
    history = with_running_values(
        logs,
        ["mid"],
        EVENT_ORDER,
        first_dt=first_value(FIRST_DAY),
        last_view_dt=max_before("if(has_start, null, dt)"),
    )
    return (
        history.where("not has_start")
        .withColumn("is_new", expr(REPAIRED_FLAG))
        .selectExpr(
            "seq",
            "dt",
            "ts",
            *_VIEW_FIELDS,
            "last_page_id is null as is_entry",
            "not dt <=> last_view_dt as first_of_day",
        )
    )


def traffic_page_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the typed page view table from the full log, partitioned by date."""
    return write_table(
        build_page_view_history(Inputs(spark, data_dir)),
        output_dir,
        "page_views",
        ["dt"],
    )


def log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid behaviour messages to the quarantine table with their raw payload and rejection reason."""
    rejects = VALID_LOGS.rejects(
        Inputs(spark, data_dir).messages(VALID_LOGS.log), "seq", "reason", "payload"
    )
    return write_table(rejects, output_dir, "log_quarantine")


def traffic_error_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app errors with their device, app version, page and timestamp."""
    return Inputs(spark, data_dir).select(
        VALID_LOGS.where("has_err", mentions=['"err"']),
        *"seq ts mid uid vc md".split(),
        "if(has_start, 'start', 'page') as log_kind",
        *"page_id error_code msg".split(),
    )


def traffic_action_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page action, with both the action and page view timestamps."""
    views = Inputs(spark, data_dir).select(
        PAGE_VIEWS.where("size(action_items) > 0", mentions=['"actions"']),
        *"seq mid uid sid page_id action_items".split(),
        "ts as page_ts",
    )
    return (
        views.selectExpr("*", "posexplode(action_items) as (index, action)")
        .selectExpr(
            "seq",
            "index + 1 as pos",
            *"mid uid sid page_id action.action_id action.item_type action.item page_ts".split(),
            f"{as_epoch('action.ts', 1000)} as action_ts",
        )
        .selectExpr("*", "action_ts - page_ts as after_ms")
    )
