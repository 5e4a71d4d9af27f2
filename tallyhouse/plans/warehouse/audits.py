"""Data quality audits of the raw logs: missing or out-of-order CDC events, and schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.json_fields import as_variant, variant_text
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.latest import first_row_per_key
from tallyhouse.operators.ordered import with_running_values, lag_value
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.changes import CHANGES, ROW_TYPES
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.records import sql_in

_ROW_ID = "if(source_table = 'base_dic', cells['dic_code'], cells['id'])"

# JSON types are tagged by the first character of the serialized value, normalized to "0" for numbers and "t" for booleans.
_JSON_TYPE_TAGS = {
    "null": "n",
    "string": '"',
    "number": "0",
    "boolean": "t",
    "object": "{",
    "list": "[",
}
_TYPE_TAG_TEMPLATE = """translate(left(to_json({}), 1), 'f-123456789', 't0000000000')"""

# Expands each pending object or array in `open` into its direct children, with their JSON paths and type tags.
_CHILD_NODES_EXPR = f"""
    flatten(transform(open, parent -> if(parent.mark = '[',
        transform(cast(parent.value as array<variant>),
                  value -> struct(parent.path || '[]' as path, {_TYPE_TAG_TEMPLATE.format("value")} as mark, value)),
        transform(map_entries(cast(parent.value as map<string,variant>)),
                  e -> struct(parent.path || '.' || e.key as path, {_TYPE_TAG_TEMPLATE.format("e.value")} as mark, e.value)))))
"""
_LEVELS_PER_PASS = 4


def cdc_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CDC events that are inconsistent with the previous event for the same row, to identify rows to reload.

    The finding is ``inserted_twice``, ``no_history``, ``after_delete`` or ``image_differs``. The last also lists
    the fields in which the event's before image differs from the previous event's after image.
    """
    row_changes = CHANGES.where(
        f"own_database and {sql_in('change_type', ROW_TYPES)}"
    ).having("source_table", _ROW_ID)
    old_values_expr = "if(change_type = 'update', old_cells, null) as old"
    raw_changes = Inputs(spark, data_dir).select(
        row_changes,
        "digest",
        "seq",
        "source_table",
        f"{_ROW_ID} as row_id",
        "change_type",
        "cells",
        old_values_expr,
    )
    deduped = first_row_per_key(raw_changes, ["digest"], ["seq"]).drop("digest")
    with_previous = with_running_values(
        deduped,
        ["source_table", "row_id"],
        ["seq"],
        before=lag_value("struct(seq, change_type, cells)"),
    )

    fields_expr = "array_union(concat(map_keys(cells), coalesce(map_keys(old), array())), map_keys(before.cells))"
    before_value_expr = "if(map_contains_key(old, name), old[name], cells[name])"
    finding_expr = """
        case when change_type in ('insert', 'bootstrap-insert')
                 then if(change_type = 'insert' and before.change_type != 'delete', 'inserted_twice', null)
             when before is null then 'no_history'
             when before.change_type = 'delete' then 'after_delete'
             when size(differing) > 0 then 'image_differs' end as finding
    """
    return (
        with_previous.selectExpr(
            "*",
            f"filter({fields_expr}, name -> not {before_value_expr} <=> before.cells[name]) as differing",
        )
        .selectExpr("*", finding_expr)
        .where("finding is not null")
        .selectExpr(
            *"seq source_table row_id change_type".split(),
            "before.seq as prev_seq",
            "finding",
            "if(finding = 'image_differs', array_join(sort_array(differing), ','), null) as differing_fields",
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path observed in the three logs: value counts by type, and first and last seen dates.

    Each record is flattened level by level within its row, so only counts are shuffled. The few records nested
    too deeply for one pass are materialized and processed in additional passes.
    """
    inputs = Inputs(spark, data_dir)
    group_cols = ["log_name", "source_table"]
    pass_counts = []
    records = reduce(
        DataFrame.union,
        (
            _parse_root_nodes(inputs, log_name)
            for log_name in ("topic_log", "topic_db", "order_line_log")
        ),
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            expanded = records.selectExpr(
                *group_cols,
                "dt",
                "found",
                f"inline(array(struct({_CHILD_NODES_EXPR} as children)))",
            )
            records = expanded.selectExpr(
                *group_cols,
                "dt",
                "concat(found, transform(children, child -> struct(child.path, child.mark))) as found",
                "filter(children, child -> child.mark in ('{', '[')) as open",
            )
        pass_counts.append(materialize(_count_paths(records, group_cols)))
        if pass_counts[-1].where("path is null").isEmpty():
            break
        records = materialize(records.where("size(open) > 0"))

    type_tags = {"record": "", **_JSON_TYPE_TAGS}
    count_exprs = {
        f"{name}_ct": f"sum(if(mark = '{tag}', value_ct, 0))"
        for name, tag in type_tags.items()
    }
    path_counts = reduce(DataFrame.union, pass_counts).where("path is not null")
    return aggregate(
        path_counts,
        [*group_cols, "path"],
        **count_exprs,
        first_dt="min(first_dt)",
        last_dt="max(last_dt)",
    )


def _parse_root_nodes(inputs: Inputs, log_name: str) -> DataFrame:
    date_expr = f"{inputs.clock.day('unix_millis(arrived_at)')} as dt"
    parsed = inputs.messages(log_name).selectExpr(
        date_expr, f"explode(array({as_variant('payload')})) as root"
    )
    return parsed.where("try_cast(root as struct<_:string>) is not null").selectExpr(
        f"'{log_name}' as log_name",
        f"{variant_text('root', 'table') if log_name == CHANGES.log else 'string(null)'} as source_table",
        "dt",
        "cast(array() as array<struct<path:string,mark:string>>) as found",
        "array(struct('$' as path, '{' as mark, root as value)) as open",
    )


def _count_paths(records: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count values by JSON path and type tag.

    A fully flattened record is also counted once per distinct path, under an empty tag. A partially flattened
    record is counted only under a null path.
    """
    complete_expr = "concat(found, transform(array_distinct(found.path), path -> struct(path, '' as mark)))"
    pending_expr = "array(struct(string(null) as path, '' as mark))"
    exploded = records.selectExpr(
        *group_cols,
        "dt",
        f"inline(if(size(open) > 0, {pending_expr}, {complete_expr}))",
    )
    return aggregate(
        exploded,
        [*group_cols, "path", "mark"],
        value_ct="count(*)",
        first_dt="min(dt)",
        last_dt="max(dt)",
    )
