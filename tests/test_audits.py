"""Tests comparing the raw log audits with pure-Python reference implementations."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

from tallyhouse.plans.warehouse.audits import cdc_gap_audit, payload_schema_drift
from tests.support import assert_same_rows


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def records(data_dir, log_name):
    for message in (
        pq.read_table(f"{data_dir}/{log_name}.parquet").sort_by("seq").to_pylist()
    ):
        try:
            record = json.loads(
                message["payload"], parse_int=RawJsonNumber, parse_float=RawJsonNumber
            )
        except (TypeError, ValueError):
            continue
        if isinstance(record, dict):
            yield message, record


def text(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else str(value) if isinstance(value, str) else None
    )


def cells(row_image):
    return (
        {name: text(value) for name, value in row_image.items()}
        if isinstance(row_image, dict)
        else {}
    )


def walk_json(value, path="$"):
    children = (
        [(f".{name}", child) for name, child in value.items()]
        if isinstance(value, dict)
        else []
    )
    for segment, child in (
        [("[]", child) for child in value] if isinstance(value, list) else children
    ):
        yield path + segment, type(child)
        yield from walk_json(child, path + segment)


def expected_schema_drift(data_dir):
    type_counts = defaultdict(Counter)
    dates_by_path = defaultdict(list)
    for log_name in ("topic_log", "topic_db", "order_line_log"):
        for message, record in records(data_dir, log_name):
            table = text(record.get("table")) if log_name == "topic_db" else None
            path_types = list(walk_json(record))
            for path, json_type in path_types:
                type_counts[log_name, table, path][json_type] += 1
            for path in dict(path_types):
                dates_by_path[log_name, table, path].append(
                    (message["arrived_at"] + timedelta(hours=8)).date()
                )
    json_types = (type(None), str, RawJsonNumber, bool, dict, list)
    return [
        (
            *key,
            len(dates),
            *(type_counts[key][t] for t in json_types),
            min(dates),
            max(dates),
        )
        for key, dates in dates_by_path.items()
    ]


def test_cdc_gap_audit_matches_sequential_replay(spark, data_dir):
    seen_payloads = set()
    latest_by_key = {}
    expected = []
    for message, record in records(data_dir, "topic_db"):
        table = text(record.get("table"))
        op = text(record.get("type"))
        data = cells(record.get("data"))
        row_key = table, data.get("dic_code" if table == "base_dic" else "id")
        is_change = (
            op in ("insert", "bootstrap-insert", "update", "delete")
            and record.get("database") == "shop"
        )
        if not is_change or None in row_key or message["payload"] in seen_payloads:
            continue
        previous_seq, previous_op, previous_image = latest_by_key.get(
            row_key, (None, None, {})
        )
        before_image = data | (cells(record.get("old")) if op == "update" else {})
        mismatches = sorted(
            name
            for name in before_image | previous_image
            if before_image.get(name) != previous_image.get(name)
        )
        if op.endswith("insert"):
            finding = (
                op == "insert"
                and previous_op not in (None, "delete")
                and "inserted_twice"
            )
        else:
            finding = {None: "no_history", "delete": "after_delete"}.get(
                previous_op, mismatches and "image_differs"
            )
        if finding:
            fields = ",".join(mismatches) if finding == "image_differs" else None
            expected.append(
                (message["seq"], *row_key, op, previous_seq, finding, fields)
            )
        seen_payloads.add(message["payload"])
        latest_by_key[row_key] = message["seq"], op, data
    assert {finding for *_, finding, _ in expected} >= {"no_history", "image_differs"}
    assert_same_rows(cdc_gap_audit(spark, data_dir).collect(), expected)


def test_schema_drift_reports_types_and_date_range_per_path(spark, data_dir):
    assert_same_rows(
        payload_schema_drift(spark, data_dir).collect(), expected_schema_drift(data_dir)
    )


def test_schema_drift_handles_deep_nesting_and_merges_identical_paths(spark, inputs):
    nested_payload = {"a": [[[[[{"b": [[[[[True, None, -1.5, False]]]]]}]]]]]}
    inputs.send(
        "topic_log", nested_payload, {"a.b": 1, "a": {"b": "1", "": {}}}, {}, "[1]"
    )
    assert_same_rows(
        payload_schema_drift(spark, inputs.path).collect(),
        expected_schema_drift(inputs.path),
    )
