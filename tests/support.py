"""Test helpers for building small inputs and comparing results. All messages built here are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.check_sql import build_check_sql
from tallyhouse.sources.inputs import SCHEMAS

LOGS = ("topic_log", "topic_db", "order_line_log", "dim_rule_feed", "dwd_rule_feed")

# Each state store partition writes several files per micro-batch, which dominates runtime on small inputs.
FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


def millis(local_time: str) -> int:
    """Convert a timestamp in the shop's time zone (UTC+8) to epoch milliseconds."""
    since_epoch = datetime.fromisoformat(f"{local_time}+08:00") - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return since_epoch // timedelta(milliseconds=1)


NOON_MS = millis("2024-03-01 12:00:00")
NOON = NOON_MS // 1000


def view(mid="m", ts=NOON_MS, page_id="home", page=None, **common):
    return {
        "common": {"mid": mid, **common},
        "page": {"page_id": page_id, **(page or {})},
        "ts": ts,
    }


def search(phrase, **fields):
    return view(
        page_id="good_list",
        page={"last_page_id": "search", "item_type": "keyword", "item": phrase},
        **fields,
    )


def change(table, kind="insert", ts=NOON, old=None, database="shop", **data):
    return {
        "database": database,
        "table": table,
        "type": kind,
        "ts": ts,
        "data": data,
        "old": old,
    }


def rule_event(op, **rule):
    return {"op": op, "before" if op == "d" else "after": rule}


def dimension_rule(op, table, columns):
    return rule_event(
        op,
        source_table=table,
        sink_table=f"dim_{table}",
        sink_columns=columns,
        sink_row_key="id",
    )


class InputFolder:
    """A directory of initially empty Parquet input tables that tests append rows to."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._seq = 0
        for table_name in SCHEMAS:
            (path / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name, [])

    def add(self, table_name: str, rows: list[dict]) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        table_dir = Path(self.path, f"{table_name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".unfinished")
        (table_dir / ".unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")

    def send(
        self, log_name: str, *payloads, key: str | None = None, after: int = NOON
    ) -> None:
        """Append messages with arrival times one second apart. Dicts become JSON; strings and nulls are unchanged."""
        rows = []
        for payload in payloads:
            self._seq += 1
            is_object = isinstance(payload, dict)
            rows.append(
                {
                    "seq": self._seq,
                    "msg_key": key or (payload.get("id") if is_object else None),
                    "arrived_at": datetime.fromtimestamp(after + self._seq, UTC),
                    "payload": json.dumps(payload) if is_object else payload,
                }
            )
        self.add(log_name, rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def query_expected_rows(
    data_dir: str, query_name: str, columns: str = "*", sql_suffix: str = ""
) -> list[tuple]:
    """Run the named reference query in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(f"select {columns} from ({build_check_sql(query_name)}) {sql_suffix}")
        .fetchall()
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows(df.selectExpr(*columns).collect() if columns else df.collect())


def assert_same_rows(actual, expected) -> None:
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in _sort_rows(expected)
    ]
    assert len(actual) == len(
        approx_rows
    ), f"{len(actual)} rows instead of {len(approx_rows)}"
    for actual_row, expected_row in zip(_sort_rows(actual), approx_rows):
        assert actual_row == expected_row, f"{actual_row} is not {expected_row}"


def assert_rows_match_sql(
    columns: list[str], rows: list, data_dir: str, query_name: str
) -> None:
    expected = connect_duckdb(data_dir).sql(build_check_sql(query_name))
    assert columns == expected.columns, f"{columns} are not {expected.columns}"
    assert rows, "an empty result proves nothing"
    assert_same_rows(rows, expected.fetchall())


def assert_matches_sql(df, data_dir: str, query_name: str) -> None:
    assert_rows_match_sql(df.columns, df.collect(), data_dir, query_name)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (v is not None, v) for v in row if not isinstance(v, (float, dict))
        ],
    )
