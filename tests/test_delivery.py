"""Tests for the CLI, backfills, and delivery to broker and database sinks.

The broker is a directory-backed fake and the database is Spark's embedded Derby; neither opens a port.
"""

import json
import uuid

import pytest

from tallyhouse.__main__ import main
from tests.support import change, collect_sorted_rows, view


def test_cli_lists_queries_and_writes_result(spark, inputs, tmp_path, capsys):
    main(["list"])
    assert "order_lifecycle" in capsys.readouterr().out
    inputs.send("topic_db", change("order_info", id=7))
    main(
        ["query", "order_lifecycle", "--input", inputs.path, "--output", str(tmp_path)]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "order_lifecycle")), "order_id"
    ) == [("7",)]
