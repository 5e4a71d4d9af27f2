"""Test that a larger backlog increases task count rather than task size. The logs are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.plans.traffic import facts
from tallyhouse.plans.warehouse import boards, jobs
from tallyhouse.session import clone_session
from tests.support import FEW_PARTITIONS_CONF, NOON_MS, assert_matches_sql, view

VIEW_COUNT = 2000
SMALL_TASK_CONF = FEW_PARTITIONS_CONF | {
    "spark.tallyhouse.log_task_bytes": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


def _send_backlog(inputs, tmp_path, rows_per_group=100):
    """Write one file of product views that is about ten times the task size limit."""
    page = {"item_type": "sku_id", "item": "1"}
    views = (
        view(
            f"m{n % 7}",
            NOON_MS + n,
            "good_detail",
            page,
            is_new="1",
            sid=sha256(b"%d" % n).hexdigest(),
        )
        for n in range(VIEW_COUNT)
    )
    inputs.send("topic_log", *views)
    for file in (tmp_path / "inputs" / "topic_log.parquet").iterdir():
        pq.write_table(
            pq.read_table(pa.BufferReader(file.read_bytes())),
            file,
            row_group_size=rows_per_group,
        )


def _max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def split_tasks(monkeypatch):
    """Record the row count of the largest partition in each micro-batch of the traffic split."""
    max_partition_sizes = []
    original_repaired_by_day = facts.repaired_by_day

    def record_max_partition_size(logs_df, registry):
        max_partition_sizes.append(_max_partition_rows(logs_df))
        return original_repaired_by_day(logs_df, registry)

    monkeypatch.setattr(facts, "repaired_by_day", record_max_partition_size)
    return max_partition_sizes


@pytest.mark.parametrize("rows_per_group", [100, VIEW_COUNT])
def test_traffic_split_limits_task_size_for_backlog(
    spark, inputs, tmp_path, split_tasks, rows_per_group
):
    _send_backlog(inputs, tmp_path, rows_per_group)
    session = clone_session(
        spark, SMALL_TASK_CONF | {"spark.sql.shuffle.partitions": "8"}
    )
    original_conf = session.conf.getAll
    assert_matches_sql(
        facts.dwd_traffic_split(session, inputs.path), inputs.path, "dwd_traffic_split"
    )
    assert max(split_tasks) <= VIEW_COUNT / 5
    assert session.conf.getAll == original_conf


def test_product_dashboard_limits_task_size_for_backlog(
    spark, inputs, tmp_path, split_tasks
):
    _send_backlog(inputs, tmp_path)
    dashboard_df = boards.sku_daily_board(
        clone_session(spark, SMALL_TASK_CONF), inputs.path
    )
    assert dashboard_df.select("sku_id", "view_ct", "device_ct").collect() == [
        ("1", VIEW_COUNT, 7)
    ]
    assert max(split_tasks) <= VIEW_COUNT / 5


def test_warehouse_run_all_limits_task_size_for_backlog(
    spark, inputs, tmp_path, split_tasks
):
    _send_backlog(inputs, tmp_path)
    report_df = jobs.warehouse_run_all(
        clone_session(spark, SMALL_TASK_CONF), inputs.path
    )
    assert report_df.where("job = 'dwd_traffic_split'").first().row_ct == VIEW_COUNT
    assert max(split_tasks) <= VIEW_COUNT / 5


def test_traffic_dashboard_limits_task_size_for_backlog(
    spark, inputs, tmp_path, split_tasks
):
    _send_backlog(inputs, tmp_path)
    dashboard_df = boards.traffic_layers_end_to_end(
        clone_session(spark, SMALL_TASK_CONF), inputs.path
    )
    assert dashboard_df.select("pv_ct", "uv_ct").collect() == [(VIEW_COUNT, 7)]
    assert max(split_tasks) <= VIEW_COUNT / 5
