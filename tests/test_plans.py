"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from tallyhouse.plans.catalog import find_queries
from tallyhouse.plans.traffic import facts
from tallyhouse.session import clone_session
from tests.support import change, view

QUERIES = find_queries()

# Batch queries that together cover every operator.
PLANNED = [
    "approx_similar_skus",
    "frequent_baskets",
    "identity_groups",
    "learn_sku_recommendations",
    "order_detail_changelog",
    "province_rolling_sales",
    "sales_running_total",
    "user_trade_profile",
]

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
}


def _capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANNED)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, monkeypatch, capsys, name
):
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_written_df(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_written_df)
    captured_dfs.append(QUERIES[name](spark, sample_dir("sf0.001")))
    for captured_df in captured_dfs:
        assert not re.search(
            "Python|InPandas|Cartesian|NestedLoop|SinglePartition",
            _capture_plan(captured_df, capsys),
        )


@pytest.mark.parametrize(
    "name", ["app_error_rates", "order_reconciliation", "promotion_subsidy"]
)
def test_log_is_scanned_and_parsed_once(spark, sample_dir, capsys, name):
    plan = _capture_plan(QUERIES[name](spark, sample_dir("sf0.001")), capsys)
    assert plan.count("FileScan") == plan.count("from_json(") == 1


def test_traffic_split_repairs_flags_once_for_all_outputs(
    inputs, warehouse, monkeypatch
):
    repaired_dfs = []
    original_repair = facts.repair_new_flag
    monkeypatch.setattr(
        facts,
        "repair_new_flag",
        lambda *args: repaired_dfs.append(original_repair(*args)) or repaired_dfs[-1],
    )
    inputs.send("topic_log", view(is_new="1"))
    facts.run_traffic_split(warehouse())
    assert len(repaired_dfs) == 1


@pytest.mark.parametrize("name", [*PLANNED, "sku_browse_rank", "warehouse_run_all"])
def test_empty_tables_produce_empty_results(spark, inputs, name):
    result_df = QUERIES[name](spark, inputs.path)
    assert (
        result_df.where("row_ct > 0") if "row_ct" in result_df.columns else result_df
    ).isEmpty()


def test_clone_session_inherits_conf_without_modifying_parent(spark, tmp_path):
    options = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.executor.memory": "3g",
        "spark.tallyhouse.slice_rows": "7",
    }
    parent_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    cloned_session = clone_session(parent_session, AGGRESSIVE_SKEW_JOIN_CONF)
    assert (
        options | AGGRESSIVE_SKEW_JOIN_CONF
    ).items() <= cloned_session.conf.getAll.items()
    assert parent_session.conf.getAll.items().isdisjoint(
        AGGRESSIVE_SKEW_JOIN_CONF.items()
    )
