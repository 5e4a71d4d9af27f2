"""User profiles: RFM scoring of buyers, and identity resolution across devices and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate, money_sum
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ranking import quantile_scores
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.behaviour import VALID_LOGS
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.order_lines import get_current_lines

# A device used by more accounts than this is treated as public, so it is not evidence that they are related.
SHARED_DEVICE_USERS = 20


def build_buyer_profiles(inputs: Inputs) -> DataFrame:
    """Materialize each buyer's first and last order date, distinct order and SKU counts, and total spend for reuse."""
    lines = get_current_lines(
        inputs, "user_id", "order_id", "sku_id", "dt", "split_total_amount"
    )
    totals = aggregate(
        lines.dropna(subset=["user_id", "order_id", "dt"]),
        ["user_id"],
        first_dt="min(dt)",
        last_dt="max(dt)",
        order_ct="count(distinct order_id)",
        sku_ct="count(distinct sku_id)",
        order_amount=money_sum("split_total_amount"),
    )
    return materialize(totals)


def user_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 relative to all buyers."""
    measures = {
        "recency_score": "unix_date(last_dt)",
        "frequency_score": "order_ct",
        "money_score": "order_amount",
    }
    return quantile_scores(
        build_buyer_profiles(Inputs(spark, data_dir)), measures, grades=5
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device and account to an identity group: its connected component in the device-account graph."""
    logs = Inputs(spark, data_dir).select(
        VALID_LOGS, "concat('device:', mid) as device", "concat('user:', uid) as user"
    )
    device_users = materialize(logs.distinct())
    # Represent each device by one of its accounts, so only devices that link multiple accounts add edges.
    anchor_expr = (
        f"if(count(user) between 1 and {SHARED_DEVICE_USERS}, min(user), device)"
    )
    devices = materialize(aggregate(device_users, ["device"], anchor=anchor_expr))
    edges = device_users.join(devices.where("anchor != device"), "device").selectExpr(
        "anchor as a", "user as b"
    )
    accounts = (
        device_users.where("user is not null")
        .selectExpr("user as name", "user as node")
        .distinct()
    )
    nodes = devices.selectExpr("device as name", "anchor as node").union(accounts)
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").selectExpr(
            "name",
            "substring_index(name, ':', 1) as node_kind",
            "coalesce(component, node) as component",
        )
    )
    groups = aggregate(
        members,
        ["component"],
        group_id="min(name)",
        device_ct="count_if(node_kind = 'device')",
        user_ct="count_if(node_kind = 'user')",
    )
    return join_aggregate(members, groups, ["component"]).selectExpr(
        "node_kind",
        "substring(name, length(node_kind) + 2) as node_id",
        "group_id",
        "device_ct",
        "user_ct",
    )
