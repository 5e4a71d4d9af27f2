"""The user dimension: current snapshot and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.latest import last_row_per_key
from tallyhouse.operators.ordered import (
    lead_value,
    with_running_values,
    lag_value,
    running_sum,
)
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.changes import USER_CHANGES
from tallyhouse.sources.inputs import Inputs

_IMAGE_COLUMNS = (
    "id",
    "login_name",
    "nick_name",
    "email",
    "user_level",
    "create_time",
    "operate_time",
)
_TRACKED_COLUMNS = ("nick_name", "email", "user_level")


def dim_user_latest_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per non-deleted user. Full row images are used, so an update to null clears a value."""
    changes = Inputs(spark, data_dir).select(
        USER_CHANGES, *_IMAGE_COLUMNS, "seq as last_seq", "change_type"
    )
    return (
        last_row_per_key(changes, ["id"], ["last_seq"])
        .where("change_type != 'delete'")
        .drop("change_type")
    )


def user_history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 history with one row per validity period of a user's nickname, email and level."""
    state_expr = f"if(change_type = 'delete', null, struct({', '.join(_TRACKED_COLUMNS)})) as state"
    changes = Inputs(spark, data_dir).select_once(
        USER_CHANGES.having("ts"), "id as user_id", "ts", state_expr
    )
    state_transitions = (
        with_running_values(
            changes, ["user_id"], ["ts", "seq"], earlier=lag_value("state")
        )
        .where("not state <=> earlier")
        .drop("earlier")
    )
    periods = with_running_values(
        state_transitions,
        ["user_id"],
        ["ts", "seq"],
        opened=running_sum("int(state is not null)"),
        valid_to=lead_value("ts"),
    )
    versions = periods.where("state is not null").selectExpr(
        "user_id",
        "int(opened) as version_no",
        "state.*",
        "ts as valid_from",
        "valid_to",
    )
    return write_table(versions, output_dir, "dim_user_history")
