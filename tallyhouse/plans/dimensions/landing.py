"""Parse the raw CDC log once, either landing or quarantining every message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sinks.folders import sanitize_folder_name
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.changes import CLEAN_CHANGES
from tallyhouse.sources.inputs import Inputs


def cdc_land_by_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shop's full CDC records, partitioned by table and day so downstream jobs can prune partitions.

    Returns an index of the written changes, with each one's row ID, non-null field count and changed fields.
    """
    changes = Inputs(spark, data_dir).select(
        CLEAN_CHANGES,
        *"seq arrived_at change_type ts dt data old".split(),
        "source_table as table_name",
        "id as row_id",
        "size(array_compact(map_values(cells))) as filled_ct",
    )
    landed = write_table(
        changes.withColumn("source_table", sanitize_folder_name("table_name")),
        output_dir,
        "changes",
        ["source_table", "dt"],
    )
    return landed.selectExpr(
        "seq",
        "table_name as source_table",
        *"change_type ts dt row_id filled_ct".split(),
        "concat_ws(',', sort_array(map_keys(old))) as changed_fields",
    )


def cdc_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every rejected CDC message with its original payload and rejection reason, for repair and replay."""
    messages = Inputs(spark, data_dir).messages(CLEAN_CHANGES.log)
    rejects = CLEAN_CHANGES.rejects(
        messages, "seq", "reason", "source_table", "payload"
    )
    return write_table(rejects, output_dir, "cdc_quarantine")
