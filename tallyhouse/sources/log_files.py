"""Stream a log's Parquet files with a task size that is independent of the backlog size.

Spark sizes tasks by bytes on disk, but decoded and cached messages take about ten times as much space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.session import clone_session
from tallyhouse.settings import Settings
from tallyhouse.sinks.folders import Folder

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def stream_log_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a file or folder as a stream bound to ``spark``, with about ``log_task_bytes`` per task."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes = Settings.of(spark).log_task_bytes
    # A file source splits each batch using the config of the session that created it, not the query's session.
    reader_session = clone_session(
        spark,
        {
            _MAX_PARTITION_BYTES_KEY: str(
                min(task_bytes, parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY)))
            )
        },
    )
    reader = reader_session.readStream.schema(schema).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream rejects a path to a single file, but accepts a glob that matches one.
    parent, _, name = path.rstrip("/").rpartition("/")
    stream_df = _rebind_to_session(spark, reader.parquet(f"{parent}/{{{name}}}"))
    return (
        stream_df.hint("rebalance", "seq")
        if _has_row_group_over(reader_session, path, schema, 2 * task_bytes)
        else stream_df
    )


def _has_row_group_over(
    spark: SparkSession, path: str, schema: str, max_bytes: int
) -> bool:
    """Estimate whether a split of the largest file exceeds ``max_bytes``. Only a shuffle can split a row group."""
    log_folder = Folder(spark, path)
    if not log_folder.exists() or log_folder.size() <= max_bytes:
        return False
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    largest_file_bytes = files_df.selectExpr("coalesce(max(length), 0)").first()[0]
    if largest_file_bytes <= max_bytes:
        return False
    df = spark.read.load(path, "parquet", schema, recursiveFileLookup=True).where(
        f"_metadata.file_size = {largest_file_bytes}"
    )
    split_counts_df = df.groupBy(
        "_metadata.file_path", "_metadata.file_block_start"
    ).count()
    max_share_df = split_counts_df.groupBy("file_path").agg(
        (F.max("count") / F.sum("count")).alias("share")
    )
    return not max_share_df.where(
        col("share") * largest_file_bytes > max_bytes
    ).isEmpty()


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    view_name = f"log_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
