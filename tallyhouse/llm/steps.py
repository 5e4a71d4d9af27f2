"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from tallyhouse.session import get_shuffle_partitions, with_defaults
from tallyhouse.sinks.tables import materialize

_STEP_OPTIONS = {
    # Once a step is checkpointed, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of a batch are held in the JVM and in Python, so stay well below Spark's 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class PortableBroadcast[T]:
    """A broadcast value of bounded size that, unlike a plain broadcast, is serialised with its class definition."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        return pickle.loads(self._pickled.value)


def checkpoint_step(df: DataFrame, outlive: bool = False) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory, clean up its shuffle files and read it back."""
    with with_defaults(df.sparkSession, _STEP_OPTIONS):
        return materialize(df, outlive)


def stacked(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def estimate_num_partitions(df: DataFrame, row_size: Column, target_size: int) -> int:
    """Return a partition count that limits each partition to about ``target_size``, with at least one per core."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(-(-total_size // target_size), get_shuffle_partitions(df.sparkSession))


def deduplicate_by_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Keep one row per key, choosing deterministically among rows that differ in other columns."""
    keyed_df = df.select(
        struct("*").alias("row"), *(key.alias(f"key_{i}") for i, key in enumerate(keys))
    )
    window = Window.partitionBy(*keyed_df.columns[1:]).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        keyed_df.withColumn("copy", row_number().over(window))
        .where("copy = 1")
        .select("row.*")
    )
