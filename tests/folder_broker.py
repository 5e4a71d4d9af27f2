"""A file-backed fake Kafka broker for tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sinks.folders import Folder, ManagedFolder
from tallyhouse.sinks.tables import write_parquet

_RECORD_SCHEMA = (
    "topic string, key binary, value binary, headers array<struct<key:string,value:binary>>, "
    "partition int, offset bigint, timestamp timestamp"
)


@dataclass(frozen=True)
class FolderBroker:
    """Stores records as Parquet files in a shared folder. It assigns no offsets, so logs need a ``seq`` header."""

    path: str

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._load(spark, spark.readStream, [topic])

    def publish(self, df: DataFrame) -> None:
        folder = Folder(df.sparkSession, self.path)
        staging_dir = ManagedFolder(folder, "_draft")
        timestamped_df = df.selectExpr(
            "topic", "binary(key)", "binary(value)", "headers", "now() as timestamp"
        )
        write_parquet(timestamped_df, staging_dir)
        staging_dir.move_to(ManagedFolder(folder, "records"))

    def records(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return self._load(spark, spark.read, topics)

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        topics: Sequence[str],
    ) -> DataFrame:
        folder = Folder(spark, self.path).create()
        records_df = (
            reader.schema(_RECORD_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(folder.path)
        )
        return records_df.where(col("topic").isin(*topics))
