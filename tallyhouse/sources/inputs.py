"""The warehouse's input tables, read with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clock import Clock
from tallyhouse.settings import Settings
from tallyhouse.sinks.folders import Folder
from tallyhouse.sources.log_files import stream_log_files
from tallyhouse.sources.records import RecordSpec

MESSAGE_SCHEMA = "seq bigint, arrived_at timestamp, payload string"
KEYED_MESSAGE_SCHEMA = (
    "seq bigint, msg_key string, arrived_at timestamp, payload string"
)

SCHEMAS = {
    "topic_log": KEYED_MESSAGE_SCHEMA,
    "topic_db": MESSAGE_SCHEMA,
    "order_line_log": KEYED_MESSAGE_SCHEMA,
    "dim_rule_feed": MESSAGE_SCHEMA,
    "dwd_rule_feed": MESSAGE_SCHEMA,
    "dim_sku_info": "id string, sku_name string, spu_id string, tm_id string, category3_id string, "
    "price decimal(16,2), sku_desc string",
    "dim_spu_info": "id string, spu_name string, tm_id string, category3_id string",
    "dim_base_category": "id string, category_level int, category_name string, parent_id string",
    "dim_base_trademark": "id string, tm_name string",
    "dim_base_province": "id string, province_name string",
    "dim_base_dic": "dic_code string, dic_name string, parent_code string",
    "keyword_dict": "word string, word_list string",
    "keyword_lexicon": "word string, word_class string, frequency int",
    "search_box_log": "search_id bigint, phrase string",
}
_GROWING_LOGS = ("topic_log", "topic_db", "order_line_log")


@dataclass(frozen=True)
class Inputs:
    """Input tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files.

    Attributes:
        paths: Per-table path overrides.
        files_per_batch: Maximum number of backlog files read between checkpoints. Does not affect results.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int = 1000
    _paced: bool = field(default=False, repr=False)

    @property
    def clock(self) -> Clock:
        return Settings.of(self.spark).clock

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents. Files are listed on every call, so running jobs pick up changes."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def messages(self, log_name: str) -> DataFrame:
        """Read a log's raw messages, repartitioning across all cores if there are too few input splits."""
        messages_df = self.table(log_name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            messages_df.repartition(parallelism, "seq")
            if 2 * messages_df.rdd.getNumPartitions() < parallelism
            else messages_df
        )

    @cached_property
    def needs_pacing(self) -> bool:
        """Whether a backlog could exceed ``files_per_batch`` files."""
        return any(
            Folder(self.spark, self._path(log_name)).file_count() > self.files_per_batch
            for log_name in _GROWING_LOGS
        )

    def paced(self) -> Inputs:
        """Return a copy that streams up to ``files_per_batch`` files per micro-batch, in no guaranteed order."""
        return replace(self, _paced=True)

    def stream(self, log_name: str) -> DataFrame:
        """Stream a log's raw messages. Unless rate-limited, each micro-batch reads all new files."""
        files_per_batch = self.files_per_batch if self._paced else None
        return stream_log_files(
            self.spark, self._path(log_name), SCHEMAS[log_name], files_per_batch
        )

    def select(self, spec: RecordSpec, *columns: str) -> DataFrame:
        """Return the records that match ``spec``, including redelivered duplicates."""
        return spec.select(self.messages(spec.log), *columns)

    def select_once(self, spec: RecordSpec, *columns: str) -> DataFrame:
        """Like ``select``, but deduplicate by payload and add the ``seq`` of the first occurrence."""
        records_df = self.select(spec, *columns, "digest", "seq")
        return (
            records_df.groupBy(records_df.columns[:-1])
            .agg(F.min("seq").alias("seq"))
            .drop("digest")
        )

    def _path(self, name: str) -> str:
        return self.paths.get(name, f"{self.folder}/{name}.parquet")
