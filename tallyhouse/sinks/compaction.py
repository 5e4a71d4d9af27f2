"""Small-file compaction: merge streaming output into a few files per partition."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import pmod, struct, xxhash64

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sinks.batch_tables import PartitionedTable

ROWS_PER_FILE = 1_000_000


def compact_partitions(
    table: PartitionedTable, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact only the partitions that have received rows since their last compaction.

    The new files are committed atomically, so readers see each row exactly once even if compaction is interrupted.
    Downstream consumers must have caught up first. Superseded files are deleted if this run wrote them; the paths of
    the remaining superseded folders are returned for a retention job.
    """
    rewritten, appended = table.current_partitions()
    if appended:
        changed_partitions = {name for _, name in appended}
        partition_cols = list(table.partition_by)
        df = table.read_partitions(
            [part for part in rewritten if part[1] in changed_partitions], appended
        )
        with cached(
            aggregate(df, partition_cols, _files=f"ceil(count(*) / {rows_per_file})")
        ) as file_counts:
            file_index = pmod(xxhash64(struct(*table.columns).cast("string")), "_files")
            repartitioned = df.join(
                broadcast_if_small(file_counts), partition_cols
            ).repartition(*partition_cols, file_index)
            table.rewrite(repartitioned, through=max(appended)[0], arranged=True)
    return table.discard_replaced()


def compact_tables(
    spark: SparkSession, tables: Iterable[PartitionedTable]
) -> list[str]:
    """Compact tables concurrently and return the paths of superseded folders that still exist."""
    compactions = (partial(compact_partitions, table) for table in tables)
    return [
        path
        for stale_paths in run_concurrently(spark, *compactions)
        for path in stale_paths
    ]
