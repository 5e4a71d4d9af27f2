"""Replay an archived log in chunks to simulate stops, restarts and late-arriving data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.sinks.folders import create_scratch_folder
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.warehouse import RunMode, Warehouse


class ChunkedLog:
    """A log split into chunks that are delivered to ``inputs`` one at a time.

    A new chunk starts where the SQL expression ``split_expr`` reaches each of the ascending ``boundaries``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        log_name: str,
        split_expr: str,
        boundaries: Sequence[int],
    ) -> None:
        scratch = create_scratch_folder(spark)
        self._archive = scratch / "archive"
        self._inbox = (scratch / "inbox").create()
        self._delivered = 0
        messages_df = (
            Inputs(spark, data_dir)
            .messages(log_name)
            .withColumn("instalment", get_chunk_index(split_expr, boundaries))
        )
        messages_df.write.partitionBy("instalment").parquet(self._archive.path)
        self.inputs = Inputs(spark, data_dir, paths={log_name: self._inbox.path})

    def deliver_next(self) -> None:
        chunk_folder = self._archive / f"instalment={self._delivered}"
        if chunk_folder.exists():
            chunk_folder.move_to(self._inbox / f"delivery-{self._delivered}")
        self._delivered += 1


def replay(
    spark: SparkSession,
    data_dir: str,
    log_name: str,
    split_expr: str,
    boundaries: Sequence[int],
    job: Callable[[Warehouse], None],
) -> Warehouse:
    """Replay a log into a scratch warehouse, restarting ``job`` after each chunk is delivered.

    Runs share only their stored files, as in a real restart. Returns the warehouse from the last run.
    """
    chunked_log = ChunkedLog(spark, data_dir, log_name, split_expr, boundaries)
    output_dir = create_scratch_folder(spark).path
    for mode in [*[RunMode.CATCH_UP] * len(boundaries), RunMode.FINISH]:
        chunked_log.deliver_next()
        job(warehouse := Warehouse(chunked_log.inputs, output_dir, mode=mode))
    return warehouse


def get_chunk_index(split_expr: str, boundaries: Sequence[int]) -> Column:
    """Return the zero-based chunk index of each row."""
    return expr(
        " + ".join(
            ["0", *(f"int({split_expr} >= {boundary})" for boundary in boundaries)]
        )
    )


def compute_chunk_boundaries(messages_df: DataFrame, num_chunks: int) -> list[int]:
    """Return the ``seq`` values that split messages into chunks of roughly equal size."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    return (
        [
            int(boundary)
            for boundary in messages_df.approxQuantile("seq", probabilities, 0.01)
        ]
        if probabilities
        else []
    )
