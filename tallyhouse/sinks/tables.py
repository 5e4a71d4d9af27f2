"""Plain Parquet tables written by batch jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import FINE_GRAINED_TASK_CONF, SKEW_JOIN_CONF, with_defaults
from tallyhouse.sinks.folders import (
    Folder,
    resolve_output_folder,
    create_scratch_folder,
)

# Tables registered with each active ``short_lived_scratch`` scope, innermost first.
_SCRATCH_SCOPES: ContextVar[tuple[list[ScratchTable], ...]] = ContextVar(
    "short_lived", default=()
)


def write_parquet(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    arranged: bool = False,
) -> None:
    """Write ``df`` to a new folder. Callers must not read or publish the folder until this returns."""
    writer = (
        df.write.partitionBy(*partition_by)
        if arranged
        else _build_writer(df, partition_by)
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode(
        "append"
    ).parquet(folder.path)


def write_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    replace: str = "static",
) -> DataFrame:
    """Idempotently write ``df`` to the table ``name`` and return the stored table.

    Overwrites the whole table or, with ``replace="dynamic"``, only the partitions present in ``df``.
    """
    spark = df.sparkSession
    path = (resolve_output_folder(spark, output_dir) / name).path
    with with_defaults(spark, FINE_GRAINED_TASK_CONF | SKEW_JOIN_CONF):
        _build_writer(df, partition_by).mode("overwrite").option(
            "partitionOverwriteMode", replace
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


class ScratchTable:
    """A DataFrame materialized in shared scratch space so that it can be reused even after executor loss."""

    def __init__(self, df: DataFrame, outlive: bool = False) -> None:
        self._folder = create_scratch_folder(df.sparkSession)
        self._schema = df.schema
        with with_defaults(df.sparkSession, SKEW_JOIN_CONF):
            write_parquet(df, self._folder)
        if scopes := _SCRATCH_SCOPES.get()[outlive:]:
            scopes[0].append(self)

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        return (
            (spark or self._folder.spark)
            .read.schema(self._schema)
            .parquet(self._folder.path)
        )

    def release(self) -> None:
        self._folder.remove()


def materialize(df: DataFrame, outlive: bool = False) -> DataFrame:
    """Materialize ``df`` as a scratch table, kept until the application or enclosing ``short_lived_scratch`` exits.

    Set ``outlive`` for a result that must remain available after the innermost scope exits.
    """
    return ScratchTable(df, outlive).read()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits."""
    token = _SCRATCH_SCOPES.set((tables := [], *_SCRATCH_SCOPES.get()))
    try:
        yield
    finally:
        _SCRATCH_SCOPES.reset(token)
        for table in tables:
            table.release()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so downstream joins and unions can be pruned."""
    return spark.sql(
        f"select inline(cast(null as array<{schema.simpleString()}>)) limit 0"
    )


def _build_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Build a writer that rebalances partitioned output: one file per small partition, many tasks per large one."""
    return (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
