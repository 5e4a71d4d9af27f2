"""Helpers for creating and configuring Spark sessions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Parsing JSON costs far more per stored byte than Spark assumes, as does opening one output file per day.
# These settings let small inputs use every core; they have no effect once the data saturates the cluster.
FINE_GRAINED_TASK_CONF = {
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4096",
}

# Split skewed join partitions even if that requires an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SQL_DEFAULTS = {
    **SKEW_JOIN_CONF,
    "spark.sql.files.openCostInBytes": FINE_GRAINED_TASK_CONF[
        "spark.sql.files.openCostInBytes"
    ],
}

# Number of active `with_defaults` blocks, across all threads, using each (session ID, config key) default.
_DEFAULT_REF_COUNTS: Counter[tuple[str, str]] = Counter()
_DEFAULTS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run in any existing session."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(options or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session options within a ``with`` block and restore them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for options the caller has not set. Unlike ``configured``, safe for concurrent use."""
    session_id = spark._jsparkSession.sessionUUID()
    with _DEFAULTS_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _DEFAULT_REF_COUNTS[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _DEFAULT_REF_COUNTS[session_id, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in managed_keys:
                _DEFAULT_REF_COUNTS[session_id, key] -= 1
                if not _DEFAULT_REF_COUNTS[session_id, key]:
                    del _DEFAULT_REF_COUNTS[session_id, key]
                    spark.conf.unset(key)


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the config of ``spark`` plus ``options``, leaving other queries unaffected."""
    session = spark.newSession()
    # A builder can add options to a running session, such as spark.checkpoint.dir, that ``conf.set`` rejects.
    jvm_conf = session._jsparkSession.sessionState().conf()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        jvm_conf.setConfString(key, value)
    for key, value in options.items():
        session.conf.set(key, value)
    return session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for large tables: the greater of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
