"""Settings shared by all jobs, read from the Spark session."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from tallyhouse.functions.clock import Clock

CONF_PREFIX = "spark.tallyhouse."


@dataclass(frozen=True)
class Settings:
    """Job settings, each configurable as a Spark option: ``--conf spark.tallyhouse.window_seconds=60``.

    Attributes:
        database: source database whose CDC events are processed.
        utc_offset_minutes: the shop's UTC offset, which determines day boundaries and window labels.
        window_seconds: duration of a summary window.
        disorder_seconds: watermark delay; how far a streaming row may lag the latest event and still be counted.
        line_memory_seconds: how long streaming state must retain an order line's latest amounts; 0 means no expiry.
        slice_rows: row count below which a key is never split across tasks.
        broadcast_rows: maximum number of key or rule rows that a job explicitly broadcasts.
        log_task_bytes: target stored bytes of log input per task in a streaming job.
    """

    database: str = "shop"
    utc_offset_minutes: int = 8 * 60
    window_seconds: int = 10
    disorder_seconds: int = 5
    line_memory_seconds: int = 0
    slice_rows: int = 25_000
    broadcast_rows: int = 200_000
    log_task_bytes: int = 8 << 20

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        overrides = {
            field: spark.conf.get(CONF_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls(
            **{
                field.name: type(field.default)(value)
                for field, value in overrides.items()
                if value
            }
        )

    @property
    def clock(self) -> Clock:
        return Clock(self.utc_offset_minutes)

    @property
    def window_ms(self) -> int:
        return self.window_seconds * 1000
