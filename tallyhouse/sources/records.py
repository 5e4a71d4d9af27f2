"""Declarative validation and filtering of message log records."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.json_fields import (
    ScalarField,
    decode,
    is_json_object,
    parse_json_members,
    may_contain_any,
)
from tallyhouse.functions.text import fingerprint
from tallyhouse.settings import Settings

PARSE_CHECKS = (("null_payload", "payload is null"), ("not_object", "not is_record"))

_DERIVED_FROM = {"dt": "ts", "millis": "ts", "own_database": "database"}


@dataclass(frozen=True)
class RecordSpec:
    """Validation checks and filter conditions for the messages in a log.

    Checks and conditions are SQL expressions over the declared ``fields``, the raw message columns and:

    * ``millis``: the event time in epoch milliseconds, and ``dt``, its date in the shop's time zone;
    * ``digest``: a payload fingerprint, identical for redelivered messages;
    * ``sections``: all top-level fields, declared or not, as a map of JSON strings;
    * ``own_database``: whether a change comes from the configured database.

    Only referenced fields are decoded. Supports both batch and streaming DataFrames.
    """

    log: str
    fields: Mapping[str, ScalarField]
    ts_unit_ms: int = 1000
    checks: tuple[tuple[str, str], ...] = PARSE_CHECKS
    conditions: tuple[str, ...] = ()
    mentions: tuple[str, ...] = ()

    def rejecting(self, reason: str, condition: str) -> RecordSpec:
        """Add a check that rejects messages matching ``condition``. The first matching check sets the reason."""
        return replace(self, checks=(*self.checks, (reason, condition)))

    def where(self, condition: str, mentions: Sequence[str] = ()) -> RecordSpec:
        """Add a filter condition. Messages that contain none of ``mentions`` are skipped before decoding."""
        return replace(
            self,
            conditions=(*self.conditions, condition),
            mentions=tuple(mentions) or self.mentions,
        )

    def having(self, *columns: str) -> RecordSpec:
        """Add a filter that requires all ``columns`` to be non-null."""
        return self.where(" and ".join(f"{column} is not null" for column in columns))

    def select(self, messages_df: DataFrame, *columns: str) -> DataFrame:
        """Return valid records that match the filters. ``columns`` are names or aliased SQL expressions."""
        if self.mentions:
            messages_df = messages_df.where(may_contain_any(*self.mentions))
        return (
            self._decoded(messages_df, columns)
            .where(f"reason is null and {self._wanted}")
            .selectExpr(*columns)
        )

    def rejects(self, messages_df: DataFrame, *columns: str) -> DataFrame:
        """Return the rejected messages; ``reason`` is available as a column."""
        return (
            self._decoded(messages_df, columns)
            .where("reason is not null")
            .selectExpr(*columns)
        )

    def screen(self, messages_df: DataFrame, *columns: str) -> DataFrame:
        """Return matching and rejected messages in one pass; the ``reject`` struct is null for valid records.

        JSON objects excluded by the ``mentions`` prefilter are left for the jobs that consume them to validate.
        """
        reject_expr = f"if(reason is not null, struct('{self.log}' as log_name, seq, reason, payload), null) as reject"
        if self.mentions:
            messages_df = messages_df.where(
                f"{may_contain_any(*self.mentions)} or not {is_json_object()}"
            )
        decoded_df = self._decoded(messages_df, columns)
        return decoded_df.where(f"reason is not null or {self._wanted}").selectExpr(
            *columns, reject_expr
        )

    @property
    def _wanted(self) -> str:
        return " and ".join(f"({condition})" for condition in self.conditions) or "true"

    def _decoded(self, messages_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        referenced = _extract_identifiers(
            *columns, *self.conditions, *(condition for _, condition in self.checks)
        )
        referenced |= {
            _DERIVED_FROM[name] for name in referenced & _DERIVED_FROM.keys()
        }
        settings = Settings.of(messages_df.sparkSession)
        millis_expr = f"ts * {self.ts_unit_ms}"
        derived_columns = {
            "millis": lambda: expr(millis_expr),
            "dt": lambda: expr(settings.clock.day(millis_expr)),
            "digest": lambda: expr(fingerprint("payload")),
            "sections": lambda: expr(parse_json_members("payload", "map")),
            "own_database": lambda: col("database").eqNullSafe(settings.database),
        }
        reason_expr = (
            "case "
            + " ".join(
                f"when {condition} then '{name}'" for name, condition in self.checks
            )
            + " end"
        )
        decoded_df = decode(
            messages_df,
            {name: field for name, field in self.fields.items() if name in referenced},
        )
        decoded_df = decoded_df.withColumns(
            {
                name: build()
                for name, build in derived_columns.items()
                if name in referenced
            }
        )
        return decoded_df.withColumn("reason", expr(reason_expr))


def sql_in(column: str, values: Sequence[str]) -> str:
    """Build a SQL ``IN`` predicate. ``values`` must be simple strings that need no SQL escaping."""
    return f"{column} in ({', '.join(repr(value) for value in values)})"


def _extract_identifiers(*expressions: str) -> set[str]:
    """Return the word tokens in SQL expressions, excluding string literals and aliases."""
    return set(
        re.findall(r"\w+", re.sub(r"'[^']*'|\bas \w+", " ", " ".join(expressions)))
    )
