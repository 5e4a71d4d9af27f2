"""Routing rule feeds: a snapshot of each rule table followed by its change events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.json_fields import text
from tallyhouse.sources.records import RecordSpec


@dataclass(frozen=True)
class RuleFeed:
    """A CDC feed of rules with primary key fields ``key`` and non-key fields ``attributes``."""

    log: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def events(self) -> RecordSpec:
        """The record spec for events that contain a complete rule."""
        fields = {
            f"{image}_{name}": text(f"{image}.{name}")
            for image in ("before", "after")
            for name in self.names
        }
        is_incomplete_expr = " or ".join(
            f"{_rule_field_expr(name)} is null" for name in self.names
        )
        return RecordSpec(self.log, {"op": text("op"), **fields}).rejecting(
            "incomplete_rule", is_incomplete_expr
        )

    @property
    def columns(self) -> list[str]:
        """The select expressions for ``events``: ``rule_seq``, ``op`` and the rule's fields."""
        return [
            "seq as rule_seq",
            "op",
            *(f"{_rule_field_expr(name)} as {name}" for name in self.names),
        ]

    @property
    def names(self) -> tuple[str, ...]:
        return self.key + self.attributes


@dataclass(frozen=True)
class RuleSnapshot:
    """A point-in-time snapshot of a feed's rules, one per row. Events that arrived before it are ignored."""

    rules: DataFrame
    as_of_millis: int = 0


def _rule_field_expr(name: str) -> str:
    return f"if(op <=> 'd', before_{name}, after_{name})"


DIMENSION_RULES = RuleFeed(
    "dim_rule_feed", ("source_table",), ("sink_table", "sink_columns", "sink_row_key")
)
FACT_RULES = RuleFeed(
    "dwd_rule_feed", ("source_table", "source_type"), ("sink_table", "sink_columns")
)
