"""Batch backfills that recompute the windowed summaries from the full logs.

Streaming summaries drop rows that arrive after their window has closed. A backfill uses the same definitions but
reads every row and is stateless, so it both corrects for late data and loads history cheaply.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.windows import first_of_day
from tallyhouse.plans.dimensions.routing import routed_history
from tallyhouse.plans.search.keywords import KEYWORDS
from tallyhouse.plans.trade.carts import CART_USERS
from tallyhouse.plans.trade.summaries import (
    PROVINCE_CORRECTIONS,
    PROVINCE_SALES,
    SKU_CORRECTIONS,
    SKU_SALES,
)
from tallyhouse.plans.traffic.devices import first_days, repair_new_flag
from tallyhouse.plans.traffic.summaries import (
    AUDIENCE,
    HOME_DETAIL,
    IS_HOME_OR_DETAIL,
    TRAFFIC,
    VIEW_MEASURES,
)
from tallyhouse.plans.users.logins import LOGINS, SIGNED_IN, mark_returns
from tallyhouse.plans.users.registrations import REGISTRATIONS, screen_registrations
from tallyhouse.session import (
    FINE_GRAINED_TASK_CONF,
    SKEW_JOIN_CONF,
    run_concurrently,
    with_defaults,
)
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.behaviour import IS_SEARCH, VALID_LOGS
from tallyhouse.sources.changes import CART_ADDS
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.stages import WindowedSummary
from tallyhouse.streaming.warehouse import Warehouse


class _BackfillSources:
    """Source DataFrames for each summary. The behaviour log is parsed once and shared."""

    def __init__(self, inputs: Inputs) -> None:
        self.inputs = inputs

    @cached_property
    def views(self) -> DataFrame:
        fields = (
            "seq millis dt has_start mid uid page_id last_page_id during_time".split()
        )
        logs = materialize(
            self.inputs.select(
                VALID_LOGS, *fields, *AUDIENCE, f"if({IS_SEARCH}, item, null) as phrase"
            )
        )
        first_seen_dates = materialize(
            first_days(logs.withColumnRenamed("millis", "ts"))
        )
        return repair_new_flag(logs.where("not has_start"), first_seen_dates)

    def searches(self) -> DataFrame:
        return self.views.where("phrase is not null")

    def views_and_visitors(self) -> DataFrame:
        visitors = first_of_day(
            self.views.select("mid", "millis", "seq", *AUDIENCE),
            ["mid"],
            ["millis", "seq"],
        )
        views = self.views.selectExpr("millis", *AUDIENCE, *VIEW_MEASURES)
        return views.unionByName(
            visitors.selectExpr("millis", *AUDIENCE, "1L as uv_ct"),
            allowMissingColumns=True,
        )

    def first_page_visits(self) -> DataFrame:
        return first_of_day(
            self.views.where(IS_HOME_OR_DETAIL).select("mid", "page_id", "millis"),
            ["mid", "page_id"],
        )

    def logins(self) -> DataFrame:
        return mark_returns(
            first_of_day(self.views.where(SIGNED_IN).select("uid", "millis"), ["uid"])
        )

    def registrations(self) -> DataFrame:
        return screen_registrations(routed_history(self.inputs)).where("reject is null")

    def first_cart_adds(self) -> DataFrame:
        return first_of_day(
            self.inputs.select(CART_ADDS, "user_id", "millis").dropna(), ["user_id"]
        )

    def sku_corrections(self) -> DataFrame:
        return SKU_CORRECTIONS.compute(self.inputs)

    def province_corrections(self) -> DataFrame:
        return PROVINCE_CORRECTIONS.compute(self.inputs)


BACKFILLS = {
    summary.table.name: (summary, source_fn)
    for summary, source_fn in [
        (KEYWORDS, _BackfillSources.searches),
        (TRAFFIC, _BackfillSources.views_and_visitors),
        (HOME_DETAIL, _BackfillSources.first_page_visits),
        (LOGINS, _BackfillSources.logins),
        (REGISTRATIONS, _BackfillSources.registrations),
        (CART_USERS, _BackfillSources.first_cart_adds),
        (SKU_SALES, _BackfillSources.sku_corrections),
        (PROVINCE_SALES, _BackfillSources.province_corrections),
    ]
}


def backfill_summaries(
    warehouse: Warehouse,
    names: Iterable[str] = tuple(BACKFILLS),
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Overwrite the summaries' partitions in a date range and return row and window counts per summary and day.

    Each summary's partitions are committed atomically, alongside the streaming output. Readers and the serving database
    see the corrected rows, other days are unaffected, and jobs resume from their checkpoints without duplicating windows.
    """
    sources = _BackfillSources(warehouse.inputs)
    in_range = col("cur_date").between(str(first_day), str(last_day))

    def rebuild_summary(summary: WindowedSummary, source_df: DataFrame) -> DataFrame:
        table = warehouse.table(summary.table)
        last_batch_id = max(table.batch_ids(), default=-1)
        if (
            last_batch_id >= 0
            and not table.read().where("cur_date != left(stt, 10)").isEmpty()
        ):
            raise ValueError(
                f"{summary.table.name} is divided by run date, so its days cannot be replaced"
            )
        table.rewrite(
            summary.compute(source_df, warehouse.lookups).where(in_range), last_batch_id
        )
        return (
            table.read()
            .where(in_range)
            .selectExpr(f"'{summary.table.name}' as summary", "cur_date", "stt")
        )

    backfills = [BACKFILLS[name] for name in names]
    with with_defaults(warehouse.spark, FINE_GRAINED_TASK_CONF | SKEW_JOIN_CONF):
        results = run_concurrently(
            warehouse.spark,
            *(
                partial(rebuild_summary, summary, source_fn(sources))
                for summary, source_fn in backfills
            ),
        )
    return aggregate(
        reduce(DataFrame.union, results),
        ["summary", "cur_date"],
        row_ct="count(*)",
        window_ct="count(distinct stt)",
    )


def summary_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Iterable[str] = tuple(BACKFILLS),
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill the named summaries in the warehouse at ``output_dir`` and return daily row and window counts."""
    return backfill_summaries(
        Warehouse(Inputs(spark, data_dir), output_dir), names, first_day, last_day
    )
