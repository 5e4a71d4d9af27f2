"""Top search keywords and phrases, plus SQL views over search events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import text
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.behaviour import PAGE_VIEWS, SEARCHES
from tallyhouse.sources.inputs import Inputs

_PAGE_COLUMNS = "seq dt ts mid uid sid vc ch ar page_id last_page_id item_type item during_time".split()

_TOP_KEYWORDS_SQL = """
    select dt, rnk, keyword, keyword_count, device_ct
    from (
        select dt, keyword, count(*) as keyword_count, count(distinct mid) as device_ct,
               row_number() over (partition by dt order by count(*) desc, keyword) as rnk
        from (select dt, mid, split_keywords(item) as keywords from search_page_facts)
        lateral view explode(keywords) as keyword
        group by dt, keyword)
    where rnk <= :count
"""


def register_sql(inputs: Inputs) -> None:
    """Register the temp views ``page_facts`` and ``search_page_facts`` and the SQL function ``split_keywords``.

    The function is defined in SQL, so it is inlined into the queries that use it.
    """
    inputs.select(PAGE_VIEWS, *_PAGE_COLUMNS).createOrReplaceTempView("page_facts")
    inputs.select(SEARCHES, *_PAGE_COLUMNS).createOrReplaceTempView("search_page_facts")
    inputs.spark.sql(
        "create or replace temporary function split_keywords(phrase string) returns array<string> "
        f"return {text.runs('phrase')}"
    )


def keyword_sql_top_daily(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return each day's top search keywords via the analyst-facing SQL views. Runs of Han characters are not segmented."""
    register_sql(Inputs(spark, data_dir))
    return spark.sql(_TOP_KEYWORDS_SQL, args={"count": count})


def approx_heavy_searches(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the lowercased, trimmed phrases that make up at least ``min_share`` of all searches (heavy hitters).

    Approximate counts would be acceptable, but with map-side aggregation counting is cheap relative to parsing,
    so the counts are exact.
    """
    phrases = (
        Inputs(spark, data_dir)
        .select(SEARCHES, "trim(lower(item)) as phrase")
        .where("phrase != ''")
    )
    counts = materialize(aggregate(phrases, ["phrase"], search_ct="count(*)"))
    total = counts.selectExpr("coalesce(sum(search_ct), 0)").first()[0]
    return counts.selectExpr("*", f"{total}L as total_ct").where(
        f"search_ct >= {min_share} * total_ct"
    )
