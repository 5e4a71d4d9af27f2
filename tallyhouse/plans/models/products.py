"""Product ranking, similarity and recommendations based on product views."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.markov import page_rank
from tallyhouse.operators.ordered import lead_value, with_running_values
from tallyhouse.operators.recommendation import recommend
from tallyhouse.operators.similarity import similar_sets
from tallyhouse.plans.models.training import TRAINING_END
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.behaviour import EVENT_ORDER, PRODUCT_VIEWS, SESSION_KEY
from tallyhouse.sources.inputs import Inputs

MIN_AUDIENCE = 5
MIN_SIMILARITY = Fraction(3, 10)
NUM_RECOMMENDATIONS = 10


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over SKUs, treating consecutive product views within a session as edges."""
    views = Inputs(spark, data_dir).select_once(
        PRODUCT_VIEWS.having("sid"), *SESSION_KEY, "ts", "item as source"
    )
    transitions = with_running_values(
        views, SESSION_KEY, EVENT_ORDER, target=lead_value("source")
    )
    edges = materialize(aggregate(transitions, ["source", "target"], weight="count(*)"))
    ranks = page_rank(
        edges.selectExpr("source as node").distinct(), edges.where("source != target")
    )
    return ranks.withColumnRenamed("node", "sku_id")


def approx_similar_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs by Jaccard similarity of their viewers. False negatives are acceptable, but the result is exact."""
    sku_viewers = Inputs(spark, data_dir).select(
        PRODUCT_VIEWS.having("uid"), "item as set_id", "uid as member"
    )
    pairs = similar_sets(sku_viewers, MIN_SIMILARITY, MIN_AUDIENCE)
    return pairs.withColumnsRenamed({"set_a": "sku_a", "set_b": "sku_b"})


def learn_sku_recommendations(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Recommend up to ten unseen SKUs per user, based on the views of users in the same cluster."""
    inputs = Inputs(spark, data_dir)
    training_views = PRODUCT_VIEWS.having("uid").where(
        f"ts < {inputs.clock.millis_at(training_end)}"
    )
    recommendations = recommend(
        inputs.select(training_views, "uid as user", "item"), NUM_RECOMMENDATIONS
    )
    return recommendations.selectExpr("user as uid", "rnk", "item as sku_id", "score")
