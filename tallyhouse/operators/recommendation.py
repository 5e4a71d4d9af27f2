"""Recommendations based on user clusters, with a cost that scales with views rather than users times items."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate, top_n_per_key
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import with_running_values, running_row_number
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.settings import Settings
from tallyhouse.sinks.tables import materialize

ALS_RANK = 16
MAX_USER_CLUSTERS = 100
# Smooth each cluster with this many pseudo-views, distributed by global popularity, to rank items it never viewed.
PRIOR_VIEWS = 100


def recommend(
    views: DataFrame, top_n: int, max_clusters: int = MAX_USER_CLUSTERS
) -> DataFrame:
    """Recommend up to ``top_n`` unseen items per user, given views with ``user`` and ``item`` columns.

    Implicit ALS learns user factors from all views, and k-means groups the users into clusters. An item's ``score``
    is its smoothed share of the views in the user's cluster; ``rnk`` is 1-based.
    """
    interactions = materialize(views.select("user", "item").distinct())
    users = materialize(
        with_running_values(
            aggregate(interactions, ["user"], seen="count(*)"),
            [],
            ["user"],
            user_no=running_row_number(),
        )
    )
    item_popularity = aggregate(
        interactions, ["item"], viewers="count(*)", unpopularity="-count(*)"
    )
    items = materialize(
        with_running_values(
            item_popularity, [], ["unpopularity", "item"], place=running_row_number()
        )
    )
    user_clusters = materialize(
        _cluster_users(
            users, interactions.join(users, "user").join(items, "item"), max_clusters
        )
    )

    prior = f"{PRIOR_VIEWS / max(interactions.count(), 1)!r}d * viewers"
    cluster_item_counts = aggregate(
        interactions.join(user_clusters, "user"), ["taste", "item"], fans="count(*)"
    ).join(items, "item")
    smoothed_counts = cluster_item_counts.selectExpr(
        "taste", "item", f"fans + {prior} as weight", f"-(fans + {prior}) as lightness"
    )
    cluster_rankings = with_running_values(
        smoothed_counts, ["taste"], ["lightness", "item"], place=running_row_number()
    )

    # For a user who has seen n items, the best ``top_n`` unseen items are guaranteed to be within the first
    # n + ``top_n`` entries of the cluster ranking or the global ranking.
    users_with_totals = join_aggregate(
        user_clusters,
        aggregate(user_clusters, ["taste"], total=f"sum(seen) + {PRIOR_VIEWS}"),
        ["taste"],
    )
    candidate_ranks = users_with_totals.selectExpr(
        "user", "taste", "total", f"explode(sequence(1L, seen + {top_n})) as place"
    )
    candidates = (
        candidate_ranks.join(cluster_rankings, ["taste", "place"])
        .selectExpr("user", "item", "weight / total as score")
        .union(
            candidate_ranks.join(items, "place").selectExpr(
                "user", "item", f"{prior} / total"
            )
        )
    )
    scores = aggregate(candidates, ["user", "item"], score="max(score)")
    return top_n_per_key(
        scores.join(interactions, ["user", "item"], "left_anti"),
        ["user"],
        "score desc, item",
        top_n,
    )


def _cluster_users(
    users: DataFrame, indexed_views: DataFrame, num_clusters: int
) -> DataFrame:
    """Cluster users by running k-means on their normalized ALS factors.

    The cluster count is capped at the square root of the user count so that each has enough users to learn from.
    """
    spark = users.sparkSession
    user_count = users.count()
    num_clusters = min(num_clusters, math.isqrt(user_count))
    if num_clusters < 2:
        return users.selectExpr("user", "seen", "0 as taste")
    num_blocks = min(
        get_shuffle_partitions(spark), 1 + user_count // Settings.of(spark).slice_rows
    )
    als = ALS(
        rank=ALS_RANK, maxIter=6, regParam=0.1, implicitPrefs=True, alpha=10.0, seed=1
    ).setNumBlocks(num_blocks)
    als_model = als.fit(
        indexed_views.selectExpr("user_no as user", "place as item", "1f as rating")
    )
    factors = als_model.userFactors.select(
        als_model.userFactors.id.alias("user_no"),
        array_to_vector("features").alias("raw"),
    )
    normalized_factors = materialize(
        Normalizer(inputCol="raw", outputCol="features").transform(factors).drop("raw")
    )
    kmeans_model = KMeans(
        k=num_clusters, seed=1, maxIter=15, solver="row", predictionCol="taste"
    ).fit(normalized_factors)
    assignments = kmeans_model.transform(normalized_factors)
    return users.join(assignments, "user_no").select("user", "seen", "taste")
