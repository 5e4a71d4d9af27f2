"""Evaluate models on held-out data and compare graph reports with reference solutions."""

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.models.buyers import learn_buyer_segments, learn_comment_rating
from tallyhouse.plans.models.products import learn_sku_recommendations, sku_browse_rank
from tallyhouse.plans.models.training import TRAINING_END
from tallyhouse.plans.models.visitors import (
    learn_session_conversion,
    learn_traffic_forecast,
    learn_user_return,
)
from tallyhouse.plans.traffic.sessions import page_conversion_probability
from tallyhouse.plans.users.profiles import identity_groups
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    query_expected_rows,
    millis,
    collect_sorted_rows,
    view,
)

TRAINING_END_MS = millis(TRAINING_END)
DAY_MS = 86_400_000
OVER_SESSION = "over (partition by mid, sid order by ts, seq)"


def _area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_session_conversion_meets_auc_threshold_on_holdout(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    holdout_clause = f"where sid is not null group by all having min(ts) >= {TRAINING_END_MS} and count(*) >= 3"
    sessions = query_expected_rows(
        data_dir,
        "distinct_views",
        "mid, sid, list(page_id order by ts, seq)",
        holdout_clause,
    )
    predictions = learn_session_conversion(spark, data_dir).toPandas()
    expected = [
        (mid, sid, "payment" in pages)
        for mid, sid, pages in sessions
        if "payment" not in pages[:3]
    ]
    assert_same_rows(predictions[["mid", "sid", "converted"]].values, expected)
    assert predictions.score.between(0, 1).all()
    assert _area_under_curve(predictions.score, predictions.converted) >= 0.70


def test_user_return_meets_auc_threshold_for_known_users(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    select_list = (
        f"uid, bool_or(ts >= {TRAINING_END_MS} and ts < {TRAINING_END_MS + 7 * DAY_MS})"
    )
    expected = query_expected_rows(
        data_dir,
        "page_views",
        select_list,
        f"where uid is not null group by uid having min(ts) < {TRAINING_END_MS}",
    )
    predictions = learn_user_return(spark, data_dir).toPandas()
    assert_same_rows(predictions[["uid", "returned"]].values, expected)
    assert _area_under_curve(predictions.score, predictions.returned) >= 0.70


def test_user_return_scores_ignore_logs_after_training_cutoff(spark, inputs):
    days_before = {
        "regular": [1, 3, 9, 12],
        "lapsed": [10],
        "recent": [2],
        "back": [4, 15],
    }
    inputs.send(
        "topic_log",
        *(
            view(ts=TRAINING_END_MS - day * DAY_MS, uid=uid)
            for uid in days_before
            for day in days_before[uid]
        ),
    )
    original_scores = dict(
        collect_sorted_rows(learn_user_return(spark, inputs.path), "uid", "score")
    )
    inputs.send(
        "topic_log",
        view(ts=TRAINING_END_MS, uid="lapsed"),
        view(ts=TRAINING_END_MS, uid="stranger"),
    )
    assert dict(
        collect_sorted_rows(learn_user_return(spark, inputs.path), "uid", "score")
    ) == pytest.approx(original_scores)


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    views = pd.DataFrame(
        query_expected_rows(data_dir, "page_views", "ch, ts", "where ch is not null"),
        columns=["ch", "ts"],
    )
    forecast = learn_traffic_forecast(spark, data_dir).toPandas()
    baseline = forecast.ch.map(
        views[
            views.ts.between(TRAINING_END_MS - 21 * DAY_MS, TRAINING_END_MS - 1)
        ].ch.value_counts()
        / 504
    )
    assert len(forecast) == 168 * views[views.ts < TRAINING_END_MS].ch.nunique()
    assert (
        forecast.actual_ct.sum()
        == views.ts.between(TRAINING_END_MS, TRAINING_END_MS + 7 * DAY_MS - 1).sum()
    )
    assert (forecast.forecast_ct - forecast.actual_ct).abs().mean() <= 0.6 * (
        baseline - forecast.actual_ct
    ).abs().mean()


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recommended = defaultdict(list)
    for uid, sku, ts in query_expected_rows(
        data_dir, "product_views", "uid, item, ts", "where uid is not null"
    ):
        (train_skus if ts < TRAINING_END_MS else holdout_skus)[uid].add(sku)
    for uid, _, sku in collect_sorted_rows(
        learn_sku_recommendations(spark, data_dir), "uid", "rnk", "sku_id"
    ):
        recommended[uid].append(sku)
    assert {
        uid: len(set(skus) - train_skus[uid]) for uid, skus in recommended.items()
    } == dict.fromkeys(train_skus, 10)

    viewer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    skus_by_popularity = sorted(
        viewer_counts, key=lambda sku: (-viewer_counts[sku], sku)
    )
    baseline = {
        uid: [sku for sku in skus_by_popularity if sku not in train_skus[uid]][:10]
        for uid in train_skus
    }
    hits, baseline_hits = (
        sum(bool(holdout_skus[uid] & set(skus[uid])) for uid in train_skus)
        for skus in (recommended, baseline)
    )
    assert hits > baseline_hits


def test_buyer_segments_have_low_within_cluster_variance(spark, sample_dir):
    buyers = learn_buyer_segments(spark, sample_dir("sf0.01")).toPandas()
    features = np.log1p(
        buyers[["recency_days", "order_ct", "order_amount"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    inertia = (
        (features - features.groupby(buyers.segment).transform("mean")) ** 2
    ).values.sum()
    assert set(buyers.segment) == set(range(5))
    assert inertia <= 0.42 * (features**2).values.sum()


def test_comment_rating_meets_accuracy_threshold(spark, sample_dir):
    predictions = learn_comment_rating(spark, sample_dir("sf0.1")).toPandas()
    assert set(predictions.predicted_code) == {"1201", "1202", "1203"}
    labelled = predictions.dropna()
    assert (labelled.predicted_code == labelled.appraise_code).mean() >= 0.85


def test_models_handle_minimal_training_data(spark, inputs):
    inputs.send(
        "topic_log",
        *(
            view(ts=TRAINING_END_MS + offset_ms, sid="s", page_id=None)
            for offset_ms in range(3)
        ),
        view(ts=0, uid="u", ch=""),
    )
    inputs.send("topic_db", change("comment_info", id=1, comment_txt="?"))
    inputs.send(
        "order_line_log",
        *({"id": user, "user_id": user, "order_id": 1, "ts": NOON} for user in "ab"),
    )
    assert collect_sorted_rows(learn_session_conversion(spark, inputs.path)) == [
        ("m", "s", False, 0.5)
    ]
    assert collect_sorted_rows(
        learn_user_return(spark, inputs.path), "uid", "returned"
    ) == [("u", False)]
    forecast = collect_sorted_rows(
        learn_traffic_forecast(spark, inputs.path),
        "ch",
        "hour_start like '% 08:%'",
        "forecast_ct",
    )
    assert forecast == [("", False, 0.0)] * 161 + [("", True, 1.0)] * 7
    assert collect_sorted_rows(learn_comment_rating(spark, inputs.path)) == [
        ("1", None, "1201")
    ]
    assert collect_sorted_rows(learn_buyer_segments(spark, inputs.path), "segment") == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize(
    ("model", "is_valid"),
    [
        # No edge-case session starts after the default training cutoff, so there would be nothing to score.
        (
            partial(learn_session_conversion, training_end="2024-03-02 00:00:00"),
            "score between 0 and 1",
        ),
        (learn_user_return, "score between 0 and 1"),
        (learn_traffic_forecast, "forecast_ct >= 0"),
        (learn_sku_recommendations, "score > 0"),
        (learn_buyer_segments, "segment between 0 and 4"),
        (learn_comment_rating, "predicted_code in ('1201', '1202', '1203')"),
    ],
)
def test_models_return_valid_predictions_on_edge_cases(
    spark, awkward_dir, model, is_valid
):
    assert set(collect_sorted_rows(model(spark, awkward_dir), is_valid)) == {(True,)}


def test_identity_groups_match_naive_union_find(spark, data_dir):
    edges = query_expected_rows(
        data_dir, "valid_logs", "distinct 'device:' || mid, 'user:' || uid"
    )
    users_per_device = Counter(device for device, user in edges if user)
    groups = {node: {node} for edge in edges for node in edge if node}
    for device, user in edges:
        if user and users_per_device[device] <= 20:
            merged = groups[device] | groups[user]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (
            *node.split(":", 1),
            min(group),
            *(
                sum(member.startswith(node_type) for member in group)
                for node_type in ("device", "user")
            ),
        )
        for node, group in groups.items()
    ]
    assert_same_rows(identity_groups(spark, data_dir).collect(), expected)


def _transition_counts(transitions) -> pd.DataFrame:
    sources, targets = zip(*transitions)
    nodes = sorted(set(sources))
    return pd.crosstab(pd.Series(sources), pd.Series(targets)).reindex(
        index=nodes, columns=nodes, fill_value=0
    )


def test_browse_rank_matches_exact_page_rank(spark, data_dir):
    product_filter = "where sid is not null and page_id = 'good_detail' and item_type = 'sku_id' and item is not null"
    weights = _transition_counts(
        query_expected_rows(
            data_dir,
            "distinct_views",
            f"item, nullif(lead(item) {OVER_SESSION}, item)",
            product_filter,
        )
    )
    num_nodes = len(weights)
    transition_matrix = weights.div(weights.sum(axis=1), axis=0).fillna(1 / num_nodes)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.values.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    assert dict(collect_sorted_rows(sku_browse_rank(spark, data_dir))) == pytest.approx(
        dict(zip(weights.index, expected)), rel=1e-7
    )


def test_conversion_probabilities_match_fixed_point_iteration(spark, data_dir):
    through_first_payment = f"count(*) filter (page_id = 'payment') {OVER_SESSION} = (page_id = 'payment')::int"
    view_filter = (
        f"where sid is not null and page_id is not null qualify {through_first_payment}"
    )
    transitions = query_expected_rows(
        data_dir,
        "distinct_views",
        f"page_id, lead(page_id) {OVER_SESSION}",
        view_filter,
    )
    view_counts = pd.Series(Counter(page for page, _ in transitions)).sort_index()
    transition_matrix = _transition_counts(transitions).div(view_counts, axis=0)
    probabilities = view_counts * 0.0
    for _ in range(1000):
        probabilities = transition_matrix @ probabilities
        probabilities["payment"] = 1.0
    assert_same_rows(
        page_conversion_probability(spark, data_dir).collect(),
        list(zip(view_counts.index, view_counts, probabilities)),
    )
