"""Compare operators with brute-force implementations on small random datasets with a hot key."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators import ordered
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.joins import TimeRange, join_as_of, join_latest_within
from tallyhouse.operators.latest import apply_changes
from tallyhouse.operators.markov import absorption_probabilities, page_rank
from tallyhouse.operators.recommendation import recommend
from tallyhouse.operators.similarity import similar_sets
from tallyhouse.session import configured
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def frame(spark):
    """Yield a factory that builds DataFrames from tuples, with the hot-key threshold lowered to ten rows."""

    def create_df(rows, schema):
        names = [column.split()[0] for column in schema.split(",")]
        return spark.createDataFrame(
            pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
            schema,
        )

    with configured(spark, {"spark.tallyhouse.slice_rows": "10"}):
        yield create_df


def _make_skewed_events(seed, count):
    """Generate (key, ts, seq, value) rows skewed towards one key and one timestamp."""
    choice = random.Random(seed).choice
    keys = ["hot"] * 6 + ["", None, None, "cold"]
    return [
        (
            choice(keys),
            choice([7, choice(range(40))]),
            seq,
            choice([None, *range(-3, 4)]),
        )
        for seq in range(count)
    ]


_EVENT_SCHEMA = "key string, ts long, seq long, value long"


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_are_correct_across_hot_key_slices(frame, keys):
    def get_partition_key(event):
        return str(event[0]) if keys else ""

    events, expected = _make_skewed_events(1, 600), []
    for _, group in groupby(
        sorted(events, key=lambda event: (get_partition_key(event), *event[1:3])),
        key=get_partition_key,
    ):
        group = list(group)
        values = [None, *(event[3] for event in group), None]
        for row_number, event in enumerate(group, 1):
            preceding, through_current = (
                [value for value in values[:end] if value is not None]
                for end in (row_number, row_number + 1)
            )
            last_non_null = through_current[-1] if through_current else None
            lag_and_lead = values[row_number - 1], values[row_number + 1]
            expected.append(
                (
                    *event,
                    row_number,
                    sum(through_current),
                    max(preceding, default=None),
                    last_non_null,
                    *lag_and_lead,
                    group[0][2],
                )
            )

    actual_df = ordered.with_running_values(
        frame(events, _EVENT_SCHEMA),
        keys,
        ["ts", "seq"],
        place=ordered.running_row_number(),
        total=ordered.running_sum("coalesce(value, 0)"),
        peak=ordered.max_before("value"),
        known=ordered.last_non_null("value"),
        earlier=ordered.lag_value("value"),
        later=ordered.lead_value("value"),
        opening=ordered.first_value("seq"),
    )
    assert_same_rows(actual_df.collect(), expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark, frame):
    skewed_df = frame([("hot", 7, seq, 0) for seq in range(4000)], _EVENT_SCHEMA)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = ordered.with_running_values(
            skewed_df, ["key"], ["ts", "seq"], place=ordered.running_row_number()
        )
        partition_sizes = Counter(
            partition_id
            for _, partition_id in collect_sorted_rows(
                numbered_df, "place", "spark_partition_id()"
            )
        )
    assert max(partition_sizes.values()) < 4000 / 3


@pytest.mark.parametrize(
    "within", [TimeRange(-5, 5), TimeRange(-20, 1), TimeRange(2, 3)]
)
def test_join_latest_within_returns_latest_match_in_range(frame, within):
    left_rows = _make_skewed_events(2, 80)
    right_rows = _make_skewed_events(3, 40)

    def find_latest_seq(key, ts):
        matches = [
            seq
            for right_key, right_ts, seq, _ in right_rows
            if right_key == key and within.earliest <= right_ts - ts <= within.latest
        ]
        return max(matches) if matches and key is not None else None

    joined_df = join_latest_within(
        frame(left_rows, _EVENT_SCHEMA),
        frame(right_rows, _EVENT_SCHEMA),
        "key",
        within,
        "partner",
    )
    assert collect_sorted_rows(joined_df, "seq", "partner.seq") == [
        (seq, find_latest_seq(key, ts)) for key, ts, seq, _ in left_rows
    ]


def test_join_as_of_returns_latest_event_at_or_before_row(frame):
    rows = _make_skewed_events(4, 200)
    events = _make_skewed_events(5, 60)

    def find_latest_seq(key, ts):
        matches = [
            (event_ts, seq)
            for event_key, event_ts, seq, _ in events
            if event_key == key and event_ts <= ts
        ]
        return max(matches)[1] if matches and key is not None else None

    joined_df = join_as_of(
        frame(rows, _EVENT_SCHEMA), frame(events, _EVENT_SCHEMA), ["key"], "ts", "event"
    )
    assert collect_sorted_rows(joined_df, "seq", "event.seq") == [
        (seq, find_latest_seq(key, ts)) for key, ts, seq, _ in rows
    ]


_CELL_STRATEGY = st.none() | st.integers(0, 3)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("xy"), _CELL_STRATEGY, _CELL_STRATEGY, st.booleans()),
        min_size=6,
        max_size=12,
    ),
    st.integers(0, 6),
)
def test_apply_changes_in_two_batches_matches_sequential_application(
    frame, changes, split_index
):
    expected = {"x": (9, 9)}
    for key, *new_values, deleted in changes:
        old_values = expected.pop(key, (None, None))
        if not deleted:
            expected[key] = tuple(
                old if new is None else new for new, old in zip(new_values, old_values)
            )

    changelog_df = frame(
        [(*change, seq) for seq, change in enumerate(changes)],
        "id string, a long, b long, deleted boolean, seq long",
    )
    merged_df = frame([("x", 9, 9)], "id string, a long, b long")
    for batch_filter in (f"seq < {split_index}", f"seq >= {split_index}"):
        merged_df = (
            apply_changes(merged_df, changelog_df.where(batch_filter), ["id"])
            .where("not deleted")
            .drop("deleted")
        )
    assert collect_sorted_rows(merged_df) == [
        (key, *expected[key]) for key in sorted(expected)
    ]


def test_connected_components_finds_long_chain_star_and_pair(frame):
    components = [range(0, 60), range(100, 130), range(200, 202)]
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(n, 100) for n in range(100, 130)]
        + [(200, 201), (201, 200)]
    )
    labels = collect_sorted_rows(
        connected_components(frame(edges, "a long, b long")), "component", "node"
    )
    actual = [
        [node for _, node in group]
        for _, group in groupby(labels, key=lambda row: row[0])
    ]
    assert actual == [list(component) for component in components]


def test_page_rank_matches_exact_solution_with_hub_and_dangling_nodes(frame):
    num_nodes, rng = 40, np.random.default_rng(6)
    weights = rng.integers(1, 4, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.15
    )
    weights[0], weights[-5:] = 1, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = frame(
        [(a, b, weights[a, b]) for a, b in np.argwhere(weights)],
        "source long, target long, weight long",
    )
    scores = collect_sorted_rows(
        page_rank(frame([(node,) for node in range(num_nodes)], "node long"), edges_df)
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-7)


def test_absorption_probabilities_with_competing_absorbing_state(frame):
    transitions = [
        ("a", "b", 1),
        ("a", "trap", 3),
        ("b", "a", 1),
        ("b", "goal", 2),
        ("b", None, 1),
        ("trap", "trap", 5),
        ("goal", "a", 1),
    ]
    probabilities_df = absorption_probabilities(
        frame(transitions, "source string, target string, weight long"), "goal"
    )
    assert dict(collect_sorted_rows(probabilities_df)) == pytest.approx(
        {"a": 2 / 15, "b": 8 / 15, "goal": 1, "trap": 0}
    )


def test_absorption_probabilities_converge_on_cycle_with_low_exit_probability(frame):
    transitions = [
        ("a", "b", 999_999),
        ("a", "goal", 1),
        ("b", "a", 999_997),
        ("b", None, 3),
        ("goal", None, 1),
    ]
    probabilities = dict(
        collect_sorted_rows(
            absorption_probabilities(
                frame(transitions, "source string, target string, weight long"), "goal"
            )
        )
    )
    expected_a = 1e-6 / (1 - 0.999_999 * 0.999_997)
    assert probabilities == pytest.approx(
        {"a": expected_a, "b": 0.999_997 * expected_a, "goal": 1}, rel=1e-8
    )


def _random_sets(seed, count, universe_size):
    rng = random.Random(seed)
    return {
        set_id: set(rng.sample(range(universe_size), rng.randint(1, 6)))
        for set_id in range(count)
    }


def test_similar_sets_finds_all_pairs_with_high_frequency_members(frame):
    sets = {
        set_id: members | {-1, -2 - set_id % 2}
        for set_id, members in _random_sets(7, 60, 25).items()
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 4], 2
        )
        if 10 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    members_df = frame(
        [(set_id, member) for set_id in sets for member in sets[set_id]] * 2,
        "set_id long, member long",
    )
    assert_same_rows(
        similar_sets(members_df, Fraction(3, 10), min_size=4, common_above=5).collect(),
        expected,
    )


def test_frequent_itemsets_finds_all_itemsets_with_large_baskets(frame):
    baskets = _random_sets(8, 30, 14) | {
        100: set(range(14)),
        101: set(range(9)),
        102: set(range(5, 13)),
    }
    support_counts = Counter(
        itemset
        for items in baskets.values()
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    basket_items_df = frame(
        [(basket, item) for basket in baskets for item in baskets[basket]],
        "basket long, item long",
    )
    actual = collect_sorted_rows(
        frequent_itemsets(basket_items_df, 3, wide_above=6),
        "sort_array(items.item)",
        "basket_ct",
    )
    assert actual == sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 3
    )


def test_recommend_returns_available_unseen_items_for_every_user(frame):
    seen = {"all": range(8), "nearly all": range(7), "one": [0], "loner": [99]}
    views_df = frame(
        [(user, item, item) for user in seen for item in seen[user]],
        "user string, item long, ts long",
    )
    recommended = collect_sorted_rows(recommend(views_df, 3), "user", "rnk", "item")
    assert Counter(user for user, _, _ in recommended) == {
        "all": 1,
        "nearly all": 2,
        "one": 3,
        "loner": 3,
    }
    assert not [item for user, _, item in recommended if item in seen[user]]


def test_recommendations_stay_within_large_preference_clusters(frame):
    rng = random.Random(9)
    views = [
        (user, 1000 * (user % 2) + item)
        for user in range(1000)
        for item in rng.sample(range(800), 30)
    ]
    recommended = collect_sorted_rows(
        recommend(frame(views, "user long, item long"), 10), "user", "item"
    )
    assert sum(item // 1000 == user % 2 for user, item in recommended) >= 0.99 * 10_000
