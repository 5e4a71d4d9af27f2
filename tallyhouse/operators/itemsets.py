"""Level-wise frequent itemset mining using joins, so a basket is never collected into a single row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sinks.tables import materialize

# Baskets with more frequent items than this are used to generate candidate pairs only when necessary.
LARGE_BASKET_THRESHOLD = 32


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, wide_above: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_count`` baskets.

    ``basket_items`` must have distinct ``(basket, item)`` rows and is read more than once. The result has
    ``basket_ct`` and ``items``, an array of ``(support, item)``. Itemsets are extended from their rarest item, so
    the baskets of a very frequent item are only probed, never enumerated.
    """
    item_supports = aggregate(basket_items, ["item"], support="count(*)").where(
        f"support >= {min_count}"
    )
    entries = materialize(
        join_aggregate(basket_items, item_supports, ["item"], "inner").selectExpr(
            "basket", "struct(support, item) as entry"
        )
    )
    occurrences = entries.selectExpr("basket", "array(entry) as items")
    candidates = _candidate_pairs(entries, min_count, wide_above)
    levels = []
    while True:
        extended = occurrences.join(candidates, "items").join(
            entries, ["basket", "entry"], "left_semi"
        )
        occurrences = materialize(
            extended.selectExpr("basket", "array_append(items, entry) as items")
        )
        levels.append(
            aggregate(occurrences, ["items"], basket_ct="count(*)").where(
                f"basket_ct >= {min_count}"
            )
        )
        if occurrences.isEmpty():
            return reduce(DataFrame.union, levels)
        candidates = _candidate_extensions(levels[-1])


def _candidate_pairs(entries: DataFrame, min_count: int, wide_above: int) -> DataFrame:
    """Generate a superset of the frequent pairs.

    If an item is in fewer than ``min_count`` large baskets, each of its frequent pairs must occur in a small basket.
    Its large baskets are therefore skipped during pairing and only contribute to the upper bound on support.
    """
    large_baskets = aggregate(
        entries, ["basket"], is_wide=f"count(*) > {wide_above}"
    ).where("is_wide")
    flagged_entries = join_aggregate(entries, large_baskets, ["basket"])
    large_basket_counts = aggregate(
        flagged_entries.where("is_wide"), ["entry"], wide_ct="count(*)"
    )
    eligible_entries = materialize(
        join_aggregate(flagged_entries, large_basket_counts, ["entry"])
        .where(f"is_wide is null or wide_ct >= {min_count}")
        .selectExpr("basket", "entry", "coalesce(wide_ct, 0) as wide_ct")
    )
    rarer_entries = eligible_entries.selectExpr(
        "basket", "entry as rarer", "wide_ct as rarer_wide_ct"
    )
    support_bounds = aggregate(
        rarer_entries.join(eligible_entries, "basket").where("rarer < entry"),
        ["rarer", "entry"],
        at_most="count(*) + max(least(wide_ct, rarer_wide_ct))",
    )
    return support_bounds.where(f"at_most >= {min_count}").selectExpr(
        "array(rarer) as items", "entry"
    )


def _candidate_extensions(itemsets: DataFrame) -> DataFrame:
    """Generate candidate extensions by joining frequent itemsets that differ only in their last item."""
    with_prefix = itemsets.selectExpr(
        "items", "slice(items, 1, size(items) - 1) as stem"
    )
    last_items = with_prefix.selectExpr("stem", "element_at(items, -1) as entry")
    return (
        with_prefix.join(last_items, "stem")
        .where("element_at(items, -1) < entry")
        .select("items", "entry")
    )
