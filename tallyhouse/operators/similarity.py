"""An exact Jaccard similarity join that avoids generating candidate pairs from high-frequency members.

The prefix and length filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import with_running_values, running_row_number
from tallyhouse.sinks.tables import materialize

# Members that appear in more sets than this are too expensive to use for candidate generation.
COMMON_MEMBER_SETS = 64


def similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    common_above: int = COMMON_MEMBER_SETS,
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with ``similarity >= threshold``, given rows of ``set_id`` and ``member``.

    Similar sets overlap enough that they still share a member after each drops its most frequent ones. Joining
    on the remaining prefixes gives a partial overlap count; the exact overlap is then computed only for pairs
    that could reach the threshold once the dropped members are included. A crawler that appears in every set
    therefore does not inflate the join.
    """
    members = materialize(members.distinct())
    sizes = aggregate(members, ["set_id"], size="count(*)").where(f"size >= {min_size}")
    frequencies = aggregate(members, ["member"], reach="count(*)")
    members_with_stats = join_aggregate(
        join_aggregate(members, sizes, ["set_id"], "inner"), frequencies, ["member"]
    )
    ranked = materialize(
        with_running_values(
            members_with_stats,
            ["set_id"],
            ["reach", "member"],
            rank=running_row_number(),
        )
    )

    def select_prefixes(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        """Select each set's prefix, given the minimum fraction of its members that any similar set must share."""
        in_prefix = f"reach <= {common_above} or rank <= size - {_ceil_product('size', min_overlap_ratio)} + 1"
        suffix_sizes = aggregate(
            ranked.where(f"not ({in_prefix})"), ["set_id"], left_out="count(*)"
        )
        return join_aggregate(
            ranked.where(in_prefix).where("reach > 1"), suffix_sizes, ["set_id"]
        ).selectExpr(
            "member",
            f"set_id as {side}",
            f"size as {side}_size",
            f"coalesce(left_out, 0) as {side}_left_out",
        )

    overlap_factor = threshold / (1 + threshold)
    min_overlap = _ceil_product("small_size + large_size", overlap_factor)
    pair_columns = ["small", "large", "small_size", "large_size"]
    prefix_matches = (
        select_prefixes("small", 2 * overlap_factor)
        .join(select_prefixes("large", threshold), "member")
        .where("small_size < large_size or (small_size = large_size and small < large)")
        .where(f"small_size >= {_ceil_product('large_size', threshold)}")
    )
    upper_bounds = aggregate(
        prefix_matches,
        pair_columns,
        at_most="count(*) + max(greatest(small_left_out, large_left_out))",
    )
    shared_members = (
        upper_bounds.where(f"at_most >= {min_overlap}")
        .join(members.selectExpr("set_id as small", "member"), "small")
        .join(
            members.selectExpr("set_id as large", "member"),
            ["large", "member"],
            "left_semi",
        )
    )
    return (
        aggregate(shared_members, pair_columns, shared_ct="count(*)")
        .where(f"shared_ct >= {min_overlap}")
        .selectExpr(
            "least(small, large) as set_a",
            "greatest(small, large) as set_b",
            "shared_ct",
            "shared_ct / (small_size + large_size - shared_ct) as similarity",
        )
    )


def _ceil_product(count_expr: str, ratio: Fraction) -> str:
    """Build SQL for ``ceil(count_expr * ratio)`` using integer arithmetic."""
    return f"((({count_expr}) * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"
