"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.sinks.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by one member's ID.

    Each iteration relabels every node with the lowest-hashing ID among itself and its neighbours. This merges a
    constant fraction of the nodes, even along a chain, so it takes a logarithmic number of ever smaller iterations.
    The first iteration ranks by raw ID, which immediately collapses any star centred on its smallest ID.
    """
    edges = materialize(_distinct_edges(edges))
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges.isEmpty():
        hash_template = (
            f"xxhash64({len(label_mappings)}, {{0}})" if label_mappings else "0"
        )
        rank_template = f"struct({hash_template} as hash, {{0}} as name)"
        neighbours = edges.selectExpr(
            "inline(array(struct(a as node, b as other), struct(b as node, a as other)))"
        )
        min_label_expr = f"min(least({rank_template.format('node')}, {rank_template.format('other')})).name"
        mapping = materialize(aggregate(neighbours, ["node"], component=min_label_expr))
        label_mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(
                mapping.selectExpr(
                    f"node as {endpoint}", f"component as new_{endpoint}"
                ),
                endpoint,
            )
        edges = materialize(
            _distinct_edges(edges.selectExpr("new_a as a", "new_b as b"))
        )

    labels = label_mappings.pop()
    for previous_mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node as component", "component as final")
        labels = previous_mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) as component"
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )
