"""Random walks over weighted transitions with ``source``, ``target`` and ``weight`` columns."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.session import cached, clone_session, get_shuffle_partitions
from tallyhouse.settings import Settings
from tallyhouse.sinks.tables import ScratchTable

STEPS_PER_PASS = 8
TOLERANCE = 1e-10

# A high-degree node forwards its value to numbered relays that split its edges. The node itself is relay 0.
_STATE_COLUMNS = ["node", "relay"]
# Residual flow at each node, at the start of a pass and after each of its steps.
_FLOW_COLUMNS = [f"flow_{step}" for step in range(STEPS_PER_PASS + 1)]
_FLOW_DIFFERENCES = [
    f"({flow} - {next_flow})"
    for flow, next_flow in zip(_FLOW_COLUMNS, _FLOW_COLUMNS[1:])
]


def page_rank(
    nodes: DataFrame, transitions: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``: its stationary probability in a random walk with teleportation.

    Dangling nodes also teleport to a random node. Since both kinds of jump are uniform, the scores are
    proportional to the solution of ``x = 1 + damping * (flow into x)``, which needs no global sum per step.
    """
    edges = _with_transition_probabilities(transitions).selectExpr(
        "source", "target", f"{damping}d * share as share"
    )
    solution = _solve_fixed_point(
        edges, nodes.selectExpr("node", "1d as value"), 10 * TOLERANCE
    )
    total = solution.selectExpr("coalesce(sum(value), 1)").first()[0]
    return solution.selectExpr("node", f"value / {total!r}d as score")


def absorption_probabilities(transitions: DataFrame, goal: str) -> DataFrame:
    """Compute each source ``node``'s probability (``chance``) of reaching ``goal``. A null target ends the walk.

    Self-loops do not affect the probabilities and are dropped. When weights are transition counts, the average walk
    length is at most their total, which bounds the error caused by any residual flow.
    """
    outgoing = transitions.where(
        (transitions.source != goal)
        & ~transitions.source.eqNullSafe(transitions.target)
    )
    forward_edges = _with_transition_probabilities(outgoing).where("target is not null")
    reversed_edges = forward_edges.selectExpr(
        "target as source", "source as target", "share"
    )
    nodes = transitions.selectExpr("source as node").distinct()
    total_weight = transitions.selectExpr("greatest(sum(weight), 1)").first()[0]
    solution = _solve_fixed_point(
        reversed_edges,
        nodes.withColumn("value", (nodes.node == goal).cast("double")),
        TOLERANCE / total_weight,
    )
    return solution.selectExpr("node", "least(greatest(value, 0), 1) as chance")


def _with_transition_probabilities(transitions: DataFrame) -> DataFrame:
    totals = aggregate(transitions, ["source"], outgoing="sum(weight)")
    return join_aggregate(transitions, totals, ["source"]).selectExpr(
        "source", "target", "weight / outgoing as share"
    )


def _split_hub_nodes(edges: DataFrame, edges_per_relay: int) -> DataFrame:
    """Salt each hub's edges across relays. This delays its flow by one step without changing the fixed point."""
    hubs = aggregate(
        edges, ["source"], relays=f"int(ceil(count(*) / {edges_per_relay}))"
    ).where("relays > 1")
    salted_edges = join_aggregate(edges, hubs, ["source"]).selectExpr(
        "source as node",
        "pmod(hash(target), coalesce(relays, 1)) as relay",
        "target",
        "0 as target_relay",
        "share",
    )
    return salted_edges.union(
        hubs.selectExpr(
            "source", "0", "source", "explode(sequence(1, relays - 1))", "1d"
        )
    )


def _solve_fixed_point(
    edges: DataFrame, initial_values: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``value = initial value + incoming flow`` for each node, until the residual is within ``tolerance``.

    Initial values are propagated along the edges and accumulated at each node. After each pass of a few steps, the
    limit is extrapolated from those steps to accelerate slow convergence. The edges are partitioned once and
    cached; each step shuffles only the vector, which is materialized after each pass.
    """
    spark = edges.sparkSession
    slice_rows = Settings.of(spark).slice_rows
    salted_edges = _split_hub_nodes(edges, slice_rows)
    relays = salted_edges.where("target_relay > 0").selectExpr(
        "target", "target_relay", "0d"
    )
    states = initial_values.selectExpr("node", "0 as relay", "value as start").union(
        relays
    )
    # Give each state a self-loop with a null share to carry its value and flow history between steps.
    self_loops = states.selectExpr("*", "node as target", "relay as target_relay")
    edge_table = ScratchTable(
        salted_edges.unionByName(self_loops, allowMissingColumns=True)
    )

    # Every step has the same plan, so replanning is unnecessary and generated code can be reused.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            min(
                get_shuffle_partitions(spark),
                1 + edge_table.read().count() // slice_rows,
            )
        ),
        "spark.sql.codegen.useIdInClassName": "false",
    }
    session = clone_session(spark, static_plan_conf)
    with cached(
        edge_table.read(session).repartition(*_STATE_COLUMNS)
    ) as partitioned_edges:
        vector = (
            edge_table.read(session)
            .where("share is null")
            .selectExpr(*_STATE_COLUMNS, "0d as value", "start as flow")
        )
        checkpoints, min_residual = [], np.inf
        while min_residual > tolerance:
            checkpoints.append(ScratchTable(_propagate_flow(partitioned_edges, vector)))
            update_exprs, min_residual = _extrapolate_pass(
                checkpoints[-1].read(), min_residual
            )
            vector = checkpoints[-1].read().selectExpr(*_STATE_COLUMNS, *update_exprs)
            if len(checkpoints) > 1:
                checkpoints.pop(0).release()
    edge_table.release()
    return (
        checkpoints[-1]
        .read(spark)
        .where("relay = 0")
        .selectExpr("node", update_exprs[0])
    )


def _propagate_flow(edges: DataFrame, vector: DataFrame) -> DataFrame:
    """Run one pass and return each state's previously accumulated ``value`` and its flow at each step."""
    target_cols = col("target").alias("node"), col("target_relay").alias("relay")
    carried_cols = {"value": "value", **dict(zip(_FLOW_COLUMNS, _FLOW_COLUMNS[1:]))}
    agg_exprs = [
        expr(f"sum(if(share is null, {old}, 0)) as {new}")
        for new, old in carried_cols.items()
    ]
    agg_exprs.append(
        expr(f"sum(coalesce(share, 0) * {_FLOW_COLUMNS[-1]}) as {_FLOW_COLUMNS[-1]}")
    )
    vector = vector.selectExpr(
        *_STATE_COLUMNS, "value", *(f"flow as {name}" for name in _FLOW_COLUMNS)
    )
    for _ in range(STEPS_PER_PASS):
        vector = (
            vector.hint("shuffle_hash")
            .join(edges, _STATE_COLUMNS)
            .groupBy(*target_cols)
            .agg(*agg_exprs)
        )
    return vector


def _extrapolate_pass(flows: DataFrame, min_residual: float) -> tuple[list[str], float]:
    """Return SQL for the ``value`` and residual ``flow`` after a pass, and the smallest residual norm so far.

    Adding ``c`` times a step's flow to the value reduces the residual by ``c`` times its difference from the next
    flow. Least squares finds the best coefficients (reduced rank extrapolation). They are applied only if they clearly
    improve on the smallest residual so far, so the progress of the plain iteration, which always converges, is kept.
    """
    vector_exprs = [*_FLOW_DIFFERENCES, _FLOW_COLUMNS[-1]]
    index_pairs = list(combinations_with_replacement(range(len(vector_exprs)), 2))
    gram_matrix = np.zeros((len(vector_exprs), len(vector_exprs)))
    dot_products = flows.selectExpr(
        *(
            f"coalesce(sum({vector_exprs[i]} * {vector_exprs[j]}), 0)"
            for i, j in index_pairs
        )
    ).first()
    for (i, j), product in zip(index_pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = product
    norms = np.sqrt(gram_matrix.diagonal())
    scale = 1 / np.where(norms > 0, norms, 1)[:-1]
    fitted_coeffs = (
        scale
        * np.linalg.lstsq(
            gram_matrix[:-1, :-1] * np.outer(scale, scale),
            gram_matrix[:-1, -1] * scale,
            1e-14,
        )[0]
    )

    def build_update_exprs(coeffs: list[float]) -> list[str]:
        value_increment = " + ".join(
            f"{1 + coeff!r}d * {flow}" for coeff, flow in zip(coeffs, _FLOW_COLUMNS)
        )
        flow_correction = " + ".join(
            f"{coeff!r}d * {difference}"
            for coeff, difference in zip(coeffs, _FLOW_DIFFERENCES)
        )
        return [
            f"value + ({value_increment}) as value",
            f"{_FLOW_COLUMNS[-1]} - ({flow_correction}) as flow",
        ]

    extrapolated_exprs = build_update_exprs(fitted_coeffs.tolist())
    min_residual = min(min_residual, norms[-1])
    residual = (
        flows.selectExpr(extrapolated_exprs[1])
        .selectExpr("coalesce(sqrt(sum(flow * flow)), 0)")
        .first()[0]
    )
    return (
        (extrapolated_exprs, residual)
        if residual < 0.8 * min_residual
        else (build_update_exprs([0.0] * STEPS_PER_PASS), min_residual)
    )
