"""Graph algorithms implemented with joins and aggregations.

Iterative algorithms write their state to the shared checkpoint directory. This truncates lineage
and limits recomputation after an executor failure to the current pass.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join, repeated_lookup
from dialhouse.sources.scratch import materialize

_STEPS_PER_PASS = 10
_POINTER_JUMPS = 3

EdgeJoin = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge to its tolerance."""


def propagate_mass(
    initial_mass: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Propagate mass along weighted edges and return node, step and mass for steps 0 to `num_steps`.

    `initial_mass` holds the starting mass of every node. Each step transfers the fraction `share` of a
    `source` node's mass to the `target`. `transitions` should be materialized. A node with no inflow
    in a step has no row for that step.
    """
    with repeated_lookup(
        transitions.select("source", "target", "share"), "source"
    ) as join_edges:
        return _propagate_steps(initial_mass, join_edges, num_steps)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_passes: int = 50,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with source, target and weight columns.

    Scores sum to 1, and dangling nodes teleport uniformly to all nodes. Scores are proportional
    to the solution of rank = 1 + damping x inflow(rank). The loop tracks each node's residual in that
    equation, and the maximum residual bounds the relative error of every rank. Raises `ConvergenceError`
    if it still exceeds the tolerance after `max_passes` passes of ten steps each.
    """
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS outgoing"))
    transitions = lookup_join(edges, out_weights, "source").selectExpr(
        "source", "target", f"{damping}D * weight / outgoing AS share"
    )
    transitions = materialize(transitions, "transitions")
    state = materialize(
        nodes.selectExpr("node", "0D AS rank", "1D AS residual"), "ranks"
    )
    with repeated_lookup(transitions, "source") as join_edges:
        for _ in range(max_passes):
            state, max_residual = _update_ranks(state, join_edges)
            if max_residual <= tolerance:
                total_rank = state.agg(F.sum("rank")).scalar()
                return state.select("node", (col("rank") / total_rank).alias("score"))
    raise ConvergenceError(
        f"PageRank didn't reach a tolerance of {tolerance} in {max_passes} passes"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its `component` (the minimum node ID) and that component's `size`.

    `edges` has columns a and b. Each pass contracts every node into a nearby root, chosen by a reseeded
    hash, and keeps only the edges between different roots. The graph shrinks by a constant factor
    per pass, so even a long chain needs only a logarithmic number of passes.
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"), "links")
    while not contractions or not edges.isEmpty():
        roots = _assign_roots(edges, seed=len(contractions))
        contractions.append(roots)
        labeled_edges = edges
        for endpoint in ("a", "b"):
            endpoint_roots = roots.selectExpr(
                f"node AS {endpoint}", f"leader AS {endpoint}_leader"
            )
            labeled_edges = lookup_join(
                labeled_edges, endpoint_roots, endpoint, keys_from=edges
            )
        root_edges = labeled_edges.selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        edges = materialize(root_edges.filter("a <> b").distinct(), "links")
    node_roots = contractions.pop()
    while contractions:
        node_roots = _jump_pointers(contractions.pop(), node_roots)
    node_roots = materialize(node_roots, "members")
    components = node_roots.groupBy("leader").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup_join(node_roots, components, "leader").drop("leader")


def _propagate_steps(
    initial_mass: DataFrame, join_edges: EdgeJoin, num_steps: int
) -> DataFrame:
    """Compute and materialize each step by joining only the previous step to the edges."""
    step_dfs = [initial_mass.selectExpr("node", "0 AS step", "double(mass) AS mass")]
    for step in range(1, num_steps + 1):
        by_target = join_edges(
            step_dfs[-1].selectExpr("node AS source", "mass")
        ).groupBy(expr("target AS node"))
        inflow = by_target.agg(
            lit(step).alias("step"), expr("sum(mass * share) AS mass")
        )
        step_dfs.append(materialize(inflow, "step"))
    return union_all(step_dfs)


def _update_ranks(state: DataFrame, join_edges: EdgeJoin) -> tuple[DataFrame, float]:
    """Propagate residuals for several steps, add them to the ranks, and return the state and maximum residual.

    Power iteration gives each step a weight of 1. Least-squares weights (reduced rank extrapolation)
    usually leave a much smaller residual for the same joins. The weights with the smaller residual are used.
    """
    propagated = _propagate_steps(
        state.selectExpr("node", "residual AS mass"), join_edges, _STEPS_PER_PASS
    )
    step_residuals = (
        union_all([propagated, state.select("node", "rank")])
        .groupBy("node")
        .agg(
            expr("sum(rank) AS rank"),
            *(
                expr(f"sum(IF(step = {i}, mass, 0)) AS r{i}")
                for i in range(_STEPS_PER_PASS + 1)
            ),
        )
    )
    step_residuals = materialize(step_residuals, "ranks")
    candidate_weights = [np.ones(_STEPS_PER_PASS), _fit_step_weights(step_residuals)]
    residual_exprs = [
        "r0"
        + "".join(
            f" - ({weight:.17e}) * (r{i} - r{i + 1})"
            for i, weight in enumerate(weights)
        )
        for weights in candidate_weights
    ]
    norms = step_residuals.selectExpr(
        *(
            f"(nvl(sum(abs({residual})), 0), nvl(max(abs({residual})), 0))"
            for residual in residual_exprs
        )
    ).first()
    best = norms.index(min(norms))
    rank_expr = "rank" + "".join(
        f" + ({weight:.17e}) * r{i}" for i, weight in enumerate(candidate_weights[best])
    )
    return (
        step_residuals.selectExpr(
            "node", f"{rank_expr} AS rank", f"{residual_exprs[best]} AS residual"
        ),
        norms[best][1],
    )


def _fit_step_weights(step_residuals: DataFrame) -> np.ndarray:
    """Fit the step weights that minimize the squared residual, collecting only a small Gram matrix."""
    terms = [
        *(f"(r{i} - r{i + 1})" for i in range(_STEPS_PER_PASS)),
        f"r{_STEPS_PER_PASS}",
    ]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    dot_products = step_residuals.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in index_pairs)
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    return (
        1 + np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-15)[0]
    )


def _assign_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at the minimum-hash node among itself and its neighbours, then apply pointer jumping."""
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, leader)")
    min_neighbour_expr = (
        f"min(named_struct('order', xxhash64(leader, {seed}), 'leader', leader))"
    )
    self_expr = f"named_struct('order', xxhash64(node, {seed}), 'leader', node)"
    parents = neighbours.groupBy("node").agg(
        expr(f"least({min_neighbour_expr}, {self_expr}).leader AS leader")
    )
    roots = parents = materialize(parents, "leaders")
    for _ in range(_POINTER_JUMPS):
        roots = _jump_pointers(parents, roots)
    return materialize(roots, "leaders")


def _jump_pointers(pointers: DataFrame, next_pointers: DataFrame) -> DataFrame:
    """Replace each `leader` in `pointers` with that node's own `leader` in `next_pointers`, if it has one."""
    next_hops = next_pointers.selectExpr("node AS leader", "leader AS onward")
    return lookup_join(pointers, next_hops, "leader", "left").selectExpr(
        "node", "coalesce(onward, leader) AS leader"
    )
