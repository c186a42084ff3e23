"""Iterative graph algorithms. Each iteration is checkpointed to keep query plans from growing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from wardledger.operators.skew import lookup_join
from wardledger.session import materialize

# With more steps, the Krylov vectors are too collinear for a least-squares fit in double precision.
_KRYLOV_STEPS_PER_CYCLE = 8


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    nodes = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)").groupBy(
        "node"
    )
    node_flags = nodes.agg(expr("min(other) < node AND count(*) > 1 AS is_tangled"))
    return node_flags.filter("is_tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame, endpoint: str, max_edges: int) -> DataFrame:
    """Add ``lowest``, the minimum node in the neighbourhood of the edge's ``endpoint``."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    joined_df = lookup_join(
        edges, min_neighbours, [endpoint], "left", lookup_rows=max_edges
    )
    return joined_df.withColumn("lowest", coalesce("lowest", endpoint))


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, "low", max_edges).selectExpr(
        "high", "lowest AS low"
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    edges_with_min = _with_min_neighbour(edges, "high", max_edges)
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given edges with ``high > low``.

    The minimum nodes themselves are omitted. Uses the alternating star algorithm of Kiveris et al.
    (2014): the edge count never grows, and a chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct())
    edge_count = edges.count()
    while edge_count and not _is_star_forest(edges):
        edges = materialize(_large_star(edges, edge_count))
        edges = materialize(_small_star(edges, edge_count).distinct())
    return edges.selectExpr("high AS node", "low AS component")


def _with_krylov_vectors(
    state: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Add each ``gain_<step>`` by repeatedly propagating ``gain_0`` backwards along the edges."""
    carried_columns = ["value"]
    for step in range(_KRYLOV_STEPS_PER_CYCLE):
        carried_columns.append(f"gain_{step}")
        target_state = state.withColumnRenamed("node", "target")
        state = (
            lookup_join(edges, target_state, ["target"], lookup_rows=node_count)
            .groupBy("node")
            .agg(
                *(
                    expr(f"sum({c}) FILTER (WHERE is_own) AS {c}")
                    for c in carried_columns
                ),
                expr(f"sum(weight * gain_{step}) AS gain_{step + 1}"),
            )
        )
    return materialize(state)


def _weighted_sum(terms: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(term * weight for term, weight in zip(terms, weights.tolist()))


def _apply_gmres_update(state: DataFrame) -> tuple[DataFrame, float]:
    """Update the values and return the new state with its maximum absolute residual.

    The update is the linear combination of Krylov vectors that minimises the squared residual, as
    in restarted GMRES. If their unweighted sum gives a smaller maximum residual it is used instead,
    because it is guaranteed to converge.
    """
    basis = [col(f"gain_{step}") for step in range(_KRYLOV_STEPS_PER_CYCLE + 1)]
    deltas = [vector - next_vector for vector, next_vector in zip(basis, basis[1:])]
    dot_products = state.agg(
        *(F.sum(a * b) for a in deltas for b in [*deltas, basis[0]])
    ).first()
    equations = np.reshape(dot_products, (len(deltas), -1))
    weights = [
        np.linalg.lstsq(equations[:, :-1], equations[:, -1], 1e-13)[0],
        np.ones(len(deltas)),
    ]
    residuals = [basis[0] - _weighted_sum(deltas, candidate) for candidate in weights]
    norms = state.agg(*(F.max(F.abs(residual)) for residual in residuals)).first()
    best = int(np.argmin(norms))
    value = col("value") + _weighted_sum(basis, weights[best])
    return (
        state.select("node", value.alias("value"), residuals[best].alias("gain_0")),
        norms[best],
    )


def solve_discounted_values(
    rewards: DataFrame,
    transitions: DataFrame,
    discount: float,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Solve ``value = reward + discount * sum(share * value of target)`` for every node.

    ``rewards`` has a string ``node`` and its ``reward``. ``transitions`` has ``node``, ``target``
    and ``share``. A node's shares sum to at most 1, so each propagation step shrinks the residual
    by the discount factor. ``tolerance`` is relative to the largest absolute reward.
    """
    node_count, residual = rewards.agg(
        count("*"), expr("coalesce(max(abs(reward)), 0)")
    ).first()
    threshold = tolerance * (1 - discount) * residual
    # Zero-weight self-loops carry each node's own columns through the same join.
    loops = rewards.selectExpr(
        "node", "node AS target", "0D AS weight", "true AS is_own"
    )
    edges = loops.union(
        transitions.select("node", "target", col("share") * discount, lit(False))
    )
    state = rewards.selectExpr("node", "0D AS value", "reward AS gain_0")
    while residual > threshold:
        state, residual = _apply_gmres_update(
            _with_krylov_vectors(state, edges, node_count)
        )
    return state.selectExpr("node", "value + gain_0 AS value")
