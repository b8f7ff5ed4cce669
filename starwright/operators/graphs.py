"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, so plans stay short and a lost executor
costs at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize_with_counts


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with the id of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the neighbour with
    the lowest hash, including itself, which shrinks the graph by a constant fraction per iteration.
    """
    contractions: list[DataFrame] = []
    while True:
        representatives = _find_min_neighbours(edges, seed=len(contractions))
        contractions.append(representatives)
        edges, edge_count = materialize_with_counts(
            _contract_edges(edges, representatives)
        )
        if not edge_count:
            break

    labels = contractions.pop()
    for representatives in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(
            representatives, final_labels, "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64(a, {seed}) AS rank, a AS id), struct(xxhash64(b, {seed}) AS rank, b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS lower_end"
    )
    return endpoints.groupBy("node").agg(F.expr("min(lower_end).id AS component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            representatives.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            profile=edges,
        )
    remaining_edges = relabelled.filter("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def resolve_chains(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Resolve each ``name`` to its terminal ``target`` within its ``scope`` using pointer jumping.

    Each name must have at most one outgoing link. ``ends`` is false for chains that reach a cycle. Each
    iteration doubles the distance covered; once an iteration resolves no more chains, only cycles remain.
    """
    chains = links.selectExpr(*scope, "name", "target", "false AS ends")
    previous_unresolved_count = None
    while True:
        next_hops = chains.selectExpr(
            *scope, "name AS target", "target AS next_target", "ends AS next_ends"
        )
        extended_chains = lookup_join(
            chains, next_hops, [*scope, "target"], "left"
        ).selectExpr(
            *scope,
            "name",
            "coalesce(next_target, target) AS target",
            "coalesce(next_ends, true) AS ends",
        )
        chains, unresolved_count = materialize_with_counts(extended_chains, "NOT ends")
        if unresolved_count in (0, previous_unresolved_count):
            return chains
        previous_unresolved_count = unresolved_count
