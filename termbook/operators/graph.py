"""Graph traversal to any depth in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory, so lineage stays short and a lost
executor costs at most the current iteration. The driver only collects row counts to decide when to
stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termbook.operators.joins import join_group_summary
from termbook.workspace import materialize, materialize_with_metrics

# The pointer jumps in an iteration share one lookup table shuffle and quadruple the distance.
_JUMPS_PER_ITERATION = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given ``(node, parent)`` edges.

    A root's parent is null or unknown. Nodes in a cycle or descended from one get nulls.

    Uses pointer jumping: each node tracks its farthest known ancestor and that ancestor's
    ``parent``, and advances by adopting that parent's pointers. Resolved nodes are not rewritten.
    Depths are contiguous, so once an iteration resolves no nodes, the rest all lead to cycles.
    """
    unresolved = ancestors = edges.selectExpr(
        "node", "node AS root", "0L AS depth", "parent"
    )
    resolved: list[DataFrame] = []
    while True:
        updated, counts = materialize_with_metrics(
            reduce(_pointer_jump, [ancestors] * _JUMPS_PER_ITERATION, unresolved),
            rows="count(*)",
            climbing="count(parent)",
        )
        resolved.append(updated.where("parent IS NULL"))
        unresolved = updated.where("parent IS NOT NULL")
        ancestors = reduce(DataFrame.union, [*resolved[:-1], updated])
        if counts["climbing"] in (0, counts["rows"]):
            return ancestors.selectExpr(
                "node",
                "IF(parent IS NULL, root, NULL) AS root",
                "IF(parent IS NULL, int(depth), NULL) AS depth",
            )
        ancestors = ancestors.join(
            unresolved.selectExpr("parent AS node").distinct(), "node", "semi"
        )


def _pointer_jump(climbing: DataFrame, known: DataFrame) -> DataFrame:
    parent_lookup = known.selectExpr(
        "node AS above", "struct(root, depth, parent) AS beyond"
    )
    # Resolved nodes join on their own id to avoid skew on a null join key.
    joined = climbing.join(
        parent_lookup, expr("coalesce(parent, node) = above"), "left"
    )
    has_known_parent = "parent IS NOT NULL AND above IS NOT NULL"
    return joined.selectExpr(
        "node",
        f"IF({has_known_parent}, beyond.root, root) AS root",
        f"IF({has_known_parent}, depth + 1 + beyond.depth, depth) AS depth",
        f"IF({has_known_parent}, beyond.parent, NULL) AS parent",
    )


def link_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build edges that connect all ``(node, key)`` rows with the same non-null key.

    Each node is linked to the minimum node for its key, which takes one edge per row instead of one
    per pair.
    """
    node_keys = node_keys.where("key IS NOT NULL")
    hubs = node_keys.groupBy("key").agg(
        expr("min(node) AS other"), expr("max(node) AS last")
    )
    return join_group_summary(
        node_keys, hubs.where("other < last"), "key", "inner"
    ).select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(node, other)`` edges with the minimum node of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hashing node among itself and its neighbours, and edges within a label are dropped. This
    removes a constant fraction of the nodes per iteration for any graph, including long chains.
    Alternate iterations compare node ids instead of hashes, which collapses a star centred on its
    minimum node in one step.
    """
    label_mappings: list[DataFrame] = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count or not label_mappings:
        labels = _label_by_min_neighbour(edges, seed=len(label_mappings))
        label_mappings.append(labels)
        half_contracted = join_group_summary(edges, labels, "node").selectExpr(
            "other AS node", "label AS other"
        )
        contracted = join_group_summary(half_contracted, labels, "node").selectExpr(
            "label AS node", "other"
        )
        edges, edge_count = _deduplicate_edges(contracted)

    labels = materialize(reduce(_compose_labels, reversed(label_mappings)))
    component_ids = labels.groupBy("label").agg(expr("min(node) AS component"))
    return join_group_summary(labels, component_ids, "label").select(
        "node", "component"
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the remaining edges with their count."""
    normalized = edges.where("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    deduplicated, counts = materialize_with_metrics(
        normalized.distinct(), edges="count(*)"
    )
    return deduplicated, counts["edges"]


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key_sql(node: str) -> str:
        return f"xxhash64({seed}, {node})" if seed % 2 else node

    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS node",
        f"IF({sort_key_sql('node')} < {sort_key_sql('other')}, node, other) AS lower",
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(lower, {sort_key_sql('lower')}) AS label")
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two label mappings. Reverse order limits each join to the size of its iteration."""
    final_labels = later.selectExpr("node AS label", "label AS final")
    return join_group_summary(earlier, final_labels, "label").selectExpr(
        "node", "coalesce(final, label) AS label"
    )
