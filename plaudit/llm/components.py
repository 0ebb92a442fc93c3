"""Distributed connected components using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import relations
from plaudit.operators.joins import salted_join
from plaudit.session import store

_EDGE_COLUMNS = ("node", "component")
_ROW_BYTES = 24
_TASK_BYTES = 8 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node, where ``component`` is the root (smallest reachable node).

    ``edges`` has two columns of the same orderable type. Edges are undirected; self-loops, duplicates and
    edges with a null endpoint are ignored.

    Each iteration links every node to its smallest neighbour, flattens the resulting trees by pointer jumping
    and contracts them. Two iterations at least halve the node count, so long chains take logarithmic time.
    Partial aggregation handles skew from high-degree nodes, and every step is written to shared storage.
    """
    return _compute_components(
        store(_to_simple_graph(edges.toDF(*_EDGE_COLUMNS)), "edges")
    )


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add a ``component`` column by joining on ``node_col``. Unmatched nodes are their own component."""
    joined = relations.join_dimension(
        df, components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("node") != F.col("component"))
    return (
        valid_edges.select(F.greatest(*_EDGE_COLUMNS), F.least(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    max_node_size = F.max(
        F.greatest(
            *(
                F.octet_length(F.col(endpoint).cast("string"))
                for endpoint in _EDGE_COLUMNS
            )
        )
    )
    n_edges, node_bytes = edges.agg(F.count("*"), max_node_size).first()
    if n_edges == 0:
        return edges
    ops = _GraphOps(n_edges * (2 * node_bytes + _ROW_BYTES))
    forest = ops.flatten(
        edges.groupBy("node").agg(F.min("component").alias("component"))
    )
    contracted = _to_simple_graph(
        ops.relabel(ops.relabel(edges, "node", forest), "component", forest)
    )
    root_components = _compute_components(ops.store(contracted))
    return ops.store(
        ops.relabel(forest, "component", root_components).union(root_components)
    )


@dataclass(frozen=True)
class _GraphOps:
    """Operations for one iteration. No intermediate exceeds the edge count, so ``max_bytes`` bounds them all."""

    max_bytes: int

    def store(self, df: DataFrame) -> DataFrame:
        return store(df.coalesce(self.max_bytes // _TASK_BYTES + 1), "graph")

    def relabel(self, edges: DataFrame, key: str, forest: DataFrame) -> DataFrame:
        return (
            self._with_parent(edges, key, forest)
            .withColumn(key, F.coalesce("parent", key))
            .select(*_EDGE_COLUMNS)
        )

    def flatten(self, forest: DataFrame) -> DataFrame:
        forest = self.store(forest)
        while (
            not self._with_parent(forest, "component", forest)
            .filter(F.col("parent").isNotNull())
            .isEmpty()
        ):
            forest = self.store(self.relabel(forest, "component", forest))
        return forest

    def _with_parent(self, edges: DataFrame, key: str, forest: DataFrame) -> DataFrame:
        parents = forest.toDF(key, "parent")
        if self.max_bytes <= relations.MAX_BROADCAST_BYTES:
            return edges.join(F.broadcast(parents), key, "left")
        return salted_join(edges, parents, key, "left")
