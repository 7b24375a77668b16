"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative: the node with the smallest hash among itself
and its neighbours. This shrinks any graph by a constant factor on average, so even a long chain
needs only O(log n) iterations. Neighbours are aggregated rather than collected into lists, so
high-degree nodes are not a problem.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.limits import Limit
from tastegrid.operators.skew_join import FactTable, skew_join
from tastegrid.sources.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct(), "links")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("name")) for end in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed_nodes).alias("draw")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("draw")["name"].alias("name")), "names"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = FactTable(edges)
    for end in "a", "b":
        relabelled = relabelled.join(representatives.toDF(end, f"new_{end}"), end)
    return _normalize_edges(relabelled.rows.select("new_a", "new_b").toDF("a", "b"))


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label a graph known to be small with union-find in one task, saving about 20 iterations."""

    def union_find(table: pa.Table) -> pa.Table:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
        nodes = list(parents)
        return pa.table(
            [nodes, [find_root(node) for node in nodes]], schema=table.schema
        )

    return edges.groupBy().applyInArrow(union_find, edges.schema).toDF("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` has two columns, the endpoints of each edge. Nodes with only self-loops are omitted.
    """
    max_single_task_edges = Limit.FINAL_LINKS.of(edges.sparkSession)
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while edges.count() > max_single_task_edges:
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = _contract_edges(edges, mappings[-1])

    labels = materialize(_label_in_single_task(edges), "labels")
    for representatives in reversed(mappings):
        labelled = skew_join(
            representatives, labels.toDF("name", "label"), "name", "left"
        )
        label = F.coalesce("label", "name").alias("label")
        labels = materialize(labelled.select("node", label), "labels")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return skew_join(labels, component_ids, "label").select("node", "component")
