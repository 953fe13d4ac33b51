"""Connected components using per-partition union-find and pointer jumping across partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.frames import materialize
from matchcast.llm.tasks import rebatch_by_row_count, map_partitions
from matchcast.operators.joins import join_lookup

_EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, where root is the component's minimum id.

    Root nodes have no row of their own. Each iteration runs union-find within each partition and
    then replaces every root with its own root, until the graph is a star forest. Edges are
    partitioned by their larger endpoint, so even a root with a third of all nodes causes no skew.
    """
    forest = _union_find_per_partition(edges.toDF("node", "root"))
    while not _is_star_forest(forest):
        parents = forest.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("higher")
        )
        new_root = F.coalesce("higher", "root").alias("root")
        relinked = join_lookup(forest, parents, ["root"]).select("node", new_root)
        forest = _union_find_per_partition(
            relinked.repartition("node").sortWithinPartitions("node")
        )
    return forest


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and their roots, using union by minimum id and full path compression."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


def _union_find_per_partition(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_row_count(batches, _EDGE_BATCH_SIZE):
            nodes, roots = union_find(*(column.to_numpy() for column in batch.columns))
            yield [nodes[nodes != roots], roots[nodes != roots]]

    return materialize(
        map_partitions(edges, find_roots, "node long, root long"), "forest"
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has exactly one row and no root also appears as a node."""
    roles = forest.selectExpr(
        "inline(array(struct(node, 1, 0), struct(root AS node, 0, 1)))"
    )
    by_node = roles.toDF("node", "below", "above").groupBy("node")
    return (
        by_node.agg(F.expr("sum(below) + max(above) AS n")).filter("n > 1").count() == 0
    )
