"""Distributed connected components for graphs too large for a single task.

Each iteration contracts edges within each partition using union-find, then points every node at its grandparent
(pointer jumping). Edges are partitioned by their larger endpoint, so the hub of a large component, which is its
smallest node, does not cause partition skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.workspace import materialize_as_parquet

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 200


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``left`` to ``right``. Runs within a task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def spanning_forest_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per id, pointing to a smaller id, preserving connectivity. Runs within a task."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = ids[
        find_component_roots(len(ids), indices[: len(left)], indices[len(left) :])
    ]
    return pa.record_batch(
        {"node": ids[parents != ids], "parent": parents[parents != ids]}
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component_id``, the smallest id in its component, for every non-root node.

    Each row of ``edges_df`` links a ``node`` to a smaller ``parent``; duplicates are allowed. Each iteration is
    materialized in the shared directory.
    """
    edges_df = materialize_as_parquet(edges_df, "links")
    num_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges_df.count() / edges_per_task),
    )
    while True:
        contracted_df = edges_df.repartition(num_partitions, "node").mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
        # Each task emits one parent per node, so the set size is bounded by the number of partitions.
        parent_sets_df = contracted_df.groupBy("node").agg(
            F.collect_set("parent").alias("parents")
        )
        forest_df = materialize_as_parquet(
            parent_sets_df.coalesce(num_partitions), "forest"
        )
        parents_df = forest_df.select(
            "node",
            F.explode("parents").alias("parent"),
            F.size("parents").alias("choices"),
        )
        grandparents_df = forest_df.select(
            F.col("node").alias("parent"), F.array_min("parents").alias("grandparent")
        )
        # Both sides are materialized, so adaptive query execution can split a hub's skewed partition.
        parents_df = parents_df.join(grandparents_df, "parent", "left")
        if not parents_df.filter(
            F.col("grandparent").isNotNull() | (F.col("choices") > 1)
        ).count():
            return forest_df.select(
                "node", F.array_min("parents").alias("component_id")
            )
        edges_df = parents_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        yield spanning_forest_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
