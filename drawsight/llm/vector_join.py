"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

A cosine similarity of at least ``t`` is a distance of at most ``r = sqrt(2 - 2t)``. Each vector's home cell is that of
its nearest pivot. By the triangle inequality, it can have a neighbour in another cell only if that cell's pivot is at
most ``2r`` farther away than its own. It is replicated to those of these cells that have a lower index, so each pair
is compared in exactly one cell. Cells are split into tiles of bounded size, which emit neighbour counts and
spanning-forest edges rather than all matching pairs.

Pivots prune comparisons only to the extent that the data is clustered. No exact method can prune uniformly distributed
high-dimensional vectors, for which the cost approaches that of a blocked all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawsight.functions.arrays import constant_array
from drawsight.llm.components import connected_components, find_component_roots
from drawsight.llm.ragged import RaggedArray, ranges
from drawsight.llm.sampling import uniform_sample
from drawsight.operators.sums import tree_sum
from drawsight.workspace import CachedBroadcast, materialize_as_parquet

MIN_COSINE = 0.95
BLOCK_VECTORS = 8192
PIVOT_SAMPLE_SIZE = 8192

_ROWS_PER_CHUNK = 256
# Far larger than the rounding error of a unit-vector distance, so no neighbour is missed at a cell boundary.
_EPSILON = 1e-6


@dataclass(frozen=True)
class Pivots:
    """Pivot points that partition the space into Voronoi cells, and the search radius (``reach``) for neighbours."""

    points: np.ndarray
    reach: float

    @classmethod
    def choose(cls, sample: RaggedArray, count: int, min_cosine: float) -> Pivots:
        """Select up to ``count`` pivots from a sample by farthest-first traversal."""
        points = _to_unit_vectors(sample, int(np.median(sample.lengths)))
        pivot_indices = [0]
        min_distances = np.full(len(points), np.inf)
        while len(pivot_indices) < count:
            min_distances = np.minimum(
                min_distances,
                _pairwise_distances(points, points[pivot_indices[-1:]])[:, 0],
            )
            if min_distances.max() <= _EPSILON:
                break
            pivot_indices.append(int(min_distances.argmax()))
        return cls(points[pivot_indices], math.sqrt(2 - 2 * min_cosine) + _EPSILON)

    def place(self, vectors: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a boolean mask of the cells it is replicated to."""
        distances = _pairwise_distances(
            _to_unit_vectors(vectors, self.points.shape[1]), self.points
        )
        home_cells = distances.argmin(axis=1)
        home_distances = distances.min(axis=1, keepdims=True)
        replica_mask = (distances - home_distances <= 2 * self.reach) & (
            np.arange(len(self.points)) < home_cells[:, None]
        )
        # Tighter bound: the hyperplane bisecting the two pivots must also be within the search radius.
        replica_mask &= (
            distances**2 - home_distances**2
            <= 2
            * self.reach
            * _pairwise_distances(self.points[home_cells], self.points)
            + _EPSILON
        )
        return home_cells, replica_mask


def near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_vectors: int = BLOCK_VECTORS,
    pivot_sample: int = PIVOT_SAMPLE_SIZE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``vec_id``.

    Two rows match if their ``embedding`` cosine similarity is at least ``min_cosine`` in double precision. A task
    compares two blocks of about ``block_vectors`` vectors. Pivots are chosen from a sample of ``pivot_sample`` vectors
    and affect only performance.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of different
    lengths never match. Rows are deduplicated by id, keeping the smallest vector. Rows with a null id are dropped.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1.")
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    grouped_by_id = embeddings.filter(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    vectors_df = materialize_as_parquet(
        grouped_by_id.agg(F.min(valid_vector).alias("vector")), "vectors"
    )

    valid_df = vectors_df.filter(F.col("vector").isNotNull())
    deduplicated_df = valid_df.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = materialize_as_parquet(deduplicated_df, "distinct-vectors")
    matches_df = materialize_as_parquet(
        _compute_tile_matches(distinct_df, min_cosine, block_vectors, pivot_sample),
        "vector-links",
    )
    neighbour_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    components_df = connected_components(
        matches_df.filter(F.col("parent") < F.col("node")).select("node", "parent")
    )
    labels_df = distinct_df.join(neighbour_counts_df, "node", "left").join(
        components_df, "node", "left"
    )

    # No aggregation is adjacent to this join, so AQE can split a partition skewed by many exact duplicates.
    labelled_df = valid_df.join(labels_df, "vector", "left")
    labelled_df = labelled_df.unionByName(
        vectors_df.filter(F.col("vector").isNull()), allowMissingColumns=True
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return labelled_df.select(
        "vec_id",
        (F.coalesce("partners", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _compute_tile_matches(
    distinct_df: DataFrame, min_cosine: float, block_vectors: int, pivot_sample: int
) -> DataFrame:
    """Return one row per tile and matched ``node``, with its ``parent`` and match count including duplicates (``partners``)."""
    spark = distinct_df.sparkSession
    schema = "node bigint, parent bigint, partners bigint"
    n_vectors = distinct_df.count()
    if not n_vectors:
        return spark.createDataFrame([], schema)
    sample = (
        uniform_sample(distinct_df, "node", pivot_sample)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = Pivots.choose(
        RaggedArray.of_lists(sample),
        math.ceil(2 * n_vectors / block_vectors),
        min_cosine,
    )
    broadcast_pivots = CachedBroadcast(spark, pivots)
    n_cells = len(pivots.points)

    def assign_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                chunk = batch.slice(start, _ROWS_PER_CHUNK)
                yield chunk, *broadcast_pivots.value.place(
                    RaggedArray.of_lists(chunk["vector"])
                )

    def count_per_cell(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        chunk_counts = (
            np.append(np.bincount(home_cells, minlength=n_cells), replica_mask.sum(0))
            for _, home_cells, replica_mask in assign_cells(batches)
        )
        return sum(chunk_counts, np.zeros(2 * n_cells))

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, home_cells, cell_mask in assign_cells(batches):
            cell_mask[np.arange(len(chunk)), home_cells] = True
            cell_ids = RaggedArray.of_lengths(
                np.nonzero(cell_mask)[1].astype(np.int32), cell_mask.sum(axis=1)
            )
            yield chunk.append_column("home", pa.array(home_cells)).append_column(
                "cells", cell_ids.to_lists()
            )

    n_blocks = np.ceil(
        tree_sum(distinct_df, count_per_cell, 2 * n_cells).reshape(2, n_cells)
        / block_vectors
    ).clip(min=1)
    # Each vector is about to be replicated to many tiles, so limit each task's input to about one cell's size.
    repartitioned_df = distinct_df.repartition(
        math.ceil(2 * n_vectors / block_vectors), "node"
    )
    assignments_df = repartitioned_df.mapInArrow(
        add_cell_columns, f"{distinct_df.schema.toDDL()},home bigint,cells array<int>"
    )
    tiles_df = _assign_to_tiles(assignments_df, *n_blocks.astype(int).tolist())

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, key[1] == key[2], min_cosine)

    # A tile's cost is quadratic in its size, so set the partition count explicitly instead of relying on AQE.
    n_partitions = int(
        (n_blocks[0] * (n_blocks[0] + 1) / 2 + n_blocks[0] * n_blocks[1]).sum()
    )
    n_partitions = min(
        n_partitions, 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        tiles_df.repartition(n_partitions, "cell", "low", "high")
        .groupBy("cell", "low", "high")
        .applyInArrow(compare, schema)
    )


def _assign_to_tiles(
    assignments_df: DataFrame, home_blocks: list[int], replica_blocks: list[int]
) -> DataFrame:
    """Replicate vectors to tiles. A tile pairs a home block with itself or a later block; home blocks are numbered first."""
    n_home, n_replica = (
        F.get(constant_array(counts, "int"), "cell")
        for counts in (home_blocks, replica_blocks)
    )
    is_home = F.col("cell") == F.col("home")
    node_hash = F.hash("node")
    blocks_df = assignments_df.withColumn("cell", F.explode("cells")).withColumns(
        {
            "block": F.when(is_home, F.pmod(node_hash, n_home)).otherwise(
                n_home + F.pmod(node_hash, n_replica)
            ),
            "others": F.when(is_home, n_home + n_replica).otherwise(n_home),
        }
    )
    return blocks_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    ).select(
        "cell",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") <= F.col("other")).alias("in_low"),
        "node",
        "copies",
        "vector",
    )


def _compare_tile(tile: pa.Table, is_self_join: bool, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, in_low = (
        tile[name].to_numpy() for name in ("node", "copies", "in_low")
    )
    vectors = RaggedArray.of_lists(tile["vector"].combine_chunks())
    neighbour_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for dim in np.unique(vectors.lengths):
        left = np.flatnonzero((vectors.lengths == dim) & in_low)
        right = (
            left if is_self_join else np.flatnonzero((vectors.lengths == dim) & ~in_low)
        )
        matrices = (
            _rescale_vectors(vectors.take(side)).reshape(-1, dim)
            for side in (left, right)
        )
        for rows, columns in _find_similar_pairs(*matrices, is_self_join, min_cosine):
            src, dst = left[rows], right[columns]
            np.add.at(neighbour_counts, src, copies[dst])
            np.add.at(neighbour_counts, dst, copies[src])
            needs_merge = roots[src] != roots[dst]
            roots = find_component_roots(
                len(tile), roots[src[needs_merge]], roots[dst[needs_merge]]
            )[roots]
    has_match = neighbour_counts > 0
    return pa.table(
        {
            "node": nodes[has_match],
            "parent": nodes[roots[has_match]],
            "partners": neighbour_counts[has_match],
        }
    )


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, is_self_join: bool, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching pairs, chunk by chunk. Single precision is only a conservative prefilter."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    left_f32 = (left / left_norms[:, None]).astype(np.float32)
    right_f32 = (right / right_norms[:, None]).astype(np.float32)
    prefilter_threshold = min_cosine - (left.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for left_start in range(0, len(left) if len(right) else 0, _ROWS_PER_CHUNK):
        right_start = left_start if is_self_join else 0
        is_candidate = (
            left_f32[left_start : left_start + _ROWS_PER_CHUNK]
            @ right_f32[right_start:].T
            >= prefilter_threshold
        )
        if is_self_join:
            is_candidate[np.tril_indices(len(is_candidate))] = False
        rows = left_start + np.flatnonzero(is_candidate.any(axis=1))
        columns = right_start + np.flatnonzero(is_candidate.any(axis=0))
        is_match = (
            left[rows]
            @ right[columns].T
            / np.outer(left_norms[rows], right_norms[columns])
            >= min_cosine
        )
        row_indices, column_indices = np.nonzero(
            is_match & (rows[:, None] < columns) if is_self_join else is_match
        )
        yield rows[row_indices], columns[column_indices]


def _rescale_vectors(vectors: RaggedArray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and avoids overflow or underflow when squaring."""
    values = vectors.values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, vectors.lengths))


def _to_unit_vectors(vectors: RaggedArray, dim: int) -> np.ndarray:
    """L2-normalize, then pad or truncate to ``dim``. Truncation never increases distances, so no match is lost."""
    values = _rescale_vectors(vectors)
    row_indices = vectors.owners
    values /= np.sqrt(vectors.sums(values**2))[row_indices]
    column_indices = ranges(np.zeros(len(vectors), np.int64), vectors.lengths).values
    points = np.zeros((len(vectors), dim))
    points[row_indices[column_indices < dim], column_indices[column_indices < dim]] = (
        values[column_indices < dim]
    )
    return points


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(min=0))
