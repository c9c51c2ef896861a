"""Approximate the Euclidean silhouette (Rousseeuw, 1987) in linear time.

The exact score needs all pairwise distances. Spark's ``ClusteringEvaluator`` avoids that only for squared distances,
which inflate the scores considerably. Here every point is scored against a weighted reference sample of each cluster.

A point's sampling probability grows with its distance from the centroid (Langberg and Schulman, 2010). Outliers and
all points of small clusters are therefore always included, and no other sampled point can dominate a mean distance.
The relative error falls with the square root of the sample size for any cluster shape, which determines the size used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from drawsight.operators.points import NUMBERS, PointBatch, Points
from drawsight.workspace import materialize

ALLOWED_ERROR = 0.02
_ZERO_DISTANCE_TOLERANCE = 1e-12
_SCORED_AT_A_TIME = 32


class GroupScores(NamedTuple):
    """Per-cluster point counts and sums of silhouette scores."""

    sizes: np.ndarray
    sums: np.ndarray


class _GroupStats(NamedTuple):
    """Per-cluster point counts, centroids and total distances to the centroid."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def radii(self, batch: PointBatch, labels: np.ndarray) -> np.ndarray:
        return np.sqrt(batch.squared_offsets(self.means, labels))

    def chances(
        self, batch: PointBatch, labels: np.ndarray, sample_size: int
    ) -> np.ndarray:
        """Return inclusion probabilities: half uniform, half proportional to the distance from the centroid."""
        importance = 1 / self.sizes[labels] + self.radii(batch, labels) / np.maximum(
            self.spreads[labels], _ZERO_DISTANCE_TOLERANCE
        )
        return np.minimum(1, sample_size * importance / 2)


def compute_silhouettes(
    points: Points,
    cluster_counts: Mapping[str, int],
    seed: int,
    cell_size: float | None = None,
    relative_error: float = ALLOWED_ERROR,
) -> dict[str, GroupScores]:
    """Score several clusterings in shared passes. ``cluster_counts`` maps each zero-based label column to its k.

    About 1 / ``relative_error`` squared points are sampled per cluster, and a cluster's mean score is typically off by
    a tenth of ``relative_error``. For low-dimensional data, pass a ``cell_size`` well below the cluster spread. Points
    in the same cluster and grid cell are then scored once, at their mean, so their count does not affect scoring cost.
    """
    label_cols = list(cluster_counts)
    k_values = list(cluster_counts.values())
    all_stats = _compute_group_stats(points, label_cols, k_values)
    all_samples = _sample_reference_points(
        points, dict(zip(label_cols, all_stats)), math.ceil(relative_error**-2), seed
    )

    def sum_scores(
        batch: PointBatch, weights: np.ndarray, *label_arrays: np.ndarray
    ) -> np.ndarray:
        sums = [
            np.bincount(
                labels,
                weights * _silhouette_scores(batch, labels, stats.sizes, samples),
                len(samples),
            )
            for labels, stats, samples in zip(label_arrays, all_stats, all_samples)
        ]
        return np.concatenate(sums)

    weighted_points = _aggregate_grid_cells(points, label_cols, cell_size)
    score_sums = np.split(
        weighted_points.total(sum_scores, (sum(k_values),), ["_weight", *label_cols]),
        np.cumsum(k_values)[:-1],
    )
    return {
        name: GroupScores(stats.sizes, sums)
        for name, stats, sums in zip(label_cols, all_stats, score_sums)
    }


def _compute_group_stats(
    points: Points, label_cols: Sequence[str], k_values: Sequence[int]
) -> list[_GroupStats]:
    def count_and_sum(batch: PointBatch, *label_arrays: np.ndarray) -> np.ndarray:
        clusterings = zip(label_arrays, k_values)
        return np.vstack(
            [
                np.column_stack(
                    [np.bincount(labels, None, k), batch.group_sums(labels, k)]
                )
                for labels, k in clusterings
            ]
        )

    split_indices = np.cumsum(k_values)[:-1]
    all_sums = np.split(
        points.total(count_and_sum, (sum(k_values), 1 + points.width), label_cols),
        split_indices,
    )
    partial_stats = [
        _GroupStats(
            sums[:, 0].astype(np.int64),
            sums[:, 1:] / np.maximum(sums[:, :1], 1),
            np.zeros(0),
        )
        for sums in all_sums
    ]

    def sum_radii(batch: PointBatch, *label_arrays: np.ndarray) -> np.ndarray:
        clusterings = zip(label_arrays, partial_stats, k_values)
        return np.concatenate(
            [
                np.bincount(labels, stats.radii(batch, labels), k)
                for labels, stats, k in clusterings
            ]
        )

    spreads = np.split(
        points.total(sum_radii, (sum(k_values),), label_cols), split_indices
    )
    return [
        stats._replace(spreads=spread) for stats, spread in zip(partial_stats, spreads)
    ]


def _aggregate_grid_cells(
    points: Points, label_cols: Sequence[str], cell_size: float | None
) -> Points:
    if not cell_size:
        return replace(points, rows=points.rows.withColumn("_weight", F.lit(1)))
    axes = {f"_axis{index}": F.col(NUMBERS)[index] for index in range(points.width)}
    cells_df = points.rows.groupBy(
        *label_cols, *[F.floor(value / cell_size) for value in axes.values()]
    ).agg(
        F.min(points.key).alias("id"),
        F.count("*").alias("_weight"),
        *[F.avg(value).alias(axis) for axis, value in axes.items()],
    )
    # Repartition explicitly: the data is small but expensive to score, and AQE would coalesce it into one task.
    repartitioned_df = cells_df.repartition(
        cells_df.sparkSession.sparkContext.defaultParallelism, "id"
    )
    return Points.from_columns(materialize(repartitioned_df), list(axes))


def _sample_reference_points(
    points: Points, stats_by_col: Mapping[str, _GroupStats], sample_size: int, seed: int
) -> list[list[tuple[PointBatch, np.ndarray]]]:
    """Sample about ``sample_size`` points per cluster of each clustering, with weights normalized by cluster size."""

    def max_probability(batch: PointBatch, *label_arrays: np.ndarray) -> pa.Array:
        return pa.array(
            np.max(
                [
                    stats.chances(batch, labels, sample_size)
                    for stats, labels in zip(stats_by_col.values(), label_arrays)
                ],
                0,
            )
        )

    candidates_df = points.rows.withColumn("_luck", points.luck(seed, "witness"))
    candidates_df = candidates_df.filter(
        F.col("_luck") < points.apply(max_probability, "double", list(stats_by_col))
    )
    max_rows = int(
        sum(
            np.minimum(stats.sizes, 2 * sample_size + 100).sum()
            for stats in stats_by_col.values()
        )
    )
    candidates, random_values, *label_arrays = replace(points, rows=candidates_df).take(
        max_rows, ["_luck", *stats_by_col]
    )

    def sample_cluster(
        stats: _GroupStats, labels: np.ndarray, cluster: int
    ) -> tuple[PointBatch, np.ndarray]:
        indices = np.flatnonzero(labels == cluster)
        probs = stats.chances(candidates[indices], labels[indices], sample_size)
        indices, probs = (
            indices[random_values[indices] < probs],
            probs[random_values[indices] < probs],
        )
        # Calibrate the weights to the cluster's known size, spread and mean (Deville and Särndal, 1992).
        offsets = (
            candidates.numbers[indices]
            - stats.means[cluster, : candidates.numbers.shape[1]]
        )
        covariates = np.column_stack(
            [
                np.ones(len(indices)),
                stats.radii(candidates[indices], labels[indices]),
                offsets,
            ]
        )
        totals = np.pad(
            [stats.sizes[cluster], stats.spreads[cluster]], (0, offsets.shape[1])
        )
        weights = 1 / probs
        scaled_covariates = covariates * (1 / probs - 1)[:, None]
        weights += (
            scaled_covariates
            @ np.linalg.lstsq(
                covariates.T @ scaled_covariates,
                totals - weights @ covariates,
                rcond=1e-10,
            )[0]
        )
        return candidates[indices], weights / max(stats.sizes[cluster], 1)

    clusterings = zip(stats_by_col.values(), label_arrays)
    return [
        [sample_cluster(stats, labels, cluster) for cluster in range(len(stats.sizes))]
        for stats, labels in clusterings
    ]


def _silhouette_scores(
    batch: PointBatch,
    labels: np.ndarray,
    sizes: np.ndarray,
    samples: list[tuple[PointBatch, np.ndarray]],
) -> np.ndarray:
    distances = np.column_stack([_mean_distances(batch, *sample) for sample in samples])
    own_cluster_index = (np.arange(len(batch)), labels)
    num_peers = sizes[labels] - 1
    intra_distance = (
        distances[own_cluster_index] * (num_peers + 1) / np.maximum(num_peers, 1)
    )
    distances[own_cluster_index] = np.inf
    inter_distance = distances.min(axis=1)
    denominator = np.maximum(intra_distance, inter_distance)
    is_defined = (num_peers > 0) & (denominator > 0) & np.isfinite(denominator)
    return np.divide(
        inter_distance - intra_distance,
        denominator,
        out=np.zeros(len(batch)),
        where=is_defined,
    )


def _mean_distances(
    batch: PointBatch, reference_points: PointBatch, weights: np.ndarray
) -> np.ndarray:
    means = np.full(len(batch), np.inf)
    for start in range(
        0, len(batch) if len(reference_points) else 0, _SCORED_AT_A_TIME
    ):
        chunk = slice(start, start + _SCORED_AT_A_TIME)
        squared = batch[chunk].squared_distances(reference_points)
        squared[squared < _ZERO_DISTANCE_TOLERANCE] = 0
        means[chunk] = np.sqrt(squared, out=squared) @ weights
    return means
