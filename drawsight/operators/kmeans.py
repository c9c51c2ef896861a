"""k-means that fits several values of k in shared passes and can iterate from given centres.

Spark ML's ``KMeans`` does not accept initial centres, rejects k = 1 and rescans the data for every k and every
restart. Here restarts run on a small sample, which is used only for initialization. Lloyd's iterations then run
over all rows, with each pass updating every k that has not converged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from drawsight.operators.points import PointBatch, Points

SEEDING_SAMPLE = 2_000
INIT_RESTARTS = 10
INIT_ITERATIONS = 15
# A centre has converged when it is within this distance of its segment's mean, relative to the spread of the points.
TOLERANCE = 0.005
# Squared distances within this tolerance differ only by floating-point error and count as a tie.
TIE_TOLERANCE = 1e-12


class Clustering(NamedTuple):
    """Centres and the statistics from assigning each point to the nearest. An empty segment's mean is its centre."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    mean_distance: float
    mean_squared: float


def fit(
    points: Points, count: int, k_values: Sequence[int], seed: int
) -> dict[int, Clustering]:
    """Cluster ``count`` points once per k. No segment is empty if there are at least k distinct points."""
    if min(k_values) < 1:
        raise ValueError("k must be at least 1.")
    (sample,) = points.sample(SEEDING_SAMPLE / count, seed, "seeding").take(
        2 * SEEDING_SAMPLE
    )
    mean = sample.weighted_sums(np.ones((1, len(sample)))) / len(sample)
    tolerance = max(
        TIE_TOLERANCE,
        TOLERANCE * np.sqrt(_squared_distance_to_nearest(sample, mean).mean()),
    )
    unconverged = {k: _init_centres(sample, k, seed) for k in k_values}
    fitted: dict[int, Clustering] = {}
    # The loop terminates because every pass that moves a centre lowers the sum of squared distances by a minimum amount.
    while unconverged:
        fitted.update(zip(unconverged, measure(points, list(unconverged.values()))))
        for k in list(unconverged):
            centres, sizes, means, *_ = fitted[k]
            if (
                sizes.min() == 0
                and _squared_distance_to_nearest(
                    farthest := _find_farthest_point(points, centres), centres
                )[0]
                > 4 * TIE_TOLERANCE
            ):
                unconverged[k] = np.vstack(
                    [np.delete(means, sizes.argmin(), axis=0), farthest.dense()]
                )
            elif np.linalg.norm(means - centres, axis=1).max() > (
                tolerance if k > 1 else TIE_TOLERANCE
            ):
                unconverged[k] = means
            else:
                del unconverged[k]
    return fitted


def measure(points: Points, candidates: Sequence[np.ndarray]) -> list[Clustering]:
    """Run one assignment pass over all points and return a clustering for each candidate set of centres."""

    def compute_batch_sums(batch: PointBatch) -> np.ndarray:
        return np.vstack([_segment_sums(batch, centres) for centres in candidates])

    end_offsets = np.cumsum([len(centres) for centres in candidates])
    totals = np.split(
        points.total(compute_batch_sums, (end_offsets[-1], 3 + points.width)),
        end_offsets[:-1],
    )
    return [
        _build_clustering(centres, total) for centres, total in zip(candidates, totals)
    ]


def nearest_centre(points: Points, centres: np.ndarray) -> Column:
    """Return a struct of each point's ``segment`` and ``distance`` to its centre. Ties go to the lowest index."""

    def assign(batch: PointBatch) -> pa.Array:
        segments = _nearest_centre_indices(batch, centres)
        distances = np.sqrt(batch.squared_offsets(centres, segments))
        return pa.StructArray.from_arrays(
            [segments.astype(np.int32), distances], ["segment", "distance"]
        )

    return points.apply(assign, "struct<segment:int,distance:double>")


def _nearest_centre_indices(batch: PointBatch, centres: np.ndarray) -> np.ndarray:
    scores = np.vecdot(centres, centres)[:, None] - 2 * np.ascontiguousarray(
        batch.products(centres).T
    )
    return (scores <= scores.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)


def _squared_distance_to_nearest(batch: PointBatch, centres: np.ndarray) -> np.ndarray:
    return batch.squared_offsets(centres, _nearest_centre_indices(batch, centres))


def _segment_sums(batch: PointBatch, centres: np.ndarray) -> np.ndarray:
    segments = _nearest_centre_indices(batch, centres)
    k = len(centres)
    squared_distances = batch.squared_offsets(centres, segments)
    totals = [
        np.bincount(segments, weights, k)
        for weights in (None, np.sqrt(squared_distances), squared_distances)
    ]
    return np.column_stack([*totals, batch.group_sums(segments, k)])


def _build_clustering(centres: np.ndarray, sums: np.ndarray) -> Clustering:
    sizes, (count, distance_sum, squared_sum) = sums[:, :1], sums[:, :3].sum(axis=0)
    means = np.divide(sums[:, 3:], sizes, out=centres.copy(), where=sizes > 0)
    return Clustering(
        centres,
        sizes[:, 0].astype(np.int64),
        means,
        float(distance_sum / count),
        float(squared_sum / count),
    )


def _find_farthest_point(points: Points, centres: np.ndarray) -> PointBatch:
    sorted_df = points.rows.orderBy(
        nearest_centre(points, centres)["distance"].desc(), points.key
    )
    return replace(points, rows=sorted_df).take(1)[0]


def _init_centres(sample: PointBatch, k: int, seed: int) -> np.ndarray:
    """Return the best of several k-means++ seedings (Arthur and Vassilvitskii, 2007), each refined on the sample."""
    rng = np.random.default_rng([abs(seed), k])

    def run_restart() -> np.ndarray:
        centre_indices = rng.integers(len(sample), size=1)
        min_sq_distances = np.inf
        for _ in range(k - 1):
            min_sq_distances = np.minimum(
                min_sq_distances,
                sample[centre_indices[-1:]].squared_distances(sample)[0]
                + TIE_TOLERANCE,
            )
            centre_indices = np.append(
                centre_indices,
                rng.choice(len(sample), p=min_sq_distances / min_sq_distances.sum()),
            )
        centres = sample[centre_indices].dense()
        for _ in range(INIT_ITERATIONS):
            segments = _nearest_centre_indices(sample, centres)
            sums = sample.group_sums(segments, k)
            sizes = np.bincount(segments, minlength=k)[:, None]
            previous = centres
            centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
            if np.array_equal(previous, centres):
                break
        return centres

    candidates = [run_restart() for _ in range(INIT_RESTARTS)]
    return min(
        candidates,
        key=lambda centres: _squared_distance_to_nearest(sample, centres).sum(),
    )
