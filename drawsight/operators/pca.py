"""PCA with centred projections and deterministic signs, without forming the covariance matrix.

Each pass multiplies the covariance by a block of basis vectors. The residuals of the leading eigenvector estimates in
the current subspace determine how to expand it (Davidson, 1975). With few features the first block spans them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from drawsight.operators.points import PointBatch, Points

INITIAL_DIRECTIONS = 128
EXTRA_DIRECTIONS = 8
# Convergence threshold on the residual norm, relative to the scale of the data.
TOLERANCE = 1e-12
_LOADING_TIE_TOLERANCE = 1e-9


class PcaModel(NamedTuple):
    """The feature means, one unit-length row of ``loadings`` per component, and the explained variance ratios."""

    mean: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    def coordinates(self, points: Points) -> list[Column]:
        """Project the centred points onto each component."""
        return [
            points.dot(loading) - float(self.mean @ loading)
            for loading in self.loadings
        ]


def principal_components(
    points: Points, feature_names: Sequence[str], num_components: int
) -> PcaModel:
    """Compute the top ``num_components`` principal components of all points.

    Each component's largest absolute loading is made positive; ties go to the feature name that sorts first.
    """
    width = points.width
    basis = np.eye(points.width, min(points.width, INITIAL_DIRECTIONS))
    if width > INITIAL_DIRECTIONS:
        basis = np.linalg.qr(
            np.random.default_rng(0).normal(
                size=(width, max(num_components, INITIAL_DIRECTIONS))
            )
        )[0]
    mean, total_variance, cov_products = _multiply_covariance(points, basis)
    while True:
        variances, eigenvectors = np.linalg.eigh(basis.T @ cov_products)
        leading = slice(-1, -1 - max(num_components, EXTRA_DIRECTIONS), -1)
        variances = variances[leading]
        directions = basis @ eigenvectors[:, leading]
        residuals = cov_products @ eigenvectors[:, leading] - directions * variances
        remaining_dims = width - basis.shape[1]
        if not remaining_dims or np.linalg.norm(
            residuals[:, :num_components]
        ) <= TOLERANCE * max(variances[0], mean @ mean):
            break
        new_vectors = np.linalg.qr(np.hstack([basis, residuals[:, :remaining_dims]]))[
            0
        ][:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        cov_products = np.hstack(
            [cov_products, _multiply_covariance(points, new_vectors)[2]]
        )
    loadings = directions.T[:num_components].copy()
    for loading in loadings:
        max_indices = np.flatnonzero(
            np.abs(loading) >= np.abs(loading).max() - _LOADING_TIE_TOLERANCE
        )
        loading *= np.sign(
            loading[min(max_indices, key=lambda index: feature_names[index])]
        )
    return PcaModel(
        mean, loadings, variances[:num_components] / (total_variance or 1.0)
    )


def _multiply_covariance(
    points: Points, directions: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Compute the mean, the total variance and the product of the covariance with ``directions`` in one pass."""

    def compute_batch_sums(batch: PointBatch) -> np.ndarray:
        weights = np.vstack([np.ones(len(batch)), batch.products(directions.T).T])
        return np.concatenate(
            [
                [len(batch), batch.squared_norms().sum()],
                batch.weighted_sums(weights).ravel(),
            ]
        )

    totals = points.total(compute_batch_sums, (2 + points.width + directions.size,))
    mean, *products = totals[2:].reshape(-1, points.width) / totals[0]
    return (
        mean,
        totals[1] / totals[0] - mean @ mean,
        np.transpose(products) - np.outer(mean, mean @ directions),
    )
