"""Regularized binary classifiers fitted by Newton's method, with one pass over the data per iteration.

On unscaled features with rare one-hot values, Spark ML's first-order solvers need several hundred passes.
With the Hessian about ten suffice. Each pass computes the full Hessian for a bounded number of features and only its
diagonal for the rarer one-hot features; L-BFGS corrects for the omitted terms and for a stale Hessian.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drawsight.operators.points import PointBatch, Points
from drawsight.operators.quasi_newton import lbfgs_step

MAX_FULL_HESSIAN_FEATURES = 256
NUM_LANDMARKS = 400
# Newton's method needs a twice-differentiable loss, so the hinge is smoothed over this width.
HINGE_SMOOTHING = 0.1
# Warm-start schedule: maps each sample size to the hinge smoothing widths to solve for, in order.
_WARM_UPS = {
    5_000: (1.0, 0.4),
    50_000: (0.2,),
    250_000: (HINGE_SMOOTHING,),
    10_000_000: (HINGE_SMOOTHING,),
}
_WARM_UP_ROWS_PER_TASK = 5_000
_STEPS_PER_KERNEL_HESSIAN = 4
_LBFGS_HISTORY_SIZE = 20
# Keeps the Hessian invertible when two landmarks or features are nearly identical.
_JITTER = 1e-12


@dataclass(frozen=True)
class LogisticClassifier:
    """Logistic regression with an L2 penalty on all weights but the intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, points: Points, cost: float) -> LogisticClassifier:
        """Minimize half the squared weight norm plus ``cost`` times the total logistic loss on ``label``."""
        width, num_dense = points.width, min(points.width, MAX_FULL_HESSIAN_FEATURES)
        ranks = np.arange(width + 1)
        if width > num_dense:
            counts = points.total(_one_hot_counts, (width,))
            ranks[np.argsort(-counts, kind="stable")], num_dense = np.arange(
                width
            ), max(num_dense, np.isinf(counts).sum())

        def split_features(batch: PointBatch) -> tuple[np.ndarray, np.ndarray]:
            slots = ranks[batch.slots]
            return (
                replace(batch, slots=slots).dense(num_dense),
                np.where(slots < num_dense, width, slots) - num_dense,
            )

        problem = _OptimizationProblem(
            points, split_features, np.eye(num_dense), cost, margin=0.0, softness=1.0
        )
        solution = problem.solve(np.zeros(width + 1), tolerance=1e-12)
        return cls(solution[1:][ranks[:-1]], float(solution[0]))

    def probability(self, points: Points) -> Column:
        """Return each point's predicted probability of label 1."""
        return 1 / (1 + F.exp(-points.dot(self.weights) - self.intercept))


@dataclass(frozen=True)
class KernelSvm:
    """A support vector classifier with the RBF kernel exp(-squared distance / number of features).

    An exact SVM may use any row as a support vector, which requires all pairwise kernel values. This one trains on
    every row but centres kernels only on a fixed number of random landmark rows (the Nystroem approximation, in the
    primal form of Chapelle, 2007).
    """

    landmarks: PointBatch
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, points: Points, count: int, cost: float, seed: int) -> KernelSvm:
        """Fit to the ``label`` column. ``count`` is the number of points and ``cost`` the regularization parameter C."""
        (candidates,) = points.sample(NUM_LANDMARKS / count, seed, "landmark").take(
            2 * NUM_LANDMARKS
        )
        landmarks = candidates[
            np.unique(
                np.hstack([candidates.numbers, candidates.slots]),
                axis=0,
                return_index=True,
            )[1]
        ]

        def compute_kernels(batch: PointBatch) -> tuple[np.ndarray, np.ndarray]:
            return (
                _rbf_kernel(batch.squared_distances(landmarks), batch.width),
                batch.slots[:, :0],
            )

        # A lightly smoothed hinge is only tractable near the optimum. Warm-starting from smoother losses on growing
        # samples gets there cheaply, so few passes over the full dataset are needed.
        penalty = compute_kernels(landmarks)[0]
        problem = _OptimizationProblem(
            points,
            compute_kernels,
            penalty,
            cost,
            margin=1.0,
            softness=HINGE_SMOOTHING,
            caution=0.1,
        )
        solution = np.zeros(len(landmarks) + 1)
        for sample_size, smoothing_widths in _WARM_UPS.items():
            if sample_size < count or max(smoothing_widths) > HINGE_SMOOTHING:
                num_partitions = math.ceil(
                    min(sample_size, count) / _WARM_UP_ROWS_PER_TASK
                )
                with points.sample(sample_size / count, seed, "warm up").cached(
                    ["label"], num_partitions
                ) as sample:
                    for smoothing in smoothing_widths:
                        solution = replace(
                            problem, points=sample, softness=smoothing
                        ).solve(solution, tolerance=0.03)
        solution = problem.solve(
            solution, tolerance=1e-3, hessian_steps=_STEPS_PER_KERNEL_HESSIAN
        )
        return cls(landmarks, solution[1:], float(solution[0]))

    def margin(self, points: Points) -> Column:
        """Return each point's signed decision value; positive means label 1."""

        def decision_function(batch: PointBatch) -> pa.Array:
            kernels = _rbf_kernel(
                batch.squared_distances(self.landmarks, repeatable=True), batch.width
            )
            return pa.array(np.vecdot(kernels, self.weights) + self.intercept)

        return points.apply(decision_function, "double")


def _one_hot_counts(batch: PointBatch) -> np.ndarray:
    """Count the rows with each one-hot feature set. Numeric features get infinity so that they rank first."""
    counts = batch.weighted_sums(np.ones((1, len(batch))))[0]
    counts[: batch.numbers.shape[1]] = np.inf
    return counts


def _rbf_kernel(squared_distances: np.ndarray, num_features: int) -> np.ndarray:
    # Clip the exponent: values below exp(-100) are negligible, and subnormal arithmetic is very slow.
    exponent = squared_distances * (-1 / num_features)
    return np.exp(exponent.clip(-100, 0, out=exponent), out=exponent)


@dataclass(frozen=True)
class _OptimizationProblem:
    """Minimize w' penalty w / 2 + cost * sum(softness * softplus((margin - signed score) / softness)).

    The weight vector holds the intercept, the dense feature weights, then the rare one-hot (sparse) feature weights.
    ``features`` returns the dense matrix and the sparse feature indices; sparse weights have a penalty of 1.

    Far from the margin the loss is almost linear, so Newton's method overshoots. ``caution`` is a damping factor: it
    adds that fraction of an upper bound on the curvature, which shortens the steps without changing the optimum.
    """

    points: Points
    features: Callable[[PointBatch], tuple[np.ndarray, np.ndarray]]
    penalty: np.ndarray
    cost: float
    margin: float
    softness: float
    caution: float = 0.0

    def solve(
        self, weights: np.ndarray, tolerance: float, hessian_steps: int = 1
    ) -> np.ndarray:
        """Iterate with a backtracking line search until the expected relative decrease is within ``tolerance``.

        The Hessian is recomputed every ``hessian_steps`` steps.
        """
        best_loss, gradient, solver = self._evaluate(weights, with_hessian=True)
        if not np.isfinite(best_loss + gradient.sum()):
            raise ValueError("The features are too large to learn from.")
        history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        hessian_age = 1
        is_full_hessian = len(weights) == len(self.penalty) + 1
        step = lbfgs_step(gradient, history, solver)
        while (expected_decrease := -gradient @ step / 2) > tolerance * max(
            best_loss, self.cost
        ):
            loss, new_gradient, new_solver = self._evaluate(
                weights + step, with_hessian=hessian_age >= hessian_steps
            )
            if not loss <= best_loss - 1e-4 * expected_decrease:
                step /= 4
                continue
            if new_solver and is_full_hessian:
                history.clear()
            elif step @ (new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            weights = weights + step
            best_loss = loss
            gradient = new_gradient
            solver, hessian_age = (
                (new_solver, 1) if new_solver else (solver, hessian_age + 1)
            )
            step = lbfgs_step(gradient, history, solver)
        return weights + step

    def _evaluate(
        self, weights: np.ndarray, with_hessian: bool
    ) -> tuple[float, np.ndarray, Callable | None]:
        """Compute the objective, its gradient and, if ``with_hessian``, a linear solver for its Hessian in one pass."""
        features = self.features
        margin = self.margin
        smoothing = self.softness
        damping = self.caution
        num_dense = len(self.penalty) + 1
        num_sparse = len(weights) - num_dense
        sparse_weights = np.append(weights[num_dense:], 0)

        def compute_batch_sums(batch: PointBatch, labels: np.ndarray) -> np.ndarray:
            matrix, slots = features(batch)
            design = np.column_stack([np.ones(len(batch)), matrix])
            signs = 2.0 * labels - 1

            def sum_by_slot(values: np.ndarray) -> np.ndarray:
                return np.bincount(
                    slots.ravel(), values.repeat(slots.shape[1]), num_sparse + 1
                )[:num_sparse]

            violation = (
                margin
                - signs
                * (design @ weights[:num_dense] + sparse_weights[slots].sum(axis=1))
            ) / smoothing
            loss = np.logaddexp(0, violation)
            derivative = -signs * np.exp(violation - loss)
            parts = [
                [smoothing * loss.sum()],
                derivative @ design,
                sum_by_slot(derivative),
            ]
            if with_hessian:
                curvature = (
                    np.exp(violation - 2 * loss)
                    + damping / np.maximum(2 * np.abs(violation), 4)
                ) / smoothing
                design *= np.sqrt(curvature)[:, None]
                parts += [sum_by_slot(curvature), (design.T @ design).ravel()]
            return np.concatenate(parts)

        totals = self.cost * self.points.total(
            compute_batch_sums,
            (1 + len(weights) + with_hessian * (num_sparse + num_dense**2),),
            ["label"],
        )
        loss, gradient, sparse_diagonal, dense_block = np.split(
            totals, np.cumsum([1, len(weights), num_sparse])
        )
        penalty = np.pad(self.penalty, (1, 0))
        penalty_gradient = np.append(penalty @ weights[:num_dense], weights[num_dense:])

        def solve_hessian(vector: np.ndarray) -> np.ndarray:
            hessian = dense_block.reshape(num_dense, num_dense) + penalty
            hessian += np.diag(_JITTER * hessian.diagonal() + np.finfo(float).tiny)
            return np.append(
                np.linalg.solve(hessian, vector[:num_dense]),
                vector[num_dense:] / (1 + sparse_diagonal),
            )

        return (
            loss[0] + weights @ penalty_gradient / 2,
            gradient + penalty_gradient,
            solve_hessian if with_hessian else None,
        )
