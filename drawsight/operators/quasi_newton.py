"""The L-BFGS step (Nocedal, 1980), which refines an approximate Hessian using recent steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def lbfgs_step(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    solve_hessian: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the search direction with the two-loop recursion.

    ``history`` holds (step, gradient change) pairs, oldest first. ``solve_hessian`` applies the inverse of the
    initial Hessian approximation.
    """
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = solve_hessian(direction)
    for step, grad_delta in history:
        direction = direction + step * (
            alphas.pop() - dot(grad_delta, direction) / dot(step, grad_delta)
        )
    return direction


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall on each other when Spark saturates the CPUs."""
    return float(np.einsum("i,i", left, right))
