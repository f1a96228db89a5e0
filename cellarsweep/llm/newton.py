"""Newton's method for small convex models fitted to aggregates or bounded samples."""

import warnings
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-7
# Conjugate gradient stops once the squared residual has shrunk by this factor.
_STEP_TOLERANCE = 1e-6


class ConvergenceWarning(RuntimeWarning):
    """A fit reached the iteration limit and returned its best solution so far."""


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.column, self.row, self.value, self.shape[::-1])


class SparseHessian(NamedTuple):
    """A matrix-free Hessian, given by its Hessian-vector product ``times`` and its diagonal."""

    times: Callable[[np.ndarray], np.ndarray]
    diagonal: np.ndarray


class Objective(NamedTuple):
    """A convex ``loss`` and a ``slopes`` function that returns its gradient and Hessian."""

    loss: Callable[[np.ndarray], float]
    slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | SparseHessian]]


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _newton_step(
    hessian: np.ndarray | SparseHessian, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the step, using Jacobi-preconditioned conjugate gradient for a sparse Hessian."""
    if not isinstance(hessian, SparseHessian):
        return np.linalg.solve(hessian, gradient)
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / hessian.diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > _STEP_TOLERANCE * initial_sq_norm:
        hessian_product = hessian.times(direction)
        step_size = sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = residual / hessian.diagonal
        previous_sq_norm = sq_norm
        sq_norm = residual @ preconditioned
        direction = preconditioned + sq_norm / previous_sq_norm * direction
    return step


def minimize(objective: Objective, start: np.ndarray) -> np.ndarray:
    """Minimize ``objective`` using Newton's method with a step-halving line search."""
    params, loss = start, objective.loss(start)
    for _ in range(_MAX_ITERATIONS):
        gradient, hessian = objective.slopes(params)
        step = _newton_step(hessian, gradient)
        if gradient @ step < _TOLERANCE * (1 + loss):
            return params
        while (new_loss := objective.loss(params - step)) > loss:
            step /= 2
        params, loss = params - step, new_loss
    warnings.warn(
        "Newton's method has not reached the minimum", ConvergenceWarning, stacklevel=2
    )
    return params
