"""Stepwise Newton's method, so that solvers for many groups can share one Spark job per iteration."""

import numpy as np

# Step size multiplier applied when a step increases the loss.
BACKTRACKING_FACTOR = 0.4


class NewtonSolver:
    """Newton solver for low-dimensional problems. Convergence is quadratic, so the final error is about `tolerance` squared."""

    def __init__(self, n_parameters: int, tolerance: float):
        self._tolerance = tolerance
        self._point = self.trial = np.zeros(n_parameters)
        self._loss = np.inf
        self.finished = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Update `trial` using the loss, gradient and Hessian evaluated at its current value."""
        if loss > self._loss * (1 + 1e-12) or not np.linalg.det(hessian) > 0:
            self.trial = self._point + BACKTRACKING_FACTOR * (self.trial - self._point)
            return
        step = -np.linalg.solve(hessian, gradient)
        self._point, self._loss, self.trial = self.trial, loss, self.trial + step
        self.finished = bool(
            np.all(np.abs(step) <= self._tolerance * (1 + np.abs(self.trial)))
        )
