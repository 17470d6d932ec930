"""Quasi-Newton optimisers (L-BFGS and OWL-QN) for the package's two sparse linear models."""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def minimise_lbfgs(
    objective: Objective,
    initial_point: np.ndarray,
    tolerance: float,
    max_evaluations: int = 5000,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS until every gradient component is within ``tolerance``.

    ``objective`` returns the value and the gradient at a point. Raises ``ArithmeticError`` if the
    fit does not converge within ``max_evaluations``.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient
    for _ in range(max_evaluations):
        if np.abs(gradient).max(initial=0) <= tolerance:
            return point
        new_value, new_gradient = objective(point + step)
        if not new_value <= value + _SUFFICIENT_DECREASE * _dot(gradient, step):
            step = step / 2
            continue
        if _dot(new_gradient - gradient, step) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, history)
    raise ArithmeticError(f"the fit did not converge in {max_evaluations} evaluations")


def l1_pseudo_gradient(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm subgradient of the objective plus ``l1 @ abs(point)``.

    It is zero at the optimum.
    """
    return gradient + np.where(point != 0, l1 * np.sign(point), -gradient.clip(-l1, l1))


def minimise_owlqn(
    objective: Objective,
    initial_point: np.ndarray,
    l1: np.ndarray,
    tolerance: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Minimise ``objective`` plus ``l1 @ abs(point)`` until convergence or ``max_evaluations``.

    Uses OWL-QN (Andrew and Gao, 2007): no step takes a penalised coordinate across zero.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = None
    for _ in range(max_evaluations):
        pseudo_gradient = l1_pseudo_gradient(point, gradient, l1)
        if (np.abs(pseudo_gradient) <= tolerance).all():
            return point
        orthant = np.sign(np.where(point != 0, point, -pseudo_gradient))
        if step is None:
            # Mask coordinates that stay at zero so they do not distort the curvature estimate.
            masked_history = [
                (point_delta * orthant**2, gradient_delta * orthant**2)
                for point_delta, gradient_delta in history
            ]
            step = -_apply_inverse_hessian(
                pseudo_gradient, [pair for pair in masked_history if _dot(*pair) > 0]
            )
        new_point = np.where(
            (l1 > 0) & ((point + step) * orthant <= 0), 0, point + step
        )
        new_value, new_gradient = objective(new_point)
        loss_delta = new_value - value + _dot(l1, np.abs(new_point) - np.abs(point))
        if not loss_delta <= _SUFFICIENT_DECREASE * min(
            _dot(pseudo_gradient, new_point - point), 0
        ):
            step = step / 2
            continue
        history.append((new_point - point, new_gradient - gradient))
        point = new_point
        value = new_value
        gradient = new_gradient
        step = None
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    history, alphas = list(history), []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, vector) / _dot(step, gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    for step, gradient_delta in history[-1:]:
        vector = (
            vector * _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
        )
    for step, gradient_delta in history:
        vector = (
            vector
            + (alphas.pop() - _dot(gradient_delta, vector) / _dot(step, gradient_delta))
            * step
        )
    return vector


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``@``, whose BLAS threading overhead dominates under load."""
    return np.einsum("i,i", left, right)
