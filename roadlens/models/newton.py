"""Newton's method for logistic losses, with an explicit or matrix-free Hessian."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np

Hessian = TypeVar("Hessian")
LinearMap = Callable[[np.ndarray], np.ndarray]

_MAX_STEPS = 500
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def conjugate_gradients(
    hessian: tuple[LinearMap, LinearMap], target: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system to a relative residual of about 1%, enough for a Newton step.

    ``hessian`` is a pair of functions: the matrix-vector product and a preconditioner.
    """
    matvec, precondition = hessian
    solution = np.zeros(len(target))
    residual = target
    direction = precondition(target)
    error = initial_error = residual @ direction
    for _ in range(2 * len(target)):
        if error <= 1e-4 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        error, previous_error = residual @ preconditioned, error
        direction = preconditioned + error / previous_error * direction
    return solution


def minimise_logistic_loss(
    compute_derivatives: Callable[[np.ndarray], tuple[np.ndarray, Hessian]],
    num_params: int,
    solve: Callable[[Hessian, np.ndarray], np.ndarray] = np.linalg.solve,
) -> np.ndarray:
    """Return the minimiser of a strictly convex logistic loss, given its gradient and Hessian.

    Large steps are damped logarithmically, because the curvature of the loss changes
    exponentially with distance. Damping is negligible near the minimum.
    """
    params = np.zeros(num_params)
    previous_norm = np.inf
    for _ in range(_MAX_STEPS):
        gradient, hessian = compute_derivatives(params)
        step = solve(hessian, gradient)
        step_norm = np.abs(step).max(initial=0)
        at_float_precision = previous_norm <= step_norm < np.sqrt(_TOLERANCE)
        if step_norm < _TOLERANCE or at_float_precision:
            return params - step
        params -= step * np.log1p(4 * step_norm) / (4 * step_norm)
        previous_norm = step_norm
    raise ArithmeticError(f"Newton's method did not converge in {_MAX_STEPS} steps")
