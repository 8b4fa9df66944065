"""Matrix-free conjugate gradient solver for linear systems."""

from collections.abc import Callable

import numpy as np


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` until the Euclidean norm of the residual is within ``tolerance``.

    ``matvec`` must be a symmetric positive semi-definite operator. Iteration starts from zero, so
    the minimum-norm solution is returned when there are several.
    """
    solution = np.zeros_like(rhs, dtype=float)
    residual = direction = rhs
    residual_sq = np.vdot(residual, residual)
    for _ in range(10 * rhs.size + 1):
        if residual_sq <= tolerance**2:
            return solution
        product = matvec(direction)
        step_size = residual_sq / np.vdot(direction, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = np.vdot(residual, residual)
        direction = residual + residual_sq / prev_residual_sq * direction
    raise ArithmeticError(
        f"no solution within {tolerance}; the residual is {np.sqrt(residual_sq)}"
    )
