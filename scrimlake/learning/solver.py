"""L-BFGS minimizer for a smooth convex function whose gradient is computed by a Spark job.

MLlib's L-BFGS stops when the objective value stops changing, which leaves the parameters accurate
to only about six digits. This solver uses only the gradient, so it converges to rounding error.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

MAX_ITERATIONS = 1000

_HISTORY_SIZE = 50
_MAX_STEP_SIZE = 2.0


def minimize(
    derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    tolerances: np.ndarray,
) -> np.ndarray:
    """Find parameters at which every gradient component is within its tolerance.

    `derivatives` returns the gradient and the positive Hessian diagonal at the given parameters.
    """
    params = np.zeros(len(tolerances))
    gradient, hessian_diag = derivatives(params)
    history, step = deque(maxlen=_HISTORY_SIZE), None
    for _ in range(MAX_ITERATIONS):
        if (np.abs(gradient) <= tolerances).all():
            return params
        if step is None:
            step = -_compute_lbfgs_step(gradient, hessian_diag, history)
            step /= max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
        new_gradient, new_hessian_diag = derivatives(params + step)
        if new_gradient @ step > -0.5 * gradient @ step:
            step /= 2
            continue
        if (new_gradient - gradient) @ step > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        gradient = new_gradient
        hessian_diag = new_hessian_diag
        step = None
    raise ArithmeticError(f"The fit did not converge in {MAX_ITERATIONS} passes.")


def _compute_lbfgs_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: Sequence
) -> np.ndarray:
    """Run the two-loop recursion (Nocedal, 1980) over past steps and gradient differences."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    direction = gradient / hessian_diag
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
