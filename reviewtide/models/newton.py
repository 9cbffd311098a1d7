"""Newton's method for logistic regression, using sums that can be computed per partition.

The loss has an L2 penalty of half the sum of squared coefficients. The last term is the intercept,
which is not penalized.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ITERATIONS = 1_000
# Converged when a full step's predicted improvement is below this fraction of the objective.
TOLERANCE = 1e-12


def column_to_numpy(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a numeric column to a vector, or an array column to a matrix."""
    if pa.types.is_list(table[name].type):
        return pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1)
    return table[name].to_numpy()


def loss_sums(
    terms: np.ndarray, labels: np.ndarray, weights: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian as one vector, additive across rows."""
    log_odds = terms @ coefficients
    softplus = np.logaddexp(0, log_odds)
    probs = np.exp(log_odds - softplus)
    loss = weights @ (softplus - labels * log_odds)
    gradient = terms.T @ (weights * (probs - labels))
    hessian = (terms.T * (weights * probs * (1 - probs))) @ terms
    return np.concatenate([[loss], gradient, hessian.ravel()])


def newton_step(state: dict, sums: np.ndarray) -> dict:
    """Take a Newton step from the trial point, or backtrack halfway if the objective got worse."""
    trial = np.array(state["trial"])
    num_terms = len(trial)
    penalty = np.append(np.ones(num_terms - 1), 0)
    objective = sums[0] + penalty @ trial**2 / 2
    if objective > state["objective"] * (1 + TOLERANCE):
        return state | {"trial": (trial + state["best"]) / 2, "done": False}
    gradient = sums[1 : num_terms + 1] + penalty * trial
    step = np.linalg.solve(
        sums[num_terms + 1 :].reshape(num_terms, num_terms) + np.diag(penalty), gradient
    )
    converged = bool(gradient @ step <= TOLERANCE * objective)
    return state | {
        "best": trial,
        "objective": objective,
        "trial": trial - step,
        "done": converged,
    }


def minimize(compute_sums: Callable[[np.ndarray], np.ndarray], num_terms: int) -> dict:
    """Return the optimizer state with the ``best`` coefficients and their ``objective``.

    Starts from zero and typically converges in about ten iterations.
    """
    state = {
        "best": np.zeros(num_terms),
        "objective": np.inf,
        "trial": np.zeros(num_terms),
    }
    for _ in range(MAX_ITERATIONS):
        state = newton_step(state, compute_sums(state["trial"]))
        if state["done"]:
            break
    return state
