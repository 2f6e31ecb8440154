"""NumPy routines that cannot be expressed with Spark built-ins. Each operates on a small per-entity array."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_segments(values: np.ndarray, penalty: float, min_length: int) -> np.ndarray:
    """Return each value's 1-based segment number, minimising squared error plus ``penalty`` per change point.

    Uses optimal partitioning (Jackson et al., 2005), which is exact and quadratic in the number of values.
    """
    n = len(values)
    # The total sum of squares is the same for any segmentation, so compare only the part explained by segment means.
    prefix_sums = np.concatenate(([0.0], np.cumsum(values - values.mean())))
    min_cost = np.full(n + 1, np.inf)
    min_cost[0] = 0.0
    last_start = np.zeros(n + 1, dtype=int)
    for end in range(min_length, n + 1):
        starts = np.arange(end - min_length + 1)
        costs = (
            min_cost[starts]
            + penalty
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
        )
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]]

    is_segment_start = np.zeros(n, dtype=np.int32)
    while n:
        n = last_start[n]
        is_segment_start[n] = 1
    return is_segment_start.cumsum(dtype=np.int32)


def estimate_weibull_parameters(
    values: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood Weibull shape and scale for ``values`` with frequencies ``counts``.

    Requires at least two distinct positive values. The likelihood equation increases monotonically with the shape,
    so it is solved by Newton's method within a shrinking bracket, falling back to bisection.
    """
    log_values = np.log(values / values.max())
    mean_log = np.average(log_values, weights=counts)
    low, high = 0.0, np.inf
    shape = np.pi / np.sqrt(
        6 * np.average((log_values - mean_log) ** 2, weights=counts)
    )
    for _ in range(200):
        weights = counts * np.exp(shape * log_values)
        normalised_weights = weights / weights.sum()
        weighted_mean_log = normalised_weights @ log_values
        residual = weighted_mean_log - mean_log - 1 / shape
        step = residual / (
            normalised_weights @ (log_values - weighted_mean_log) ** 2 + 1 / shape**2
        )
        if abs(step) <= 1e-13 * shape:
            break
        low, high = (low, shape) if residual > 0 else (shape, high)
        shape = shape - step if low < shape - step < high else (low + high) / 2
    else:
        raise ArithmeticError("The Weibull shape did not converge")
    return shape, values.max() * (weights.sum() / counts.sum()) ** (1 / shape)
