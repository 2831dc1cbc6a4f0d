"""Curve fitting for a single well's history. These functions run on executors, over batches of wells.

`days` is strictly increasing and starts at 0; `prod` is finite and positive.
"""

import numpy as np

_GRID_SEARCH_POINTS = 17
_MAX_REFINEMENTS = 400
_RELATIVE_TOLERANCE = 1e-7

_CURVATURE_GRID = np.concatenate([[0.0], np.geomspace(1e-7, 1.0, 57)])
_CURVATURE_REFINEMENTS = 6

# Assumes Gaussian noise: the MAD-to-sigma factor, times the ratio of a median's standard error to a mean's.
_MAD_TO_STANDARD_ERROR = 1.4826 * 1.2533

_SPIKE_NEIGHBOURS = 4
_SPIKE_FACTOR = 1.5
_ANCHOR_READINGS = 14


def fit_lad_line(days: np.ndarray, prod: np.ndarray) -> tuple[float, float, float]:
    """Fit a least absolute deviations (LAD) line; return its intercept, daily decline and total absolute error.

    For a given slope the optimal intercept is a median, and the error is convex in the slope. A grid
    search narrows the bracket around the best slope until any further improvement is within tolerance.
    """
    observed_declines = -np.diff(prod) / np.diff(days)
    low = observed_declines.min()
    high = observed_declines.max()
    slope_sensitivity = np.abs(days - days.mean()).sum()
    median_idx = len(days) // 2
    for _ in range(_MAX_REFINEMENTS):
        declines = np.linspace(low, high, _GRID_SEARCH_POINTS)
        detrended = prod + np.outer(declines, days)
        intercepts = np.partition(detrended, median_idx, axis=1)[:, median_idx]
        errors = np.abs(detrended - intercepts[:, None]).sum(axis=1)
        best_idx = errors.argmin()
        low, high = _get_neighbours(declines, best_idx)
        if (high - low) * slope_sensitivity <= _RELATIVE_TOLERANCE * (
            1 + errors[best_idx]
        ):
            break
    return intercepts[best_idx], declines[best_idx], errors[best_idx]


def estimate_robust_decline(days: np.ndarray, prod: np.ndarray) -> tuple[float, float]:
    """Return the `fit_lad_line` decline and its standard error, estimated from the median absolute residual."""
    intercept, decline, _ = fit_lad_line(days, prod)
    # The line passes through two readings. Drop their residuals, which carry no information about the noise.
    residuals = np.sort(np.abs(prod - intercept + decline * days))[2:]
    return decline, _MAD_TO_STANDARD_ERROR * np.median(residuals) / np.sqrt(
        len(days) * days.var()
    )


def fit_hyperbolic_curve(
    days: np.ndarray, prod: np.ndarray
) -> tuple[float, float, float, float]:
    """Fit a hyperbolic decline curve; return its initial production, decline, shape and squared log error.

    For a fixed curvature `shape * decline`, log production is linear in the transformed time
    `log(1 + curvature * day) / curvature`, so only the curvature needs a grid search.
    """
    log_prod = np.log(prod)
    centred_log_prod = log_prod - log_prod.mean()
    curvatures = _CURVATURE_GRID
    for _ in range(_CURVATURE_REFINEMENTS):
        candidates = curvatures[:, None]
        transformed_days = np.where(
            candidates > 0,
            np.log1p(candidates * days) / np.where(candidates > 0, candidates, 1),
            days,
        )
        centred_days = transformed_days - transformed_days.mean(axis=1, keepdims=True)
        slopes = -(centred_days * centred_log_prod).sum(axis=1) / (
            centred_days**2
        ).sum(axis=1)
        declines = np.clip(slopes, curvatures, 1.0)
        errors = ((centred_log_prod + declines[:, None] * centred_days) ** 2).sum(
            axis=1
        )
        best_idx = errors.argmin()
        curvature = curvatures[best_idx]
        decline = declines[best_idx]
        curvatures = np.linspace(
            *_get_neighbours(curvatures, best_idx), _GRID_SEARCH_POINTS
        )
    initial_prod = np.exp(log_prod.mean() + decline * transformed_days[best_idx].mean())
    return (
        initial_prod,
        decline,
        curvature / decline if decline else 0.0,
        errors[best_idx],
    )


def fit_forecast_curve(
    days: np.ndarray, prod: np.ndarray
) -> tuple[float, float, float]:
    """Fit a hyperbolic decline curve for forecasting; return its initial production, decline and shape.

    Meter spikes are replaced with a rolling median before fitting. The curve is then rescaled
    to match the latest readings, since the forecast has to continue from that level.
    """
    padded = np.pad(prod, _SPIKE_NEIGHBOURS, mode="reflect")
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, 2 * _SPIKE_NEIGHBOURS + 1
    )
    rolling_median = np.median(windows, axis=1)
    cleaned = np.where(
        np.abs(np.log(prod / rolling_median)) > np.log(_SPIKE_FACTOR),
        rolling_median,
        prod,
    )

    _, decline, shape, _ = fit_hyperbolic_curve(days, cleaned)
    recent_days = days[-_ANCHOR_READINGS:]
    log_decline = (
        np.log1p(shape * decline * recent_days) / shape
        if shape
        else decline * recent_days
    )
    return (
        np.exp(np.median(np.log(cleaned[-_ANCHOR_READINGS:]) + log_decline)),
        decline,
        shape,
    )


def _get_neighbours(values: np.ndarray, index: int) -> tuple[float, float]:
    return values[max(index - 1, 0)], values[min(index + 1, len(values) - 1)]
