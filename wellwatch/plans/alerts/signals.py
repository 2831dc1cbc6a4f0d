"""Signals evaluated by alert rules. Each maps samples and a grid to a value per tick."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.operators.grid import Grid
from wellwatch.operators.series import TARGET_KEYS, max_over_time
from wellwatch.operators.vectors import and_series, compare_bool, compare_filter
from wellwatch.plans.dashboard import panels
from wellwatch.plans.samples import reading


def health(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each target's health per tick."""
    return _health_history(samples, grid).filter(grid.contains(F.col("tick")))


def health_after_downtime(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return the health of targets that were down for at least one tick in the lookback window."""
    is_down = compare_bool(_health_history(samples, grid), "==", 0)
    was_down = max_over_time(is_down, TARGET_KEYS, grid, reading.DOWNTIME_LOOKBACK)
    return and_series(
        health(samples, grid), compare_filter(was_down, ">", 0), TARGET_KEYS
    )


def error_ratio(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute each deployment's 5xx error ratio."""
    return panels.error_ratio(reading.request_rates(samples, grid))


def latency_p95(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute each deployment's P95 latency."""
    return panels.latency_p95(reading.bucket_rates(samples, grid))


def _health_history(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return health over the longest rule lookback. Rules share this plan, so Spark scans and shuffles once."""
    return reading.target_health(samples, grid.extended_back(reading.DOWNTIME_LOOKBACK))
