"""Per-well decline curves, fitted to readings from producing days."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.operators.frames import repartition_for_compute
from wellwatch.plans.decline import curves

MIN_DAYS_FOR_LINE = 3
MIN_DAYS_FOR_CURVE = 30

# Pickle `curves` by value, so executors need numpy and pandas installed but not this package.
cloudpickle.register_pickle_by_value(curves)


def collect_well_histories(readings: DataFrame, min_days: int) -> DataFrame:
    """Collect a date-sorted `points` array for each well with at least `min_days` readings.

    A well has at most one current reading per day, so a century of history is under a megabyte.
    """
    point = F.struct(F.unix_date("prod_date").alias("day"), "prod")
    return (
        repartition_for_compute(readings, "id_well")
        .groupBy("id_well")
        .agg(
            F.min("prod_date").alias("first_date"),
            F.count("*").alias("n_days"),
            F.sort_array(F.collect_list(point)).alias("points"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def fit_per_well(
    histories: DataFrame,
    fit_fn: Callable[[np.ndarray, np.ndarray], Sequence[float]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `fit_fn` to each well's `points` and replace that column with the results in `output_cols`."""

    @F.pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def fit_batch(day_arrays: pd.Series, prod_arrays: pd.Series) -> pd.DataFrame:
        fitted = [
            fit_fn((days - days[0]).astype(float), prod)
            for days, prod in zip(day_arrays, prod_arrays)
        ]
        return pd.DataFrame(fitted, columns=output_cols, dtype=float)

    fitted = histories.withColumn("fit", fit_batch("points.day", "points.prod"))
    return fitted.select("*", "fit.*").drop("points", "fit")


def linear_fit(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line per well and compute its `rmse`.

    Residuals are computed in a second pass. Deriving them from the variances would lose half the
    significant digits when the fit is close.
    """
    prod = F.col("prod")
    day = F.unix_date("prod_date")
    slope = F.regr_slope(prod, day)
    coefficients = (
        readings.groupBy("id_well")
        .agg(
            F.min("prod_date").alias("first_date"),
            F.count("*").alias("n_days"),
            (F.avg(prod) + slope * (F.min(day) - F.avg(day))).alias("base_prod"),
            (0.0 - slope).alias("daily_decline"),
        )
        .filter(F.col("n_days") >= MIN_DAYS_FOR_LINE)
    )
    residual = (
        prod
        - F.col("base_prod")
        + F.datediff("prod_date", "first_date") * F.col("daily_decline")
    )
    rmse = F.sqrt(F.avg(residual * residual))
    return (
        readings.join(coefficients, "id_well")
        .groupBy(*coefficients.columns)
        .agg(rmse.alias("rmse"))
    )


def robust_fit(readings: DataFrame) -> DataFrame:
    """Fit a least absolute deviations line per well, which is robust to meter spikes."""
    histories = collect_well_histories(readings, MIN_DAYS_FOR_LINE)
    return fit_per_well(
        histories, curves.fit_lad_line, ["base_prod", "daily_decline", "abs_error"]
    )


def robust_declines(readings: DataFrame) -> DataFrame:
    """Estimate each well's decline and its `standard_error`, both robust to meter spikes."""
    histories = collect_well_histories(readings, MIN_DAYS_FOR_LINE)
    return fit_per_well(
        histories, curves.estimate_robust_decline, ["daily_decline", "standard_error"]
    )


def hyperbolic_fit(readings: DataFrame) -> DataFrame:
    """Fit a hyperbolic decline curve to each well's log production."""
    histories = collect_well_histories(readings, MIN_DAYS_FOR_CURVE)
    output_cols = ["initial_prod", "decline", "shape", "log_error"]
    return fit_per_well(histories, curves.fit_hyperbolic_curve, output_cols)


def hyperbolic_production(day: Column) -> Column:
    """Compute production on `day` from the `initial_prod`, `decline` and `shape` columns."""
    shape = F.col("shape")
    scaled_time = F.col("decline") * day
    log_decline = F.when(shape > 0, F.log1p(shape * scaled_time) / shape).otherwise(
        scaled_time
    )
    return F.col("initial_prod") * F.exp(-log_decline)
