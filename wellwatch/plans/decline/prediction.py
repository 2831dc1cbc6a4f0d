"""Per-well production forecasting. The model is a table of curve parameters that can predict any later date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.dates import date_literal
from wellwatch.functions.numbers import is_finite
from wellwatch.plans.decline import curves, fits


def train(readings: DataFrame) -> DataFrame:
    """Fit a model for each well with enough producing days. `baseline` is the well's latest reading."""
    histories = fits.collect_well_histories(readings, fits.MIN_DAYS_FOR_CURVE)
    histories = histories.withColumn("baseline", F.element_at("points", -1).prod)
    model = fits.fit_per_well(
        histories, curves.fit_forecast_curve, ["initial_prod", "decline", "shape"]
    )
    return model.withColumnRenamed("n_days", "n_train")


def predict(model: DataFrame, first_date: date, n_days: int) -> DataFrame:
    """Predict each modelled well's daily production for `n_days` starting at `first_date`.

    Falls back to the well's latest reading if the curve overflows.
    """
    offset = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
    forecast_days = model.withColumn("offset", offset).withColumn(
        "prod_date", F.date_add(date_literal(first_date), "offset")
    )
    raw_prediction = fits.hyperbolic_production(F.datediff("prod_date", "first_date"))
    predicted = F.when(is_finite(raw_prediction), raw_prediction).otherwise(
        F.col("baseline")
    )
    return forecast_days.select(
        "id_well", "prod_date", "n_train", "baseline", predicted.alias("predicted")
    )


def with_actuals(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join predictions to actual production by well and date."""
    actuals = readings.select("id_well", "prod_date", F.col("prod").alias("actual"))
    return predictions.join(actuals, ["id_well", "prod_date"], "left").select(
        "id_well", "prod_date", "n_train", "baseline", "actual", "predicted"
    )
