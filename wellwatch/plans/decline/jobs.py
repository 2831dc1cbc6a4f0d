"""Jobs that train and save decline models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.functions.clock import EPOCH
from wellwatch.functions.dates import date_literal
from wellwatch.plans.decline import fits, prediction
from wellwatch.plans.wells.readings import producing_readings
from wellwatch.sources.inputs import read_input
from wellwatch.sources.tables import Table
from wellwatch.sources.workspace import resolve_output_dir

HOLDOUT_DAYS = 30


def fit_linear_decline(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit each well's base production and daily decline to its readings and write `linear_declines`."""
    readings = producing_readings(read_input(spark, source, "well_readings"))
    table = Table(
        f"{resolve_output_dir(spark, output)}/linear_declines", sort_by=["id_well"]
    )
    return table.replace(fits.linear_fit(readings))


def predict_well_production(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    held_out_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train on all but the last `held_out_days` days of readings and predict the holdout period.

    Writes the model to `production_model` for reuse with `prediction.predict`.
    Returns the predictions with the actual readings and the last training reading as a baseline.
    """
    raw_readings = read_input(spark, source, "well_readings")
    last_date = raw_readings.select(F.max("prod_date")).first()[0] or EPOCH.date()
    holdout_start = last_date - timedelta(days=held_out_days - 1)
    is_holdout = F.col("prod_date") >= date_literal(holdout_start)

    table = Table(
        f"{resolve_output_dir(spark, output)}/production_model", sort_by=["id_well"]
    )
    model = table.replace(
        prediction.train(producing_readings(raw_readings.filter(~is_holdout)))
    )
    predictions = prediction.predict(model, holdout_start, held_out_days)
    return prediction.with_actuals(
        predictions, producing_readings(raw_readings.filter(is_holdout))
    )
