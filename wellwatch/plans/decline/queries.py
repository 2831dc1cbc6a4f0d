"""Read-only decline queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.plans.decline import fits, profiles, reviews
from wellwatch.plans.wells.queries import read_catalog
from wellwatch.plans.wells.readings import producing_readings, valid_readings
from wellwatch.sources.inputs import read_input


def robust_decline_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear decline per well that is robust to meter spikes."""
    return fits.robust_fit(_read_producing_readings(spark, source))


def fit_hyperbolic_decline(spark: SparkSession, source: str) -> DataFrame:
    """Fit a hyperbolic decline per well, to capture flattening production that a linear fit misses."""
    return fits.hyperbolic_fit(_read_producing_readings(spark, source))


def cluster_decline_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Cluster wells by the decline profile of their first six months of readings."""
    return profiles.cluster_profiles(
        profiles.decline_profiles(_read_producing_readings(spark, source))
    )


def catalog_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each well's fitted decline with the catalog decline used in its forecasts."""
    return reviews.catalog_drift(
        read_catalog(spark, source),
        fits.robust_declines(_read_producing_readings(spark, source)),
    )


def shut_in_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each well's shut-in periods and their deferred production."""
    return reviews.shut_in_periods(
        valid_readings(read_input(spark, source, "well_readings"))
    )


def _read_producing_readings(spark: SparkSession, source: str) -> DataFrame:
    return producing_readings(read_input(spark, source, "well_readings"))
