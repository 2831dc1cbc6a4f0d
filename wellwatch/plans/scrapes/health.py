"""Target health derived from scrape timing and outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import elapsed_time
from wellwatch.operators.grid import EVALUATION_STEP
from wellwatch.operators.series import LOOKBACK, TARGET_KEYS
from wellwatch.operators.timeline import Timeline

GAP_THRESHOLD_INTERVALS = 1.5


def scrape_gaps(scrapes: DataFrame, interval: timedelta = EVALUATION_STEP) -> DataFrame:
    """Find gaps between a target's distinct scrapes where at least one scrape was missed.

    A gap is flagged `blind` if it is longer than the sample lookback window.
    """
    scrape_times = scrapes.select(*TARGET_KEYS, F.col("ts").alias("gap_end"))
    gaps = Timeline.by_time(TARGET_KEYS, "gap_end").previous(
        scrape_times, gap_start=F.col("gap_end")
    )
    n_intervals = elapsed_time("gap_start", "gap_end", interval)
    return gaps.filter(n_intervals > GAP_THRESHOLD_INTERVALS).select(
        *TARGET_KEYS,
        "gap_start",
        "gap_end",
        (F.floor(n_intervals + 0.5) - 1).alias("missed"),
        (elapsed_time("gap_start", "gap_end", LOOKBACK) > 1).alias("blind"),
    )


def target_status(scrapes: DataFrame) -> DataFrame:
    """Return each target's latest health and its scrape statistics. Also supports streaming input."""
    ok = F.col("ok")
    return scrapes.groupBy(*TARGET_KEYS).agg(
        F.when(F.max_by(ok, "ts"), "UP").otherwise("DOWN").alias("health"),
        F.max("ts").alias("last_ts"),
        F.max(F.when(ok, F.col("ts"))).alias("last_ok_ts"),
        F.count("*").alias("n_scrapes"),
        F.count_if(~ok).alias("n_failed"),
    )
