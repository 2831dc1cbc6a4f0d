"""Deployment availability and outage episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import HOUR, floor_time, to_micros
from wellwatch.operators.grid import Grid
from wellwatch.operators.holds import FIRING, with_alert_state
from wellwatch.operators.series import TARGET_KEYS
from wellwatch.operators.timeline import Timeline
from wellwatch.operators.vectors import compare_filter
from wellwatch.plans.samples.reading import health_samples, target_health


def hourly_availability(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute each deployment's hourly availability.

    A tick is an outage if all instances are down, and degraded if only some are.
    """
    is_up = F.col("value") == 1
    seen_ticks = F.count_distinct("tick")
    any_up_ticks = F.count_distinct(F.when(is_up, F.col("tick")))
    any_down_ticks = F.count_distinct(F.when(~is_up, F.col("tick")))
    return (
        target_health(samples, grid)
        .filter(F.col("value").isin(0, 1))
        .groupBy("job", floor_time("tick", HOUR).alias("hour_start"))
        .agg(
            F.count_distinct("instance").alias("n_instances"),
            seen_ticks.alias("seen_ticks"),
            (any_up_ticks + any_down_ticks - seen_ticks).alias("degraded_ticks"),
            (seen_ticks - any_up_ticks).alias("outage_ticks"),
            F.avg("value").alias("instance_availability"),
            (any_up_ticks / seen_ticks).alias("service_availability"),
        )
    )


def outage_episodes(
    samples: DataFrame, grid: Grid, alert_for_duration: timedelta
) -> DataFrame:
    """Return each target's runs of consecutive failed scrapes, with recovery and first alert times.

    Failed scrapes are grouped into outages by the next sample that is not a failure.
    """
    is_failed = F.col("value").eqNullSafe(0.0)
    health = health_samples(samples).select(*TARGET_KEYS, "ts", "value")
    outage_end = F.when(
        ~is_failed, F.struct("ts", (F.col("value") == 1).alias("recovered"))
    )
    failures = (
        Timeline.by_time(TARGET_KEYS)
        .following(health, ending=outage_end)
        .filter(is_failed)
    )

    down_targets = compare_filter(target_health(samples, grid), "==", 0)
    alert_times = (
        with_alert_state(
            down_targets, TARGET_KEYS, F.lit(to_micros(alert_for_duration)), grid
        )
        .filter(F.col("state") == FIRING)
        .groupBy(*TARGET_KEYS, F.col("sample_ts").alias("ts"))
        .agg(F.min("tick").alias("alerted_at"))
    )
    return (
        failures.join(alert_times, [*TARGET_KEYS, "ts"], "left")
        .groupBy(*TARGET_KEYS, "ending")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("last_down_at"),
            F.count("*").alias("failed_scrapes"),
            F.when(F.col("ending.recovered"), F.col("ending.ts")).alias("recovered_at"),
            F.min("alerted_at").alias("alerted_at"),
        )
        .drop("ending")
    )
