"""Alert noise and co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import MINUTE
from wellwatch.operators.grid import Grid
from wellwatch.operators.holds import RESOLVED
from wellwatch.operators.joins import interval_overlap_join
from wellwatch.operators.spans import (
    TICK_SPAN_COLUMNS,
    merge_overlapping_tick_spans,
    merge_tick_spans,
)
from wellwatch.plans.notifications.firing import ALERT_KEYS, GROUP_KEYS

FLAP_WINDOW = 5 * MINUTE

_JOIN_BIN_SIZE = 5 * MINUTE


def noise_report(episodes: DataFrame, notifications: DataFrame) -> DataFrame:
    """Summarize each group's episode count, firing duration, flap count and message count.

    An episode is a flap if it starts shortly after the alert's previous one. Merging such episodes leaves
    one session per non-flap episode, so the flap count is the episode count minus the session count.
    """
    end_status = F.col("ending")
    totals = episodes.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n_episodes"),
        F.count_if(end_status == "expired").alias("n_expired"),
        F.sum("duration_s").alias("firing_s"),
        F.avg(F.when(end_status == RESOLVED, F.col("duration_s"))).alias(
            "mean_resolve_s"
        ),
    )
    session_counts = (
        merge_tick_spans(episodes, ALERT_KEYS, FLAP_WINDOW)
        .groupBy(*GROUP_KEYS)
        .agg(F.count("*").alias("n_bouts"))
    )
    message_counts = notifications.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n_messages")
    )
    return (
        totals.join(session_counts, list(GROUP_KEYS))
        .join(message_counts, list(GROUP_KEYS), "left")
        .select(
            *totals.columns,
            (F.col("n_episodes") - F.col("n_bouts")).alias("n_flaps"),
            F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        )
    )


def cooccurrence(episodes: DataFrame, grid: Grid) -> DataFrame:
    """Count the `target_alert` episodes that start while `source_alert` fires in the same deployment.

    To avoid a pairwise join, targets are pre-aggregated by start tick and each source's episodes are
    merged into disjoint spans, so a start matches each source name at most once.
    """
    target_starts = episodes.groupBy(
        "job",
        F.col("alertname").alias("target_alert"),
        F.col("first_tick").alias("start"),
    ).agg(F.count("*").alias("n_starts"))
    source_spans = merge_overlapping_tick_spans(
        episodes, GROUP_KEYS, grid.step
    ).withColumnRenamed("alertname", "source_alert")
    overlap_counts = (
        interval_overlap_join(
            target_starts,
            ("start", "start"),
            source_spans,
            TICK_SPAN_COLUMNS,
            ["job"],
            _JOIN_BIN_SIZE,
        )
        .filter(F.col("source_alert") != F.col("target_alert"))
        .groupBy("source_alert", "target_alert")
        .agg(
            F.sum("n_starts").alias("n_covered"),
            F.count_distinct("job").alias("n_jobs"),
        )
    )
    totals = target_starts.groupBy("target_alert").agg(
        F.sum("n_starts").alias("n_episodes")
    )
    share = F.col("n_covered") / F.col("n_episodes")
    return overlap_counts.join(totals, "target_alert").select(
        *overlap_counts.columns, "n_episodes", share.alias("share")
    )
