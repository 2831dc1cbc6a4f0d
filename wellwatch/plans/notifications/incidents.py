"""Cluster alert episodes into incidents by transitive overlap on a deployment or host.

A pairwise join of episodes would be quadratic in a busy deployment. Instead, episodes are merged into
disjoint sessions per deployment and per host. Each episode is an edge between its deployment session
and its host session, and incidents are the connected components of that graph.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import MINUTE
from wellwatch.functions.labels import extract_host
from wellwatch.operators.components import connected_components
from wellwatch.operators.joins import lookup_join, interval_overlap_join
from wellwatch.operators.spans import TICK_SPAN_COLUMNS, merge_overlapping_tick_spans
from wellwatch.plans.notifications.firing import ALERT_KEYS
from wellwatch.sources.workspace import materialize

_JOIN_BIN_SIZE = 10 * MINUTE


def incident_clusters(episodes: DataFrame) -> DataFrame:
    """Return each episode with its incident's start, first affected deployment, end and size."""
    sessionized = materialize(_with_session_ids(episodes))
    edges = sessionized.select(
        F.col("job_spell").alias("a"), F.col("machine_spell").alias("b")
    ).dropna()
    components = connected_components(edges).withColumnRenamed("node", "job_spell")
    members = lookup_join(sessionized, components, ["job_spell"], "left").withColumn(
        "incident", F.coalesce("component", "job_spell")
    )
    incidents = members.groupBy("incident").agg(
        F.min("first_tick").alias("incident_start"),
        F.min(F.struct("first_tick", "job")).getField("job").alias("incident_job"),
        F.max("last_tick").alias("incident_end"),
        F.count("*").alias("n_episodes"),
        F.count_distinct("job").alias("n_jobs"),
    )
    enriched = lookup_join(members, materialize(incidents), ["incident"])
    return enriched.select(
        *ALERT_KEYS, "first_tick", *incidents.drop("incident").columns
    )


def _with_session_ids(episodes: DataFrame) -> DataFrame:
    """Assign each episode a deployment session ID and, if it has a host, a host session ID."""
    episode_keys = [*ALERT_KEYS, *TICK_SPAN_COLUMNS]
    scope_keys = ["kind", "place"]
    unpivoted = (
        episodes.withColumns(
            {"job_spell": F.col("job"), "machine_spell": extract_host("instance")}
        )
        .unpivot(episode_keys, ["job_spell", "machine_spell"], *scope_keys)
        .filter((F.col("kind") == "job_spell") | (F.col("place") != ""))
    )
    sessions = materialize(
        merge_overlapping_tick_spans(unpivoted, scope_keys, slack=timedelta(0))
        .withColumnsRenamed({"first_tick": "spell_start", "last_tick": "spell_end"})
        .withColumn("spell", F.monotonically_increasing_id())
    )
    start_bounds = ("first_tick", "first_tick")
    session_bounds = ("spell_start", "spell_end")
    return (
        interval_overlap_join(
            unpivoted,
            start_bounds,
            sessions,
            session_bounds,
            scope_keys,
            _JOIN_BIN_SIZE,
        )
        .groupBy(*episode_keys)
        .agg(
            *[
                F.max(F.when(F.col("kind") == kind, F.col("spell"))).alias(kind)
                for kind in ("job_spell", "machine_spell")
            ]
        )
    )
