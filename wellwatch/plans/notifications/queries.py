"""Read-only queries over the alert reports in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wellwatch.operators.grid import Grid
from wellwatch.plans.notifications import firing, incidents, noise, routing
from wellwatch.sources.inputs import read_input
from wellwatch.sources.workspace import materialize


def read_reports(spark: SparkSession, source: str) -> tuple[DataFrame, Grid]:
    """Return the latest report per alert and tick, and a grid through the latest report in the input."""
    updates = read_input(spark, source, "alert_updates")
    return firing.latest_reports_per_tick(updates), Grid.through(updates)


def firing_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return the alerts firing at each tick. An alert expires after five minutes without a report."""
    reports, grid = read_reports(spark, source)
    return firing.firing_alerts(firing.firing_spans(reports, grid), grid)


def inhibit_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Flag warnings inhibited by a firing critical alert, under the default rule and a broader one."""
    return firing.flag_inhibited_warnings(firing_alerts(spark, source))


def alert_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Merge alert reports into episodes, each with its start, duration and end status."""
    return firing.alert_episodes(*read_reports(spark, source))


def group_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Group firing alerts by deployment and alert name at every tick."""
    reports, grid = read_reports(spark, source)
    return firing.group_alerts(firing.alert_episodes(reports, grid), grid)


def throttle_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Return the time and reason of each alert group's notifications after throttling."""
    return _sent_notifications(*read_reports(spark, source))


def alert_noise_report(spark: SparkSession, source: str) -> DataFrame:
    """Report firing frequency, flapping and message volume per rule and deployment."""
    reports, grid = read_reports(spark, source)
    return noise.noise_report(
        materialize(firing.alert_episodes(reports, grid)),
        _sent_notifications(reports, grid),
    )


def alert_cooccurrence(spark: SparkSession, source: str) -> DataFrame:
    """Find alerts that tend to start while another is firing, as candidates for inhibition rules."""
    reports, grid = read_reports(spark, source)
    return noise.cooccurrence(materialize(firing.alert_episodes(reports, grid)), grid)


def incident_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster alert episodes that overlap on the same deployment or host into incidents."""
    return incidents.incident_clusters(materialize(alert_episodes(spark, source)))


def _sent_notifications(reports: DataFrame, grid: Grid) -> DataFrame:
    members = routing.members_per_flush_for_history(
        firing.firing_spans(reports, grid), grid
    )
    return routing.throttle_notifications(members).drop("muting")
