"""Tests for panels and reports, using small hand-verifiable inputs with rows on both sides of each threshold."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.tables import timestamp_at, collect_sorted_rows, tick, write_input
from tests.test_alerts import FAR_FUTURE_UPDATES, make_firing_updates, make_series_rows
from wellwatch.plans import metrics
from wellwatch.plans.alerts import queries as alerts
from wellwatch.plans.dashboard import queries as dashboard
from wellwatch.plans.decline import queries as decline
from wellwatch.plans.notifications import queries as notifications
from wellwatch.plans.samples import queries as samples
from wellwatch.plans.scrapes.jobs import export_metric_snapshots, ingest_scrapes
from wellwatch.plans.wells import queries as wells

FIRST_DAY = date(2026, 3, 1)


def make_constant_rate_counter(metric, rate_per_second, **labels):
    """Return sample rows for a counter that has exactly the given rate at its last tick, tick 20."""
    return make_series_rows(
        metric,
        labels,
        [1000 + 15 * rate_per_second * tick_index for tick_index in range(21)],
    )


def collect_last_tick(panel_df, *columns):
    return collect_sorted_rows(
        panel_df.filter(panel_df.tick == tick(20)).withColumn(
            "value", F.round("value", 9)
        ),
        *columns,
    )


def make_reading_rows(values, well_id="north"):
    return [
        (well_id, FIRST_DAY + timedelta(day), value, timestamp_at(0))
        for day, value in enumerate(values)
    ]


def test_resource_panels(spark, tmp_path):
    rows = make_constant_rate_counter(metrics.SENT_BYTES, 7, id="/", interface="eth0")
    for interface in ("lo", "lo2", "mydummy0"):
        rows += make_constant_rate_counter(
            metrics.RECEIVED_BYTES, 3, id="/", interface=interface
        )
    for cgroup in ("/docker/0123456789a", "/docker/0123456789ab", "/"):
        rows += make_constant_rate_counter(
            metrics.CPU_SECONDS, 0.5, id=cgroup
        ) + make_constant_rate_counter(metrics.SENT_BYTES, 9, id=f"{cgroup}x")
    input_dir = write_input(tmp_path, "metric_samples", rows)
    assert collect_last_tick(
        dashboard.network_io(spark, input_dir), "legend", "value"
    ) == [("rx - lo2", 3), ("tx - eth0", 7)]
    assert collect_last_tick(
        dashboard.container_cpu(spark, input_dir), "short_id", "value"
    ) == [("0123456789ab", 0.5)]


def test_alert_episodes_inhibition_grouping_and_incidents(spark, tmp_path):
    unresolved_updates = make_firing_updates(9, 9, "m3:80")[:1]
    updates = (
        make_firing_updates(0, 3)
        + make_firing_updates(3, 8, "m2:80", "critical")
        + unresolved_updates
        + FAR_FUTURE_UPDATES
    )
    input_dir = write_input(tmp_path, "alert_updates", updates)
    episodes = collect_sorted_rows(
        notifications.alert_episodes(spark, input_dir),
        "first_tick",
        "duration_s",
        "ending",
    )
    assert episodes == [
        (tick(0), 60, "resolved"),
        (tick(3), 90, "resolved"),
        (tick(9), 300, "expired"),
    ]
    assert collect_sorted_rows(
        notifications.inhibit_alerts(spark, input_dir).filter("muted"), "tick"
    ) == [(tick(3),)]
    changes_df = notifications.group_alerts(spark, input_dir).filter(
        "n_firing <> 1 OR n_resolved > 0"
    )
    expected = [(tick(3), 2, 0), (tick(4), 1, 1), (tick(9), 1, 1), (tick(29), 0, 1)]
    assert collect_sorted_rows(changes_df, "tick", "n_firing", "n_resolved") == expected
    incidents = collect_sorted_rows(
        notifications.incident_clusters(spark, input_dir),
        "incident_start",
        "incident_end",
    )
    assert incidents == [(tick(0), tick(8)), (tick(0), tick(8)), (tick(9), tick(28))]


def test_outage_alerts_only_after_five_failed_scrapes(spark, tmp_path):
    input_dir = write_input(
        tmp_path, "metric_samples", make_series_rows(metrics.UP, {}, "1000010000010")
    )
    outages = collect_sorted_rows(
        alerts.outage_episodes(spark, input_dir),
        "started_at",
        "recovered_at",
        "alerted_at",
    )
    assert outages == [
        (tick(1), tick(5), None),
        (tick(6), tick(11), tick(10)),
        (tick(12), None, None),
    ]


def test_staggered_counter_resets_count_as_one_restart(spark, tmp_path):
    rows = []
    for n_missing in (0, 2, 5):
        counter_rows = make_series_rows(
            metrics.REQUESTS,
            {"handler": str(n_missing)},
            [*range(50, 60), *range(20), 0],
        )
        rows += counter_rows[:10] + counter_rows[10 + n_missing :]
    impact_df = alerts.restart_impact(
        spark, write_input(tmp_path, "metric_samples", rows)
    )
    assert collect_sorted_rows(impact_df, "restarted_at") == [(tick(10),), (tick(30),)]


def test_histogram_integrity_flags_each_violation_type(spark, tmp_path):
    rows = (
        make_series_rows(metrics.LATENCY_BUCKETS, {"le": "1"}, [5, 6, 5, 5, 5])
        + make_series_rows(metrics.LATENCY_BUCKETS, {"le": "+Inf"}, [5, 5, 5, 5])
        + make_series_rows(metrics.LATENCY_COUNT, {}, [5, 5, 6])
    )
    violations_df = samples.histogram_integrity(
        spark, write_input(tmp_path, "metric_samples", rows)
    )
    expected = [
        (tick(1), 1, 0, 0, 0),
        (tick(2), 0, 1, 0, 0),
        (tick(3), 0, 0, 1, 0),
        (tick(4), 0, 0, 1, 1),
    ]
    assert (
        collect_sorted_rows(
            violations_df, "ts", "decreasing", "count_mismatch", "no_count", "no_inf"
        )
        == expected
    )


def test_catalog_drift_is_detected_despite_meter_spikes(spark, tmp_path):
    for well_id, daily_decline in (("drifted", 0.4), ("true", 0.1)):
        values = [
            (200 - daily_decline * day + day % 3) * (10 if day in (150, 200) else 1)
            for day in range(240)
        ]
        write_input(tmp_path, "well_readings", make_reading_rows(values, well_id))
        input_dir = write_input(
            tmp_path, "wells", [(well_id, well_id, "2018-01-01", None, 200.0, 0.1)]
        )
    verdicts = collect_sorted_rows(
        decline.catalog_drift(spark, input_dir), "id_well", "verdict"
    )
    assert verdicts == [("drifted", "optimistic"), ("true", "in_line")]


def test_meter_fault_does_not_end_shut_in_period(spark, tmp_path):
    input_dir = write_input(
        tmp_path, "well_readings", make_reading_rows([9.0, 0.0, -999.0, 0.0, 80.0, 0.0])
    )
    periods = collect_sorted_rows(
        decline.shut_in_periods(spark, input_dir),
        "first_date",
        "n_days",
        "deferred_prod",
    )
    assert periods == [(date(2026, 3, 2), 3, 27), (date(2026, 3, 6), 1, 80)]


def test_as_of_forecast_backtest_and_field_outlook(spark, tmp_path):
    def make_well_row(base_production):
        return "north", "North", "2026-03-02", "2026-03-04", base_production, 10.0

    request_rows = [
        (
            request_id,
            timestamp_at(ts),
            timestamp_at(ts),
            True,
            "north",
            "2026-03-01",
            "2026-03-08",
        )
        for request_id, ts in enumerate((59, 60))
    ]
    write_input(tmp_path, "wells", [make_well_row(30.0)])
    write_input(
        tmp_path,
        "well_updates",
        [(1, timestamp_at(60), timestamp_at(60), "upsert", *make_well_row(40.0))],
    )
    write_input(tmp_path, "well_readings", make_reading_rows([5.0] * 8))
    input_dir = write_input(tmp_path, "forecast_requests", request_rows)

    assert collect_sorted_rows(
        wells.forecast_as_of_request(spark, input_dir), "request_id", "total_prod"
    ) == [(0, 60), (1, 100)]
    backtest = collect_sorted_rows(
        wells.forecast_backtest(spark, input_dir), "horizon", "n_points", "mae"
    )
    assert backtest == [("month", 2, 5), ("week", 14, pytest.approx(65 / 7))]
    outlook = collect_sorted_rows(
        wells.field_production_outlook(spark, input_dir, FIRST_DAY, date(2026, 3, 5))
    )
    assert [row[1:] for row in outlook] == [
        (0, 0, 0),
        (1, 1, 20),
        (1, 1, 10),
        (1, 0, 0),
        (0, 0, 0),
    ]
