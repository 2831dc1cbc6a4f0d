"""Tests for alert rules, their settings and causes, and the resulting notifications."""

from itertools import accumulate

import pytest

from tests.support.tables import collect_sorted_rows, tick, write_input
from wellwatch.functions.clock import MINUTE
from wellwatch.plans import metrics
from wellwatch.plans.alerts.rules import build_rules
from wellwatch.plans.dashboard.queries import error_ratio
from wellwatch.plans.notifications import jobs, queries, routing

DOWN_TICKS = {*range(100, 108), 150}

# Evaluation stops at the latest alert update, so this one advances event time without firing an alert.
FAR_FUTURE_UPDATES = [
    (tick(999), tick(999), "api", "Slow", None, None, "pending", tick(999), 1.0, "", "")
]


def make_series_rows(metric, labels, values, instance="m1:80", job="api"):
    return [
        (metric, job, instance, labels, tick(n), tick(n), float(value))
        for n, value in enumerate(values)
    ]


def make_firing_updates(first_tick, last_tick, instance="m1:80", severity="warning"):
    """Build the updates for an alert that fires from `first_tick` through `last_tick` and then resolves."""
    states = {number: "firing" for number in range(first_tick, last_tick + 1, 4)} | {
        last_tick + 1: "resolved"
    }
    alert_key = "api", "Slow", instance, severity
    details = tick(0), 1.0, "", f"{instance}."
    return [
        (tick(number), tick(number), *alert_key, state, *details)
        for number, state in states.items()
    ]


@pytest.fixture
def outage(tmp_path):
    up_samples = make_series_rows(
        metrics.UP, {}, [number not in DOWN_TICKS for number in range(360)]
    )
    write_input(
        tmp_path,
        "scrapes",
        [(row[4], row[4], "api", "m1:80", bool(row[6]), "") for row in up_samples],
    )
    return write_input(tmp_path, "metric_samples", up_samples)


@pytest.mark.parametrize(
    "settings",
    [
        {"Unknown": {}},
        {"APIDown": 5},
        {"APIDown": {"colour": "red"}},
        {"APIDown": {"hold_s": -1}},
        {"APIDown": {"hold_s": "1m"}},
        {"APIDown": {"severity": "loud"}},
        {"APIDown": {"description": "{value}"}},
        {"APIDown": {"summary": 3}},
        {"HighLatency": {"threshold": float("nan")}},
        {"HighLatency": {"threshold": "1"}},
    ],
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(ValueError):
        build_rules(settings)


@pytest.mark.parametrize(
    "settings", [{"wait_s": 0}, {"interval_s": 20}, {"repeat_s": 450}, {"receiver": ""}]
)
def test_rejects_invalid_route_settings(settings):
    with pytest.raises(ValueError):
        routing.build_route(settings)


def test_group_notifies_after_wait_and_on_change_repeat_and_resolution(spark, tmp_path):
    updates = (
        make_firing_updates(0, 1)
        + make_firing_updates(10, 600)
        + make_firing_updates(40, 60, "m2:80")
    )
    input_dir = write_input(tmp_path, "alert_updates", updates + FAR_FUTURE_UPDATES)
    notifications_df = queries.throttle_notifications(spark, input_dir)
    expected = {
        12: "first",
        52: "change",
        72: "change",
        312: "repeat",
        552: "repeat",
        612: "resolved",
    }
    assert collect_sorted_rows(notifications_df, "tick", "opened_at", "reason") == [
        (tick(number), tick(10), reason) for number, reason in expected.items()
    ]


def test_critical_alert_inhibits_warnings_in_same_group(spark, tmp_path):
    updates = make_firing_updates(0, 50) + make_firing_updates(
        10, 30, "m0:80", "critical"
    )
    input_dir = write_input(tmp_path, "alert_updates", updates + FAR_FUTURE_UPDATES)
    for _ in range(2):
        outbox_df = jobs.route_notifications(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        outbox_df, "tick", "title", "n_firing", "n_resolved", "text"
    ) == [
        (tick(2), "[FIRING] Slow", 1, 0, "m1:80."),
        (tick(22), "[FIRING] Slow", 1, 0, "m0:80."),
        (tick(42), "[FIRING] Slow", 1, 1, "m0:80.m1:80."),
        (tick(62), "[RESOLVED] Slow", 0, 1, "m1:80."),
    ]


def test_route_sets_receiver_and_timing(spark, tmp_path):
    route = routing.Route("pager", wait=2 * MINUTE, interval=MINUTE, repeat=2 * MINUTE)
    input_dir = write_input(tmp_path, "alert_updates", make_firing_updates(0, 19))
    outbox_df = jobs.route_notifications(spark, input_dir, route=route)
    expected = [
        (tick(8), "firing", "pager"),
        (tick(16), "firing", "pager"),
        (tick(20), "resolved", "pager"),
    ]
    assert collect_sorted_rows(outbox_df, "tick", "status", "receiver") == expected
