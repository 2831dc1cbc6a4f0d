"""Tests for routing policies, compared with a tick-by-tick Python reference implementation."""

from collections import defaultdict

import pytest

from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    tick,
    write_input,
)
from wellwatch.plans.notifications import firing
from wellwatch.plans.notifications.jobs import route_by_policy
from wellwatch.plans.notifications.policies import POLICIES, build_policies
from wellwatch.plans.notifications.queries import read_reports
from wellwatch.plans.notifications.routing import DEFAULT_ROUTE


def reference_notifications(alerts, end, policy):
    def build_key(alert, labels):
        return tuple(alert[name] for name in ("job", *labels))

    inhibiting_keys = {
        build_key(alert, [*policy.equal, "tick"])
        for alert in alerts
        if alert["severity"] == "critical"
    }
    groups = defaultdict(dict)
    for alert in alerts:
        unmuted = groups[build_key(alert, policy.group_by)].setdefault(
            alert["tick"], set()
        )
        if (
            alert["severity"] != "warning"
            or build_key(alert, [*policy.equal, "tick"]) not in inhibiting_keys
        ):
            unmuted.add(build_key(alert, firing.ALERT_KEYS))
    for group_key, unmuted_by_tick in groups.items():
        flush_at = None
        for opened_at in sorted(unmuted_by_tick):
            if flush_at and opened_at <= flush_at:
                continue
            flush_at = opened_at + DEFAULT_ROUTE.wait
            last_sent = set()
            last_sent_at = None
            while flush_at in unmuted_by_tick:
                unmuted = unmuted_by_tick[flush_at]
                has_changes = (
                    unmuted != last_sent
                    if policy.send_resolved
                    else unmuted - last_sent
                )
                if unmuted and (
                    has_changes or flush_at - last_sent_at >= DEFAULT_ROUTE.repeat
                ):
                    reason = (
                        "first"
                        if not last_sent
                        else "repeat" if unmuted == last_sent else "change"
                    )
                    yield *group_key, flush_at, opened_at, reason, len(unmuted)
                    last_sent, last_sent_at = unmuted, flush_at
                flush_at += DEFAULT_ROUTE.interval
            if last_sent and policy.send_resolved and flush_at <= end:
                yield *group_key, flush_at, opened_at, "resolved", 0


def test_each_policy_matches_reference_implementation(spark, awkward_tables):
    routed_df = route_by_policy(spark, awkward_tables)
    reports_df, grid = read_reports(spark, awkward_tables)
    for name, policy in POLICIES.items():
        alerts_df = firing.firing_alerts(
            firing.firing_spans(reports_df, grid, policy.resolve_timeout), grid
        )
        expected = sorted(
            reference_notifications(alerts_df.toArrow().to_pylist(), grid.end, policy)
        )
        assert (
            collect_sorted_rows(
                routed_df.filter(routed_df.policy == name).drop("policy")
            )
            == expected
        )
    shipped_df = (
        routed_df.filter("policy = 'shipped'")
        .drop("policy")
        .withColumnRenamed("group_key", "alertname")
    )
    assert_same_rows(
        shipped_df, run_reference_sql("throttle_notifications", awkward_tables)
    )


def test_critical_alert_inhibits_across_alert_names_without_equal_labels(
    spark, tmp_path
):
    updates = [
        (
            tick(tick_index),
            tick(tick_index),
            job,
            name,
            None,
            severity,
            "firing",
            tick(0),
            1.0,
            "",
            "",
        )
        for tick_index in (0, 4)
        for job in ("api", "other")
        for name, severity in (("Down", "critical"), ("Slow", "warning"))
    ]
    policies = build_policies({"narrow": {}, "wide": {"equal": []}})
    input_dir = write_input(tmp_path, "alert_updates", updates)
    routed_df = route_by_policy(spark, input_dir, policies=policies, job="api")
    assert collect_sorted_rows(routed_df, "policy", "group_key") == [
        ("narrow", "Down"),
        ("narrow", "Slow"),
        ("wide", "Down"),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"group_by": ["colour"]},
        {"equal": "instance"},
        {"send_resolved": 1},
        {"resolve_timeout_s": 0},
    ],
)
def test_build_policies_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        build_policies({"mine": settings})
