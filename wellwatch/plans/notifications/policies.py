"""Alternative policies for grouping, inhibition, expiry and resolution, for comparison before adoption.

Under these policies a flush may send nothing even though the group changed, so each flush is compared
with the group's last message rather than with the previous flush.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.functions.clock import MINUTE, to_micros
from wellwatch.operators.grid import Grid
from wellwatch.operators.holds import RESOLVED
from wellwatch.operators.joins import interval_overlap_join
from wellwatch.operators.spans import TICK_SPAN_COLUMNS, merge_overlapping_tick_spans
from wellwatch.plans.notifications import routing
from wellwatch.plans.notifications.firing import (
    ALERT_KEYS,
    RESOLVE_TIMEOUT,
    INHIBITED_SEVERITY,
    INHIBITING_SEVERITY,
    firing_spans,
)
from wellwatch.settings import with_settings
from wellwatch.sources.workspace import materialize

ALERT_LABELS = ALERT_KEYS[1:]


@dataclass(frozen=True)
class Policy:
    """Rules for turning each deployment's alerts into messages.

    Alerts are grouped by the `group_by` labels. A `muted_severity` alert is inhibited while a
    `muting_severity` alert with matching `equal` labels fires in any group. An alert expires after
    `resolve_timeout` without a report. If `send_resolved` is false, a resolution alone sends no message.
    """

    group_by: Sequence[str] = ("alertname",)
    equal: Sequence[str] = ("alertname",)
    send_resolved: bool = True
    resolve_timeout: timedelta = RESOLVE_TIMEOUT
    muting_severity: str = INHIBITING_SEVERITY
    muted_severity: str = INHIBITED_SEVERITY

    def __post_init__(self) -> None:
        for labels in (self.group_by, self.equal):
            if not isinstance(labels, list | tuple) or len(
                set(labels) & set(ALERT_LABELS)
            ) < len(labels):
                raise ValueError(
                    f"group_by and equal must list distinct labels out of {ALERT_LABELS}"
                )
        if not isinstance(self.send_resolved, bool):
            raise ValueError("send_resolved must be true or false")
        if self.resolve_timeout <= timedelta(0):
            raise ValueError("resolve_timeout must be positive")
        severities = self.muting_severity, self.muted_severity
        if (
            not all(isinstance(severity, str) for severity in severities)
            or len(set(severities)) < 2
        ):
            raise ValueError(
                "the muting and the muted severity must be two different texts"
            )


POLICIES = {
    "shipped": Policy(),
    "wide_mute": Policy(equal=()),
    "per_instance": Policy(
        ("instance",), ("instance",), send_resolved=False, resolve_timeout=10 * MINUTE
    ),
}


def build_policies(settings: Mapping[str, Mapping[str, object]]) -> dict[str, Policy]:
    """Build named policies by applying overrides such as `{"equal": []}` to the default policy."""
    allowed_keys = (
        "group_by",
        "equal",
        "send_resolved",
        "resolve_timeout_s",
        "muting_severity",
        "muted_severity",
    )
    if not settings or not all(
        name.isascii() and name.isidentifier() for name in settings
    ):
        raise ValueError(
            "give at least one policy, named in letters, digits and underscores"
        )
    return {
        name: with_settings(Policy(), overrides, allowed_keys)
        for name, overrides in settings.items()
    }


def policy_messages(
    reports: DataFrame, grid: Grid, policy: Policy, route: routing.Route
) -> DataFrame:
    """Return each message's `job`, `group_key`, `tick`, `opened_at`, `reason` and `n_firing` under `policy`."""
    group_cols = ("job", *policy.group_by)
    spans = materialize(firing_spans(reports, grid, policy.resolve_timeout))
    lifetimes = routing.group_lifetimes(spans, grid, route, by=group_cols)
    members = materialize(
        routing.members_per_flush(spans, lifetimes, grid, route, group_cols).drop(
            "description"
        )
    )

    join_keys = ("job", *policy.equal)
    severity = F.col("severity")
    inhibitors = merge_overlapping_tick_spans(
        spans.filter(severity == policy.muting_severity), join_keys, grid.step
    )
    targets = members.filter(severity == policy.muted_severity)
    inhibited = interval_overlap_join(
        targets,
        ("tick", "tick"),
        inhibitors,
        TICK_SPAN_COLUMNS,
        join_keys,
        route.interval,
    )
    flagged = members.join(
        inhibited.select(*ALERT_KEYS, "tick", F.lit(True).alias("muted")),
        [*ALERT_KEYS, "tick"],
        "left",
    )
    is_notifiable = F.col("fires") & F.col("muted").isNull()
    flushes = flagged.groupBy(*group_cols, "opened_at", "tick").agg(
        F.bool_or("fires").alias("any_fires"),
        F.collect_list(F.when(is_notifiable, F.xxhash64(*ALERT_LABELS))).alias("heard"),
    )
    group_key = F.concat_ws(",", *policy.group_by).alias("group_key")
    notifications = _select_notifying_flushes(
        flushes,
        (*group_cols, "opened_at"),
        policy.send_resolved,
        to_micros(route.repeat),
    )
    return notifications.select(
        "job",
        group_key,
        "tick",
        "opened_at",
        "reason",
        F.size("heard").cast("bigint").alias("n_firing"),
    )


def _select_notifying_flushes(
    flushes: DataFrame,
    lifetime_keys: Sequence[str],
    send_resolved: bool,
    repeat_micros: int,
) -> DataFrame:
    """Return the flushes that send a message, with a `reason`. Each task keeps only the last message as state."""

    def assign_reasons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = last_sent_alerts = last_sent_at = None
        for batch in batches:
            reasons = []
            columns = batch.select(
                [*lifetime_keys, "at", "any_fires", "heard"]
            ).to_pydict()
            for *key, flush_at, any_firing, alert_hashes in zip(*columns.values()):
                if key != current_key:
                    current_key = key
                    last_sent_alerts = set()
                    last_sent_at = None
                firing, reason = set(alert_hashes), None
                has_changes = (
                    firing != last_sent_alerts
                    if send_resolved
                    else not firing <= last_sent_alerts
                )
                if firing and (has_changes or flush_at - last_sent_at >= repeat_micros):
                    reason = (
                        "first"
                        if last_sent_at is None
                        else "repeat" if firing == last_sent_alerts else "change"
                    )
                    last_sent_alerts, last_sent_at = firing, flush_at
                elif has_changes and not any_firing:
                    reason = RESOLVED
                reasons.append(reason)
            yield batch.append_column("reason", pa.array(reasons, pa.string()))

    with_micros = flushes.withColumn("at", F.unix_micros("tick"))
    sorted_flushes = with_micros.repartition(*lifetime_keys).sortWithinPartitions(
        *lifetime_keys, "tick"
    )
    with_reasons = sorted_flushes.mapInArrow(
        assign_reasons, with_micros.schema.toNullable().add("reason", "string")
    )
    return with_reasons.filter(F.col("reason").isNotNull())
