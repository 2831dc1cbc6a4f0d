"""Schedule, throttle and render notifications for alert groups.

A group opens when a member starts firing. It is flushed after an initial wait and then at a fixed
interval, and closes at the first flush with no firing members. Only this schedule is stateful, and it
needs only the time spans in which any member fired. Groups can be large, so all member-level work
is done with joins and aggregations.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellwatch.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_time,
    to_micros,
    micros_between,
    shift_time,
    timestamp_literal,
)
from wellwatch.operators.frames import union_all
from wellwatch.operators.grid import EVALUATION_STEP, Grid, explode_times
from wellwatch.operators.holds import FIRING, RESOLVED
from wellwatch.operators.joins import interval_overlap_join
from wellwatch.operators.spans import TICK_SPAN_COLUMNS, merge_overlapping_tick_spans
from wellwatch.plans.notifications.firing import (
    GROUP_KEYS,
    MEMBER_KEYS,
    INHIBITED_SEVERITY,
    INHIBITING_SEVERITY,
)
from wellwatch.settings import with_settings
from wellwatch.sources.workspace import materialize

_FLUSH_KEYS = ("tick", *GROUP_KEYS)


@dataclass(frozen=True)
class Route:
    """Receiver and timing settings for a group's messages.

    The first message is sent after `wait`, changes every `interval`, and a reminder after `repeat`.
    """

    receiver: str = "slack-default"
    wait: timedelta = 30 * SECOND
    interval: timedelta = 5 * MINUTE
    repeat: timedelta = HOUR

    def __post_init__(self) -> None:
        if not isinstance(self.receiver, str) or not self.receiver:
            raise ValueError("receiver must be a non-empty text")
        if min(self.wait, self.interval, self.repeat) <= timedelta(0):
            raise ValueError("wait, interval and repeat must be positive")
        if self.wait % EVALUATION_STEP or self.interval % EVALUATION_STEP:
            raise ValueError(
                f"wait and interval must be multiples of {EVALUATION_STEP.seconds} seconds"
            )
        if self.repeat % self.interval:
            raise ValueError("repeat must be a multiple of interval")

    @property
    def reach(self) -> timedelta:
        """The maximum lookback of a flush."""
        return max(self.wait, self.interval)


DEFAULT_ROUTE = Route()


def build_route(settings: Mapping[str, object]) -> Route:
    """Build a route by applying overrides such as `{"repeat_s": 7200}` to the default route."""
    return with_settings(
        DEFAULT_ROUTE, settings, ("receiver", "wait_s", "interval_s", "repeat_s")
    )


def group_lifetimes(
    spans: DataFrame,
    grid: Grid,
    route: Route = DEFAULT_ROUTE,
    previous_state: DataFrame | None = None,
    by: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """Return one row per group lifetime, from `opened_at` to the final flush at `closed_at`.

    `previous_state` holds the `open_groups` of the immediately preceding grid. These groups keep their
    schedule and carry over the time of their last message as `sent_at`.
    """
    wait_micros = to_micros(route.wait)
    interval_micros = to_micros(route.interval)

    def assign_lifetimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan sorted active spans once, keeping only the current group's open and close times as state."""
        current_key = opened_at = closed_at = None
        for batch in batches:
            lifetimes = []
            for *key, first_tick, last_tick in zip(
                *batch.select([*by, *TICK_SPAN_COLUMNS]).to_pydict().values()
            ):
                if key != current_key or first_tick > closed_at:
                    current_key, opened_at = key, first_tick
                n_flushes = max(
                    (last_tick - opened_at - wait_micros) // interval_micros + 1, 0
                )
                closed_at = opened_at + wait_micros + n_flushes * interval_micros
                lifetimes.append((opened_at, closed_at))
            yield batch.append_column(
                "times", pa.array(lifetimes, pa.list_(pa.int64()))
            )

    clipped_spans = spans.filter(grid.contains(F.col("last_tick"))).withColumn(
        "first_tick", ceil_time(grid.clip_start(F.col("first_tick")), grid.step)
    )
    active_spans = merge_overlapping_tick_spans(
        clipped_spans, by, grid.step
    ).withColumn("sent_at", F.lit(None).cast("timestamp"))
    if previous_state is not None:
        active_spans = union_all(
            [active_spans, previous_state.withColumnRenamed("opened_at", "first_tick")]
        )
    active_spans = active_spans.withColumns(
        {name: F.unix_micros(name) for name in TICK_SPAN_COLUMNS}
    )
    scheduled = (
        active_spans.repartition(*by)
        .sortWithinPartitions(*by, "first_tick")
        .mapInArrow(
            assign_lifetimes,
            f"{active_spans.schema.toNullable().toDDL()}, times array<bigint>",
        )
    )
    opened_at, closed_at = (
        F.timestamp_micros(F.col("times")[index]) for index in (0, 1)
    )
    return scheduled.groupBy(*by, opened_at.alias("opened_at")).agg(
        F.max(closed_at).alias("closed_at"), F.max("sent_at").alias("sent_at")
    )


def members_per_flush(
    spans: DataFrame,
    lifetimes: DataFrame,
    grid: Grid,
    route: Route = DEFAULT_ROUTE,
    by: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """For each flush, return the members that fired since the previous flush, or since the group opened.

    `fires` and `fired` indicate whether a member is firing at this flush and was at the previous one.
    """
    first_flush = shift_time("opened_at", route.wait)
    is_first_flush = F.col("tick") == first_flush
    flushes = (
        explode_times(lifetimes, first_flush, "closed_at", route.interval)
        .filter(grid.contains(F.col("tick")))
        .withColumn(
            "since",
            F.when(is_first_flush, F.col("opened_at")).otherwise(
                shift_time("tick", -route.interval)
            ),
        )
    )

    def span_contains(time_col: str) -> Column:
        return F.col(time_col).between(F.col("first_tick"), F.col("last_tick"))

    return (
        interval_overlap_join(
            spans, TICK_SPAN_COLUMNS, flushes, ("since", "tick"), by, route.interval
        )
        .groupBy(*_FLUSH_KEYS, *MEMBER_KEYS, "opened_at", "sent_at")
        .agg(
            F.bool_or(span_contains("tick")).alias("fires"),
            F.bool_or(span_contains("since") & ~is_first_flush).alias("fired"),
            F.max_by("description", "first_tick").alias("description"),
        )
    )


def throttle_notifications(
    members: DataFrame, route: Route = DEFAULT_ROUTE
) -> DataFrame:
    """Return the flushes that send a message, with the `reason` and the number of firing members."""
    is_firing = F.col("fires")
    has_inhibitor = F.bool_or(
        F.col("fires") & (F.col("severity") == INHIBITING_SEVERITY)
    )

    def count_uninhibited(condition: Column) -> Column:
        return F.when(
            has_inhibitor, F.count_if(condition & ~_can_be_inhibited())
        ).otherwise(F.count_if(condition))

    flush_stats = members.groupBy(*_FLUSH_KEYS, "opened_at", "sent_at").agg(
        has_inhibitor.alias("muting"),
        count_uninhibited(is_firing).alias("n_firing"),
        (count_uninhibited(is_firing != F.col("fired")) > 0).alias("changed"),
    )

    # Every change is sent, so reminders fall on whole multiples of `repeat` after the last change.
    n_firing = F.col("n_firing")
    changed = F.col("changed")
    running_window = Window.partitionBy(*GROUP_KEYS, "opened_at").orderBy("tick")
    last_change = F.max(
        F.when(changed, F.col("tick")).otherwise(F.col("sent_at"))
    ).over(running_window)
    reminder_due = micros_between(last_change, "tick") % to_micros(route.repeat) == 0
    reason = (
        F.when(~changed, F.when((n_firing > 0) & reminder_due, "repeat"))
        .when(F.col("tick") == shift_time("opened_at", route.wait), "first")
        .when(n_firing == 0, RESOLVED)
        .otherwise("change")
    )
    return (
        flush_stats.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*GROUP_KEYS, "tick", "opened_at", "reason", "n_firing", "muting")
    )


def notification_outbox(members: DataFrame, route: Route = DEFAULT_ROUTE) -> DataFrame:
    """Render a message for each flush that sends one. Its text describes every uninhibited member."""
    members = materialize(members)
    notifications = throttle_notifications(members, route).select(
        *_FLUSH_KEYS, "n_firing", "muting"
    )
    status = F.when(F.col("n_firing") > 0, FIRING).otherwise(RESOLVED)
    sorted_members = F.sort_array(F.collect_list(F.struct(*MEMBER_KEYS, "description")))
    return (
        members.join(notifications, list(_FLUSH_KEYS))
        .filter(~(F.col("muting") & _can_be_inhibited()))
        .groupBy(*GROUP_KEYS, "tick", status.alias("status"), "n_firing")
        .agg(
            F.count_if(~F.col("fires")).alias("n_resolved"),
            F.lit(route.receiver).alias("receiver"),
            F.format_string("[%s] %s", F.upper(status), "alertname").alias("title"),
            F.array_join(sorted_members.getField("description"), "").alias("text"),
        )
    )


def open_groups(lifetimes: DataFrame, messages: DataFrame, grid: Grid) -> DataFrame:
    """Return the groups still open at the grid's `last_tick`, with the time of their last message."""
    last_messages = messages.groupBy(*GROUP_KEYS).agg(F.max("tick").alias("tick"))
    sent_at = F.when(F.col("tick") > F.col("opened_at"), F.col("tick")).otherwise(
        F.col("sent_at")
    )
    last_tick = timestamp_literal(grid.last_tick)
    return (
        lifetimes.filter(F.col("closed_at") > last_tick)
        .join(last_messages, list(GROUP_KEYS), "left")
        .select(
            *GROUP_KEYS,
            "opened_at",
            last_tick.alias("last_tick"),
            sent_at.alias("sent_at"),
        )
    )


def members_per_flush_for_history(
    spans: DataFrame, grid: Grid, route: Route = DEFAULT_ROUTE
) -> DataFrame:
    """Run `members_per_flush` over a full history, with all groups initially closed."""
    spans = materialize(spans)
    return members_per_flush(spans, group_lifetimes(spans, grid, route), grid, route)


def _can_be_inhibited() -> Column:
    return F.col("severity") == INHIBITED_SEVERITY
