"""Jobs that write notification messages to the outbox. Delivery is handled downstream."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.operators.frames import union_all
from wellwatch.operators.grid import Grid
from wellwatch.plans.alerts.evaluation import evaluate_rules, history_table
from wellwatch.plans.alerts.rules import RULES, AlertRule
from wellwatch.plans.notifications import firing, routing
from wellwatch.plans.notifications.policies import POLICIES, Policy, policy_messages
from wellwatch.plans.notifications.queries import read_reports
from wellwatch.plans.notifications.routing import DEFAULT_ROUTE, Route
from wellwatch.plans.samples.store import series_table
from wellwatch.plans.scrapes import ingest
from wellwatch.sources.inputs import filter_by_job, read_input
from wellwatch.sources.tables import Table, with_day
from wellwatch.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_dir,
)


def route_notifications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    route: Route = DEFAULT_ROUTE,
) -> DataFrame:
    """Group, inhibit and throttle incoming alerts, and write the resulting messages to `outbox`."""
    reports, grid = read_reports(spark, source)
    messages = _build_messages(firing.firing_spans(reports, grid), grid, route)
    return (
        _outbox_table(resolve_output_dir(spark, output)).replace(messages).drop("day")
    )


def route_by_policy(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policies: Mapping[str, Policy] = POLICIES,
    route: Route = DEFAULT_ROUTE,
    job: str | None = None,
) -> DataFrame:
    """Route the same alerts under several policies, to compare their messages before adopting one.

    Writes `policy_outbox`, partitioned by policy, overwriting the previous comparison.
    """
    reports, grid = read_reports(spark, source)
    reports = materialize(filter_by_job(reports, job))
    tasks = [
        partial(policy_messages, reports, grid, policy, route)
        for policy in policies.values()
    ]
    results = zip(policies, run_concurrently(spark, *tasks))
    messages = union_all(
        df.select(F.lit(name).alias("policy"), "*") for name, df in results
    )
    table = Table(
        f"{resolve_output_dir(spark, output)}/policy_outbox",
        ["policy"],
        ["job", "group_key", "tick"],
    )
    return table.replace(messages)


def scrapes_to_notifications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Sequence[AlertRule] = RULES,
    route: Route = DEFAULT_ROUTE,
) -> DataFrame:
    """Run the end-to-end monitoring pipeline, from raw scrapes through samples and alerts to the outbox.

    Writes `malformed_lines`, `samples`, `alert_history` and `outbox`, and returns the outbox. Each
    table stores a fingerprint of its inputs, so a rerun recomputes only the stages that are incomplete
    or whose scrapes or settings have changed.
    """
    output = resolve_output_dir(spark, output)
    raw_scrapes = read_input(spark, source, "scrapes")
    scrapes = ingest.distinct_scrapes(raw_scrapes)
    grid = Grid.through(raw_scrapes)

    version = _fingerprint_scrapes(scrapes)
    get_ingest_result = cache(lambda: ingest.ingest_scrapes(scrapes))
    Table(f"{output}/malformed_lines").ensure(
        spark, version, lambda: get_ingest_result().malformed_lines
    )
    samples = series_table(f"{output}/samples").ensure(
        spark, version, lambda: with_day(get_ingest_result().samples, "ts")
    )
    version += repr([replace(rule, signal=rule.signal.__qualname__) for rule in rules])
    history = history_table(output).ensure(
        spark, version, lambda: with_day(evaluate_rules(samples, grid, rules), "tick")
    )
    version += repr(route)
    spans = firing.history_to_spans(history)
    outbox = _outbox_table(output).ensure(
        spark, version, lambda: _build_messages(spans, grid, route)
    )
    return outbox.drop("day")


def _outbox_table(output: str) -> Table:
    return Table(f"{output}/outbox", ["day"], ["tick", *firing.GROUP_KEYS])


def _build_messages(spans: DataFrame, grid: Grid, route: Route) -> DataFrame:
    members = routing.members_per_flush_for_history(spans, grid, route)
    return with_day(routing.notification_outbox(members, route), "tick")


def _fingerprint_scrapes(scrapes: DataFrame) -> str:
    """Fingerprint a set of scrapes by their keys, which determine all other columns."""
    return repr(
        tuple(
            scrapes.select(
                F.count("*"), F.bit_xor(F.xxhash64(*ingest.SCRAPE_KEY))
            ).first()
        )
    )
