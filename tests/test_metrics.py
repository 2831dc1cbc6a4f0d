"""Tests for the request log, scrape and stored sample jobs."""

import math
from collections import defaultdict
from datetime import date

import pytest

from tests.support.tables import timestamp_at, collect_sorted_rows, write_input
from wellwatch.operators.series import SERIES_KEYS
from wellwatch.operators.vectors import with_labels
from wellwatch.plans.dashboard.jobs import refresh_dashboard
from wellwatch.plans.dashboard.queries import total_requests
from wellwatch.plans.samples import audits
from wellwatch.plans.scrapes import jobs as scrape_jobs
from wellwatch.plans.traffic import reports

SAMPLE_COLUMNS = (*SERIES_KEYS, "ts", "value")


def test_missing_series_gets_one_stale_marker_and_can_reappear(spark, tmp_path):
    # Synthetic snapshots; one line is deliberately malformed.
    responses = [
        (True, "a 1\na 2\noops"),
        (False, "a 3"),
        (False, None),
        (True, "a 4\nup 0"),
        (True, None),
    ]
    scrape_rows = [
        (timestamp_at(i * 5000), timestamp_at(0), "api", "m:1", ok, body)
        for i, (ok, body) in enumerate(responses)
    ]
    output_dir = str(tmp_path / "out")
    samples_df = scrape_jobs.ingest_scrapes(
        spark, write_input(tmp_path, "scrapes", scrape_rows * 2), output_dir
    )
    assert [value for *_, value in collect_sorted_rows(samples_df)] == [
        1,
        None,
        4,
        None,
    ] + [1, 0, 0, 1, 1]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/malformed_lines")) == [
        ("api", "m:1", timestamp_at(0), 3, "oops")
    ]


def test_export_does_not_overwrite_input_scrapes(spark, awkward_tables):
    with pytest.raises(FileExistsError):
        scrape_jobs.export_metric_snapshots(
            spark, awkward_tables, f"file:{awkward_tables}/"
        )


def assert_within_rank_error(estimates_df, requests_df):
    durations = defaultdict(list)
    for job, handler, ts, duration in collect_sorted_rows(
        requests_df, "job", "handler", "ts", "duration_s"
    ):
        durations[job, handler, None].append(duration)
        durations[job, handler, ts.replace(minute=0, second=0, microsecond=0)].append(
            duration
        )
    estimate_rows = collect_sorted_rows(estimates_df)
    assert len(estimate_rows) == len(durations)
    for job, handler, hour, n_requests, *percentiles in estimate_rows:
        sorted_durations = sorted(durations[job, handler, hour])
        assert n_requests == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * n_requests), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n_requests), n_requests)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def test_latency_sketches_of_large_groups_merge_across_runs(spark):
    requests_df = spark.range(120_000).selectExpr(
        "id",
        "'api' AS job",
        "'/' AS handler",
        "timestamp_millis(id * 50) AS ts",
        "exp(randn(1)) AS duration_s",
    )
    sketch_dfs = [
        reports.latency_sketches(requests_df.filter(f"id % 2 = {run}"))
        for run in (0, 1)
    ]
    assert_within_rank_error(
        reports.percentiles_from_sketches(sketch_dfs[0].unionByName(sketch_dfs[1])),
        requests_df,
    )


def test_series_sketches_count_distinct_series_across_hours(spark):
    raw_samples_df = spark.range(150_000).selectExpr(
        "'m' AS metric",
        "'api' AS job",
        "'m:1' AS instance",
        "map('n', string(id % 60000)) AS labels",
        "timestamp_millis(id * 72) AS ts",
        "timestamp_millis(0) AS received_at",
        "1D AS value",
    )
    estimates_df = audits.estimate_series_counts(audits.series_sketches(raw_samples_df))
    overall = 150_000, pytest.approx(60_000, rel=0.03)
    hourly = ("hour", 50_000, pytest.approx(50_000, rel=0.03))
    expected = [("all", *overall), hourly, hourly, hourly, ("job", *overall)]
    assert collect_sorted_rows(estimates_df, "grain", "n_rows", "n_series") == expected
