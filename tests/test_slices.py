"""Tests for sliced reads, which deduplicate with one shuffle and sort; rows replicated across slices must not leak into results."""

import math
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_same_rows, timestamp_at, write_input
from wellwatch.functions.clock import MINUTE
from wellwatch.operators import series
from wellwatch.operators.slices import drop_slicing
from wellwatch.plans.samples.source import read_history, read_samples
from wellwatch.sources.tables import Table


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a synthetic counter spanning three hours, with conflicting duplicates, resets and gaps near hour boundaries."""
    regular_samples = [
        (offset_s, 2, float(offset_s % 3600 + 1)) for offset_s in range(0, 9000, 60)
    ]
    conflicting_samples = [
        (3300, 1, 7.0),
        (3420, 9, 0.0),
        (3480, 2, 9000.0),
        (3540, 1, None),
        (7140, 2, math.nan),
    ]
    rows = [
        (
            "http_requests_total",
            "api",
            "m1:80",
            {"status": "5xx"},
            timestamp_at(offset_s),
            timestamp_at(offset_s + delay_s),
            value,
        )
        for offset_s, delay_s, value in regular_samples
        + conflicting_samples
        + conflicting_samples
    ]
    return write_input(tmp_path_factory.mktemp("hours"), "metric_samples", rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_drop_slicing_returns_deduplicated_samples(spark, source):
    sliced_df = read_samples(spark, source, sliced=True)
    assert sliced_df.filter(F.col("ts") == timestamp_at(3300)).count() == 2
    assert_same_rows(drop_slicing(sliced_df), read_samples(spark, source))


@pytest.mark.parametrize("minutes", [2, 5, 20])
@pytest.mark.parametrize("read", [series.instant_values, series.rate])
def test_sliced_samples_match_unsliced_for_any_lookback_and_grid(
    spark, source, read, minutes
):
    sliced_df, full_grid = read_history(spark, source, sliced=True)
    grid = full_grid.last(88 * MINUTE)
    lookback = minutes * MINUTE
    assert_same_rows(
        read(sliced_df, grid, lookback),
        read(read_samples(spark, source), grid, lookback),
    )


def test_slice_partition_count_scales_up_for_very_large_input(spark):
    df = spark.range(1).selectExpr(
        *[f"string(id) AS {key}" for key in series.SERIES_KEYS], "now() AS ts"
    )
    plan = get_physical_plan(series.SAMPLE_SLICES.prepare(df, n_rows=10**9))
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["2000"]
