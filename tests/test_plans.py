"""Tests for physical plan properties that matter at scale: predicate pushdown, skew handling and join strategy."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.tables import timestamp_at
from wellwatch.functions.clock import HOUR, MINUTE, to_micros
from wellwatch.operators.grid import Grid
from wellwatch.operators.joins import lookup_join
from wellwatch.operators.lookback import LookbackWindow
from wellwatch.operators.timeline import Timeline
from wellwatch.plans.alerts.rules import API_DOWN
from wellwatch.plans.dashboard import panels
from wellwatch.plans.dashboard.queries import api_status
from wellwatch.plans.samples import queries as samples
from wellwatch.plans.samples.source import read_history

NUM_ROWS = 48_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df):
    partition_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count(df.columns[-1])
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(autouse=True)
def plain_partitions_and_full_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def one_hot_key(spark):
    ts_expr = f"timestamp_micros({to_micros(timestamp_at(0))} + id * 15000000) AS ts"
    return spark.range(NUM_ROWS).selectExpr("IF(id >= 0, 'hot', NULL) AS key", ts_expr)


def test_building_panel_runs_one_spark_job_and_pushes_down_job_filter(
    spark, small_tables
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "building")
    panel_df = api_status(spark, small_tables, job="chosen")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert "EqualTo(job,chosen)" in get_physical_plan(panel_df)
    assert len(sc.statusTracker().getJobIdsForGroup("building")) == 1


def test_metric_and_time_filters_are_pushed_down(spark, small_tables):
    history_df, grid = read_history(spark, small_tables)
    plan = get_physical_plan(panels.total_requests(history_df, grid.last(HOUR)))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "EqualTo(metric,http_requests_total)" in pushed_filters
    assert "GreaterThanOrEqual(ts," in pushed_filters


def test_skewed_series_is_split_across_partitions(one_hot_key):
    lookback = LookbackWindow(["key"], Grid.through(one_hot_key), 5 * MINUTE)
    assert (
        largest_partition_fraction(lookback.reigns(lookback.split(one_hot_key))) < 0.25
    )
    assert (
        largest_partition_fraction(
            Timeline.by_time(["key"]).previous(one_hot_key, before=F.col("ts"))
        )
        < 0.25
    )


def test_lookup_join_broadcasts_within_limit_and_salts_above_it(spark, one_hot_key):
    lookup_df = spark.createDataFrame(
        [("hot", "x" * 1000)], "key string, payload string"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(one_hot_key, lookup_df, ["key"], broadcast_limit=2000)
    )
    salted_df = lookup_join(one_hot_key, lookup_df, ["key"], broadcast_limit=1000)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert largest_partition_fraction(salted_df) < 0.3
