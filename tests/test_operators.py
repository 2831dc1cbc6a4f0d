"""Tests for the generic operators, compared with brute-force results on random data."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    tick,
)
from wellwatch.functions.clock import MINUTE, to_micros
from wellwatch.operators.components import connected_components
from wellwatch.operators.frames import max_row_per_key
from wellwatch.operators.grid import EVALUATION_STEP, Grid, explode_to_ticks
from wellwatch.operators.holds import with_alert_state
from wellwatch.operators.joins import as_of_join, lookup_join, interval_overlap_join
from wellwatch.operators.quantiles import exact_percentiles, histogram_quantile
from wellwatch.operators.spans import TICK_SPAN_COLUMNS, merge_tick_spans
from wellwatch.operators.timeline import Timeline
from wellwatch.plans.metrics import LATENCY_BOUNDS


def generate_random_intervals(seed, count):
    rng = Random(seed)
    starts = [(rng.choice("ab"), rng.randrange(3000)) for _ in range(count)]
    return [
        (key, start, start + rng.choice((0, 0, 1, 9, 30, 300))) for key, start in starts
    ]


def create_intervals_df(spark, intervals, bound_cols=TICK_SPAN_COLUMNS):
    rows = [(key, tick(first), tick(last)) for key, first, last in intervals]
    return spark.createDataFrame(
        rows, f"key string, {bound_cols[0]} timestamp, {bound_cols[1]} timestamp"
    )


def test_grid_rejects_invalid_settings():
    with pytest.raises(ValueError, match="time zone"):
        Grid(timestamp_at(0).replace(tzinfo=None))
    with pytest.raises(ValueError, match="positive"):
        Grid(timestamp_at(0), step=timedelta(0))


def test_explode_to_ticks_includes_both_range_bounds(spark):
    samples_df = spark.createDataFrame(
        [(timestamp_at(0),), (timestamp_at(1),)], "ts timestamp"
    )
    tick_counts_df = (
        explode_to_ticks(samples_df, Grid(timestamp_at(900)), 5 * MINUTE)
        .groupBy("ts")
        .count()
    )
    assert collect_sorted_rows(tick_counts_df) == [
        (timestamp_at(0), 21),
        (timestamp_at(1), 20),
    ]


def test_max_row_per_key_orders_null_lowest_and_nan_highest(spark):
    rows = [(1, None), (1, -math.inf), (2, math.inf), (2, math.nan), (3, None)]
    max_rows_df = max_row_per_key(
        spark.createDataFrame(rows, "key int, value double"), ["key"], ["value"]
    )
    assert repr(collect_sorted_rows(max_rows_df)) == "[(1, -inf), (2, nan), (3, None)]"


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_timeline_matches_window_partitioned_by_key(spark, width):
    rng = Random(width)
    rows = [
        (
            rng.choice(("a", "b", None)),
            position,
            rng.choice((None, None, rng.randrange(9))),
        )
        for position in rng.sample(range(-500, 500), 300)
    ]
    df = spark.createDataFrame(rows, "key string, position bigint, value bigint")
    timeline = Timeline(["key"], F.col("position"), width)
    value_col = F.col("value")
    actual_df = timeline.running_sum(df, total=value_col)
    actual_df = timeline.following(
        timeline.previous(actual_df, before=value_col), after=value_col
    )

    key_window = Window.partitionBy("key").orderBy("position")
    expected_df = df.withColumns(
        {
            "total": F.sum(value_col).over(key_window),
            "before": F.last(value_col, True).over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.first(value_col, True).over(
                key_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(actual_df, expected_df)


def test_merge_tick_spans_merges_overlapping_and_adjacent_spans(spark):
    spans = generate_random_intervals(seed=1, count=60)
    covered = {
        (key, tick_index)
        for key, first, last in spans
        for tick_index in range(first, last + 1)
    }
    starts = sorted(
        point for point in covered if (point[0], point[1] - 1) not in covered
    )
    ends = sorted(point for point in covered if (point[0], point[1] + 1) not in covered)
    expected = [
        (key, tick(first), tick(last)) for (key, first), (_, last) in zip(starts, ends)
    ]
    assert (
        collect_sorted_rows(
            merge_tick_spans(
                create_intervals_df(spark, spans), ["key"], EVALUATION_STEP
            )
        )
        == expected
    )


def test_interval_overlap_join_returns_each_pair_once(spark):
    left = generate_random_intervals(seed=2, count=80)
    right = generate_random_intervals(seed=3, count=80)
    right_bound_cols = ("since", "until")
    left_df = create_intervals_df(spark, left)
    right_df = create_intervals_df(spark, right, right_bound_cols)
    joined_df = interval_overlap_join(
        left_df, TICK_SPAN_COLUMNS, right_df, right_bound_cols, ["key"], MINUTE
    )
    expected = [
        (left_key, *map(tick, (left_start, left_end, right_start, right_end)))
        for left_key, left_start, left_end in left
        for right_key, right_start, right_end in right
        if left_key == right_key and left_start <= right_end and right_start <= left_end
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)


def test_as_of_join_selects_version_effective_at_event_time(spark):
    far_future = 9_000_000
    versions = [
        ("a", None, 0),
        ("a", timestamp_at(10), 1),
        ("a", timestamp_at(far_future), 2),
        ("b", timestamp_at(10), 3),
    ]
    events = [
        ("a", timestamp_at(9)),
        ("a", timestamp_at(10)),
        ("a", timestamp_at(far_future - 1)),
        ("b", timestamp_at(9)),
        ("b", timestamp_at(far_future)),
        ("c", timestamp_at(10)),
    ]
    joined_df = as_of_join(
        spark.createDataFrame(events, "key string, ts timestamp"),
        "ts",
        spark.createDataFrame(versions, "key string, since timestamp, version int"),
        "since",
        ["key"],
    )
    expected = [
        ("a", timestamp_at(9), 0),
        ("a", timestamp_at(10), 1),
        ("a", timestamp_at(far_future - 1), 1),
        ("b", timestamp_at(far_future), 3),
    ]
    assert collect_sorted_rows(joined_df, "key", "ts", "version") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1500).selectExpr("id AS key", "string(id) AS name")
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how, broadcast_limit=0)
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


def test_exact_percentiles_match_nearest_rank_of_sorted_values(spark):
    rng = Random(4)
    groups = {
        "one": [3.0],
        "twenty": [float(i) for i in range(20)],
        "tied": [rng.choice((0.0, 0.1, 5.0)) for _ in range(200)],
        "close": [1 + rng.random() * 1e-9 for _ in range(200)],
        "close_but_one": [1.001, *[1 + rng.randrange(50) * 1e-12 for _ in range(200)]],
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 300) for _ in range(500)
        ],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percents = (1, 50, 95, 100)
    actual_df = exact_percentiles(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", percents
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (key, percent, sorted(values)[-(-percent * len(values) // 100) - 1])
        for key, values in groups.items()
        for percent in percents
    )


def test_histogram_quantiles(spark):
    histograms = {
        "beyond": zip(LATENCY_BOUNDS, [0] * 12 + [9]),
        "idle": zip(LATENCY_BOUNDS, [0] * 13),
        "no_inf": [(1.0, 1), (2.0, 2)],
        "only_inf": [(math.inf, 3), (None, 1)],
        "out_of_step": [(1.0, 30), (1.0, 30), (2.0, 40), (3.0, 100), (math.inf, 90)],
        "usual": zip(LATENCY_BOUNDS, [0] * 5 + [40, 80, 90, 96, 98, 100, 100, 100]),
    }
    rows = [
        (key, bound, float(count))
        for key, buckets in histograms.items()
        for bound, count in buckets
    ]
    buckets_df = spark.createDataFrame(rows, "key string, bound double, value double")
    estimates_df = histogram_quantile(
        buckets_df, ["key"], {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
    actual = {key: values for key, *values in collect_sorted_rows(estimates_df)}
    assert actual["usual"] == pytest.approx([0.1375, 0.7083333, 1.75])
    assert actual["beyond"] == [5.0] * 3
    assert actual["out_of_step"] == pytest.approx([50 / 60, 2.875, 2.975])
    assert all(
        math.isnan(value)
        for key in ("idle", "no_inf", "only_inf")
        for value in actual[key]
    )


def test_alert_state_tracks_consecutive_ticks_across_hour_boundaries(spark):
    active_ticks = [*range(3), *range(10, 15), *range(238, 720), *range(721, 731)]
    rows = [("a", tick(tick_index), float(tick_index)) for tick_index in active_ticks]
    active_df = spark.createDataFrame(rows, "key string, tick timestamp, value double")
    states_df = with_alert_state(
        active_df, ["key"], F.lit(to_micros(MINUTE)), Grid(tick(730))
    )
    summary_df = states_df.groupBy("active_at", "state").agg(
        F.min("tick"), F.max("tick"), F.count("value")
    )
    assert collect_sorted_rows(summary_df) == [
        (tick(0), "pending", tick(0), tick(2), 3),
        (tick(10), "firing", tick(14), tick(14), 1),
        (tick(10), "pending", tick(10), tick(13), 4),
        (tick(10), "resolved", tick(15), tick(15), 0),
        (tick(238), "firing", tick(242), tick(719), 478),
        (tick(238), "pending", tick(238), tick(241), 4),
        (tick(238), "resolved", tick(720), tick(720), 0),
        (tick(721), "firing", tick(725), tick(730), 6),
        (tick(721), "pending", tick(721), tick(724), 4),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    star_edges = [(0, leaf) for leaf in range(1, 200)]
    chain_edges = [(node, node + 1) for node in range(1000, 50_000)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-5, -5)], "a bigint, b bigint"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(range(200)),
        set(range(1000, 50_001)),
    ]
