"""Tests for selectors, instant values, rates and vector operators, compared with hand-computed values."""

import math
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    create_input_df,
    collect_sorted_rows,
    tick,
)
from wellwatch.functions.clock import MINUTE
from wellwatch.operators import series, vectors
from wellwatch.operators.grid import Grid
from wellwatch.plans.dashboard import panels
from wellwatch.plans.samples import store
from wellwatch.plans.samples.source import read_history


def samples(spark, points, metric="m_total"):
    """Build a deduplicated samples DataFrame for one target from `(labels, seconds, value)` tuples."""
    rows = [
        (metric, "job", "host:1", labels, timestamp_at(ts), timestamp_at(ts), value)
        for labels, ts, value in points
    ]
    return store.select_latest_samples(create_input_df(spark, "metric_samples", rows))


def create_vector_df(spark, points):
    rows = [
        ("job", instance, tick(tick_index), value)
        for instance, tick_index, value in points
    ]
    return spark.createDataFrame(
        rows, "job string, instance string, tick timestamp, value double"
    )


def test_rates(spark):
    counters = {
        "idle": [7, 7, 7, 7, 7],
        "lonely": [None, math.nan, math.inf, None, 100],
        "near_zero": [2, 17, 32, 47, 62],
        "restarted": [100, 115, 5, 20, 35],
        "steady": [100, 115, 130, 145, 160],
    }
    points = [
        ({"case": case}, 240 + 15 * index, value)
        for case, values in counters.items()
        for index, value in enumerate(values)
    ]
    rates_df = vectors.with_labels(
        series.rate(samples(spark, points), Grid(timestamp_at(300), timestamp_at(300))),
        "case",
    )
    expected = {"idle": 0, "near_zero": 62 / 300, "restarted": 0.1875, "steady": 0.225}
    assert dict(collect_sorted_rows(rates_df, "case", "value")) == pytest.approx(
        expected
    )


def test_rate_does_not_extrapolate_to_window_boundary_at_exact_threshold(spark):
    rates_df = series.rate(
        samples(spark, [({}, 268.5, 1000), ({}, 283.5, 1015)]),
        Grid(timestamp_at(300), timestamp_at(300)),
    )
    assert collect_sorted_rows(rates_df, "value") == [(pytest.approx(30 / 300),)]


def test_instant_values_expire_after_five_minutes_or_at_stale_marker(spark):
    points = [
        ({"case": "silent"}, 0, 1),
        ({"case": "ended"}, 0, 2),
        ({"case": "ended"}, 30, None),
    ]
    values_df = vectors.with_labels(
        series.instant_values(samples(spark, points), Grid(timestamp_at(900))), "case"
    )
    expected = [("ended", tick(0)), ("ended", tick(1))] + [
        ("silent", tick(tick_index)) for tick_index in range(21)
    ]
    assert collect_sorted_rows(values_df, "case", "tick") == expected


@pytest.mark.parametrize("read", [series.instant_values, series.rate])
def test_partial_grid_matches_filtered_full_grid(spark, awkward_tables, read):
    history_df, full_grid = read_history(spark, awkward_tables)
    partial_grid = Grid(start=timestamp_at(3601), end=timestamp_at(7300))
    full_df = read(history_df, full_grid)
    assert_same_rows(
        read(history_df, partial_grid),
        full_df.filter(partial_grid.contains(full_df.tick)),
    )


def reference_rate(points, eval_time):
    window_points = [
        (Fraction(ts), Fraction(value))
        for ts, value in points
        if eval_time - 300 <= ts <= eval_time
    ]
    if len(window_points) < 2:
        return None
    (first_ts, first_value), (last_ts, last_value) = window_points[0], window_points[-1]
    increase = (
        last_value
        - first_value
        + sum(
            previous
            for (_, previous), (_, current) in pairwise(window_points)
            if current < previous
        )
    )
    avg_interval = (last_ts - first_ts) / (len(window_points) - 1)
    start_extrapolation, end_extrapolation = (
        avg_interval / 2 if boundary_gap * 10 >= avg_interval * 11 else boundary_gap
        for boundary_gap in (first_ts - eval_time + 300, eval_time - last_ts)
    )
    if increase > 0:
        start_extrapolation = min(
            start_extrapolation, (last_ts - first_ts) * first_value / increase
        )
    return float(
        increase
        * (last_ts - first_ts + start_extrapolation + end_extrapolation)
        / (last_ts - first_ts)
        / 300
    )


def test_rate_is_unaffected_by_large_values_before_its_window(spark):
    rng, counters = Random(0), {}
    for case in range(40):
        times = sorted(rng.sample(range(2700, 4200, 5), 60))
        counters[str(case)] = [
            (ts, rng.choice([ts / 7] * 30 + [0.0, 3.0, 1e15, 1.8e19])) for ts in times
        ]
    points = [
        ({"case": case}, *point)
        for case, case_points in counters.items()
        for point in case_points
    ]
    rates_df = vectors.with_labels(
        series.rate(samples(spark, points), Grid(timestamp_at(4500))), "case"
    )
    reference_rates = {
        (case, timestamp_at(t)): reference_rate(counters[case], t)
        for case in counters
        for t in range(2700, 4501, 15)
    }
    expected = {
        key: value for key, value in reference_rates.items() if value is not None
    }
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(rates_df, "case", "tick", "value")
    } == pytest.approx(expected)


def test_container_memory_includes_only_valid_container_ids(spark):
    valid_id = "/docker/0123456789abcdef"
    cgroup_ids = [
        valid_id,
        f"{valid_id}/child",
        "/",
        "/docker/abc",
        "/docker/0123456789ABC",
    ]
    memory_df = samples(
        spark,
        [({"id": cgroup_id}, 0, 1) for cgroup_id in cgroup_ids],
        "container_memory_usage_bytes",
    )
    assert collect_sorted_rows(
        panels.container_memory(memory_df, Grid(timestamp_at(0))), "short_id"
    ) == [("0123456789ab",)]


def test_label_patterns_are_anchored_and_missing_labels_are_empty(spark):
    interfaces_df = samples(
        spark,
        [({"interface": name}, 0, 1) for name in ("eth0", "flow0", "lo", "dummy0", "")],
    )
    interfaces_df = vectors.with_labels(interfaces_df, "interface")
    virtual_df = series.match_label(interfaces_df, "interface", "lo|.*dummy.*")
    assert collect_sorted_rows(virtual_df, "interface") == [("dummy0",), ("lo",)]
    assert series.exclude_label(interfaces_df, "interface", "lo|.*dummy.*").count() == 3
    assert collect_sorted_rows(
        series.select_series(interfaces_df, "m_total", interface=""), "label_text"
    ) == [("",)]


def test_label_replace_leaves_unmatched_rows_unchanged(spark):
    samples_df = samples(
        spark,
        [({"id": "a-1"}, 0, 1), ({"id": "xa-2", "number": "9"}, 0, 2), ({}, 0, 3)],
    )
    replaced_df = vectors.label_replace(samples_df, "number", "n$1", "id", "a-(.)")
    assert collect_sorted_rows(replaced_df, "number", "value") == [
        ("", 3),
        ("9", 2),
        ("n1", 1),
    ]


def test_vector_matching(spark):
    left_df = create_vector_df(spark, [("a", 0, 6.0), ("a", 1, 1.0), ("b", 0, 2.0)])
    right_df = create_vector_df(spark, [("a", 0, 3.0), ("a", 1, 0.0), ("b", 1, 2.0)])
    assert collect_sorted_rows(
        vectors.divide_series(left_df, right_df, series.TARGET_KEYS), "value"
    ) == [(2,), (math.inf,)]
    assert collect_sorted_rows(
        vectors.and_series(left_df, right_df, series.TARGET_KEYS), "value"
    ) == [(1,), (6,)]
    assert collect_sorted_rows(vectors.sum_series(left_df)) == [
        ("job", tick(0), 8),
        ("job", tick(1), 1),
    ]


def test_nan_has_null_band_fails_comparisons_and_is_skipped_by_last_not_null(spark):
    values_df = create_vector_df(
        spark, [("a", 0, 0.4), ("a", 1, 0.5), ("a", 2, 1.0), ("a", 3, math.nan)]
    )
    bands_df = vectors.threshold_bands(values_df, panels.LATENCY_BANDS)
    assert [band for _, band in collect_sorted_rows(bands_df, "tick", "band")] == [
        "green",
        "yellow",
        "red",
        None,
    ]
    assert [
        flag
        for *_, flag in collect_sorted_rows(vectors.compare_bool(values_df, ">", 0.4))
    ] == [0, 1, 1, 0]
    assert collect_sorted_rows(
        vectors.compare_filter(values_df, ">", 0.5), "value"
    ) == [(1,)]
    assert collect_sorted_rows(
        vectors.last_not_null(values_df, series.TARGET_KEYS), "tick"
    ) == [(tick(2),)]


def test_max_over_time_continues_through_gaps(spark):
    values_df = create_vector_df(spark, [("a", 0, 5.0), ("a", 2, 1.0), ("a", 8, 0.5)])
    maxima_df = series.max_over_time(
        values_df, series.TARGET_KEYS, Grid(tick(9)), MINUTE
    )
    expected = {0: 5, 1: 5, 2: 5, 3: 5, 4: 5, 5: 1, 6: 1, 8: 0.5, 9: 0.5}
    assert collect_sorted_rows(maxima_df, "tick", "value") == [
        (tick(tick_index), value) for tick_index, value in expected.items()
    ]
