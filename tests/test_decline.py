"""Tests that validate the decline models against brute-force search and held-out readings."""

from itertools import combinations
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from wellwatch.plans.decline import curves, jobs, prediction, profiles, queries

HISTORIES = st.lists(
    st.tuples(
        st.integers(1, 60),
        st.sampled_from([0.01, 5.0, 5.0, 1e6]) | st.floats(0.01, 5000),
    ),
    min_size=3,
    max_size=35,
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def history_to_arrays(history):
    days, prod = np.array(history, dtype=float).T
    return days.cumsum() - days[0], prod


def least_absolute_error(days, prod):
    """Return the minimum absolute error of any line.

    An optimal line through two of the points always exists, so checking every pair is sufficient.
    """
    first, second = np.array(list(combinations(range(len(days)), 2))).T
    slopes = (prod[second] - prod[first]) / (days[second] - days[first])
    lines = prod[first, None] + slopes[:, None] * (days - days[first, None])
    return np.abs(lines - prod).sum(axis=1).min()


def log_decline(days, decline, shape):
    return np.log1p(shape * decline * days) / shape if shape else decline * days


def grid_search_min_log_error(days, prod):
    declines = np.append(np.geomspace(1e-6, 1, 400), 0)[:, None]
    shapes = (0, 0.001, 0.01, *np.linspace(0.05, 1, 20))
    variances = [
        (np.log(prod) + log_decline(days, declines, shape)).var(axis=1)
        for shape in shapes
    ]
    return np.min(variances) * len(days)


def assert_optimal_line_fit(days, prod, base, decline, error):
    assert error == pytest.approx(np.abs(prod - base + days * decline).sum(), abs=1e-6)
    assert error <= least_absolute_error(days, prod) * (1 + 1e-6) + 1e-6


def assert_optimal_curve_fit(days, prod, initial, decline, shape, error):
    assert initial > 0 and 0 <= decline <= 1 and 0 <= shape <= 1
    residuals = np.log(prod / initial) + log_decline(days, decline, shape)
    assert error == pytest.approx((residuals**2).sum(), abs=1e-9)
    assert error <= grid_search_min_log_error(days, prod) * (1 + 1e-5) + 1e-9


def iter_production_histories(input_dir):
    readings = run_reference_sql("merge_well_readings", input_dir).to_pandas()
    producing = readings[readings["quality"] == "producing"].sort_values("prod_date")
    for id_well, rows in producing.groupby("id_well"):
        days = np.array(
            [(day - rows["prod_date"].iloc[0]).days for day in rows["prod_date"]],
            dtype=float,
        )
        yield id_well, days, rows["prod"].to_numpy()


@DETERMINISTIC_SETTINGS
@given(HISTORIES)
def test_lad_fit_minimizes_absolute_error(history):
    days, prod = history_to_arrays(history)
    assert_optimal_line_fit(days, prod, *curves.fit_lad_line(days, prod))


@DETERMINISTIC_SETTINGS
@given(HISTORIES)
def test_hyperbolic_fit_minimizes_log_error(history):
    days, prod = history_to_arrays(history)
    assert_optimal_curve_fit(days, prod, *curves.fit_hyperbolic_curve(days, prod))


@pytest.mark.parametrize(
    "parameters", [(200, 0.01, 0.5), (50, 0.002, 0), (900, 0.3, 1), (7, 0, 0)]
)
def test_recovers_parameters_of_noiseless_curve(parameters):
    initial, decline, shape = parameters
    days = np.arange(200.0)
    fitted = curves.fit_hyperbolic_curve(
        days, initial * np.exp(-log_decline(days, decline, shape))
    )
    assert fitted == pytest.approx((*parameters, 0), rel=1e-3, abs=1e-7)


@pytest.mark.parametrize(
    ("query", "min_days", "check"),
    [
        (queries.robust_decline_fit, 3, assert_optimal_line_fit),
        (queries.fit_hyperbolic_decline, 30, assert_optimal_curve_fit),
    ],
)
def test_fits_every_well_with_enough_producing_days(
    spark, awkward_tables, query, min_days, check
):
    fits_by_well = {
        id_well: rest for id_well, _, *rest in query(spark, awkward_tables).collect()
    }
    for id_well, days, prod in iter_production_histories(awkward_tables):
        if len(days) >= min_days:
            n_days, *parameters = fits_by_well.pop(id_well)
            assert n_days == len(days)
            check(days, prod, *parameters)
    assert not fits_by_well


def test_predictions_beat_baseline_and_are_reproducible_from_saved_model(
    spark, recorded_tables, tmp_path
):
    predictions_df = jobs.predict_well_production(spark, recorded_tables, str(tmp_path))
    scored_rows = predictions_df.filter("actual IS NOT NULL").collect()
    errors = {
        name: median(abs(row[name] - row.actual) / row.actual for row in scored_rows)
        for name in ("predicted", "baseline")
    }
    assert errors["predicted"] < 0.75 * errors["baseline"]

    first_day = predictions_df.select(F.min("prod_date")).first()[0]
    reproduced_df = prediction.predict(
        spark.read.parquet(f"{tmp_path}/production_model"), first_day, 30
    )
    assert_same_rows(reproduced_df, predictions_df.drop("actual"))


def test_held_out_days_do_not_leak_into_predictions(spark, awkward_tables, tmp_path):
    predictions_df = jobs.predict_well_production(spark, awkward_tables).drop("actual")
    is_held_out = (
        F.col("prod_date") >= predictions_df.select(F.min("prod_date")).first()[0]
    )
    raw_df = spark.read.parquet(f"{awkward_tables}/well_readings.parquet")
    modified_df = raw_df.withColumn(
        "prod", F.when(is_held_out, 1.0).otherwise(F.col("prod"))
    )
    modified_df.write.parquet(f"{tmp_path}/well_readings.parquet")
    assert collect_sorted_rows(
        jobs.predict_well_production(spark, str(tmp_path)).drop("actual")
    ) == collect_sorted_rows(predictions_df)
    days_per_well_df = (
        predictions_df.filter("predicted >= 0").groupBy("id_well").count()
    )
    assert {count for _, count in days_per_well_df.collect()} == {30}


@pytest.mark.parametrize("tables", ["recorded_tables", "awkward_tables"])
def test_clustering_converges_and_is_deterministic(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = {}
    for id_well, days, prod in iter_production_histories(input_dir):
        periods = [prod[days // 30 == period] for period in range(6)]
        if all(map(len, periods)):
            expected[id_well] = [
                period.mean() / periods[0].mean() for period in periods[1:]
            ]

    clustered_rows = collect_sorted_rows(
        queries.cluster_decline_profiles(spark, input_dir)
    )
    well_ids, well_profiles, clusters, centroids = map(np.array, zip(*clustered_rows))
    assert list(well_ids) == sorted(expected)
    np.testing.assert_allclose(
        well_profiles, [expected[id_well] for id_well in well_ids], rtol=1e-9
    )
    assert set(clusters) == {0, 1, 2, 3}
    means = np.array(
        [well_profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    np.testing.assert_allclose(centroids, means[clusters])
    distances = np.linalg.norm(well_profiles[:, None] - means, axis=2)
    assert np.all(
        distances[np.arange(len(well_ids)), clusters] <= distances.min(axis=1) + 0.001
    )
    rerun_df = queries.cluster_decline_profiles(spark, input_dir)
    assert collect_sorted_rows(rerun_df, "id_well", "cluster_id") == list(
        zip(well_ids, clusters)
    )


@pytest.mark.parametrize(
    "levels", [[1, 1, 1], [1, 1, 2, 3], [1, 1.000001, 1.000002, 9000] + [1] * 50]
)
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, levels):
    rows = [(str(number), [float(level)] * 5) for number, level in enumerate(levels)]
    profiles_df = spark.createDataFrame(rows, "id_well string, profile array<double>")
    clustered_df = profiles.cluster_profiles(profiles_df)
    assignments_df = clustered_df.select("cluster_id", "profile").distinct()
    assert sorted(cluster for cluster, _ in assignments_df.collect()) == list(
        range(len(set(levels)))
    )
