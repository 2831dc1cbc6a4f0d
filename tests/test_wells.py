"""Tests for the well catalog, request validation and forecasts, using three valid wells.

The production values for `north` match the service's known forecast. All other data is synthetic.
"""

import json
from datetime import date

import pytest

from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    create_input_df,
    collect_sorted_rows,
    run_reference_sql,
    write_input,
)
from wellwatch.plans.wells import activity, catalog, forecasts, jobs, outlook, requests

WELLS = [
    ("north", "North", "2018-09-10", None, 180.0, 0.15),
    ("south", "South", "2022-02-14", "", 96.5, 0.21),
    ("west", "West", "2017-08-08", "2026-04-30", 64.0, 0.08),
    ("broken", "Broken", "08/08/2017", None, 1.0, 0.0),
]


@pytest.fixture(scope="module")
def wells(spark):
    return catalog.well_catalog(create_input_df(spark, "wells", WELLS))


def make_request_rows(request_params):
    return [
        (request_id, timestamp_at(0), timestamp_at(0), *params)
        for request_id, params in enumerate(request_params)
    ]


def collect_outcomes(validated_df):
    return [
        row[1:]
        for row in collect_sorted_rows(
            validated_df, "request_id", "status_code", "detail"
        )
    ]


def collect_forecast(spark, wells, *params):
    requests_df = create_input_df(
        spark, "forecast_requests", make_request_rows([(True, *params)])
    )
    forecast_df = forecasts.forecast(
        requests.validate_forecast_requests(requests_df, wells)
    )
    return [prod for _, prod in collect_sorted_rows(forecast_df, "prod_date", "prod")]


def test_well_requests_report_first_validation_error(spark):
    cases = {
        (None, "2026-03-15"): (403, "No se pudo validar la API Key"),
        (False, None): (403, "No se pudo validar la API Key"),
        (True, None): (422, "date_query"),
        (True, "15-03-2026"): (
            400,
            "Formato de fecha inválido en date_query. Use YYYY-MM-DD",
        ),
        (True, "2026-3-5"): (200, None),
    }
    validated_df = requests.validate_well_requests(
        create_input_df(spark, "well_requests", make_request_rows(cases))
    )
    assert collect_outcomes(validated_df) == list(cases.values())


def test_forecast_requests_report_first_validation_error(spark, wells):
    valid_date = "2026-03-15"
    invalid_date = "15-03-2026"
    cases = {
        (False, None, invalid_date, invalid_date): (
            403,
            "No se pudo validar la API Key",
        ),
        (True, "nowhere", invalid_date, None): (422, "date_end"),
        (True, "nowhere", invalid_date, invalid_date): (
            404,
            "No existe el pozo nowhere",
        ),
        (True, "North", valid_date, valid_date): (404, "No existe el pozo North"),
        (True, "broken", valid_date, valid_date): (404, "No existe el pozo broken"),
        (True, "north", invalid_date, invalid_date): (
            400,
            "Formato de fecha inválido en date_start. Use YYYY-MM-DD",
        ),
        (True, "north", valid_date, ""): (
            400,
            "Formato de fecha inválido en date_end. Use YYYY-MM-DD",
        ),
        (True, "north", "2026-03-20", valid_date): (
            400,
            "La fecha de inicio no puede ser posterior a la fecha de fin",
        ),
        (True, "north", valid_date, valid_date): (200, None),
    }
    requests_df = create_input_df(spark, "forecast_requests", make_request_rows(cases))
    validated_df = requests.validate_forecast_requests(requests_df, wells)
    assert collect_outcomes(validated_df) == list(cases.values())


def test_active_period_bounds_are_inclusive(spark, wells):
    expected_by_date = {
        "2017-08-07": [],
        "2017-08-08": ["west"],
        "2026-04-30": ["north", "south", "west"],
        "2026-05-01": ["north", "south"],
        "2026-5-1": ["north", "south"],
        "2027-02-30": [],
    }
    requests_df = create_input_df(
        spark,
        "well_requests",
        make_request_rows((True, day) for day in expected_by_date),
    )
    validated_df = requests.validate_well_requests(requests_df)
    active_df = activity.active_wells_by_date(validated_df, wells).join(
        validated_df, "query_date"
    )
    expected = [
        (request_id, well_id)
        for request_id, well_ids in enumerate(expected_by_date.values())
        for well_id in well_ids
    ]
    assert collect_sorted_rows(active_df, "request_id", "id_well") == expected


def test_production_declines_from_first_requested_day(spark, wells):
    assert collect_forecast(spark, wells, "north", "2026-03-15", "2026-03-17") == [
        180.0,
        179.85,
        179.7,
    ]
    assert collect_forecast(spark, wells, "north", "2026-03-17", "2026-03-17") == [
        180.0
    ]


def test_forecast_includes_inactive_wells(spark, wells):
    assert collect_forecast(spark, wells, "west", "2027-01-01", "2027-01-02") == [
        64.0,
        63.92,
    ]


def test_forecast_includes_zero_production_days(spark, wells):
    daily_production = collect_forecast(
        spark, wells, "north", "2026-03-15", "2029-06-28"
    )
    assert len(daily_production) == 1202
    assert daily_production[-3:] == [0.15, 0.0, 0.0]


def test_outlook_rejects_reversed_date_range(wells):
    with pytest.raises(ValueError, match="after"):
        outlook.field_outlook(wells, date(2027, 1, 1), date(2026, 1, 1))


def test_quarantine_preserves_raw_values_and_is_overwritten_on_rerun(spark, tmp_path):
    input_dir = write_input(tmp_path, "wells", WELLS)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        jobs.load_well_catalog(spark, input_dir, output_dir)
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_wells")
    assert collect_sorted_rows(rejected_df, "active_from", "reject_reason") == [
        ("08/08/2017", "active_from")
    ]
    assert spark.read.parquet(f"{output_dir}/catalog").count() == 3


def test_well_lists_deduplicate_query_dates(spark, tmp_path):
    write_input(tmp_path, "wells", WELLS)
    request_rows = make_request_rows(
        [(True, "2017-8-8"), (True, "2017-08-08"), (False, "2026-03-15")]
    )
    input_dir = write_input(tmp_path, "well_requests", request_rows * 2)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        jobs.answer_well_requests(spark, input_dir, output_dir)
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/well_lists")) == [
        (date(2017, 8, 8), "west", "West")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_well_requests"), "status_code"
    ) == [(403,)]


def test_writes_one_json_document_per_accepted_request(spark, tmp_path):
    write_input(tmp_path, "wells", WELLS)
    request_rows = make_request_rows(
        [
            (True, "north", "2026-3-5", "2026-3-6"),
            (True, "nowhere", "2026-3-5", "2026-3-6"),
        ]
    )
    input_dir = write_input(tmp_path, "forecast_requests", request_rows * 2)
    output_dir = tmp_path / "out"
    for _ in range(2):
        jobs.answer_forecast_requests(spark, input_dir, str(output_dir))
    lines = [
        line
        for part_file in output_dir.glob("forecasts/*.json")
        for line in part_file.read_text().splitlines()
    ]
    points = [
        {"date": "2026-03-05", "prod": 180.0},
        {"date": "2026-03-06", "prod": 179.85},
    ]
    assert list(map(json.loads, lines)) == [
        {"request_id": 0, "id_well": "north", "data": points}
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_forecast_requests"), "status_code"
    ) == [(404,)]


def test_late_arriving_upsert_does_not_restore_deleted_well(spark, tmp_path):
    delete = (
        2,
        timestamp_at(20),
        timestamp_at(20),
        "delete",
        "north",
        None,
        None,
        None,
        None,
        None,
    )
    late_upsert = (1, timestamp_at(10), timestamp_at(9000), "upsert", *WELLS[0])
    invalid_update = (3, timestamp_at(30), timestamp_at(30), "truncate", *WELLS[1])
    output_dir = str(tmp_path / "out")
    for day, updates in enumerate(
        ([delete, invalid_update], [late_upsert, invalid_update])
    ):
        write_input(tmp_path / str(day), "wells", WELLS)
        input_dir = write_input(tmp_path / str(day), "well_updates", updates)
        merged_df = jobs.merge_well_updates(spark, input_dir, output_dir, loads=1)
        assert collect_sorted_rows(merged_df, "id_well") == [("south",), ("west",)]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_well_updates")
    assert collect_sorted_rows(rejected_df, "update_id", "reject_reason") == [(3, "op")]


def test_merge_well_readings_is_idempotent(spark, awkward_tables, tmp_path):
    for num_loads in (2, 1):
        merged_df = jobs.merge_well_readings(
            spark, awkward_tables, str(tmp_path), num_loads
        )
        assert_same_rows(
            merged_df, run_reference_sql("merge_well_readings", awkward_tables)
        )
