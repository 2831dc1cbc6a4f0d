"""Tests that rerunning a job on the same output adds to the stored data without corrupting it."""

from tests.support.tables import timestamp_at, collect_sorted_rows
from wellwatch.plans.wells.jobs import merge_well_updates
from wellwatch.sources.merged import NUM_BUCKETS_CONFIG_KEY


def sample(offset_s, instance="m1:80", delay_s=1):
    return (
        "up",
        "api",
        instance,
        {},
        timestamp_at(offset_s),
        timestamp_at(offset_s + delay_s),
        1.0,
    )


def make_request_row(request_id, duration_s):
    return (
        request_id,
        timestamp_at(request_id),
        timestamp_at(request_id),
        "api",
        "m1:80",
        "/a",
        "GET",
        200,
        duration_s,
    )


def test_existing_table_keeps_bucket_count_when_config_changes(
    spark, small_tables, tmp_path
):
    spark.conf.set(NUM_BUCKETS_CONFIG_KEY, "3")
    try:
        first_run_rows = collect_sorted_rows(
            merge_well_updates(spark, small_tables, str(tmp_path), loads=1), "id_well"
        )
    finally:
        spark.conf.unset(NUM_BUCKETS_CONFIG_KEY)
    assert (
        collect_sorted_rows(
            merge_well_updates(spark, small_tables, str(tmp_path), loads=1), "id_well"
        )
        == first_run_rows
    )
