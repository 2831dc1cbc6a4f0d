"""Tests for output tables: batch upserts and recovery from interrupted writes."""

import shutil
from types import SimpleNamespace

import pytest

from tests.support.tables import assert_same_rows, collect_sorted_rows
from wellwatch.operators.frames import union_all
from wellwatch.sources import workspace
from wellwatch.sources.inputs import read_input, split_into_batches
from wellwatch.sources.merged import ConflictSink, MergeOnReadTable, UpsertTable
from wellwatch.sources.tables import Table

SCHEMA = "key int, version int, value double, part string"
INPUT_BATCHES = [
    [(1, 1, 1.0, "a"), (1, 1, 1.0, "a"), (2, 5, None, "")],
    [(1, 2, 7.0, "a"), (3, 1, 3.0, "a")],
    [(2, 4, 9.0, ""), (4, 1, 4.0, "c")],
]
EXPECTED_MERGED_ROWS = [
    (1, 2, 7.0, "a"),
    (2, 5, None, ""),
    (3, 1, 3.0, "a"),
    (4, 1, 4.0, "c"),
]


@pytest.fixture
def loads(spark):
    return [spark.createDataFrame(rows, SCHEMA) for rows in INPUT_BATCHES]


@pytest.fixture
def merged(tmp_path):
    conflict_sink = ConflictSink(
        "value", Table(f"{tmp_path}/losers", ["part"], free_text="part")
    )
    table = Table(f"{tmp_path}/table", ["part"], free_text="part")
    return UpsertTable(table, ["key"], ["version"], conflict_sink)


@pytest.fixture
def corrected(spark, tmp_path):
    table = MergeOnReadTable(Table(f"{tmp_path}/table", ["part"]), ["key"], ["version"])
    table.merge(create_versioned_df(spark, dict.fromkeys(range(50), 1)))
    return table


def create_versioned_df(spark, versions_by_key):
    rows = [
        (key, version, 0.0, "ab"[key % 2]) for key, version in versions_by_key.items()
    ]
    return spark.createDataFrame(rows, SCHEMA)


def get_updated_versions(df):
    assert collect_sorted_rows(df, "key") == [(key,) for key in range(50)]
    return dict(collect_sorted_rows(df.filter("version != 1"), "key", "version"))


def list_data_files(root_dir):
    return set(root_dir.glob("*/part=*/*.parquet"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_upsert_is_independent_of_batch_order(spark, merged, loads, tmp_path, order):
    assert (
        collect_sorted_rows(merged.merge_all([loads[index] for index in order]))
        == EXPECTED_MERGED_ROWS
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/losers"), "key", "value"
    ) == [(1, 1.0), (2, 9.0)]


def test_unsafe_partition_values_share_fallback_partition_and_survive_rewrite(
    spark, merged
):
    partition_values = ["", "x" * 300, "año/🛢", "__HIVE_DEFAULT_PARTITION__", "_other"]
    rows = [
        (key, 1, 0.0, partition_value)
        for key, partition_value in enumerate(partition_values)
    ]
    updated_row = (0, 2, 0.0, "")
    result_df = merged.merge_all(
        [spark.createDataFrame(batch, SCHEMA) for batch in (rows, [updated_row])]
    )
    assert collect_sorted_rows(result_df) == [updated_row, *rows[1:]]


def test_replaying_batches_leaves_data_files_unchanged(merged, loads, tmp_path):
    merged.merge_all(loads)
    files_before = list_data_files(tmp_path)
    merged.merge(union_all(loads))
    assert list_data_files(tmp_path) == files_before


def test_only_partitions_with_superseded_rows_are_rewritten(merged, loads, tmp_path):
    merged.merge(loads[0])
    files_before = list_data_files(tmp_path)
    merged.merge(union_all(loads[1:]))
    assert {path.parent.name for path in files_before - list_data_files(tmp_path)} == {
        "part=a"
    }
    assert not list(tmp_path.glob("table/_rewrites/*/"))


def test_interrupted_partition_rewrite_loses_no_data(
    spark, merged, loads, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "table" / "part=a")
        raise InterruptedError

    unchanged_row = (5, 1, 5.0, "a")
    merged.merge(loads[0].unionByName(spark.createDataFrame([unchanged_row], SCHEMA)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
        merged.merge(loads[1])
    assert collect_sorted_rows(merged.merge_all(loads[1:])) == [
        *EXPECTED_MERGED_ROWS,
        unchanged_row,
    ]


def test_uncommitted_files_from_killed_append_are_ignored(merged, loads, tmp_path):
    merged.merge_all(loads)
    uncommitted_dir = (
        tmp_path / "table" / "_temporary" / "0" / "task_202601010000_0001_m_000000"
    )
    uncommitted_dir.mkdir(parents=True)
    (tmp_path / "table" / "part=c").rename(uncommitted_dir / "part=c")
    assert collect_sorted_rows(merged.merge_all(loads[2:])) == EXPECTED_MERGED_ROWS


def test_corrections_leave_base_files_unchanged_until_compaction_threshold(
    spark, corrected, tmp_path
):
    files_before = list_data_files(tmp_path)
    small_batches = [
        create_versioned_df(spark, batch)
        for batch in ({0: 3, 1: 2}, {0: 2, 1: 4, 2: 0}, {0: 3, 1: 2})
    ]
    assert get_updated_versions(corrected.merge_all(small_batches)) == {0: 3, 1: 4}
    assert list_data_files(tmp_path) == files_before
    assert spark.read.parquet(f"{tmp_path}/table_corrections").count() == 3

    corrected.merge(create_versioned_df(spark, {5: 2, 6: 2, 7: 1}))
    base_df = spark.read.parquet(corrected.table.path)
    assert (
        get_updated_versions(base_df)
        == get_updated_versions(corrected.read(spark))
        == {0: 3, 1: 4, 5: 2, 6: 2}
    )


def test_interrupted_compaction_loses_no_data(spark, corrected, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "table" / "part=a")
        raise InterruptedError

    updates = dict.fromkeys(range(6), 2)
    corrected.merge(create_versioned_df(spark, {8: 2}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
        corrected.merge(create_versioned_df(spark, updates))
    assert get_updated_versions(
        corrected.merge_all([create_versioned_df(spark, updates)])
    ) == {**updates, 8: 2}


def test_base_table_gets_inserts_immediately_and_corrections_on_compaction(
    spark, corrected
):
    def collect_base_table_changes():
        return collect_sorted_rows(
            spark.read.parquet(corrected.table.path).filter("version > 1"),
            "key",
            "version",
        )

    corrected.merge(create_versioned_df(spark, {0: 2, 99: 2}))
    assert collect_base_table_changes() == [(99, 2)]
    corrected.fold(spark)
    assert collect_base_table_changes() == [(0, 2), (99, 2)]


def test_ensure_does_not_recompute_completed_version(spark, loads, tmp_path):
    table = Table(f"{tmp_path}/table", ["part"], free_text="part")
    table.ensure(spark, "one", lambda: loads[1])
    assert (
        collect_sorted_rows(
            table.ensure(spark, "one", lambda: pytest.fail("computed again"))
        )
        == INPUT_BATCHES[1]
    )
    assert (
        collect_sorted_rows(table.ensure(spark, "two", lambda: loads[2]))
        == INPUT_BATCHES[2]
    )


def test_replace_does_not_overwrite_unmanaged_directory(loads, tmp_path):
    notes_path = tmp_path / "table" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        Table(str(notes_path.parent)).replace(loads[0])
    assert notes_path.read_text() == "keep"


def test_replace_rejects_schema_mismatch(merged, loads):
    merged.merge(loads[0])
    with pytest.raises(FileExistsError):
        merged.table.replace(loads[1].drop("version"))


def test_batches_are_ordered_disjoint_and_cover_input(spark, awkward_tables):
    input_df = read_input(spark, awkward_tables, "request_log")
    batches = split_into_batches(input_df, 4)
    time_ranges = [
        batch.selectExpr("min(received_at)", "max(received_at)").first()
        for batch in batches
    ]
    bounds = [bound for time_range in time_ranges for bound in time_range]
    assert len(batches) == 4
    assert bounds == sorted(set(bounds))
    assert_same_rows(union_all(batches), input_df)


def test_shared_dir_must_be_configured_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_CONFIG_KEY):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))
