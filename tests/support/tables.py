"""Helpers for building small input tables and comparing actual and expected results."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wellwatch import statements
from wellwatch.sources.inputs import SCHEMAS

BASE_TIME = datetime(2026, 4, 7, 23, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`, which is one hour before midnight UTC."""
    return BASE_TIME + timedelta(seconds=seconds)


def tick(number: int) -> datetime:
    """Return the timestamp of the given 15-second tick, counted from `BASE_TIME`."""
    return timestamp_at(15 * number)


def create_input_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name])
        for column, type_name in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the given raw table."""
    return spark.createDataFrame(create_input_arrow_table(table_name, rows))


def write_input(input_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Append `rows` to a raw table as a new Parquet file and return the input directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_input_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(input_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with timestamps in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    return [tuple(row.values()) for row in _sort_table(table).to_pylist()]


def run_reference_sql(query_name: str, input_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
            else:
                connection.register(
                    table_name, create_input_arrow_table(table_name, [])
                )
        return connection.sql(statements.compose_query(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all scalar columns, using doubles only as tiebreakers because they may have rounding error."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return (
        table.sort_by([(field.name, "ascending") for field in scalar_fields])
        if scalar_fields
        else table
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(expected.type):
        for field in expected.type:
            _assert_same_values(
                actual.field(field.name),
                expected.field(field.name),
                f"{name}.{field.name}",
            )
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} instead of {expected.type}"
        actual_values, expected_values = (
            array.drop_null().to_numpy(zero_copy_only=False)
            for array in (actual, expected)
        )
        if pa.types.is_floating(expected.type):
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
