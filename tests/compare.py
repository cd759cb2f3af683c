"""Compare a Spark result with what DuckDB computes from the same tables."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from groundswell.sources.inputs import INPUT_SCHEMAS, input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_path(data_dir, name)}'"
        )
    return connection


def query_arrow_table(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[dict]:
    return query_arrow_table(data_dir, query).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, converting timestamps to UTC."""
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as a sorted list of tuples, with nulls first."""
    rows = (
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = query_arrow_table(data_dir, query)
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_table(df.toArrow(), expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a relative tolerance."""
    assert [
        (field.name, _normalize_type_name(field.type)) for field in actual.schema
    ] == [
        (field.name, _normalize_type_name(field.type)) for field in expected.schema
    ], f"{actual.schema}\ndiffers from\n{expected.schema}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, wanted {expected.num_rows}"


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
