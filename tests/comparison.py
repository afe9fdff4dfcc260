"""Helpers for inspecting Spark results and comparing them with DuckDB results."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyhouse.queries.dataset import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection in UTC, with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[column] for row in collect_rows(df, *(order_by or [column]))]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's columns, type families and rows, ignoring row order."""
    _assert_tables_equal(
        df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert actual.dtypes == expected.dtypes
    _assert_tables_equal(actual.toArrow(), expected.toArrow())


def _get_name_and_type_family(field: pa.Field) -> tuple[str, str]:
    """Return a field's name and type, ignoring integer width and decimal precision, which differ between engines."""
    if pa.types.is_decimal(field.type):
        return field.name, f"decimal with {field.type.scale} places"
    return field.name, "integer" if pa.types.is_integer(field.type) else str(field.type)


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert list(map(_get_name_and_type_family, actual.schema)) == list(
        map(_get_name_and_type_family, expected.schema)
    )
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    conn.register("actual", actual)
    conn.register("expected", expected)

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in float_cols
    )
    unexpected, missing = (
        conn.execute(
            f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} ORDER BY ALL LIMIT 3"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}; missing rows: {missing}"

    for name in float_cols:
        actual_values, expected_values = (
            [
                row[0]
                for row in conn.execute(
                    f"SELECT {name} FROM {table} ORDER BY {exact_cols}"
                ).fetchall()
            ]
            for table in ("actual", "expected")
        )
        assert actual_values == [
            None if value is None else pytest.approx(value, rel=1e-9)
            for value in expected_values
        ], name
