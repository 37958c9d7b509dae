"""Helpers for running reference SQL in DuckDB over Parquet inputs and comparing the result with a DataFrame."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `input_dir`."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_rows(input_dir: str | Path, query: str) -> list[tuple]:
    """Run `query` against the tables in `input_dir` and return all rows."""
    return connect_duckdb(input_dir).execute(query).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, input_dir: str | Path, query: str, may_be_empty: bool = True
) -> None:
    """Assert that `actual_df` has the same column names, types and rows as the result of `query`."""
    duckdb_dtypes = (
        (name, dtype.lower())
        for name, dtype, *_ in fetch_rows(input_dir, f"DESCRIBE {query}")
    )
    expected_dtypes = [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    expected = fetch_rows(input_dir, query)
    assert expected or may_be_empty, "the inputs give the comparison nothing to compare"
    assert_same_rows(actual_df, expected)


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doubles = [
            (math.isnan(value), value if value == value else 0)
            for value in row
            if type(value) is float
        ]
        return [
            (value is None, value) if type(value) is not float else (False,)
            for value in row
        ], doubles

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
