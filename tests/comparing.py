"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math
import tomllib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gridhouse import crosscheck

# Slightly above 1e-9, because correlations are rounded to nine decimal places.
_ABSOLUTE_TOLERANCE = 1.1e-9

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def assert_declared_columns(df: DataFrame, query: str) -> None:
    """Assert that a query's column names, types and order match ``RESULT_COLUMNS``."""
    assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
        RESULT_COLUMNS[query].split()
    )


def connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each raw table in a folder."""
    connection = duckdb.connect()
    for path in Path(raw_dir).glob("raw_*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def expected_rows(raw_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB and return its rows. The SQL may select from the cross-check queries."""
    return connect_duckdb(raw_dir).sql(crosscheck.expand_sql(sql)).fetchall()


def assert_matches_sql(df: DataFrame, raw_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a self-contained DuckDB query."""
    expected = connect_duckdb(raw_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    rounded = [
        (1, round(value, 6)) if isinstance(value, float) else (0,) for value in row
    ]
    return exact, rounded


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=_ABSOLUTE_TOLERANCE)
    return found == wanted
