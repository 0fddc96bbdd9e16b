"""Helpers for comparing Spark results with expected rows or with an equivalent DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.schemas import EXTRACT_COLUMNS

SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def run_duckdb_query(
    query: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query over the extracts in ``data_dir`` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table in EXTRACT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
            )
        relation = connection.sql(query)
        dtypes = [str(dtype).lower() for dtype in relation.types]
        columns = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, dtypes)
        ]
        return columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the DuckDB query in column names, order and types, and in rows (in any order)."""
    expected_dtypes, expected_rows = run_duckdb_query(query, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order. Doubles use a relative tolerance; other values must be equal."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(rows)), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_as_dict(df: DataFrame, key_columns: str, value_columns: str) -> dict:
    """Collect a small DataFrame into a dict. Column names are space-separated, and multiple columns yield tuples."""

    def get_values(row, columns: str):
        values = tuple(row[name] for name in columns.split())
        return values if len(values) > 1 else values[0]

    rows = df.collect()
    values_by_key = {
        get_values(row, key_columns): get_values(row, value_columns) for row in rows
    }
    assert len(values_by_key) == len(rows), f"several rows share their {key_columns}"
    return values_by_key


def _collect_rows(rows: DataFrame | Iterable[Sequence]) -> Iterable[Sequence]:
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs
