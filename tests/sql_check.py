"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance because summation order can differ."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row}\nexpected\n{expected_row}"


def _sort_key(row: dict) -> list:
    non_float_key = [
        (value is None, str(value))
        for value in row.values()
        if not isinstance(value, float)
    ]
    return [
        non_float_key,
        [value for value in row.values() if isinstance(value, float)],
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)
