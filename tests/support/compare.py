"""Helpers for comparing results with a floating-point tolerance, ignoring row order."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from adhorizon.definitions import build_sql_query
from adhorizon.sources.platforms import PLATFORMS


def records(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def index_by_key(rows: DataFrame | Iterable[dict], *key_cols: str) -> dict:
    """Index rows by the key columns, asserting that the key is unique."""
    collected_rows = records(rows)
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in collected_rows
    }
    assert len(rows_by_key) == len(collected_rows), f"{key_cols} is not a key"
    return rows_by_key


def group_by_key(rows: Iterable[dict], *key_cols: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_cols), []).append(row)
    return groups


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def _contains_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_float, value))
    )


def assert_rows_match(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    non_float_cols = [
        name
        for name in actual[0]
        if not any(_contains_float(row[name]) for row in actual)
    ]

    def sort_key(row: dict) -> list[str]:
        return [str(row[name]) for name in non_float_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


class SqlResults:
    """Evaluate the SQL definitions with DuckDB over the platform exports in a directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.rows = cache(self._evaluate)

    def _evaluate(self, name: str, where: str = "true") -> list[dict]:
        """Run the named query on raw rows matching ``where``, in which ``{date}`` is a placeholder for the report date."""
        with duckdb.connect() as connection:
            for platform in PLATFORMS:
                condition = where.format(
                    date=f"TRY_CAST({platform.roles['date']} AS DATE)"
                )
                path = Path(platform.path(self.data_dir))
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {platform.table} AS FROM '{files}' WHERE {condition}"
                )
            result = connection.sql(build_sql_query(name))
            return [
                dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
            ]
