"""Helpers for comparing a job's output with its reference SQL statement, run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dinemart.statements import load_statement

# One row per stored visit and known cuisine of its place.
CUISINE_VISITS_SQL = f"(FROM fct_visits JOIN ({load_statement('known_place_cuisines')}) USING (place_id))"


def run_sql(location: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each table at ``location`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(location: str | Path, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(location, sql))


def assert_matches_statement(
    result: DataFrame, location: str | Path, name: str
) -> None:
    """Assert that ``result`` has the same columns and rows as the named SQL statement, ignoring row order."""
    expected = run_sql(location, load_statement(name))
    assert result.columns == expected.column_names
    assert_same_rows(_to_tuples(result.toArrow()), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _to_tuples(actual.toArrow()) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _plain(value):
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, list | tuple):
        return value
    return tuple(map(_plain, value))


def _sort_key(row: tuple) -> tuple:
    def key(value):
        if isinstance(value, tuple):
            return (1, tuple(map(key, value)))
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(key, row))


def _values_match(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return False
