"""Comparing results with expected rows or with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.plans import sql

DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def duckdb_over(source_dir: str):
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sql_rows(source_dir: str, name: str) -> list[dict]:
    result = duckdb_over(source_dir).sql(sql.statement(name))
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, source_dir: str, name: str) -> None:
    """The same column names, types and rows as the named statement gives."""
    expected = duckdb_over(source_dir).sql(sql.statement(name))
    types = [
        DUCKDB_TYPES.get(str(kind).lower(), str(kind).lower())
        for kind in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows(actual, expected.fetchall())


def assert_rows(
    actual: DataFrame,
    expected: Iterable[tuple | dict],
    rel: float = 1e-9,
    near: float = 1e-12,
) -> None:
    """The same rows in any order. Floats may differ by the tolerances; a dict may have more columns than needed."""
    columns = actual.columns
    wanted = (
        tuple(row[name] for name in columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    )
    got = sorted(map(tuple, actual.collect()), key=_order)
    wanted = sorted(wanted, key=_order)
    for got_row, wanted_row in zip(got, wanted, strict=False):
        same = all(
            _same(a, b, rel, near) for a, b in zip(got_row, wanted_row, strict=True)
        )
        assert same, f"{columns}\n   got {got_row}\nwanted {wanted_row}"
    assert len(got) == len(wanted), f"got {len(got)} rows, wanted {len(wanted)}"


def _order(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]


def _same(a, b, rel: float, near: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=near)
    return a == b
