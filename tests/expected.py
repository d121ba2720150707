"""Compare a plan's output with the result of its reference SQL query."""

from __future__ import annotations

import importlib
import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from rowtide.plans import AREAS, all_plans


def load_expected_sql() -> dict[str, str]:
    """Return the reference SQL for each plan that has one, keyed by plan name."""
    modules = [importlib.import_module(f"rowtide.plans.{area}_sql") for area in AREAS]
    return {
        name: getattr(module, name.upper())
        for name in all_plans()
        for module in modules
        if hasattr(module, name.upper())
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and comparing floats with a tolerance."""
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        extra_rows = set(actual_rows) - set(expected_rows)
        missing_rows = set(expected_rows) - set(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}\n"
            f"surplus: {ascii(sorted(extra_rows, key=repr)[:3]):.400}\n"
            f"lacking: {ascii(sorted(missing_rows, key=repr)[:3]):.400}"
        )


def _sort_rows(table: pa.Table) -> list[tuple]:
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return int(value) if isinstance(value, Decimal) else value


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
