"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from hoopmart.queries.statements import load_statement


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(load_statement(name)).to_arrow_table()


def assert_matches_reference_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    expected = run_reference_sql(name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_value(value) for value in row.values()] for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return (
        round(value.timestamp() * 1_000_000) if isinstance(value, datetime) else value
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
