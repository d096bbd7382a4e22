"""Helpers for comparing a DataFrame with the result of a DuckDB query on the same snapshot."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# JSON columns are parsed before comparison: number formatting may differ, but key order must match.
_JSON_COLUMNS = {"record", "stats_json"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that columns and rows match within float tolerance, ignoring row order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    return actual.num_rows


def close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return close(list(actual.items()), list(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(close, actual, expected))
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    for row in rows:
        row.update({name: json.loads(row[name]) for name in _JSON_COLUMNS & set(row)})
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(rows, key=lambda row: [repr(row[name]) for name in non_float_columns])
