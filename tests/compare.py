"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import contextlib
import io
import math
import os
import re
from pathlib import Path

import duckdb
import pyarrow as pa


def get_test_data_dir(scale_factor):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
        return pa.table(conn.sql(query))


def assert_matches_sql(df, data_dir, query):
    actual = _to_naive_utc(df.toArrow())
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, treating NaNs as equal and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_physical_operators(df):
    """Return the operator names in the physical plan, one per occurrence."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def _to_naive_utc(table):
    naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def _get_column_types(table):
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [repr(value) for value in row]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
