"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from adlog.catalog import get_reference_sql
from adlog.dataset import SCHEMAS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load a snapshot's tables into it."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.from_arrow(pq.read_table(f"{folder}/{table_name}.parquet")).create(
            table_name
        )
    return connection


def query_expected_rows(
    connection: duckdb.DuckDBPyConnection, query_name: str
) -> list[tuple]:
    return connection.execute(get_reference_sql(query_name)).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""
    actual, expected = (
        (
            rows_of(result)
            if isinstance(result, DataFrame)
            else sorted(map(tuple, result), key=_row_sort_key)
        )
        for result in (actual, expected)
    )
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    actual_counts, expected_counts = (
        Counter(repr(_round_floats(row)) for row in rows) for rows in (actual, expected)
    )
    unexpected, missing = (
        "\n  ".join(list(diff)[:4])
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\nunexpected:\n  {unexpected}\nmissing:\n  {missing}"
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _round_floats(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    )


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the mtime of every file under a folder, excluding ``_SUCCESS`` markers, to detect modifications."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        path: path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file() and "_SUCCESS" not in path.name
    }


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
