"""Helpers for order-insensitive row comparison and for running DuckDB SQL over a directory of Parquet tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE[]": "array<double>",
    "BIGINT[]": "array<bigint>",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, in Spark ``dtypes`` format, and its rows."""
    with _connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with _connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_within_rank_error(
    values: np.ndarray, actual: float, q: float, relative_error: float = 0.001
) -> None:
    assert actual in values
    assert (values < actual).sum() <= (q + relative_error) * len(values) + 1
    assert (values <= actual).sum() >= (q - relative_error) * len(values) - 1


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, abs_tol: float = 1e-12
) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows, abs_tol)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, abs_tol: float = 1e-12
) -> None:
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _is_close(a, e, abs_tol)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first: {mismatches[0]}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by exact-valued columns first, so floating-point error can't change the order."""
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    is_inexact = [
        any(isinstance(value, (float, list)) for value in column)
        for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, abs_tol) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected
