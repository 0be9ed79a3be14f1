"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.definitions import sql_definition
from tripmart.execution import create_local_df
from tripmart.sinks.warehouse import Table

NAN, INF = float("nan"), float("inf")

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    return create_local_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_df_from_dicts(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def run_sql_definition(
    data_dir: str, name: str, query: str = "FROM defined"
) -> list[tuple]:
    """Return the rows of a SQL definition, or of a query that references it as the CTE ``defined``."""
    return run_sql(data_dir, f"WITH defined AS ({sql_definition(name)}) {query}")[1]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating floating-point summation error."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, row in zip(actual_rows, expected_rows, strict=False):
        assert len(found) == len(row) and all(
            map(_approx_equal, found, row)
        ), f"found {found}, expected {row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so that rounding error in a sum does not reorder rows."""
    exact_key = tuple(
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )
    float_key = tuple(
        (
            (0,)
            if not isinstance(value, float)
            else (2,) if math.isnan(value) else (1, value)
        )
        for value in row
    )
    return exact_key, float_key


def _approx_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_on_call(
    monkeypatch: pytest.MonkeyPatch, target: object, method_name: str, call_number: int
) -> None:
    """Patch a method so that the given call (1-based) raises ``SimulatedCrash`` instead of running."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args: object) -> object:
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedCrash
        return original(*args)

    monkeypatch.setattr(target, method_name, wrapper)


def get_input_files(*tables: Table) -> set[str]:
    return {file for table in tables for file in table.read().inputFiles()}
