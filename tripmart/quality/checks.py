"""Declarative data quality checks. Checks are read-only, and failures are reported rather than raised.

Nulls pass every check except ``not_null`` and ``primary_key``, and NaN is neither zero nor negative.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tripmart.execution import sql_with_inputs
from tripmart.functions.names import quoted, sql_text
from tripmart.operators.filters import all_not_null
from tripmart.sinks.warehouse import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCheck:
    """Row-level check. Each row matching the SQL predicate is a violation."""

    name: str
    violated_when: str

    def violated(self) -> Column:
        return expr(f"({self.violated_when}) IS TRUE")

    def violations(self, df: DataFrame) -> Column:
        return count_if(self.violated())


@dataclass(frozen=True)
class KeyCheck:
    """Uniqueness check. Counts rows with a duplicate key or, unless ``allow_null`` is set, a null in the key."""

    name: str
    columns: tuple[str, ...]
    allow_null: bool

    def violations(self, df: DataFrame) -> Column:
        key_counts = df.groupBy(*self.columns).agg(count("*").alias("_rows"))
        is_violation = when(all_not_null(*self.columns), col("_rows") > 1).otherwise(
            not self.allow_null
        )
        return coalesce(
            key_counts.filter(is_violation).agg(F.sum("_rows")).scalar(), lit(0)
        )


@dataclass(frozen=True)
class QueryCheck:
    """Check that a scalar SQL query over ``{table}`` returns the expected value.

    For numbers, the violation count is the absolute difference, rounded up. Any other mismatch counts as one.
    """

    name: str
    query: str
    expected: float | str | None = 0

    def violations(self, df: DataFrame) -> Column:
        actual = col("value")
        expected = lit(self.expected)
        abs_diff = ceil(
            F.abs(
                actual.cast("string").try_cast("double") - expected.try_cast("double")
            )
        )
        violation_count = when(actual.eqNullSafe(expected), 0).otherwise(
            greatest(abs_diff, lit(1))
        )
        return (
            sql_with_inputs(self.query, table=df)
            .toDF("value")
            .select(violation_count)
            .scalar()
        )


Check = RowCheck | KeyCheck | QueryCheck


class CheckResult(NamedTuple):
    check_name: str
    checked_rows: int
    violations: int
    passed: bool


def not_null(column: str) -> RowCheck:
    return RowCheck(f"{column}_not_null", f"{quoted(column)} IS NULL")


def positive(column: str) -> RowCheck:
    return RowCheck(f"{column}_positive", f"{quoted(column)} <= 0")


def non_negative(column: str, tolerance: float = 0.0) -> RowCheck:
    """Check that a column is not negative. ``tolerance`` allows for floating-point error in sums of doubles."""
    return RowCheck(f"{column}_non_negative", f"{quoted(column)} < -{tolerance!r}D")


def accepted_values(column: str, values: Sequence[int | str]) -> RowCheck:
    literals = ", ".join(
        sql_text(value) if isinstance(value, str) else f"{value:d}" for value in values
    )
    return RowCheck(
        f"{column}_accepted_values", f"{quoted(column)} NOT IN ({literals})"
    )


def unique(column: str) -> KeyCheck:
    return KeyCheck(f"{column}_unique", (column,), allow_null=True)


def primary_key(*columns: str) -> KeyCheck:
    return KeyCheck("primary_key", columns, allow_null=False)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with the columns of ``CheckResult``. All row-level checks share one scan."""
    result_structs = [
        struct(
            lit(check.name).alias("check_name"),
            check.violations(df).alias("violations"),
        )
        for check in checks
    ]
    return (
        df.agg(
            count("*").alias("checked_rows"), array(*result_structs).alias("outcomes")
        )
        .select("checked_rows", inline("outcomes"))
        .selectExpr(
            "check_name", "checked_rows", "violations", "violations = 0 AS passed"
        )
    )


def check_table(table: Table, checks: Sequence[Check]) -> list[CheckResult]:
    """Eagerly run checks on an entire table, then log and return the results."""
    results = [CheckResult(*row) for row in run_checks(table.read(), checks).collect()]
    for name, checked_rows, violations, passed in results:
        level, status = (
            (logging.INFO, "passed") if passed else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "%s: %s %s, %d violations in %d rows",
            table.name,
            name,
            status,
            violations,
            checked_rows,
        )
    return results
