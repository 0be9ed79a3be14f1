"""Numeric expressions for finite doubles, integers and exact monetary amounts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import sub

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

MONEY_TYPE = "decimal(38,9)"
# Spark reduces the scale to 8 when adding two MONEY_TYPE values. One less digit of precision avoids that.
_MONEY_OPERAND_TYPE = "decimal(37,9)"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinity, null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def nearest_int_sql(expr: str) -> str:
    """Build SQL that rounds a double half-to-even to a 32-bit integer, returning null on overflow."""
    return (
        f"IF(rint({expr}) BETWEEN {-(2**31)} AND {2**31 - 1}, int(rint({expr})), NULL)"
    )


def to_money(amount: Column) -> Column:
    """Cast an amount to an exact decimal, rounding half up. Return null for NaN, infinity or overflow."""
    return amount.try_cast(MONEY_TYPE)


def money_sum(amount_col: str) -> Column:
    """Sum a column's amounts exactly as ``MONEY_TYPE``, returning null if there are none."""
    return F.expr(money_sum_sql(amount_col))


def money_sum_sql(amount_col: str) -> str:
    """Build the SQL expression for ``money_sum``.

    High-precision decimals are slow to create and add, so typical amounts are summed as integer cents.
    Each is below a million cents, so a bigint can hold the sum of nine trillion of them.
    """
    cents = f"rint(double({amount_col}) * 100)"
    fits_in_cents = (
        f"abs({amount_col}) < 10000 AND {cents} / 100 = double({amount_col})"
    )
    fast_sum = f"CAST(sum(IF({fits_in_cents}, bigint({cents}), NULL)) * 0.01 AS {_MONEY_OPERAND_TYPE})"
    slow_sum = f"sum(IF({fits_in_cents}, NULL, TRY_CAST({amount_col} AS {MONEY_TYPE})))"
    return f"coalesce({fast_sum} + TRY_CAST({slow_sum} AS {_MONEY_OPERAND_TYPE}), CAST({fast_sum} + {slow_sum} AS {MONEY_TYPE}), {fast_sum}, {slow_sum})"


def money_or_zero(amount: Column) -> Column:
    """Replace a null decimal amount with zero."""
    return coalesce(amount, lit(0).cast(MONEY_TYPE))


def money_difference(total: Column, amounts: Sequence[Column]) -> Column:
    """Subtract ``amounts`` from ``total``, keeping nine decimal places unless an operand has 29 integer digits."""
    exact_diff = reduce(
        lambda acc, x: acc.try_cast(_MONEY_OPERAND_TYPE)
        - x.try_cast(_MONEY_OPERAND_TYPE),
        amounts,
        total,
    )
    return coalesce(exact_diff, reduce(sub, amounts, total).try_cast(MONEY_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
