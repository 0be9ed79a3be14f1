"""Strict parsers for timestamps and numbers in string columns.

Spark's casts are too lenient for source data: they accept ``2019`` as a timestamp and ``1d`` or ``NaN``
as numbers. These parsers ignore surrounding spaces, accept the formats below, and otherwise return null.

* A timestamp is a valid date and time in ``yyyy-MM-dd HH:mm:ss`` format, with ``T`` allowed as the
  separator and up to six fractional digits.
* A double is written in decimal digits with optional sign, point and exponent, and is finite.
* A bigint has the same format and a 64-bit integer value: ``7``, ``7.0`` or ``1e3``, but not ``7.5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tripmart.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ

# Accepted input formats, as Java regular expressions.
TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})? *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
WHOLE_NUMBER_PATTERN = r"^ *[+-]?\d++(?:\.0*+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"


def try_parse(column: str, data_type: DataType) -> Column:
    """Parse ``column`` as a string, bigint, double or timestamp_ntz, returning null for invalid values."""
    return expr(try_parse_sql(column, data_type))


def try_parse_sql(column: str, data_type: DataType) -> str:
    """Build the SQL expression for ``try_parse``."""
    as_double = f"TRY_CAST({column} AS DOUBLE)"
    is_number = f"{column} RLIKE r'{NUMBER_PATTERN}'"
    if data_type == STRING:
        return column
    if data_type == TIMESTAMP_NTZ:
        return f"IF({column} RLIKE r'{TIMESTAMP_PATTERN}', TRY_CAST({column} AS TIMESTAMP_NTZ), NULL)"
    if data_type == DOUBLE:
        return (
            f"IF({is_number} AND abs({as_double}) < double('inf'), {as_double}, NULL)"
        )
    if data_type == BIGINT:
        integer_part = f"TRY_CAST(substring_index({column}, '.', 1) AS BIGINT)"
        # Other numbers are integers if rounding preserves their significant digits. A double would lose precision.
        rounded = f"TRY_CAST(TRY_CAST(IF(abs({as_double}) < 0.5, '0', {column}) AS DECIMAL(19)) AS BIGINT)"
        significant_digits = rf"btrim(regexp_replace({column}, r'[eE].*|\D', ''), '0')"
        fallback = f"IF({is_number} AND {significant_digits} = btrim(string({rounded}), '-0'), {rounded}, NULL)"
        return (
            f"IF({column} RLIKE r'{WHOLE_NUMBER_PATTERN}', {integer_part}, {fallback})"
        )
    raise TypeError(f"Text cannot be read strictly as {data_type.simpleString()}")
