"""Row-level fingerprints and hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    md5,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from tripmart.functions.names import quoted


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Return the MD5 hash of the given columns' values as 32 hex digits.

    Equal rows get equal fingerprints in any session: null equals null, NaN equals NaN and -0.0
    equals 0.0. Distinct rows are serialized to distinct strings before hashing.
    """
    return md5(
        concat_ws("|", *[coalesce(_canonical_text(field), lit("")) for field in fields])
    )


def _canonical_text(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        # The length prefix distinguishes empty strings from null, and embedded delimiters from real ones.
        return concat(length(value).cast("string"), lit(":"), value)
    if isinstance(field.dataType, DoubleType | FloatType):
        return (value + 0.0).cast("string")
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    return value.cast("string")


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, distinguishes ``(1, null)`` from ``(null, 1)``."""
    return xxhash64(
        lit(seed), *[expr for name in columns for expr in (isnull(name), name)]
    )
