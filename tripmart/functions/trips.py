"""Trip-level business rules.

The two rules used by persistent views are defined as SQL strings and wrapped as Column expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, translate, trim, when

# Meter vendor names by ID, and default labels for unknown vendors and missing payment types.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "Verifone Inc."}
UNKNOWN_VENDOR = "Unknown Vendor"
UNKNOWN_PAYMENT = "unknown"


def vendor_name_sql(vendor_id_col: str) -> str:
    """Build SQL that maps a vendor ID column to the meter vendor's name."""
    decode_args = ", ".join(
        f"{vendor_id}, '{name}'" for vendor_id, name in VENDOR_NAMES.items()
    )
    return f"decode({vendor_id_col}, {decode_args}, '{UNKNOWN_VENDOR}')"


def vendor_name(vendor_id_col: str = "vendor_id") -> Column:
    """Map a vendor ID column to the meter vendor's name."""
    return expr(vendor_name_sql(vendor_id_col))


def trip_duration_sql(pickup_col: str, dropoff_col: str) -> str:
    """Build SQL for the seconds between two timestamp columns, truncated toward zero."""
    return f"CAST({dropoff_col} - {pickup_col} AS BIGINT)"


def trip_duration(
    pickup_col: str = "pickup_datetime", dropoff_col: str = "dropoff_datetime"
) -> Column:
    """Return the seconds from pickup to dropoff, truncated toward zero. Negative durations are preserved."""
    return expr(trip_duration_sql(pickup_col, dropoff_col))


def has_plausible_duration() -> Column:
    """Check that the duration is between one minute and three hours, to exclude meters left on or off."""
    return col("trip_duration").between(60, 3 * 60 * 60)


def has_plausible_distance() -> Column:
    """Check that the distance is positive and at most 100 miles."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= 100)


def has_plausible_fare() -> Column:
    """Check that the fare is positive and at most 500."""
    return (col("fare_amount") > 0) & (col("fare_amount") <= 500)


def payment_label(payment_type: Column) -> Column:
    """Cast a payment code or name to a string, replacing null with ``UNKNOWN_PAYMENT``."""
    return coalesce(payment_type.cast("string"), lit(UNKNOWN_PAYMENT))


def trip_revenue(fare: Column, tip: Column) -> Column:
    """Return fare plus tip, or null if either is null."""
    return fare + tip


def normalize_base_number(base_number: Column) -> Column:
    """Trim a for-hire base number and uppercase its ASCII letters, returning null if it is blank."""
    trimmed = trim(base_number)
    return when(trimmed != "", translate(trimmed, ascii_lowercase, ascii_uppercase))
