"""Naming helpers for columns and monthly files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lower, regexp_replace, trim, year

# CamelCase word boundaries: Vendor|ID, PU|Location|ID. Matches identically in Python and Java.
_WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"

# Templates for monthly source and landing files, filled with taxi type, year, month and format.
SOURCE_FILE_NAME = "%s_tripdata_%04d-%02d.%s"
LANDING_FOLDER = "taxi_data/%s"
LANDING_PATH = LANDING_FOLDER + "/%04d/%02d.csv"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string, such as a path, as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def snake_case_name(name: str) -> str:
    """Convert a source column name to snake case: ``PULocationID`` becomes ``pu_location_id``."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name.strip(" ")).lower()


def snake_case(name: Column) -> Column:
    """Convert a string column's values to snake case, matching ``snake_case_name``."""
    return lower(regexp_replace(trim(name), _WORD_BOUNDARY_PATTERN, "_"))


def source_file_name(taxi_type: Column, month: Column, file_format: Column) -> Column:
    """Build the published file name for a month of trips."""
    return format_string(
        SOURCE_FILE_NAME, taxi_type, year(month), F.month(month), file_format
    )


def landing_path(taxi_type: Column, month: Column) -> Column:
    """Build the path of a month's decompressed file, relative to the landing root."""
    return format_string(LANDING_PATH, taxi_type, year(month), F.month(month))
