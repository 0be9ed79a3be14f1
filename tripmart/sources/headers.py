"""Profile column names and infer column types from the headers and values of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from tripmart.functions.names import snake_case
from tripmart.functions.parsing import INTEGER_PATTERN, try_parse
from tripmart.operators.columns import ColumnCollisionError
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import DOUBLE, TIMESTAMP_NTZ
from tripmart.sources.lines import field_count, split_fields, drop_blank_lines

# One bit flag per value type. The bitwise OR of a column's flags determines its inferred type.
_INTEGER, _NUMBER, _TIME, _OTHER = 1, 2, 4, 8


def column_spellings(files_df: DataFrame) -> DataFrame:
    """Return each source column name with its snake_case form, file count and range of months, per taxi type."""
    columns_df = files_df.select(
        "file_id",
        "taxi_type",
        "file_month",
        explode(split_fields("header_line")).alias("source_name"),
    ).withColumn("column_name", snake_case(col("source_name")))
    collision = (
        columns_df.groupBy("file_id", "column_name").count().filter("count > 1").first()
    )
    if collision:
        raise ColumnCollisionError(
            f"Several columns of file {collision.file_id} would be named {collision.column_name!r}"
        )
    return columns_df.groupBy("taxi_type", "source_name", "column_name").agg(
        count("*").alias("file_count"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
    )


def infer_column_types(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, in a single pass over all files.

    Lines with the wrong number of fields are ignored, because their values cannot be mapped to columns.
    """
    value = col("value")
    type_flag = (
        when(
            value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
            _INTEGER,
        )
        .when(try_parse("value", DOUBLE).isNotNull(), _NUMBER)
        .when(try_parse("value", TIMESTAMP_NTZ).isNotNull(), _TIME)
        .otherwise(_OTHER)
    )
    column_stats_df = (
        drop_blank_lines(lines_df)
        .join(
            broadcast_if_small(
                files_df.select("file_id", field_count("header_line").alias("width"))
            ),
            "file_id",
        )
        .filter(field_count("line_text") == col("width"))
        .select(
            "file_id", posexplode(split_fields("line_text")).alias("position", "value")
        )
        .filter(value != "")
        .groupBy("file_id", "position")
        .agg(bit_or(type_flag).alias("kinds"), count("*").alias("filled_values"))
    )
    type_mask = col("kinds")
    inferred_type = (
        when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_NUMBER, _NUMBER | _INTEGER), "double")
        .when(type_mask == _TIME, "timestamp")
        .otherwise("string")
    )
    columns_df = files_df.select(
        "file_id",
        posexplode(split_fields("header_line")).alias("position", "column_name"),
    )
    return columns_df.join(column_stats_df, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "column_name",
        inferred_type.alias("inferred_type"),
        coalesce("filled_values", lit(0)).alias("filled_values"),
    )
