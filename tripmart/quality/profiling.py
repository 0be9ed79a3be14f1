"""Exact column statistics for profiling newly loaded tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DataType, NumericType

from tripmart.execution import create_local_df
from tripmart.functions.names import quoted
from tripmart.functions.numbers import finite_or_null
from tripmart.operators.columns import union_all
from tripmart.schemas import INT, STRING, schema_of


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per column, plus the min, max and mean of finite numeric values.

    Columns of the same type are scanned together. Statistics are derived from value counts that each
    task pre-aggregates, so each column is read once and only its distinct values are shuffled.
    """
    columns: list[tuple[int, str, str]] = []
    unpivoted_by_type: dict[DataType, list[DataFrame]] = defaultdict(list)
    for table_name, df in tables.items():
        for data_type in dict.fromkeys(field.dataType for field in df.schema):
            names = [field.name for field in df.schema if field.dataType == data_type]
            unpivoted_df = df.selectExpr(
                f"posexplode(array({', '.join(map(quoted, names))}))"
            )
            unpivoted_by_type[data_type].append(
                unpivoted_df.selectExpr(
                    f"pos + {len(columns)} AS column_no", "col AS value"
                )
            )
            columns += [
                (column_no, table_name, name)
                for column_no, name in enumerate(names, start=len(columns))
            ]

    frequency = col("count")
    numeric_value = col("number")
    is_null = col("is_null")
    stats_df = (
        union_all(_count_values(union_all(dfs)) for dfs in unpivoted_by_type.values())
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            (
                F.sum(numeric_value * frequency)
                / F.sum(when(numeric_value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
    )
    columns_df = create_local_df(
        stats_df.sparkSession,
        columns,
        schema_of(column_no=INT, table_name=STRING, column_name=STRING),
    )
    profile_df = columns_df.join(stats_df, "column_no", "left").drop("column_no")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def _count_values(unpivoted_df: DataFrame) -> DataFrame:
    value = col("value")
    is_numeric = isinstance(unpivoted_df.schema["value"].dataType, NumericType)
    numeric_value = (
        finite_or_null(value.cast("double")) if is_numeric else lit(None).cast("double")
    )
    value_counts = unpivoted_df.groupBy("column_no", "value").count()
    return value_counts.select(
        "column_no",
        "count",
        value.isNull().alias("is_null"),
        numeric_value.alias("number"),
    )
