"""Ranks and exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    isnull,
    log2,
    row_number,
    signum,
    when,
)

from tripmart.functions.names import quoted

# Each log-scale bucket has a relative width of 0.07%, so even tightly clustered values are split across tasks.
BUCKETS_PER_DOUBLING = 1_024


def with_cumulative_counts(
    counts: DataFrame,
    group_columns: Sequence[str],
    bucket_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows`` to distinct rows weighted by their ``copies`` column.

    Rows are ordered within their group by ``bucket_columns`` and then by ``order``. Each bucket is a
    separate window partition, so no task holds a whole group. An offset row at the start of each
    bucket carries the total of all earlier buckets, which avoids a join. ``copies`` may be negative,
    so this works for any running total.
    """
    partition_keys = [*group_columns, *bucket_columns]
    weight = col("copies")
    group_window = Window.partitionBy(*group_columns)
    offsets = (
        counts.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("copies"))
        .select(
            *partition_keys,
            (F.sum(weight).over(group_window.orderBy(*bucket_columns)) - weight).alias(
                "copies"
            ),
            F.sum(weight).over(group_window).alias("_group_rows"),
        )
    )
    bucket_window = Window.partitionBy(*partition_keys).orderBy(
        isnull("_group_rows"), *order
    )
    frame = bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        "rows_before": F.sum(weight).over(frame) - weight,
        "group_rows": F.max("_group_rows").over(frame),
    }
    return (
        counts.unionByName(offsets, allowMissingColumns=True)
        .withColumns(totals)
        .filter("_group_rows IS NULL")
        .drop("_group_rows")
    )


def order_statistics(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Return ``group_rows`` and the values at the given 1-based ascending ranks for each group.

    A rank expression may reference ``group_rows``. Values must be finite and non-null. They are
    pre-aggregated before the shuffle, so the cost scales with the number of distinct values.
    """
    value = col(value_column)
    bucket = floor(signum(value) * log2(F.abs(value) + 1) * BUCKETS_PER_DOUBLING)
    histogram = (
        df.groupBy(*group_columns, value_column)
        .agg(count("*").alias("copies"))
        .withColumn("_bucket", bucket)
    )
    ranked = with_cumulative_counts(
        histogram, group_columns, ["_bucket"], [value_column]
    )
    agg_exprs = [
        F.max(when(col("rows_before") < rank, value)).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*group_columns).agg(
        F.max("group_rows").alias("group_rows"), *agg_exprs
    )


def exact_percentiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return ``group_rows`` and exact percentiles for each group, using linear interpolation."""
    ranks, percentiles = {}, []
    for name, percent in percents.items():
        scaled_index = (col("group_rows") - 1) * percent
        ranks[f"{name}_below"] = floor(scaled_index / 100) + 1
        ranks[f"{name}_above"] = ceil(scaled_index / 100) + 1
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        percentiles.append(
            (lower + (upper - lower) * (scaled_index % 100 / 100)).alias(name)
        )
    return order_statistics(df, group_columns, value_column, ranks).select(
        *group_columns, "group_rows", *percentiles
    )


def top_n_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_column``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order)))
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows deterministically, sorted by ``order_by`` and then by all other columns."""
    sort_columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    top_rows = top_n_rows(
        df, [asc_nulls_last(quoted(name)) for name in sort_columns], n, "_row_no"
    )
    return top_rows.select(col("_row_no").alias("row_no"), *map(quoted, df.columns))
