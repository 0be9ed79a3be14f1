"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

from tripmart.execution import materialize
from tripmart.functions.identity import row_hash
from tripmart.operators.joins import broadcast_if_small, join_null_safe
from tripmart.operators.ranks import with_cumulative_counts

COPIES_PER_CHUNK = 10_000
# The hash space is split into 2**18 ranges, so the broadcast list of ranges is at most 2 MB.
RANGE_BITS = 18


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    balance_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of n rows, and add n as ``stratum_rows``.

    A *cell* is the set of rows in a stratum with the same ``balance_by`` values and duplicate count.
    Circular systematic sampling assigns each cell a quota, which is distributed round-robin over its
    distinct rows in 128-bit hash order. Every row has the same inclusion probability, the distribution
    of the ``balance_by`` columns is preserved, and the result is independent of input order.

    Selection shuffles hashes rather than full rows. The selected hashes cluster in the lowest ranges,
    so the scan that fetches their rows filters out nearly all others early.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    hashes = {
        "_hash": row_hash(df.columns, seed),
        "_second_hash": row_hash(df.columns, ~seed),
    }
    hashed = df.withColumns(hashes)
    cell_keys = [*strata, *balance_by, "_times"]
    hash_counts = materialize(
        hashed.groupBy(*hashes, *strata, *balance_by).agg(F.count("*").alias("_times"))
    )
    quotas = materialize(
        _allocate_quotas(
            hash_counts.groupBy(*cell_keys).agg(F.sum("_times").alias("_rows")),
            strata,
            one_in,
            seed,
        )
    )

    # Buckets are hash ranges, so the bucket count affects parallelism but not the sample.
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed = hash_counts.withColumns(
        {"copies": lit(1), "_bucket": shiftright("_hash", 64 - bucket_bits)}
    )
    ranked = join_null_safe(
        with_cumulative_counts(bucketed, cell_keys, ["_bucket"], list(hashes)),
        broadcast_if_small(quotas),
        cell_keys,
    )
    draws_expr = (
        "_quota div group_rows + int(rows_before < _quota % group_rows) AS _draws"
    )
    selected = materialize(
        ranked.selectExpr(*hashes, "stratum_rows", draws_expr).filter("_draws > 0")
    )

    hash_range = shiftright("_hash", 64 - RANGE_BITS).alias("_range")
    candidates = hashed.select("*", hash_range).join(
        broadcast(selected.select(hash_range).distinct()), "_range", "semi"
    )
    sampled = candidates.distinct().join(selected, list(hashes))
    return repeat_rows(sampled.select(*df.columns, "stratum_rows", "_draws"), "_draws")


def _allocate_quotas(
    cells: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Allocate cell quotas by circular systematic sampling of every ``one_in``-th row from a seeded offset."""
    window = Window.partitionBy(*strata)
    size = col("stratum_rows")
    end = F.sum("_rows").over(window.orderBy(*cells.columns)) + pmod(
        row_hash(strata, seed), size
    )
    quota = _count_draws_before(col("_end"), size, one_in) - _count_draws_before(
        expr("_end - _rows"), size, one_in
    )
    with_offsets = cells.withColumn(
        "stratum_rows", F.sum("_rows").over(window)
    ).withColumn("_end", end)
    return with_offsets.withColumn("_quota", quota).drop("_end", "_rows")


def _count_draws_before(position: Column, size: Column, one_in: int) -> Column:
    """Count the sampled positions before ``position`` in a stratum of ``size`` rows, wrapping around at most once."""
    return ceil(least(position, size) / one_in) + ceil(
        greatest(position - size, lit(0)) / one_in
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value. Large counts are split into chunks across tasks."""
    count = col(count_column)
    chunk_size = lit(COPIES_PER_CHUNK)
    chunks = df.filter(count > 0).withColumn(
        "_made", explode(sequence(lit(0), count - 1, chunk_size))
    )
    copy_index = explode(sequence(lit(1), least(count - col("_made"), chunk_size)))
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        count_column, "_made", "_copy"
    )
