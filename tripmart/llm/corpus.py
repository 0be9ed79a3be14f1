"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    some,
    spark_partition_id,
    struct,
    xxhash64,
)

from tripmart.execution import materialize, materialized
from tripmart.operators.joins import broadcast_if_small
from tripmart.sinks.warehouse import Warehouse
from tripmart.tuning import overridden

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's default batch sizes suit rows of about 100 bytes. Text batches are far larger, with several copies in memory.
_BATCH_SIZES = {
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
}


def use_small_batches(spark: SparkSession) -> None:
    """Lower any batch sizes the user has not set. The settings persist for the session because evaluation is lazy."""
    for conf_key, size in _BATCH_SIZES.items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, str(size))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's columns.

    Every operator calls this first, so it also applies ``use_small_batches`` to the session.
    """
    use_small_batches(docs.sparkSession)
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``texts`` with a ``text_key`` hash to distinguish rows whose ``doc_id`` is null or duplicated."""
    return texts(docs).withColumn("text_key", xxhash64("text"))


def identity(text_key: Column | None = None) -> Column:
    """Combine ``doc_id`` and ``text_key`` into a null-safe composite join key."""
    text_key = col("text_key") if text_key is None else text_key
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")
    )


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage and immediately clean up their upstream shuffle files."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary ``checkpoint`` of the rows, deleting its files on exit."""
    with ExitStack() as stack:
        with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            checkpointed = stack.enter_context(materialized(rows))
        yield checkpointed


def checkpoint_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID and the ``partition`` ID, then checkpoint so both are stable across retries."""
    return checkpoint(
        rows.withColumns(
            {"row": monotonically_increasing_id(), "partition": spark_partition_id()}
        )
    )


def checkpoint_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Checkpoint the rows as a table bucketed by ``key``, so grouping by it needs no further shuffle."""
    spark = rows.sparkSession
    table = Warehouse.scratch(spark).table("bucketed")
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with overridden(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.repartition(num_buckets, key).write.format("parquet").bucketBy(
            num_buckets, key
        ).saveAsTable(table.name)
    return table.read()


def doc_sort_key(*extra_cols: str) -> Column:
    """Build a sort key that orders by ``doc_id``, nulls last, with the ``row`` ID as a tiebreaker."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row", *extra_cols)


def skew_safe_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join rows that have a ``partition`` ID to a lookup table with unique keys, avoiding join skew.

    Each distinct (key, ``partition``) pair is looked up once, and the matches are joined back on both.
    The partition ID acts as a salt, so the rows of a hot key stay distributed across partitions.
    """
    matches = rows.select(*keys, "partition").distinct().join(lookup, list(keys))
    return rows.join(matches, [*keys, "partition"], "left")


def drop_matching_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop documents whose (``doc_id``, ``text_key``) appears in ``doc_keys``, preserving all columns."""
    return _filter_by_doc_keys(
        docs, checkpoint(doc_keys.select("doc_id", "text_key").distinct()), "left_anti"
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter documents by the ``kept`` flag for their (``doc_id``, ``text_key``), preserving all columns.

    If duplicates with the same ID and text have conflicting flags, exactly one of them is kept.
    """
    keep_flags = verdicts.groupBy("doc_id", "text_key").agg(
        every("kept").alias("all"), some("kept").alias("any")
    )
    affected_keys = checkpoint(keep_flags.filter(~col("all")))
    unaffected = _filter_by_doc_keys(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter(col("any"))
    if duplicate_keys.isEmpty():
        return unaffected
    key = _unused_column_name(docs)
    duplicates = _filter_by_doc_keys(docs, duplicate_keys, "left_semi").withColumn(
        key, identity(xxhash64(text_or_empty()))
    )
    return unaffected.union(duplicates.dropDuplicates([key]).drop(key))


def _filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against checkpointed document keys, broadcasting them if small to avoid shuffling text."""
    key = _unused_column_name(docs)
    join_keys = broadcast_if_small(doc_keys).select(identity().alias(key))
    return (
        docs.withColumn(key, identity(xxhash64(text_or_empty())))
        .join(join_keys, key, how)
        .drop(key)
    )


def _unused_column_name(rows: DataFrame) -> str:
    return "key".rjust(max(map(len, rows.columns)) + 1, "_")
