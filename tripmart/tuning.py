"""Temporary Spark session config overrides for performance tuning. None of them affects results."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

MIN_WRITE_PARTITIONS = 64
MIN_PIECE_BYTES = 2**20
MAX_PIECE_BYTES = 64 * 2**20

_active_overrides: WeakKeyDictionary[SparkSession, dict[str, list[int]]] = (
    WeakKeyDictionary()
)
_overrides_lock = threading.Lock()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of one task per partition."""
    cores = spark.sparkContext.defaultParallelism
    return _temporarily_lower_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


@contextmanager
def tuned_for_writing(rows: DataFrame) -> Iterator[None]:
    """Lower the AQE partition size thresholds so that small partitioned writes use all cores.

    By default, Spark coalesces shuffle partitions under 1 MB even though their write cost is per file, not
    per byte, and does not split a skewed partition until it exceeds 64 MB.
    """
    spark = rows.sparkSession
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    partition_bytes = min(
        max(input_bytes // MIN_WRITE_PARTITIONS, MIN_PIECE_BYTES), MAX_PIECE_BYTES
    )
    with (
        _temporarily_lower_conf(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1024
        ),
        _temporarily_lower_conf(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes
        ),
    ):
        yield


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        _restore_conf(spark, name, previous_value)


@contextmanager
def _temporarily_lower_conf(
    spark: SparkSession, name: str, value: int
) -> Iterator[None]:
    """Temporarily lower a config unless the user has set it. Concurrent jobs use the largest requested value."""
    with _overrides_lock:
        requested_values = _active_overrides.setdefault(spark, {}).setdefault(name, [])
        can_override = bool(requested_values) or spark.conf.get(name, None) is None
        if can_override:
            requested_values.append(value)
            spark.conf.set(name, str(max(requested_values)))
    try:
        yield
    finally:
        if can_override:
            with _overrides_lock:
                requested_values.remove(value)
                _restore_conf(
                    spark,
                    name,
                    str(max(requested_values)) if requested_values else None,
                )


def _restore_conf(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
