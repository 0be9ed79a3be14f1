"""Helpers for reading file streams and starting ``foreachBatch`` queries that update tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.execution import run_concurrently
from tripmart.sinks.partitioning import Partitioning
from tripmart.tuning import overridden

BatchWriter = Callable[[DataFrame, int], object]

BY_BATCH = Partitioning.by_value("batch_id")


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream Parquet files from a directory recursively. Files must be added atomically, e.g. by renaming."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``BY_BATCH`` partition column so that a replayed batch overwrites its previous output."""
    return df.withColumn(BY_BATCH.column, lit(batch_id).cast("bigint"))


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    Keep or delete a checkpoint and its output tables together. The checkpoint also pins the number of
    state partitions to the session's ``spark.sql.shuffle.partitions`` when the query first starts.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, write: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``write``. In-flight writes finish on stop."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Stopping the query interrupts its thread, so write on a separate thread to protect file swaps.
            run_concurrently(
                batch.sparkSession,
                [partial(_write_batch_with_aqe, write, batch, batch_id)],
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return writer.start(checkpointLocation=self.checkpoint)


def _write_batch_with_aqe(write: BatchWriter, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    # Stopping the query also cancels its job group, so run writes in a separate group.
    stream_job_group = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    spark.sparkContext.setJobGroup(
        f"{stream_job_group}-writes", f"Writing batch {batch_id}"
    )
    # Stateful queries disable adaptive query execution (AQE), but writes need it to coalesce output files.
    with overridden(spark, "spark.sql.adaptive.enabled", "true"):
        write(batch, batch_id)
