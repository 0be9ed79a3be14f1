"""Compaction of the small files created by appends to a partitioned table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from tripmart.execution import (
    MAX_BATCH_BYTES,
    batch_by_size,
    create_local_df,
    materialize,
)
from tripmart.filesystem import FileSystem
from tripmart.operators.joins import broadcast_if_small, join_null_safe
from tripmart.schemas import INT, STRING, schema_of
from tripmart.sinks.partitioning import Partitioning
from tripmart.sinks.warehouse import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    step_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Compact partitions that have more files than needed at ``target_bytes`` per file. Rows are unchanged.

    Partitions are copied to a staging table in batches of up to ``step_bytes``. Only after row counts
    are verified are they recorded in a journal and their directories swapped. If interrupted, rerun
    before any write other than an append: the rerun first commits or rolls back the journaled swaps.

    Returns ``bytes_before``, ``files_before``, ``files_after`` and a ``rewritten`` flag for each ``partition``.
    """
    if target_bytes < 1:
        raise ValueError(f"The target size must be positive, not {target_bytes}")
    staging_table = table.beside(
        "compacted", Partitioning.by_value(table.layout.column)
    )
    journal = table.beside("compaction")
    _commit_or_discard_copies(table, staging_table, journal)

    stats_before = materialize(
        _get_partition_stats(table).withColumn(
            "allowance", ceil(col("bytes") / target_bytes).cast("int")
        )
    )
    for batch in batch_by_size(
        stats_before.filter("files > allowance").collect(),
        lambda row: row.bytes,
        step_bytes,
    ):
        log.info("Compacting %d partitions of %s", len(batch), table.name)
        _write_compacted_copy(table, staging_table, batch)
        staged_row_counts = {
            row.partition: row.rows
            for row in _get_partition_stats(staging_table).collect()
        }
        if staged_row_counts != {row.partition: row.rows for row in batch}:
            raise RuntimeError(
                f"The compacted copy of {table.name} has other row counts; the table is unchanged"
            )
        schema = schema_of(
            partition=stats_before.schema["partition"].dataType, old_file=STRING
        )
        journal.replace(
            create_local_df(
                table.spark, [(row.partition, row.old_file) for row in batch], schema
            ).coalesce(1)
        )
        table.drop_partitions(staged_row_counts)
        _commit_or_discard_copies(table, staging_table, journal)

    stats_after = materialize(
        _get_partition_stats(table).selectExpr("partition", "files AS files_after")
    )
    return join_null_safe(stats_before, stats_after, ["partition"]).selectExpr(
        "partition",
        "bytes AS bytes_before",
        "files AS files_before",
        "files_after",
        "files > allowance AS rewritten",
    )


def _get_partition_stats(table: Table) -> DataFrame:
    df = table.read_with_partition()
    grouped_by_file = df.groupBy(
        col(table.layout.column).alias("partition"),
        "_metadata.file_name",
        "_metadata.file_size",
    )
    return (
        grouped_by_file.count()
        .groupBy("partition")
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
            F.min("file_name").alias("old_file"),
        )
    )


def _write_compacted_copy(
    table: Table, staging_table: Table, partition_stats: Sequence[Row]
) -> None:
    """Write each partition to the staging table, distributing its rows round-robin over one task per target file."""
    source_df = table.read_with_partition([row.partition for row in partition_stats])
    partition_column = table.layout.column
    task_offsets = list(
        accumulate((row.allowance for row in partition_stats), initial=0)
    )
    task_ranges = [
        (row.partition, offset, row.allowance)
        for row, offset in zip(partition_stats, task_offsets, strict=False)
    ]
    schema = schema_of(
        **{partition_column: source_df.schema[partition_column].dataType},
        _first_task=INT,
        _tasks=INT,
    )
    indexed_df = source_df.withColumn(
        "_turn", expr("_metadata.row_index + hash(_metadata.file_name)")
    )
    joined_df = join_null_safe(
        indexed_df,
        broadcast_if_small(create_local_df(table.spark, task_ranges, schema)),
        [partition_column],
    )
    repartitioned_df = joined_df.repartitionById(
        task_offsets[-1], expr("int(_first_task + pmod(_turn, _tasks))")
    )
    staging_table.replace(repartitioned_df.drop("_turn", "_first_task", "_tasks"))


def _commit_or_discard_copies(
    table: Table, staging_table: Table, journal: Table
) -> None:
    """Commit the staged copy of each journaled partition whose old files were deleted, and discard the rest."""
    if journal.exists():
        fs = FileSystem(table.spark)
        old_files = dict(journal.read().collect())
        staging_dirs = staging_table.folders_of(old_files)
        for partition, target_dir in table.folders_of(old_files).items():
            if fs.exists(staging_dirs[partition]) and not fs.exists(
                f"{target_dir}/{old_files[partition]}"
            ):
                fs.move_content(staging_dirs[partition], target_dir)
        table.add_partitions(old_files)
        journal.drop()
    staging_table.drop()
