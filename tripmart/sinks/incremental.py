"""Incremental write strategies for warehouse tables.

Parquet files are immutable, so replacing a row requires rewriting its partition.
All writes in this module are idempotent. A batch may be evaluated more than once,
so it must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, bool_and, col, count, expr, lit

from tripmart.execution import materialize, materialized
from tripmart.functions.identity import fingerprint
from tripmart.functions.times import in_period
from tripmart.operators.dedup import (
    first_per_key,
    keep_latest,
    order_keys_timestamps_first,
)
from tripmart.operators.filters import filter_window
from tripmart.operators.joins import broadcast_if_small, join_null_safe
from tripmart.periods import Period
from tripmart.sinks.partitioning import Partition
from tripmart.sinks.warehouse import Table


class DuplicateKeyError(ValueError):
    """Raised when a batch to be merged contains duplicate keys."""


def replace_window(table: Table, rows: DataFrame, period: Period) -> None:
    """Overwrite a period of the table with the ``rows`` that fall within it.

    The time column comes from the table's partitioning. Only the two boundary partitions are read,
    and only if the period partially covers them.
    """
    time_column = table.layout.source
    coverage = table.layout.overlapping(period)
    output_df = filter_window(rows, time_column, period)
    partial_partitions = [
        partition for partition, fully_covered in coverage.items() if not fully_covered
    ]
    if partial_partitions and table.exists():
        retained_df = table.read_partitions(partial_partitions).filter(
            ~in_period(col(time_column), period)
        )
        output_df = output_df.unionByName(retained_df, allowMissingColumns=True)
    table.overwrite_partitions(output_df, replaced=list(coverage))


def replace_where(table: Table, rows: DataFrame, outdated: Column | None) -> None:
    """Delete rows matching ``outdated`` from all partitions and insert ``rows``. A None predicate only appends."""
    if outdated is None:
        table.append(rows)
        return
    table.extend(rows.schema)
    partitions_to_rewrite = table.partitions_of(table.read().filter(outdated))
    _write_changes(
        table,
        rows,
        partitions_to_rewrite,
        lambda df: df.filter(~outdated.eqNullSafe(True)),
    )


def upsert_latest(
    table: Table, batch_df: DataFrame, keys: Sequence[str], version: str
) -> list[Partition]:
    """Upsert a batch, keeping the latest row per key by ``version``, and return the batch's partitions.

    Only existing rows whose key appears in the batch are compared. Stale batch rows cause no write,
    and rows with new keys are appended.
    """
    if not _keys_determine_partition(keys, table):
        raise ValueError(
            f"The keys must include {table.layout.source}, which partitions {table.name}"
        )
    table.create(batch_df.schema)
    with materialized(keep_latest(batch_df, keys, version)) as latest_df:
        batch_partitions = table.partitions_of(latest_df)
        matched_df = _filter_by_batch_keys(
            table.read_partitions(batch_partitions), latest_df, keys, "semi"
        )
        combined_df = matched_df.withColumn("_new", lit(False)).unionByName(
            latest_df.withColumn("_new", lit(True))
        )
        key_window = Window.partitionBy(*order_keys_timestamps_first(batch_df, keys))
        flagged_df = combined_df.withColumn(
            "_replaces", ~bool_and("_new").over(key_window)
        )
        with materialized(
            keep_latest(flagged_df, keys, version).filter("_new").drop("_new")
        ) as changes_df:
            _upsert(table, changes_df, keys)
    return batch_partitions


def delete_insert(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Delete existing rows whose key appears in the batch, then insert the entire batch.

    Both sides may contain duplicate keys, and key comparison is null-safe.
    """
    table.create(batch_df.schema)
    keys_df = batch_df.select(*order_keys_timestamps_first(batch_df, keys)).distinct()
    if not _keys_determine_partition(keys, table):
        keys_df = broadcast_if_small(materialize(keys_df))
    affected_partitions, delete_only_partitions = _affected_partitions(
        table, batch_df, keys_df
    )
    retained_df = join_null_safe(
        table.read_partitions(affected_partitions), keys_df, keys_df.columns, "anti"
    )
    table.overwrite_partitions(
        batch_df.unionByName(retained_df), replaced=delete_only_partitions
    )


def merge(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    action_column: str | None = None,
) -> None:
    """Upsert a batch on a unique key, replacing matched rows and inserting unmatched ones.

    If ``action_column`` is given, it is set to ``updated`` or ``inserted`` for each batch row. Key
    comparison is null-safe. A batch with duplicate keys is rejected before any rows are written.
    """
    keys = order_keys_timestamps_first(batch_df, keys)
    action_exprs = (
        {action_column: expr("IF(_replaces, 'updated', 'inserted')")}
        if action_column
        else {}
    )
    table.create(batch_df.withColumns(dict.fromkeys(action_exprs, lit(""))).schema)
    with materialized(batch_df) as source_df:
        if (
            duplicate := source_df.groupBy(*keys)
            .agg(count("*").alias("_copies"))
            .filter("_copies > 1")
            .first()
        ):
            raise DuplicateKeyError(
                f"The batch for {table.name} repeats the key {tuple(duplicate)[:-1]}"
            )
        existing_df = (
            table.read_partitions(table.partitions_of(source_df))
            if _keys_determine_partition(keys, table)
            else table.read()
        )
        matched_keys_df = (
            _filter_by_batch_keys(existing_df.select(*keys), source_df, keys, "semi")
            .distinct()
            .withColumn("_replaces", lit(True))
        )
        with materialized(
            join_null_safe(source_df, matched_keys_df, keys, "left").withColumns(
                action_exprs
            )
        ) as changes_df:
            _upsert(table, changes_df, keys)


def append_new_rows(
    table: Table, batch_df: DataFrame, identity: Sequence[str] | None = None
) -> None:
    """Deduplicate a batch and append the rows not already in the table, with an MD5 ``fingerprint`` column.

    Duplicates are identified by the ``identity`` columns (all columns by default). Only fingerprints are
    read from the table, pruned to the batch's partitions where possible. A single shuffle of the batch
    serves both the deduplication and the anti join against existing rows.
    """
    identity = identity or batch_df.columns
    hashed_df = batch_df.withColumn(
        "fingerprint", fingerprint(batch_df.schema[name] for name in identity)
    )
    tiebreakers = [
        asc_nulls_last(name) for name in hashed_df.columns if name not in identity
    ]
    table.create(hashed_df.schema)
    existing_df = (
        table.read_partitions(table.partitions_of(batch_df))
        if _keys_determine_partition(identity, table)
        else table.read()
    )
    table.append(
        first_per_key(hashed_df, ["fingerprint"], tiebreakers).join(
            existing_df, "fingerprint", "anti"
        )
    )


def _filter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join on the batch's keys, broadcasting them if small to avoid shuffling the existing rows."""
    return join_null_safe(
        existing_df,
        broadcast_if_small(batch_df.select(*keys)),
        order_keys_timestamps_first(batch_df, keys),
        how,
    )


def _upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Write rows with unique keys. Rows flagged ``_replaces`` replace an existing row; the rest are inserted."""
    updates_df = rows.filter("_replaces")
    matched_df = (
        updates_df
        if _keys_determine_partition(keys, table)
        else _filter_by_batch_keys(table.read(), updates_df, keys, "semi")
    )
    partitions_to_rewrite = table.partitions_of(matched_df)
    _write_changes(
        table,
        rows.drop("_replaces"),
        partitions_to_rewrite,
        lambda df: _filter_by_batch_keys(df, updates_df, keys, "anti"),
    )


def _write_changes(
    table: Table,
    rows: DataFrame,
    partitions_to_rewrite: Collection[Partition],
    get_retained_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the given partitions with their retained and new rows, and append the remaining new rows."""
    if partitions_to_rewrite:
        in_rewritten_partition = table.layout.lies_in(partitions_to_rewrite)
        output_df = rows.filter(in_rewritten_partition).unionByName(
            get_retained_rows(table.read_partitions(partitions_to_rewrite)),
            allowMissingColumns=True,
        )
        table.overwrite_partitions(output_df, replaced=partitions_to_rewrite)
        rows = rows.filter(~in_rewritten_partition)
    table.append(rows)


def _keys_determine_partition(keys: Sequence[str], table: Table) -> bool:
    """Return whether rows with the same key always belong to the same partition."""
    return table.partitioning is not None and table.partitioning.source in keys


def _affected_partitions(
    table: Table, batch_df: DataFrame, keys_df: DataFrame
) -> tuple[set[Partition], set[Partition]]:
    """Return all partitions affected by inserts or deletes, and the subset affected only by deletes."""
    batch_partitions = set(table.partitions_of(batch_df))
    delete_only_partitions = set()
    if not _keys_determine_partition(keys_df.columns, table):
        # Existing rows for a key can be in any partition. Scan only the key columns to locate them.
        delete_only_partitions = (
            set(
                table.partitions_of(
                    join_null_safe(table.read(), keys_df, keys_df.columns, "semi")
                )
            )
            - batch_partitions
        )
    return batch_partitions | delete_only_partitions, delete_only_partitions
