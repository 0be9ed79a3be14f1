"""DataFrames for an n-gram model: exploded n-grams, their hash-partitioned count table, and the join of the two.

An *entry* is a distinct n-gram and its count within one chunk of documents. A chunk's entries are
sorted by hash and packed into one row per count table bucket for the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.batches import (
    Columns,
    assign_buckets,
    repartition_by_bucket,
    groups,
    map_batches,
    pack,
    unpack,
)
from tripmart.llm.words import ALPHANUMERIC, Words, mark_run_starts, stable_argsort

MERGE_ENTRIES = 2**20

# Most counts fit in one byte. This sentinel means the actual count is the next value in ``large_counts``.
_COUNT_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "counts": pa.binary(),
        "large_counts": pa.binary(),
    }
)
_ENTRIES_SCHEMA = _COUNTS_SCHEMA.append(pa.field("hashes", pa.binary()))


def explode_ngrams(chunked_docs: DataFrame, size: int, n_buckets: int) -> DataFrame:
    """Extract n-grams of ``size`` words from ``text``, count them per ``chunk`` and pack the entries by bucket."""

    def build_entries(chunk: pa.Table) -> pa.Table:
        hashes = np.sort(Words(chunk["text"], ALPHANUMERIC).grams(size)[1])
        run_starts = np.flatnonzero(mark_run_starts(hashes))
        bucket_ids = assign_buckets(hashes[run_starts], n_buckets)
        bounds = np.append(np.flatnonzero(mark_run_starts(bucket_ids)), len(bucket_ids))
        keys = {
            "chunk": pa.repeat(chunk["chunk"][0], len(bounds) - 1),
            "bucket": bucket_ids[bounds[:-1]].astype(np.int64),
        }
        counts = _pack_counts(np.diff(run_starts, append=len(hashes)), bounds)
        return pa.table(
            {**keys, **counts, "hashes": pack(hashes[run_starts], bounds)},
            _ENTRIES_SCHEMA,
        )

    return chunked_docs.groupBy("chunk").applyInArrow(
        build_entries, from_arrow_schema(_ENTRIES_SCHEMA)
    )


def join_counts(entries: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Look up each entry's total count in ``reference`` (or in ``entries`` if omitted) and drop the hashes.

    A single shuffle both builds the count table and joins it. Decode the result with ``unpack_counts``.
    """
    if reference is None:
        tagged = entries.withColumn("probing", lit([False, True]))
    else:
        tagged = reference.withColumn("probing", lit([False])).union(
            entries.withColumn("probing", lit([True]))
        )
    partitioned = repartition_by_bucket(tagged).withColumn(
        "probing", explode("probing")
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket", "probing"),
        _count_and_join,
        _COUNTS_SCHEMA,
    )


def unpack_counts(batch: pa.RecordBatch) -> np.ndarray:
    """Decode a batch's packed counts into a flat array, in row order."""
    counts = unpack(batch["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = unpack(batch["large_counts"], np.int64)[
        0
    ]
    return counts


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> Columns:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "counts": pack(
            counts.clip(max=_COUNT_OVERFLOW_MARKER).astype(np.uint8), bounds
        ),
        "large_counts": pack(
            counts[overflow_indices], np.searchsorted(overflow_indices, bounds)
        ),
    }


class _CountTable:
    """One bucket of the count table. Memory scales with distinct n-grams, not with the number of entries added."""

    def __init__(self) -> None:
        # A sentinel entry with the maximum hash keeps every binary search result in bounds.
        self._hashes = [np.array([np.iinfo(np.uint64).max], np.uint64)]
        self._counts = [np.zeros(1, np.int64)]

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self._hashes.append(hashes)
        self._counts.append(counts)
        if sum(map(len, self._hashes[1:])) > MERGE_ENTRIES:
            self._sum_up()

    def totals(self, hashes: np.ndarray) -> np.ndarray:
        if len(self._hashes) > 1:
            self._sum_up()
        positions = np.searchsorted(self._hashes[0], hashes)
        return np.where(
            self._hashes[0][positions] == hashes, self._counts[0][positions], 0
        )

    def _sum_up(self) -> None:
        hashes = np.concatenate(self._hashes)
        counts = np.concatenate(self._counts)
        order = stable_argsort(hashes)
        run_starts = np.flatnonzero(mark_run_starts(hashes[order]))
        self._hashes, self._counts = [hashes[order[run_starts]]], [
            np.add.reduceat(counts[order], run_starts)
        ]


def _count_and_join(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Aggregate each bucket's build-side entries, then stream its probe-side entries and look up their totals."""
    for _, bucket_batches in groups(batches, "bucket"):
        table = _CountTable()
        for batch in bucket_batches:
            build_side = batch.slice(0, batch["probing"].false_count)
            probe_side = batch.slice(batch["probing"].false_count)
            if len(build_side):
                table.add(
                    unpack(build_side["hashes"], np.uint64)[0],
                    unpack_counts(build_side),
                )
            if len(probe_side):
                hashes, bounds = unpack(probe_side["hashes"], np.uint64)
                totals = _pack_counts(table.totals(hashes), bounds)
                yield {
                    "chunk": probe_side["chunk"],
                    "bucket": probe_side["bucket"],
                    **totals,
                }
