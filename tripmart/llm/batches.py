"""Helpers for running vectorized code over bounded Arrow batches and shuffling large arrays efficiently.

A corpus has hundreds of n-grams per document. To shuffle them, each task buckets them by hash and
emits one row per bucket, with that bucket's slice of each array packed into a binary column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.corpus import shuffle_partitions
from tripmart.llm.words import lengths_to_offsets, mark_run_starts

SLICE_BYTES = 2**20
TEXT_BYTES_PER_BUCKET = 6 * 2**20

Columns = Mapping[str, object]


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield name-to-column mappings that match ``schema``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share the system allocator so Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(batches):
            yield from pa.table(dict(columns), schema).to_batches()

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch produced by ``text_slices``."""
    return map_batches(
        rows, lambda batches: map(func, text_slices(batches, slice_bytes)), schema
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from _split_on_key_change(
            batch, lengths_to_offsets(byte_lengths)[:-1] // slice_bytes
        )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group rows into (key value, batches) pairs. The input must be sorted by the integer column ``key``."""
    parts = (
        part
        for batch in batches
        for part in _split_on_key_change(batch, batch[key].to_numpy())
    )
    return groupby(parts, lambda part: part[key][0].as_py())


def bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return the number of n-gram buckets for ``text_bytes`` of text, as a multiple of the shuffle partition count."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * (text_bytes // (num_partitions * TEXT_BYTES_PER_BUCKET) + 1)


def repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Assign ``bucket`` values to shuffle partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    return rows.repartitionById(
        num_partitions, (col("bucket") % num_partitions).cast("int")
    )


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so sorted hashes are also sorted by bucket."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_by_bucket(
    sorted_buckets: np.ndarray, **arrays: np.ndarray
) -> dict[str, object]:
    """Return one row per non-empty ``bucket``, with its slice of each array packed as a binary value."""
    starts = np.flatnonzero(mark_run_starts(sorted_buckets))
    offsets = np.append(starts, len(sorted_buckets))
    packed = {name: pack(values, offsets) for name, values in arrays.items()}
    return {"bucket": sorted_buckets[starts].astype(np.int64), **packed}


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize ``values`` to a binary column, with one row per pair of consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(column: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column produced by ``pack`` into its values and offsets."""
    large_binary = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _split_on_key_change(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(mark_run_starts(keys)), len(keys)]):
        yield batch.slice(start, end - start)
