"""Pack document pieces into training sequences using best-fit decreasing and a swap-based local search.

Pieces are hash-partitioned into shards of a fixed target size, so each shard has a representative length
distribution. Within a shard, best-fit decreasing builds the initial packing. The local search then swaps
pieces between underfull bins: one for one, two for one, or one for none. Every swap increases the sum of
squared bin loads, which moves tokens from emptier bins to fuller ones so that bins can be eliminated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from tripmart.functions.names import quoted
from tripmart.llm.corpus import checkpoint
from tripmart.operators.joins import broadcast_if_small

Bin = list[int]


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Bin-pack pieces into gapless sequences, assigning each piece a ``sequence_id`` and an ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise an error.
    Other columns pass through, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    Each shard wastes about half a sequence, so larger shards pack more tightly but use more memory.

    Ties are broken by ``doc_id`` and ``piece``, so the packing of distinct rows does not depend on their
    partitioning. Duplicate rows and rows with a null id are packed normally. Empty input yields empty output.
    """
    sharded_df = _assign_shards(pieces.drop("sequence_id", "offset"), shard_pieces)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = shard["length"].to_pylist()
        if shard["length"].null_count or not 1 <= lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"Pieces must have 1 to {capacity} tokens")
        bin_ids, offsets = _placements_by_length(
            refine_packing(best_fit_decreasing(lengths, capacity), capacity)
        )
        placements = {
            "sequence_id": shard["sequence_id"].to_numpy() + bin_ids,
            "offset": offsets,
        }
        return pa.table(
            {name: placements.get(name, shard[name]) for name in shard.column_names},
            shard.schema,
        )

    return sharded_df.groupBy("sequence_id").applyInArrow(pack_shard, sharded_df.schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``length``, ``doc_ids`` and ``ids``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "aggregate(parts.ids, X'', (done, ids) -> done || ids) AS ids",
    )


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Shard the pieces, setting ``sequence_id`` to the shard's first id and ``offset`` to a unique row id.

    Only duplicate rows can skew a shard. The pieces of a skewed shard are redistributed by row id.
    """
    with_row_ids = checkpoint(
        pieces.withColumn("offset", monotonically_increasing_id())
    )
    num_shards = with_row_ids.count() // shard_pieces + 1

    def shard_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.withColumn(
            "sequence_id", shiftleft(pmod(xxhash64(*keys), lit(num_shards)), 32)
        )

    sharded_df = shard_by(with_row_ids, "doc_id", "piece", "length")
    shard_sizes = sharded_df.groupBy("sequence_id").count()
    skewed_shards = broadcast_if_small(
        checkpoint(shard_sizes.filter(col("count") > 2 * shard_pieces))
    )
    regular, skewed = (
        sharded_df.join(skewed_shards, "sequence_id", how)
        for how in ("left_anti", "left_semi")
    )
    return regular.unionByName(shard_by(skewed, "offset")).select(
        *map(quoted, pieces.columns), "sequence_id", "offset"
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    by_free_space = _BinsBySize()
    for length in sorted(lengths, reverse=True):
        if free_space := by_free_space.least_from(length):
            bin_id = by_free_space.latest(free_space)
            by_free_space.remove(free_space, bin_id)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        by_free_space.add(free_space - length, bin_id)
    return bins


def refine_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap lengths in place until no bin can gain tokens from an emptier one, and return the non-empty bins."""
    underfull = bins
    while True:
        underfull = sorted(
            (lengths for lengths in underfull if 0 < sum(lengths) < capacity),
            key=sum,
            reverse=True,
        )
        if not _run_swap_pass(underfull, capacity):
            return [lengths for lengths in bins if lengths]


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with later bins. Return whether any swap was made.

    Later bins are never fuller than the receiver, so any swap that adds tokens to it raises the sum of squared loads.
    """
    singles, pairs = _BinsBySize(), _BinsBySize()
    candidates: dict[int, tuple[dict[int, Bin], dict[int, Bin]]] = {}

    def add_candidates(bin_id: int) -> None:
        candidates[bin_id] = _swap_candidates(bins[bin_id])
        for index, sizes in zip((singles, pairs), candidates[bin_id], strict=True):
            for size in sizes:
                index.add(size, bin_id)

    def pop_candidates(bin_id: int) -> dict[int, Bin]:
        for index, sizes in zip((singles, pairs), candidates[bin_id], strict=True):
            for size in sizes:
                index.remove(size, bin_id)
        return candidates[bin_id][1] | candidates.pop(bin_id)[0]

    for bin_id in range(len(bins)):
        add_candidates(bin_id)
    swapped = False
    for bin_id, receiver in enumerate(bins):
        pop_candidates(bin_id)
        while receiver and (
            swap := _find_best_swap(receiver, capacity, singles, pairs)
        ):
            outgoing, size, donor_id = swap
            incoming = pop_candidates(donor_id)[size]
            _move_lengths(incoming, bins[donor_id], receiver)
            _move_lengths(outgoing, receiver, bins[donor_id])
            add_candidates(donor_id)
            swapped = True
    return swapped


def _find_best_swap(
    receiver: Bin, capacity: int, singles: _BinsBySize, pairs: _BinsBySize
) -> tuple[Bin, int, int] | None:
    """Return the outgoing lengths, incoming size and donor bin id of the swap that gains the most tokens, or None."""
    own_singles, own_pairs = _swap_candidates(receiver)
    free_space = capacity - sum(receiver)
    best_swap = None
    best_gain = 0
    for candidates, index in (
        ({0: []}, singles),
        (own_singles, singles),
        (own_pairs, singles),
        (own_singles, pairs),
    ):
        for size, outgoing in candidates.items():
            incoming_size = index.greatest_up_to(size + free_space)
            if incoming_size - size > best_gain:
                best_swap = (outgoing, incoming_size, index.latest(incoming_size))
                best_gain = incoming_size - size
    return best_swap


def _swap_candidates(lengths: Bin) -> tuple[dict[int, Bin], dict[int, Bin]]:
    """Return a bin's single lengths and pairs of lengths, each keyed by total size."""
    distinct = sorted(set(lengths))
    pairs = [
        *combinations(distinct, 2),
        *((length, length) for length in distinct if lengths.count(length) > 1),
    ]
    return {length: [length] for length in distinct}, {
        sum(pair): list(pair) for pair in pairs
    }


def _move_lengths(lengths: Bin, source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


def _placements_by_length(bins: list[Bin]) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of every piece, in ascending order of length."""
    lengths = np.concatenate(bins)
    bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    return bin_ids[order], (starts - starts[np.searchsorted(bin_ids, bin_ids)])[order]


class _BinsBySize:
    """Index of bin ids by size. A bitset of the sizes in use makes nearest-size lookups fast."""

    def __init__(self) -> None:
        self._filed: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, size: int, bin_id: int) -> None:
        self._filed[size][bin_id] = None
        self._sizes |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._filed[size][bin_id]
        if not self._filed[size]:
            self._sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._filed[size]))

    def least_from(self, size: int) -> int | None:
        upper_bits = self._sizes >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def greatest_up_to(self, size: int) -> int:
        """Return the largest indexed size that is at most ``size``, or -1 if there is none."""
        return (self._sizes & ((2 << size) - 1)).bit_length() - 1
