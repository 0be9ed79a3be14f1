"""Verify candidate texts by exact Jaccard similarity of their full shingle sets, in fixed-size tiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from tripmart.llm.batches import Columns, map_batches, map_texts, text_slices
from tripmart.llm.corpus import checkpoint
from tripmart.llm.signatures import shingle_sets
from tripmart.llm.words import CASE_INSENSITIVE, Words, concat_ranges
from tripmart.operators.joins import broadcast_if_small

# Explode a node's tiles in chunks of this size to bound the row size, even for the leader of a very large cell.
TILES_PER_LIST = 4_096

_LINK_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})
_LINKS_PER_BATCH = 10_000
_SHINGLE_SCHEMA = pa.schema(
    {"cell": pa.int64(), "node": pa.int64(), "shingle": pa.int64()}
)


@dataclass(frozen=True)
class SimilarityVerifier:
    """Compares candidate nodes by the Jaccard similarity of their ``texts`` (``node``, ``text``).

    Candidates are grouped into materialized *cells*, with columns ``cell``, ``node``, ``n_shingles``, the node's
    current ``component`` and a ``probe`` flag. Two nodes in a cell are compared only if at least one is a probe.
    """

    texts: DataFrame
    shingle_words: int
    threshold: Fraction
    tile_shingles: int

    def links(self, cells: DataFrame) -> DataFrame:
        """Return edges (``src``, ``dst``) connecting each probe's component to those of similar nodes in its cell."""
        tiles = (
            _assign_tiles(cells, self.tile_shingles)
            .join(self.texts, "node")
            .repartition("cell", "tile")
        )
        link_partition = partial(_link_tiles, self.shingle_words, self.threshold)
        return map_batches(
            tiles.sortWithinPartitions("cell", "tile"), link_partition, _LINK_SCHEMA
        )

    def without_loners(self, cells: DataFrame) -> DataFrame:
        """Prune nodes that have too many unique shingles to match any other node in their cell.

        Pages built from one template fall into the same cells without being similar. Counting their shingles
        rules them out in linear time. Only cells whose probes fill more than one tile are pruned.
        """
        cell_stats = cells.groupBy("cell").agg(
            _sum_probe_shingles(), F.min("n_shingles").alias("fewest")
        )
        large_cells = checkpoint(cell_stats.filter(col("probed") > self.tile_shingles))
        if large_cells.isEmpty():
            return cells
        members = cells.join(broadcast_if_small(large_cells), "cell")
        member_texts = members.select("cell", "node").join(self.texts, "node")
        shingles = map_texts(
            member_texts,
            partial(_explode_shingles, self.shingle_words),
            _SHINGLE_SCHEMA,
        )
        shingle_counts = shingles.groupBy("cell", "shingle").agg(
            count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = (
            shingle_counts.filter("holders = 1")
            .groupBy("cell", "node")
            .agg(count("*").alias("private"))
        )

        max_intersection = col("n_shingles") - col("private")
        min_union = col("private") + greatest("fewest", max_intersection)
        below_threshold = (
            max_intersection * self.threshold.denominator
            < min_union * self.threshold.numerator
        )
        unmatchable_nodes = members.join(unique_counts, ["cell", "node"]).filter(
            below_threshold
        )
        return checkpoint(cells.join(unmatchable_nodes, ["cell", "node"], "left_anti"))


def _sum_probe_shingles() -> Column:
    return F.sum(when(col("probe"), col("n_shingles"))).alias("probed")


def _explode_shingles(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    sets = shingle_sets(Words(batch["text"], CASE_INSENSITIVE), shingle_words)
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = np.concatenate(sets).view(np.int64)
    return {
        "cell": batch["cell"].take(row_indices),
        "node": batch["node"].take(row_indices),
        "shingle": shingles,
    }


def _assign_tiles(cells: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition each cell into a tile grid, replicating each node across one column and each probe also across one row.

    Cells with few probes use narrower columns, since replicating the probes is cheap and the load spreads more evenly.
    """
    sizes = cells.groupBy("cell").agg(
        _sum_probe_shingles(),
        count_if("probe").alias("probes"),
        F.sum("n_shingles").alias("all"),
    )
    column_shingles = least(
        greatest(4 * col("probed"), lit(tile_shingles / 8)), lit(tile_shingles)
    )
    grids = sizes.filter("probes > 0").select(
        "cell",
        least(ceil(col("probed") / tile_shingles), "probes").alias("height"),
        ceil(
            col("all") / greatest(column_shingles, col("probed") / col("probes"))
        ).alias("width"),
    )
    node_placement = {
        "own_y": expr("pmod(xxhash64(node, 1), height)"),
        "own_x": expr("pmod(xxhash64(node, 2), width)"),
        "last": expr("height - 1 + if(probe, width - 1, 0)"),
    }
    replica_coords = {
        "y": expr("if(copy < height, copy, own_y)"),
        "x": expr("(own_x + greatest(copy - height + 1, 0)) % width"),
    }
    return (
        cells.join(broadcast_if_small(checkpoint(grids)), "cell")
        .withColumns(node_placement)
        .withColumn("listed", expr(f"explode(sequence(0, last, {TILES_PER_LIST}))"))
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(listed, least(listed + {TILES_PER_LIST - 1}, last)))"
            ),
        )
        .withColumns(replica_coords)
        .selectExpr(
            "cell",
            "y * width + x AS tile",
            "node",
            "component",
            "probe AND y = own_y AS probe",
            "x = own_x AS target",
        )
    )


class _TileMember(NamedTuple):
    cell: int
    tile: int
    component: int
    probe: bool
    target: bool
    shingles: np.ndarray


def _link_tiles(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edges = {"src": [], "dst": []}
    for _, tile in groupby(
        _iter_tile_members(shingle_words, batches),
        lambda member: (member.cell, member.tile),
    ):
        for name, endpoints in zip(
            edges, _link_tile(list(tile), threshold), strict=True
        ):
            edges[name] += endpoints.tolist()
        if len(edges["src"]) >= _LINKS_PER_BATCH:
            yield edges
            edges = {"src": [], "dst": []}
    yield edges


def _iter_tile_members(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TileMember]:
    for batch in text_slices(batches):
        columns = [batch[name].to_pylist() for name in _TileMember._fields[:-1]]
        yield from map(
            _TileMember,
            *columns,
            shingle_sets(Words(batch["text"], CASE_INSENSITIVE), shingle_words),
        )


def _link_tile(
    members: list[_TileMember], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest that connects the same components as all similar probe-target pairs."""
    components, component_indices = np.unique(
        [member.component for member in members], return_inverse=True
    )
    probe_indices = component_indices[[member.probe for member in members]]
    forest = UnionFind(len(components))
    if len(probe_indices):
        overlap_index = _OverlapIndex(
            [member.shingles for member in members if member.probe]
        )
        for component_index, member in zip(component_indices, members, strict=True):
            if (
                member.target
                and (forest.roots(probe_indices) != forest.roots(component_index)).any()
            ):
                intersection_sizes, union_sizes = overlap_index.overlaps(
                    member.shingles
                )
                is_similar = (
                    intersection_sizes * threshold.denominator
                    >= union_sizes * threshold.numerator
                )
                forest.unite(np.append(probe_indices[is_similar], component_index))
    roots = components[forest.roots(np.arange(len(components)))]
    return components[roots != components], roots[roots != components]


class _OverlapIndex:
    """Inverted index for computing exact overlaps with many sets at once.

    Only each set's symmetric difference from the first set is indexed. These differences are small
    for near-duplicates and preserve the pairwise symmetric differences of the original sets.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._origin = sets[0]
        differences = [
            np.setxor1d(elements, self._origin, assume_unique=True) for elements in sets
        ]
        self._sizes = np.array(list(map(len, sets)))
        self._distances = np.array(list(map(len, differences)))
        elements = np.concatenate(differences)
        order = np.argsort(elements)
        self._elements, self._holders = (
            elements[order],
            np.repeat(np.arange(len(sets)), self._distances)[order],
        )

    def overlaps(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of ``elements`` with each indexed set."""
        difference = np.setxor1d(elements, self._origin, assume_unique=True)
        starts, ends = (
            np.searchsorted(self._elements, difference, side)
            for side in ("left", "right")
        )
        match_counts = np.bincount(
            self._holders[concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        distances = self._distances + len(difference) - 2 * match_counts
        intersection_sizes = (self._sizes + len(elements) - distances) // 2
        return intersection_sizes, intersection_sizes + distances


class UnionFind:
    """Vectorized disjoint-set structure over ``range(size)``, with path compression."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, items: np.ndarray) -> np.ndarray:
        roots = self._parents[items]
        while ((parents := self._parents[roots]) != roots).any():
            roots = parents
        self._parents[items] = roots
        return roots

    def unite(self, items: np.ndarray) -> None:
        roots = self.roots(items)
        self._parents[roots] = roots.min()
