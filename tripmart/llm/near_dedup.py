"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification and union-find.

Documents with the same shingle set become one *node*. Nodes whose signatures match in a band
share a bucket, and every pair of nodes in a bucket is either compared or known to be connected:

1. Each node is compared with its bucket's leader. This takes linear time and connects most duplicates.
2. If a bucket still spans several components, nodes outside the largest are compared with the whole bucket.
   If there are many, nodes that cannot reach the threshold with any other node are pruned first.

Bucket sizes are not capped, and candidate pairs are never materialised. Comparisons run in fixed-size
*tiles*, where union-find reduces the verified edges to a spanning forest. A distributed connected
components step then merges the forests.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, explode, max_by, xxhash64

from tripmart.graphs.components import connected_components, with_component
from tripmart.llm.batches import Columns, map_texts
from tripmart.llm.corpus import (
    identity,
    filter_by_verdicts,
    keyed_texts,
    skew_safe_lookup,
    doc_sort_key,
    checkpoint,
    checkpoint_with_row_ids,
)
from tripmart.llm.signatures import (
    compute_band_hashes,
    band_width,
    shingle_sets,
    super_min_hash,
)
from tripmart.llm.verification import SimilarityVerifier
from tripmart.llm.words import CASE_INSENSITIVE, Words
from tripmart.operators.joins import broadcast_if_small

_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    signature_size: int = 256,
    miss_rate: float = 1e-5,
    tile_shingles: int = 150_000,
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Pairs are verified on the full sets of hashed
    shingles using integer arithmetic, so a pair exactly at the threshold matches. The bands are chosen so
    that the false negative probability is at most ``miss_rate`` at the threshold, and much lower for more
    similar pairs. ``tile_shingles`` bounds memory per task and does not affect the result.

    For each row, returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the group's minimum id) and
    ``kept``. A text shorter than ``shingle_words`` is one shingle; null texts and texts with no words never match.
    Exactly one row per group is kept, even among identical rows. Null ids sort last.
    Other columns are ignored. Empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    rows_per_band = band_width(signature_size, threshold, miss_rate)

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(Words(batch["text"], CASE_INSENSITIVE), shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "n_shingles": list(map(len, shingles)),
            "set_digest": list(map(xxhash.xxh3_128_digest, shingles)),
            "bands": list(
                compute_band_hashes(
                    super_min_hash(shingles, signature_size), rows_per_band
                )
            ),
        }

    corpus = keyed_texts(docs)
    signatures = checkpoint_with_row_ids(
        map_texts(corpus, compute_signatures, _SIGNATURE_SCHEMA)
    )
    canonical_doc = F.min(
        doc_sort_key("partition", "text_key", "n_shingles", "bands")
    ).alias("eldest")
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(canonical_doc)
        .select("set_digest", "eldest.*")
    )
    nodes = checkpoint(nodes.withColumn("node", col("row")))

    members = _bucket_members(nodes)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    verifier = SimilarityVerifier(
        _candidate_texts(corpus, nodes, members),
        shingle_words,
        exact_threshold,
        tile_shingles,
    )
    leader_components = connected_components(
        checkpoint(verifier.links(checkpoint(_leader_cells(members))))
    )
    unresolved = checkpoint(
        _unresolved_cells(with_component(members, leader_components, "node"))
    )
    merged_components = connected_components(
        checkpoint(verifier.links(verifier.without_loners(unresolved)))
    )

    clustered = with_component(
        with_component(nodes.drop("bands"), leader_components, "node"),
        merged_components,
        "component",
    )
    canonical_docs = clustered.groupBy("component").agg(
        F.min(doc_sort_key()).alias("keeper")
    )
    canonical_by_digest = checkpoint(
        skew_safe_lookup(clustered, canonical_docs, ["component"]).select(
            "set_digest", "keeper"
        )
    )
    return skew_safe_lookup(signatures, canonical_by_digest, ["set_digest"]).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(keeper.doc_id, doc_id) AS component_id",
        "coalesce(keeper.row = row, true) AS kept",
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate using ``find_near_duplicates``, preserving all columns. Identical rows are kept at most once."""
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, shingle_words, threshold)
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple nodes, deduplicating buckets with identical membership."""
    members = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("leader"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    unique_buckets = (
        buckets.filter("size > 1")
        .groupBy("leader", "size", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return checkpoint(
        members.join(
            broadcast_if_small(checkpoint(unique_buckets.select("bucket", "leader"))),
            "bucket",
        )
    )


def _candidate_texts(
    corpus: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    candidates = checkpoint(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", identity().alias("identity")
        )
    )
    with_text = corpus.select(identity().alias("identity"), "text").join(
        broadcast_if_small(candidates), "identity"
    )
    return checkpoint(with_text.select("node", "text").dropDuplicates(["node"]))


def _leader_cells(members: DataFrame) -> DataFrame:
    """Build one comparison cell per leader, containing the nodes of all its buckets."""
    cells = members.selectExpr(
        "leader AS cell",
        "node",
        "n_shingles",
        "node AS component",
        "node = leader AS probe",
    )
    return cells.distinct()


def _unresolved_cells(members: DataFrame) -> DataFrame:
    """Build one cell per bucket with multiple components. Pairs within the largest component need no comparison."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum("n_shingles").alias("weight")
    )
    buckets = weights.groupBy("bucket").agg(
        count("*").alias("parts"), max_by("component", "weight").alias("main")
    )
    return members.join(
        broadcast_if_small(checkpoint(buckets.filter("parts > 1"))), "bucket"
    ).selectExpr(
        "bucket AS cell",
        "node",
        "n_shingles",
        "component",
        "component != main AS probe",
    )
