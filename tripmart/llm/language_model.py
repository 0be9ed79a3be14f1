"""Score documents with a stupid-backoff n-gram model of a whole corpus (Brants et al., 2007).

A word's score is ``count(context word) / count(context)`` for the longest context it was observed
with, multiplied by ``backoff`` for each context word dropped. The unigram fallback is
``(count(word) + 1) / (total words + 1)``.

The model stays distributed and is never collected. For each n-gram order:

1. Documents are grouped into chunks and exploded into n-grams, which are pre-aggregated per chunk.
   This limits skew: even the most frequent word contributes only one entry per chunk.
2. The entries are hash-partitioned into buckets and summed to build the count table.
3. In the same pass, each bucket of the table is merge-joined with the chunks' entries.

The joined counts are then regrouped by chunk, and the scores are summed per document. Chunks and
buckets have a fixed size, and their number grows with the corpus. The chunks are stored as a bucketed
table, so the texts are shuffled only once. N-grams are keyed by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.batches import Columns, bucket_count, map_texts
from tripmart.llm.corpus import checkpoint, checkpoint_bucketed, texts
from tripmart.llm.ngram_counts import unpack_counts, explode_ngrams, join_counts
from tripmart.llm.words import (
    ALPHANUMERIC,
    Words,
    concat_ranges,
    mark_run_starts,
    stable_argsort,
)

CHUNK_BYTES = 3 * 2**20
MIN_CHUNKS = 16

_SIZES_SCHEMA = pa.schema({"words": pa.int64(), "bytes": pa.int64()})
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_unseen": pa.int64(),
        "log10_score": pa.float64(),
    }
)


class _ChunkedCorpus(NamedTuple):
    """Checkpointed texts with a ``chunk`` id column, plus their total word and byte counts."""

    rows: DataFrame
    words: int
    text_bytes: int


def score_fluency(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each text using n-gram counts from ``reference``, or leave-one-out counts from ``docs`` if omitted.

    Words are alphanumeric, with A-Z lowercased, and contexts never cross document boundaries. For each row,
    returns ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``log10_score`` (summed over
    the words) and ``perplexity`` (lower for more typical text).

    A null or empty text scores 0 and has a null perplexity. Each row is counted and scored separately,
    regardless of its ``doc_id``, so duplicates inflate each other's scores. Other columns are ignored. Empty
    input gives an empty result. Memory usage scales with the longest text, not with the corpus.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    corpus = _chunk_corpus(docs)
    leave_one_out = reference is None
    reference_corpus = corpus if leave_one_out else _chunk_corpus(reference)
    n_reference_words = reference_corpus.words
    n_buckets = bucket_count(
        docs.sparkSession, max(corpus.text_bytes, reference_corpus.text_bytes)
    )

    def count_ngrams(size: int) -> DataFrame:
        ref_entries = (
            None
            if leave_one_out
            else explode_ngrams(reference_corpus.rows, size, n_buckets)
        )
        return checkpoint(
            join_counts(explode_ngrams(corpus.rows, size, n_buckets), ref_entries)
        ).withColumn("size", lit(size))

    def score(chunk: pa.Table, joined_counts: pa.Table) -> pa.Table:
        return _score_chunk(
            chunk, joined_counts, order, backoff, n_reference_words, leave_one_out
        )

    # Process one order at a time, highest first, so that only one of these shuffles is on disk at once.
    counts = reduce(DataFrame.union, map(count_ngrams, range(order, 0, -1)))
    by_chunk = corpus.rows.groupBy("chunk").cogroup(counts.groupBy("chunk"))
    scores = by_chunk.applyInArrow(score, from_arrow_schema(_SCORES_SCHEMA))
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _chunk_corpus(docs: DataFrame) -> _ChunkedCorpus:
    def measure_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "words": [len(Words(batch["text"], ALPHANUMERIC).starts)],
            "bytes": [batch.nbytes],
        }

    corpus = texts(docs)
    n_words, text_bytes = (
        map_texts(corpus, measure_batch, _SIZES_SCHEMA)
        .groupBy()
        .sum()
        .fillna(0)
        .first()
    )
    # Salt the hash with the partition id so that duplicate rows stay as spread out as in the input.
    salted_hash = xxhash64("doc_id", "text", spark_partition_id())
    chunk_id = pmod(salted_hash, lit(max(text_bytes // CHUNK_BYTES, MIN_CHUNKS)))
    return _ChunkedCorpus(
        checkpoint_bucketed(corpus.withColumn("chunk", chunk_id), "chunk"),
        n_words,
        text_bytes,
    )


def _score_chunk(
    chunk: pa.Table,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    n_reference_words: int,
    leave_one_out: bool,
) -> pa.Table:
    words = Words(chunk["text"], ALPHANUMERIC)
    doc_indices, n_docs = words.owners(), len(chunk)
    max_orders = (concat_ranges(np.ones_like(words.counts), words.counts)).clip(
        max=order
    )

    lower_order_counts = _ngram_counts_per_word(words, joined_counts, 1, leave_one_out)
    n_unseen = np.bincount(doc_indices[lower_order_counts == 0], minlength=n_docs)
    scores = (lower_order_counts + 1) / (
        n_reference_words - leave_one_out * words.counts[doc_indices] + 1
    )
    matched_orders = np.ones_like(max_orders)
    for size in range(2, order + 1):
        counts = _ngram_counts_per_word(words, joined_counts, size, leave_one_out)
        seen = np.flatnonzero(counts)
        # Only a hash collision can make an n-gram appear more frequent than its context.
        scores[seen] = counts[seen] / np.maximum(
            lower_order_counts[seen - 1], counts[seen]
        )
        matched_orders[seen] = size
        lower_order_counts = counts

    log_scores = np.log10(scores) + (max_orders - matched_orders) * np.log10(backoff)
    doc_scores = np.bincount(doc_indices, log_scores, n_docs).astype(np.float64)
    return pa.table(
        [chunk["doc_id"], words.counts, n_unseen, doc_scores], schema=_SCORES_SCHEMA
    )


def _ngram_counts_per_word(
    words: Words, joined_counts: pa.Table, size: int, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, optionally excluding occurrences in the same document."""
    counts = np.zeros(len(words.starts), np.int64)
    starts, hashes = words.grams(size)
    if len(starts):
        [batch] = (
            joined_counts.filter(pc.equal(joined_counts["size"], size))
            .sort_by("bucket")
            .combine_chunks()
            .to_batches()
        )
        hash_order = stable_argsort(hashes)
        starts = starts[hash_order]
        is_new_entry = mark_run_starts(hashes[hash_order])
        totals = unpack_counts(batch)[np.cumsum(is_new_entry) - 1]
        if leave_one_out:
            in_doc_counts = np.diff(
                np.flatnonzero(is_new_entry | mark_run_starts(words.owners()[starts])),
                append=len(starts),
            )
            totals -= np.repeat(in_doc_counts, in_doc_counts)
        counts[starts + size - 1] = totals
    return counts
