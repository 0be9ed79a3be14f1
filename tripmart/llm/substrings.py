"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

A document's *reference* is all text with a smaller ``doc_id``. It is split into overlapping blocks, so
that every window of ``min_words`` words is fully contained in one block.

1. Index every window of every block by its hash. For each window that occurs earlier, link the
   document to one earlier block containing it; other blocks could only contribute short factors.
2. Extract those candidate blocks from their source texts and join them to the document.
3. Greedily parse the document into the longest factors found in its blocks. Factors of at least
   ``min_words`` words are duplicates. A factor boundary can split another long match, so windows
   that cross the end of each factor are checked too.

The parser compares actual words, so hash collisions cannot cause false removals. Each corpus slice
deduplicates its windows before the shuffle, so even a passage shared by a third of all documents causes
no skew in its index bucket or on the block where it first occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set

from tripmart.llm.batches import (
    Columns,
    bucket_count,
    assign_buckets,
    repartition_by_bucket,
    groups,
    map_batches,
    map_texts,
    pack_by_bucket,
    text_slices,
    unpack,
)
from tripmart.llm.corpus import checkpoint, text_bytes, texts
from tripmart.llm.spans import (
    SPANS_TYPE,
    common_prefix_length,
    merge_spans,
    total_span_length,
)
from tripmart.llm.words import CASE_SENSITIVE, Words, mark_run_starts, mix64
from tripmart.operators.joins import broadcast_if_small

INDEX_SLICE_BYTES = 4 * 2**20
MERGE_ENTRIES = 2**20

_LINK_DTYPE = np.dtype(
    [("doc_id", np.int64), ("source_id", np.int64), ("block", np.int32)]
)
_LINK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source_id": pa.int64(), "block": pa.int32()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "hashes": pa.binary(),
        "doc_ids": pa.binary(),
        "blocks": pa.binary(),
        "links": pa.binary(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {"source_id": pa.int64(), "block": pa.int32(), "words": pa.binary()}
)
_PARSED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "spans": SPANS_TYPE,
        "text": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_words: int = 64
) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, not the
    deduplicated text. Returns per row ``doc_id``, ``n_words``, the removed ``spans`` (word indices, end
    exclusive), ``text`` (the remaining words joined by single spaces) and ``n_removed``. ``block_words`` trades
    off the number of shuffled blocks against their length and does not affect the result.

    Null and empty texts have no words. Duplicates within one text or between rows with the same id are
    kept. Rows with a null id are never matched against other rows. Other columns are ignored, and empty
    input yields empty output. Memory usage scales with the longest text, not with corpus size.
    """
    if min(min_words, block_words) < 1:
        raise ValueError("min_words and block_words must be positive")
    corpus = texts(docs)
    links = checkpoint(
        _find_candidate_blocks(
            corpus.filter("doc_id IS NOT NULL"), min_words, block_words
        )
    )

    block_ids = checkpoint(
        links.groupBy(col("source_id").alias("doc_id")).agg(
            collect_set("block").alias("blocks")
        )
    )
    source_docs = corpus.join(broadcast_if_small(block_ids), "doc_id")
    blocks = map_texts(
        source_docs, partial(_split_into_blocks, min_words, block_words), _BLOCK_SCHEMA
    )
    candidate_blocks = links.join(blocks, ["source_id", "block"])
    references = checkpoint(
        candidate_blocks.groupBy("doc_id").agg(collect_list("words").alias("reference"))
    )

    # Force a sort-merge join: repeated blocks compress so well in Parquet that Spark could wrongly choose a broadcast.
    with_references = corpus.join(references.hint("merge"), "doc_id", "left")
    parsed_df = map_texts(
        with_references, partial(_parse_texts, min_words), _PARSED_SCHEMA
    )
    return parsed_df.withColumns(
        {"text": col("text").cast("string"), "n_removed": total_span_length("spans")}
    )


def find_duplicate_spans(
    words: list[bytes], blocks: Iterable[list[bytes]], min_words: int
) -> list[tuple[int, int]]:
    """Greedily parse the words against the blocks and return the spans covered by matches of at least ``min_words``."""
    index = defaultdict(list)
    for block in blocks:
        for start, window_hash in enumerate(_hash_windows(block, min_words)):
            index[window_hash].append((block, start))
    if not index:
        return []
    window_hashes = list(_hash_windows(words, min_words))

    def longest_match_length(pos: int) -> int:
        hits = index.get(window_hashes[pos], ())
        lengths = (
            common_prefix_length(block[start:], words[pos : pos + len(block) - start])
            for block, start in hits
        )
        return max(lengths, default=0)

    spans, pos = [], 0
    while pos < len(window_hashes):
        if (
            window_hashes[pos] not in index
            or (length := longest_match_length(pos)) < min_words
        ):
            pos += 1
            continue
        spans.append((pos, pos + length))
        pos += length
        for overlap_start in reversed(
            range(pos - min_words + 1, min(pos, len(window_hashes)))
        ):
            if longest_match_length(overlap_start) >= min_words:
                spans.append((overlap_start, overlap_start + min_words))
                break
    return merge_spans(spans)


def _hash_windows(words: list[bytes], size: int) -> Iterator[int]:
    return map(
        hash,
        zip(*(islice(words, offset, None) for offset in range(size)), strict=False),
    )


class _IndexEntries(NamedTuple):
    """Parallel arrays of window hashes and the document and block that contain each window."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    blocks: np.ndarray

    def take(self, indexer: np.ndarray) -> _IndexEntries:
        return _IndexEntries(*(column[indexer] for column in self))


def _find_candidate_blocks(
    corpus: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Link each ``doc_id`` to earlier blocks (``source_id``, ``block``) that cover all its duplicate windows."""
    buckets = bucket_count(corpus.sparkSession, text_bytes(corpus))
    index = map_batches(
        corpus, partial(_index_slices, min_words, block_words, buckets), _INDEX_SCHEMA
    )
    return map_batches(
        repartition_by_bucket(index).sortWithinPartitions("bucket"),
        _link_buckets,
        _LINK_SCHEMA,
    ).distinct()


def _index_slices(
    min_words: int, block_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Index the earliest occurrence of each window per slice. Links within a slice are emitted as separate rows."""
    for batch in text_slices(batches, INDEX_SLICE_BYTES):
        words = Words(batch["text"], CASE_SENSITIVE)
        starts, hashes = words.grams(min_words)
        row_indices = words.owners()[starts]
        block_ids = ((starts - words.bounds[row_indices]) // block_words).astype(
            np.int32
        )
        entries, links = _keep_earliest(
            [_IndexEntries(hashes, batch["doc_id"].to_numpy()[row_indices], block_ids)]
        )
        yield _build_index_rows(
            assign_buckets(entries.hashes, buckets), **entries._asdict()
        )
        yield _build_index_rows(
            assign_buckets(mix64(links["doc_id"].astype(np.uint64)), buckets),
            links=links,
        )


def _build_index_rows(buckets: np.ndarray, **arrays: np.ndarray) -> Columns:
    """Pack arrays into index rows by bucket, preserving their order within each bucket so that ids compress well."""
    order = np.argsort(buckets, kind="stable")
    rows = pack_by_bucket(
        buckets[order], **{name: values[order] for name, values in arrays.items()}
    )
    return {**dict.fromkeys(_INDEX_SCHEMA.names, [b""] * len(rows["bucket"])), **rows}


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, bucket_batches in groups(batches, "bucket"):
        for links in _link_bucket(bucket_batches):
            yield {
                name: np.ascontiguousarray(links[name]) for name in _LINK_DTYPE.names
            }


def _link_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield one bucket's links. Any earlier occurrence is a valid source, so entries can be reduced incrementally."""
    pending, limit = [], MERGE_ENTRIES
    for batch in batches:
        yield unpack(batch["links"], _LINK_DTYPE)[0]
        columns = zip(
            _IndexEntries._fields, (np.uint64, np.int64, np.int32), strict=True
        )
        pending.append(
            _IndexEntries(*(unpack(batch[name], dtype)[0] for name, dtype in columns))
        )
        if sum(len(entries.hashes) for entries in pending) > limit:
            earliest, links = _keep_earliest(pending)
            pending, limit = [earliest], len(earliest.hashes) + MERGE_ENTRIES
            yield links
    yield _keep_earliest(pending)[1]


def _keep_earliest(
    entry_batches: list[_IndexEntries],
) -> tuple[_IndexEntries, np.ndarray]:
    """Deduplicate entries by hash, keeping the smallest ``doc_id``, and link later documents to the retained entry."""
    entries = _IndexEntries(*map(np.concatenate, zip(*entry_batches, strict=True)))
    order = np.argsort(entries.hashes)
    is_first = mark_run_starts(entries.hashes[order])
    duplicates = order[~(is_first & np.roll(is_first, -1))]
    duplicates = duplicates[np.lexsort(entries.take(duplicates)[::-1])]
    is_first = mark_run_starts(entries.hashes[duplicates])
    earliest = duplicates[is_first][np.cumsum(is_first) - 1]

    is_later = entries.doc_ids[duplicates] > entries.doc_ids[earliest]
    columns = [
        entries.doc_ids[duplicates[is_later]],
        entries.doc_ids[earliest[is_later]],
        entries.blocks[earliest[is_later]],
    ]
    order = np.lexsort(columns)
    distinct_indices = order[
        np.logical_or.reduce([mark_run_starts(column[order]) for column in columns])
    ]
    links = np.asarray(
        np.rec.fromarrays(
            [column[distinct_indices] for column in columns], dtype=_LINK_DTYPE
        )
    )

    keep_mask = np.ones(len(entries.hashes), bool)
    keep_mask[duplicates[~is_first]] = False
    return entries.take(keep_mask), links


def _split_into_blocks(
    min_words: int, block_words: int, batch: pa.RecordBatch
) -> Columns:
    words = Words(batch["text"], CASE_SENSITIVE)
    block_ids = batch["blocks"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["blocks"].value_lengths().to_numpy()
    )
    starts = (
        words.bounds[row_indices] + block_ids.to_numpy().astype(np.int64) * block_words
    )
    ends = np.minimum(
        starts + block_words + min_words - 1, words.bounds[row_indices + 1]
    )
    block_texts = [
        b" ".join(words.between(start, end))
        for start, end in zip(starts, ends, strict=True)
    ]
    return {
        "source_id": batch["doc_id"].take(row_indices),
        "block": block_ids,
        "words": block_texts,
    }


def _parse_texts(min_words: int, batch: pa.RecordBatch) -> Columns:
    word_counts = []
    spans = []
    deduplicated_texts = []
    for text, reference in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(),
        batch["reference"],
        strict=True,
    ):
        words = text.split()
        duplicate_spans = find_duplicate_spans(
            words, map(bytes.split, set(reference.as_py() or ())), min_words
        )
        retained_words, prev_end = [], 0
        for start, end in duplicate_spans:
            retained_words += words[prev_end:start]
            prev_end = end
        word_counts.append(len(words))
        spans.append(duplicate_spans)
        deduplicated_texts.append(b" ".join(retained_words + words[prev_end:]))
    return {
        "doc_id": batch["doc_id"],
        "n_words": word_counts,
        "spans": spans,
        "text": deduplicated_texts,
    }
