"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every ``k``-word n-gram and keeps the minimum
of each window of ``t - k + 1`` hashes, so texts that share ``t`` consecutive words share a fingerprint.
Documents are joined to benchmark items on fingerprint, and each hit is extended word by word to
check whether the matching span reaches the required length.

The corpus is read once. A fixed-size bit filter prefilters its fingerprints, with no false negatives
and few false positives, and only candidate documents have their text stored and shuffled. The benchmark
itself may be of any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    octet_length,
    size,
    struct,
    zeroifnull,
)

from tripmart.llm.batches import Columns, map_texts
from tripmart.llm.corpus import (
    drop_matching_docs,
    keyed_texts,
    checkpoint,
    checkpoint_with_row_ids,
    text_or_empty,
)
from tripmart.llm.spans import (
    SPANS_TYPE,
    common_prefix_length,
    merge_spans,
    empty_spans,
    total_span_length,
)
from tripmart.llm.words import ALPHANUMERIC, Words
from tripmart.operators.joins import MAX_BROADCAST_BYTES

FILTER_BITS = 2**26

_SEED_ROW_BYTES = 64
_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "span": pa.int32(),
        "context": pa.binary(),
        "offset": pa.int32(),
    }
)
_SEEDED_ITEMS_SCHEMA = pa.schema(
    {"item_id": pa.string(), "seeds": pa.list_(_SEED_TYPE)}
)
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "text_key": pa.int64(), "n_words": pa.int64()}
_PREFILTERED_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "fingerprints": pa.list_(pa.int64()), "text": pa.string()}
)
_EXTENDED_HITS_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "spans": SPANS_TYPE, "item_ids": pa.list_(pa.string())}
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span_words: int = 10
) -> DataFrame:
    """Find all spans that match ``span_words`` consecutive words of a benchmark item, or all of a shorter item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are alphanumeric, with A-Z lowercased. For each
    row, returns ``doc_id``, ``text_key``, ``n_words``, the merged ``spans`` (word indices, end exclusive), the
    distinct matching ``item_ids`` (as sorted strings), ``n_hit`` (words covered by spans) and ``contaminated``.

    Null and empty texts on either side have no words and never match. Items with a null id produce spans
    but are not listed, and duplicate item ids are listed once. Each row of ``docs`` is checked independently
    and in full, regardless of its ``doc_id``. Other columns are ignored. Empty input gives an empty result.
    """
    if span_words < 1:
        raise ValueError(f"span_words must be positive, not {span_words}")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty()
    )
    seeded_items = map_texts(
        items, partial(_extract_item_seeds, span_words), _SEEDED_ITEMS_SCHEMA
    )
    seeds = checkpoint(seeded_items.select("item_id", inline("seeds")))
    # Estimate the in-memory size: duplicate items compress well, so the Parquet size would be too low.
    row_bytes = (
        _SEED_ROW_BYTES + octet_length("context") + zeroifnull(octet_length("item_id"))
    )
    span_lengths, seed_bytes = seeds.agg(
        collect_set("span"), zeroifnull(F.sum(row_bytes))
    ).first()
    seed_lookup = (
        broadcast(seeds) if seed_bytes <= MAX_BROADCAST_BYTES else seeds.hint("merge")
    )
    guarantees = sorted(
        {_guarantee_threshold(span, span_words) for span in span_lengths}
    )

    prefilter = partial(_prefilter_docs, guarantees, _broadcast_bit_filter(seeds))
    prefiltered = checkpoint_with_row_ids(
        map_texts(keyed_texts(docs), prefilter, _PREFILTERED_SCHEMA)
    )
    candidates = prefiltered.filter("size(fingerprints) > 0")
    hits = (
        candidates.select(
            "row", explode(array_distinct("fingerprints")).alias("fingerprint")
        )
        .join(seed_lookup, "fingerprint")
        .groupBy("row")
        .agg(collect_list(struct("item_id", *_SEED_TYPE.names)).alias("hits"))
    )
    with_hits = candidates.drop("fingerprints").join(hits, "row", "left")
    extended = map_texts(
        with_hits, partial(_extend_hits, guarantees), _EXTENDED_HITS_SCHEMA
    )
    non_candidates = prefiltered.filter("size(fingerprints) = 0").select(
        *_DOCUMENT_FIELDS,
        empty_spans().alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    summary_columns = {
        "n_hit": total_span_length("spans"),
        "contaminated": size("spans") > 0,
    }
    return extended.unionByName(non_candidates).withColumns(summary_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    return drop_matching_docs(
        docs, find_contamination(docs, benchmark, span_words).filter("contaminated")
    )


def winnow(words: Words, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint start indices and hashes. Texts sharing ``guarantee`` consecutive words share a hash."""
    ngram_size = guarantee - guarantee // 3
    window_size = guarantee - ngram_size + 1
    starts, hashes = words.grams(ngram_size)
    n_windows = max(len(hashes) - window_size + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.min_scalar_type(window_size))
    for offset in range(1, window_size):
        shifted = hashes[offset : offset + n_windows]
        np.putmask(min_offsets, shifted <= min_hashes, offset)
        np.minimum(min_hashes, shifted, out=min_hashes)
    text_indices = words.owners()[starts]
    valid_windows = np.flatnonzero(
        text_indices[:n_windows] == text_indices[window_size - 1 :]
    )
    selected = np.zeros(len(hashes), bool)
    selected[valid_windows + min_offsets[valid_windows]] = True
    return starts[selected], hashes[selected].view(np.int64)


def _guarantee_threshold(span: int, span_words: int) -> int:
    """Lower the threshold for short items, which need denser winnowing. Halving keeps distinct thresholds few."""
    while span_words > span:
        span_words //= 2
    return span_words


def _extract_item_seeds(span_words: int, batch: pa.RecordBatch) -> Columns:
    """Extract each item's fingerprints, with enough context words to verify any span containing them."""
    words = Words(batch["text"], ALPHANUMERIC)
    spans = words.counts.clip(max=span_words).tolist()
    guarantees = [_guarantee_threshold(span, span_words) for span in spans]
    item_indices = words.owners()
    seeds = [set() for _ in spans]
    for guarantee in set(guarantees) - {0}:
        for word_idx, fingerprint in zip(*winnow(words, guarantee), strict=True):
            item_idx = item_indices[word_idx]
            if guarantees[item_idx] == guarantee:
                start = max(word_idx - spans[item_idx] + 1, words.bounds[item_idx])
                context = words.between(
                    start, min(word_idx + spans[item_idx], words.bounds[item_idx + 1])
                )
                seeds[item_idx].add(
                    (fingerprint, spans[item_idx], b" ".join(context), word_idx - start)
                )
    return {
        "item_id": batch["item_id"],
        "seeds": [sorted(item_seeds) for item_seeds in seeds],
    }


def _broadcast_bit_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap of ``FILTER_BITS`` bits, indexed by the low bits of each fingerprint."""
    bits = seeds.select(
        col("fingerprint").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")
    )
    cells = (
        bits.groupBy(expr("bit div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _fingerprints(
    words: Words, guarantees: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``winnow`` for each guarantee threshold and sort the combined results by word position."""
    starts, hashes = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(winnow(words, guarantee) for guarantee in guarantees),
        ]
    )
    order = np.argsort(starts, kind="stable")
    return starts[order], hashes[order]


def _prefilter_docs(
    guarantees: Sequence[int], bit_filter: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Return each document's fingerprints that pass the bit filter, setting its text to null if none do."""
    words = Words(batch["text"], ALPHANUMERIC)
    starts, hashes = _fingerprints(words, guarantees)
    bits = hashes & (FILTER_BITS - 1)
    passed = (bit_filter.value[bits >> 6] >> (bits & 63)) & 1 == 1
    bounds = np.searchsorted(starts[passed], words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "text_key": batch["text_key"],
        "n_words": words.counts,
        "fingerprints": pa.ListArray.from_arrays(bounds, hashes[passed]),
        "text": batch["text"].take(
            pa.array(np.arange(len(batch)), mask=np.diff(bounds) == 0)
        ),
    }


def _extend_hits(guarantees: Sequence[int], batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], ALPHANUMERIC)
    starts, hashes = _fingerprints(words, guarantees)
    bounds = np.searchsorted(starts, words.bounds)
    spans, item_ids = [], []
    for doc_idx, hits in enumerate(batch["hits"]):
        doc_slice = slice(bounds[doc_idx], bounds[doc_idx + 1])
        positions = starts[doc_slice] - words.bounds[doc_idx]
        doc_spans, items = _find_matching_spans(
            words.of_text(doc_idx), positions, hashes[doc_slice], hits.as_py() or []
        )
        spans.append(doc_spans)
        item_ids.append(sorted(items - {None}))
    return {
        **{name: batch[name] for name in _DOCUMENT_FIELDS},
        "spans": spans,
        "item_ids": item_ids,
    }


def _find_matching_spans(
    text: list[bytes], positions: np.ndarray, fingerprints: np.ndarray, hits: list[dict]
) -> tuple[list[tuple[int, int]], set[str | None]]:
    """Extend each hit in both directions while the words match, keeping those that reach the item's span length."""
    items_by_seed = defaultdict(list)
    for hit in hits:
        items_by_seed[tuple(hit[name] for name in _SEED_TYPE.names)].append(
            hit["item_id"]
        )
    spans, matched_ids = [], set()
    for (fingerprint, span, context_bytes, offset), item_ids in items_by_seed.items():
        context = context_bytes.split()
        n_spans_before = len(spans)
        left_context = context[:offset][::-1]
        right_context = context[offset:]
        for pos in positions[fingerprints == fingerprint].tolist():
            start = pos - common_prefix_length(
                left_context, text[max(pos - offset, 0) : pos][::-1]
            )
            end = pos + common_prefix_length(
                right_context, text[pos : pos + len(right_context)]
            )
            if end - start >= span:
                spans.append((start, end))
        if len(spans) > n_spans_before:
            matched_ids.update(item_ids)
    return merge_spans(spans), matched_ids
