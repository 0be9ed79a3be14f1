"""Compression-based toxicity classification using two Zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. Every window of a document is
compressed with both, and its *gain* is the number of bytes that the toxic dictionary saves over the
other. The frequency and local density of windows that reach each gain threshold are calibrated to a
probability on texts held out from dictionary training.

Toxic text consists mostly of ordinary words, whose chance matches would dominate the signal. Words
are therefore replaced by fixed-width codes before compression, so that only whole words and whole
stems can match, and each dictionary is trained on the discriminative terms of its class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tripmart.llm.batches import text_slices
from tripmart.llm.corpus import texts, use_small_batches, text_or_empty
from tripmart.llm.signatures import shingle_sets
from tripmart.llm.training import (
    DEFAULT_SAMPLE_LIMIT,
    SampleLimit,
    sample_labelled_docs,
    sigmoid,
)
from tripmart.llm.words import (
    ALPHANUMERIC,
    Words,
    split_evenly,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
)

WINDOW_WORDS = 16
WINDOWS_PER_SEGMENT = 16
STEM_BYTES = 5
CODE_BYTES = 12
GAIN_THRESHOLDS = (6, 12, 22, 30)
DICTIONARY_BYTES = 112 * 2**10
# Minimum between-class frequency ratio and log-likelihood ratio for a term to count as discriminative.
MIN_CONTRAST, MIN_EVIDENCE = 12, 8
CALIBRATION_FOLDS = 3

# Zstandard stores a block uncompressed unless compression saves several bytes. These zeros guarantee that saving.
_PADDING_PREFIX = bytes(48)
_L2_PENALTY = 0.1
_NUM_FEATURES = 2 + 2 * len(GAIN_THRESHOLDS)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and the logistic regression weights that map gain features to a probability."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each row.

        Rows are scored independently and in full, regardless of ``doc_id``, without a shuffle. A null or empty
        text is treated as one empty window. Other columns are ignored. Empty input gives empty output.
        """
        return texts(docs).select("doc_id", self._score_of_text().alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns, in one pass without a shuffle."""
        use_small_batches(docs.sparkSession)
        return docs.filter(self._score_of_text() < threshold)

    def _score_of_text(self) -> Column:
        def score_batch(column: pa.Array) -> pa.Array:
            features = _extract_features(
                pa.table({"text": column}),
                [self.toxic_dictionary, self.ordinary_dictionary],
            )
            return pa.array(sigmoid(features @ self.weights))

        return arrow_udf(score_batch, "double")(text_or_empty())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Train on a sample from ``sample_labelled_docs``, where ``label`` 1 marks toxic text.

    If the sample is empty, every score is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, bound)
    vocabularies, is_unique = _build_vocabularies(sample)
    sample = sample.filter(is_unique)
    is_toxic = sample["label"].to_numpy() == 1

    folds = np.arange(len(is_toxic)) % CALIBRATION_FOLDS
    features = np.zeros((len(is_toxic), _NUM_FEATURES))
    for held_out in (folds == fold for fold in np.unique(folds)):
        dictionaries = _build_dictionaries(
            list(compress(vocabularies, ~held_out)), is_toxic[~held_out]
        )
        features[held_out] = _extract_features(sample.filter(held_out), dictionaries)
    return ToxicityModel(
        *_build_dictionaries(vocabularies, is_toxic),
        _fit_logistic_regression(features, is_toxic),
    )


def _hash_terms(words: Words) -> np.ndarray:
    """Return the stem hash and the full-word hash of each word."""
    return np.column_stack([~words.prefix_hashes(STEM_BYTES), words.hashes()])


def _encode_terms(terms: np.ndarray) -> bytes:
    return (
        np.stack([terms, mix64(terms)], axis=-1)
        .view(np.uint8)
        .reshape(-1, 16)[:, :CODE_BYTES]
        .tobytes()
    )


def _build_vocabularies(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct terms of each text, skipping near-duplicates, and a mask of the retained texts.

    A text is a near-duplicate if most of its smallest shingle hashes have already been seen. Duplicates
    of one toxic text would make all its rare words look toxic.
    """
    vocabularies, is_unique, seen = [], [], set()
    for batch in text_slices(sample.to_batches()):
        words = Words(batch["text"], ALPHANUMERIC)
        terms = _hash_terms(words)
        for shingles, (start, end) in zip(
            shingle_sets(words, 3), pairwise(words.bounds), strict=True
        ):
            sketch = set(shingles[:8].tolist())
            is_unique.append(2 * len(sketch & seen) <= len(sketch))
            if is_unique[-1]:
                seen |= sketch
                doc_terms = np.sort(terms[start:end], axis=None)
                vocabularies.append(doc_terms[mark_run_starts(doc_terms)])
    return vocabularies, np.array(is_unique, bool)


def _build_dictionaries(
    vocabularies: list[np.ndarray], is_toxic: np.ndarray
) -> list[bytes]:
    """Build the toxic and ordinary dictionaries, capping the latter at the toxic term count to avoid size bias."""
    class_vocabs = [
        list(compress(vocabularies, mask)) for mask in (is_toxic, ~is_toxic)
    ]
    toxic_hashes, ordinary_hashes = (
        np.sort(np.concatenate([np.empty(0, np.uint64), *vocabs]))
        for vocabs in class_vocabs
    )
    toxic_terms = _select_discriminative_terms(
        toxic_hashes, ordinary_hashes, MIN_EVIDENCE
    )
    ordinary_terms = _select_discriminative_terms(ordinary_hashes, toxic_hashes, 0)[
        : len(toxic_terms)
    ]
    return list(map(_train_dictionary, class_vocabs, (toxic_terms, ordinary_terms)))


def _select_discriminative_terms(
    class_hashes: np.ndarray, other_hashes: np.ndarray, min_llr: float
) -> np.ndarray:
    """Return the discriminative terms of a class, by descending log-likelihood ratio (LLR).

    Both arrays must be sorted and list each term hash once per text that contains it.
    """
    if not len(class_hashes) or not len(other_hashes):
        return class_hashes[:0]
    terms, class_counts = np.unique(class_hashes, return_counts=True)
    other_counts = np.searchsorted(other_hashes, terms, "right") - np.searchsorted(
        other_hashes, terms, "left"
    )
    class_rate = class_counts / len(class_hashes)
    other_rate = other_counts / len(other_hashes)
    rate = (class_counts + other_counts) / (len(class_hashes) + len(other_hashes))
    llr = class_counts * np.log(class_rate / rate) + other_counts * np.log(
        np.where(other_counts > 0, other_rate / rate, 1)
    )
    selected = np.flatnonzero(
        (class_rate >= MIN_CONTRAST * other_rate) & (llr >= min_llr)
    )
    return terms[selected[np.argsort(-llr[selected], kind="stable")]]


def _train_dictionary(vocabularies: list[np.ndarray], terms: np.ndarray) -> bytes:
    """Train a dictionary on the vocabularies filtered to ``terms``. With too little data, use the encoded terms."""
    sorted_terms = np.sort(np.append(terms, ~np.uint64(0)))
    samples = [
        _encode_terms(
            vocab[sorted_terms[np.searchsorted(sorted_terms, vocab)] == vocab]
        )
        for vocab in vocabularies
    ]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(filter(None, samples)), k=64, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return bytes(8) + _encode_terms(terms) + bytes(8)
    return dictionary.as_bytes()


def _extract_features(docs: pa.Table, dictionaries: Sequence[bytes]) -> np.ndarray:
    """Return per-text features: intercept, log length, and peak density and rate of windows per gain threshold."""
    frame_options = {"write_dict_id": False, "write_content_size": False}
    zstd_dicts = map(zstandard.ZstdCompressionDict, dictionaries)
    compressors = [
        zstandard.ZstdCompressor(dict_data=zstd_dict, **frame_options)
        for zstd_dict in zstd_dicts
    ]
    slice_features = (
        _extract_slice_features(batch, compressors)
        for batch in text_slices(docs.to_batches())
    )
    return np.vstack([np.empty((0, _NUM_FEATURES)), *slice_features])


def _extract_slice_features(
    batch: pa.RecordBatch, compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    words = Words(batch["text"], ALPHANUMERIC)
    encoded = _encode_terms(_hash_terms(words))
    window_offsets, window_counts = split_evenly(words.bounds, WINDOW_WORDS)
    windows = [
        _PADDING_PREFIX + encoded[start:end]
        for start, end in pairwise((window_offsets * 2 * CODE_BYTES).tolist())
    ]
    toxic_sizes, ordinary_sizes = (
        np.fromiter(map(len, map(c.compress, windows)), np.int64) for c in compressors
    )
    gains = ordinary_sizes - toxic_sizes

    doc_offsets = lengths_to_offsets(window_counts)
    segment_ends = np.minimum(
        np.arange(len(gains)) + WINDOWS_PER_SEGMENT,
        np.repeat(doc_offsets[1:], window_counts),
    )
    features = [np.ones(len(window_counts)), np.log1p(words.counts) / 4]
    for threshold in GAIN_THRESHOLDS:
        cumulative_hits = lengths_to_offsets(gains >= threshold)
        peak_hits = np.maximum.reduceat(
            cumulative_hits[segment_ends] - cumulative_hits[:-1], doc_offsets[:-1]
        )
        features += [
            np.log1p(peak_hits),
            2 * np.sqrt(np.diff(cumulative_hits[doc_offsets]) / (window_counts + 1)),
        ]
    return np.column_stack(features)


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (predicted - is_toxic) + _L2_PENALTY * weights
        )
    return weights
