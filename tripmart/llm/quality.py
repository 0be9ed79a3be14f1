"""A quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages with character, word-length and repetition features. The network in
``tripmart.llm.attention`` encodes the passages, applies attention pooling and scores the result, so a
low-quality passage can lower a document's score without any passage-level labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.attention import AttentionNetwork, train
from tripmart.llm.batches import Columns, map_texts, text_slices
from tripmart.llm.corpus import texts
from tripmart.llm.training import (
    DEFAULT_SAMPLE_LIMIT,
    SampleLimit,
    sample_labelled_docs,
)
from tripmart.llm.words import (
    CASE_SENSITIVE,
    Words,
    split_evenly,
    lengths_to_offsets,
    mark_run_starts,
)

_MAX_WORD_LENGTH = 16
# Classes for the byte histogram. Each punctuation mark has its own class, and all unlisted bytes share one more.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    *string.punctuation,
)
_CLASS_COUNT = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_FEATURE_COUNT = _CLASS_COUNT + _MAX_WORD_LENGTH + 4
_SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "attention": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class QualityModel:
    """A trained network with its passage length and feature standardisation parameters."""

    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    network: AttentionNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1) and per-passage ``attention`` for each row.

        Rows are scored independently on all their passages, regardless of ``doc_id`` and without a shuffle.
        Null or empty text counts as one empty passage. Other columns are ignored, and empty input yields empty output.
        """
        return map_texts(texts(docs), self._score_slice, _SCORES_SCHEMA)

    def _score_slice(self, batch: pa.RecordBatch) -> Columns:
        features, bag_sizes = extract_passage_features(
            batch["text"], self.passage_words
        )
        result = self.network.forward((features - self.centre) / self.scale, bag_sizes)
        attention = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), result.attention.astype(np.float32)
        )
        return {
            "doc_id": batch["doc_id"],
            "score": result.probability,
            "attention": attention,
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = DEFAULT_SAMPLE_LIMIT,
    passage_words: int = 48,
    width: int = 32,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train on ``sample_labelled_docs``, where ``label`` 1 marks good text. With an empty sample, all scores are 0.5."""
    sample = sample_labelled_docs(docs, labels, bound)
    feature_batches = [
        extract_passage_features(batch["text"], passage_words)
        for batch in text_slices(sample.to_batches())
    ]
    empty_batch = np.empty((0, _FEATURE_COUNT), np.float32), np.empty(0, np.int64)
    features, bag_sizes = map(
        np.concatenate, zip(empty_batch, *feature_batches, strict=True)
    )
    # The floor on the scale prevents characters that are rare in the sample from dominating the other features.
    centre, scale = (
        (features.mean(axis=0), features.std(axis=0) + 0.05)
        if len(bag_sizes)
        else (np.zeros(1), np.ones(1))
    )
    network = train(
        (features - centre) / scale,
        bag_sizes,
        sample["label"].to_numpy(),
        width,
        steps,
        seed,
    )
    return QualityModel(passage_words, centre, scale, network)


def extract_passage_features(
    column: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text."""
    words = Words(column, CASE_SENSITIVE)
    bounds, bag_sizes = split_evenly(words.bounds, passage_words)
    lengths = np.diff(bounds)
    passage_ids = np.arange(len(bounds) - 1)
    word_to_passage = np.repeat(passage_ids, lengths)
    joined_text, space_offsets = words.single_spaced()

    def compute_frequencies(
        group_ids: np.ndarray, class_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            group_ids * n_bins + class_ids, minlength=len(passage_ids) * n_bins
        ).reshape(-1, n_bins)
        return histogram / histogram.sum(axis=1, keepdims=True).clip(min=1)

    def compute_repetition_rate(hashes: np.ndarray) -> np.ndarray:
        keys = np.sort(word_to_passage << 32 | (hashes >> 32).view(np.int64))
        return compute_frequencies(word_to_passage, ~mark_run_starts(keys), 2)[:, 1]

    previous_hashes = np.where(
        mark_run_starts(word_to_passage), np.uint64(0), np.roll(words.hashes(), 1)
    )
    byte_classes = np.frombuffer(joined_text[:-1].translate(_BYTE_TO_CLASS), np.uint8)
    features = [
        compute_frequencies(
            np.repeat(passage_ids, np.diff(space_offsets[bounds])),
            byte_classes,
            _CLASS_COUNT,
        ),
        compute_frequencies(
            word_to_passage,
            (words.ends - words.starts).clip(max=_MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        compute_frequencies(word_to_passage, words.hashes() == previous_hashes, 2)[
            :, 1
        ],
        compute_repetition_rate(words.hashes()),
        compute_repetition_rate(words.hashes() + 3 * previous_hashes),
        lengths / passage_words,
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32), bag_sizes
