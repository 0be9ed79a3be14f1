"""Split batches of texts into words, represented as arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LONG_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSplitRule:
    """The ASCII word separators and whether to lowercase A-Z. All non-separators are word characters."""

    separators: bytes
    fold_case: bool

    def translation(self) -> bytes:
        table = bytes.maketrans(self.separators, b" " * len(self.separators))
        return table.lower() if self.fold_case else table


CASE_SENSITIVE = WordSplitRule(b" \t\n\v\f\r", fold_case=False)
CASE_INSENSITIVE = WordSplitRule(CASE_SENSITIVE.separators, fold_case=True)
ALPHANUMERIC = WordSplitRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and contains
    the words from index ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: WordSplitRule) -> None:
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # The padding lets any word be read eight bytes at a time.
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(rule.translation())
        self.text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self._hashes: np.ndarray | None = None

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words with indices in ``[start, end)``."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )

    def of_text(self, text_index: int) -> list[bytes]:
        return self.between(self.bounds[text_index], self.bounds[text_index + 1])

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words with exactly one space before each and after the last, and the offsets of those spaces."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[self.starts - 1] = keep_mask[-1] = True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = _hash_ranges(self.data, self.starts, self.ends - self.starts)
        return self._hashes

    def prefix_hashes(self, prefix_bytes: int) -> np.ndarray:
        """Hash the first ``prefix_bytes`` bytes of each word."""
        return _hash_ranges(
            self.data, self.starts, (self.ends - self.starts).clip(max=prefix_bytes)
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        words_left = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.starts)
        )
        ngram_starts = np.flatnonzero(words_left >= n)
        return ngram_starts, hash_ngrams(self.hashes(), n)[ngram_starts]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of ``n`` hashes into one hash."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for offset in range(n):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of ``hashes``.

    A plain sort with the indices packed into the low bits does nearly all the work, several times faster.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def split_evenly(offsets: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment between consecutive offsets into near-equal chunks of at most ``max_size``.

    Returns the chunk offsets and the number of chunks per segment. An empty segment produces one chunk.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // max_size), 1)
    segments = np.repeat(np.arange(len(counts)), counts)
    starts = (
        offsets[segments]
        + concat_ranges(np.zeros_like(counts), counts)
        * lengths[segments]
        // counts[segments]
    )
    return np.append(starts, offsets[-1]), counts


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64
        + (uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
        )
        hashes[pending] = mix64(hashes[pending] + blocks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
