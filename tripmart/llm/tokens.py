"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripmart.llm.batches import Columns, map_batches, pack, text_slices
from tripmart.llm.corpus import texts
from tripmart.llm.words import lengths_to_offsets, concat_ranges

TOKEN_ID = np.dtype("<u4")
SLICE_BYTES = 2 * 2**20
MAX_REMEMBERED_BYTES = 32 * 2**20

_WORDS_PER_CALL, _WORDS_PER_TEXT = 2_048, 16
# Byte-level tokenizers map this rare character to a single id, so it can delimit words that are encoded together.
_SEPARATOR = "\a"
_PROBE_TEXT = " It's 42  words,\n(or\tless) naïve. "
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each text without special tokens, append ``end_id``, and split it every ``max_tokens`` ids.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver.
    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary, as little-endian unsigned 32-bit integers). Requires no shuffle.

    A null or empty text produces one piece containing only ``end_id``. Rows are encoded independently and
    without truncation, regardless of ``doc_id``. Other columns are ignored. Empty input gives empty output.
    """
    if max_tokens < 1:
        raise ValueError(f"max_tokens must be positive, not {max_tokens}")
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        for batch in text_slices(batches, SLICE_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    return map_batches(texts(docs), tokenize, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> Columns:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * max_tokens,
        "length": piece_lengths,
        "ids": pack(ids, lengths_to_offsets(piece_lengths)),
    }


class _Encoder:
    """Tokenizer wrapper that caches token ids per distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_space = np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        )
        self._divider = self._encode_each([_SEPARATOR])[0]
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._drops_space:
            return self._encode_each(column.to_pylist())
        words = pc.ascii_split_whitespace(column)
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Look up the token ids of each distinct word, encoding and caching any cache misses."""
        if self._known.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = self._known[: len(self._known) * 3 // 4]
        positions = pc.index_in(self._known["word"], value_set=distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        word_batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [self._learn(words.to_pylist()) for words in word_batches]
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, *new_ids]
        )
        if new_ids:
            new_entries = pa.table(
                [new_words, pa.concat_arrays(new_ids)], schema=_WORD_CACHE_SCHEMA
            )
            self._known = pa.concat_tables([self._known, new_entries])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn(self, words: list[str]) -> pa.ListArray:
        """Encode words joined into short texts for speed, or individually if the separator is ambiguous."""
        separator = f" {_SEPARATOR} "
        starts = range(0, len(words), _WORDS_PER_TEXT)
        ids = self._encode_each(
            [separator.join(words[i : i + _WORDS_PER_TEXT]) + separator for i in starts]
        )[0]
        ends = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else ()
        )
        if len(ends) == len(words):
            ids = np.delete(ids, ends)
            offsets = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, offsets = self._encode_each(words)
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), lengths_to_offsets(
            list(map(len, encoded))
        )
