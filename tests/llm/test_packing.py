"""Test that tokenized pieces and packed sequences preserve the tokenizer's token IDs exactly."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import assert_rows_equal, create_df, collect_rows
from tripmart.llm import queries, tokens
from tripmart.llm.packing import assemble_sequences, pack_sequences
from tripmart.llm.tables import default_tokenizer_file
from tripmart.llm.tokens import tokenize_pieces


def expected_token_pieces(rows, tokenizer_file, size):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        ids = np.array([*encoding.ids, 0], "<u4")
        for start in range(0, len(ids), size):
            yield doc_id, start // size, start, len(ids[start : start + size]), ids[
                start : start + size
            ].tobytes()


def assert_contiguous_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 10_000)
    rng = random.Random(0)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [
        "It",
        "'s",
        " ",
        " ",
        "\n",
        "\a",
        "!",
        "12",
        "e",
        "́",
        "Σ",
        "İ",
        " ",
        "\x1c",
        "<|endoftext|>",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    rows = [
        *enumerate([*texts, prose(0, 200_000), *EDGE_CASE_TEXTS]),
        (None, "one"),
        (0, texts[0]),
    ]
    assert_rows_equal(
        tokenize_pieces(documents(spark, rows).coalesce(2), tokenizer_file, 64),
        expected_token_pieces(rows, tokenizer_file, 64),
    )


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = [
        *((seed, prose(seed, seed)) for seed in range(120)),
        (None, "one"),
        (None, None),
        (5, prose(5, 5)),
    ]
    pieces_df = tokenize_pieces(documents(spark, rows), default_tokenizer_file(), 64)
    packed_df = pack_sequences(
        pieces_df.selectExpr("*", "'old' AS offset", "'carried' AS shard"),
        64,
        shard_pieces=100,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    recovered = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_rows_equal(
        recovered, expected_token_pieces(rows, default_tokenizer_file(), 64)
    )
    assert assert_contiguous_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    ) == len(sequences)
    assert_rows_equal(
        pack_sequences(pieces_df.repartition(7), 64, shard_pieces=100),
        packed_df.drop("shard"),
    )


def test_duplicate_pieces_are_distributed_across_shards(spark):
    rows = [(None, 0, 7)] * 1_000 + [(doc_id, 0, 3) for doc_id in range(1_000)]
    pieces_df = create_df(spark, rows, "doc_id long, piece int, length long")
    packed_rows = collect_rows(pack_sequences(pieces_df, 10, shard_pieces=100))
    assert_rows_equal([row[:3] for row in packed_rows], rows)
    assert max(Counter(row[3] >> 32 for row in packed_rows).values()) <= 200
    assert (
        assert_contiguous_sequences([(*row[3:], row[2]) for row in packed_rows], 10)
        < 1_150
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_sequences(
            create_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            10,
        ).collect()


def test_sequence_count_is_within_one_of_lower_bound(spark, medium_data):
    packed_rows = collect_rows(queries.packed_pieces(spark, medium_data))
    expected = expected_token_pieces(
        table(medium_data, "documents"), default_tokenizer_file(), 2048
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    n_sequences = assert_contiguous_sequences(
        [(*row[5:], row[3]) for row in packed_rows], 2048
    )
    assert n_sequences <= math.ceil(sum(row[3] for row in packed_rows) / 2048) + 1
