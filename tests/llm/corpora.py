"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Documents
from tests.support import create_df

CONFLICTING_COLUMN_NAMES = (
    "row",
    "partition",
    "key",
    "text_key",
    "digest",
    "score",
    "kept",
    "spans",
    "matches",
    "n_words",
    "chunk",
    "bucket",
    "node",
    "component",
    "piece",
    "length",
    "offset",
    "sequence_id",
    "label",
    "item_id",
    "identity",
    "a.b",
)


def documents(spark: SparkSession, rows: Documents) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return create_df(spark, rows, "doc_id long, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
    )


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def prose(seed: int, words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=words)
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "aeioubdlnr"))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new words."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One\ttwo",
    "!!! ... ???",
    "École naïve STRASSE straße İstanbul 漢字 😀😀     \u0085 \x1c\x00 end",
    "﻿marked",
    "x" * 70_000,
    "la " * 3_000,
]
