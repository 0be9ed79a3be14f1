"""Utilities for word spans, represented as half-open intervals ``[start, end)``."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit
from pyspark.sql.pandas.types import from_arrow_type

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def empty_spans() -> Column:
    return array().cast(from_arrow_type(SPANS_TYPE))


def total_span_length(spans_col: str) -> Column:
    """Return the total number of words covered by an array column of disjoint spans."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    """Return the length of the longest common prefix of two word lists."""
    if left != right:
        for i, (left_word, right_word) in enumerate(zip(left, right, strict=False)):
            if left_word != right_word:
                return i
    return min(len(left), len(right))
