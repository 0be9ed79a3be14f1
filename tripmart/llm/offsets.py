"""Locate and replace text spans within a row, using only DataFrame functions.

Offsets are in code points, and ends are exclusive. No step is quadratic in the text length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), body)[0]


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return an array of regex matches, each with its ``value``, ``start`` and ``end``.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(values, _prefix_scan(segment_lengths, operator.add), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text. Spans must be sorted by ``start`` and may overlap.

    ``replacement`` receives a span and the number of its code points not covered by an earlier span.
    """

    def rebuild_text(utf32: Column) -> Column:
        def build_segment(covered_end: Column, span: Column) -> Column:
            inserted = replacement(
                span, span["end"] - greatest(span["start"], covered_end)
            )
            suffix = cut(utf32, covered_end, shiftright(length(utf32), 2))
            return when(span.isNull(), suffix).otherwise(
                concat(cut(utf32, covered_end, span["start"]), inserted)
            )

        covered_ends = array_prepend(_prefix_scan(spans["end"], greatest), 0)
        return array_join(zip_with(covered_ends, spans, build_segment), "")

    return let(widened(text), rebuild_text)


def widened(text: Column) -> Column:
    """Encode the text as UTF-32, which allows constant-time indexing by code point."""
    return encode(text, "UTF-32")


def cut(utf32: Column, start: Column, end: Column) -> Column:
    """Slice a span from UTF-32 text produced by ``widened`` and decode it to a string."""
    # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any in the text.
    with_bom = concat(
        unhex(lit("0000FEFF")), substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return decode(with_bom, "UTF-32")


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, doubling the stride each step (Hillis-Steele)."""

    def apply_step(acc: Column, log2_stride: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, log2_stride).cast("int")), acc)
        return zip_with(
            acc,
            F.slice(shifted, 1, size(acc)),
            lambda current, previous: combine(current, previous),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, apply_step
        )

    return let(numbers, scan)
