"""Detect short license notices with fuzzy matching that tolerates typos and corrupted text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, every
occurrence contains at least one seed unchanged. One Aho-Corasick pass finds the seeds, and only the few
words around each are verified, using the ``regex`` library's fuzzy matching. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tripmart.llm.batches import Columns, map_batches, text_slices
from tripmart.llm.corpus import texts
from tripmart.llm.words import ALPHANUMERIC, SPACE, Words


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Names and opening phrases of common licenses. Names that differ by only a letter or two must match exactly.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "licensed under the apache license", 4),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by 4.0"),
    LicenseNotice("cc-by", "creative commons attribution 4.0", 2),
    LicenseNotice("cc-by-nc", "cc by-nc"),
    LicenseNotice("cc-by-nc", "attribution-noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by-nd"),
    LicenseNotice("cc-by-nd", "attribution-noderivatives", 2),
    LicenseNotice("cc-by-sa", "cc by-sa"),
    LicenseNotice("cc-by-sa", "attribution-sharealike", 2),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("gpl", "under the gnu general public license", 4),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("proprietary", "all rights reserved", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license notice ``matches``, ordered by position.

    Texts and phrases are normalised to alphanumeric words separated by single spaces, with A-Z
    lowercased. Matches align to word boundaries. Each has the notice's ``label`` and ``phrase``,
    its span in words (``first_word``, ``end_word``) and in code points of the original text (``start``,
    ``end``; ends are exclusive), its ``edits`` and its ``similarity`` from 0 to 1. Exact matches are always
    reported. A fuzzy match is reported only if no better match of the same notice overlaps it.

    A null or empty text has no words and no matches. Each row is scanned independently and in full,
    regardless of its ``doc_id``. Other columns are ignored. Empty input gives an empty result.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalize_phrase(notice.phrase)):
            raise ValueError(
                f"{notice} must allow fewer edits than its phrase has characters"
            )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(_LicenseScanner(notices).scan, text_slices(batches))

    return map_batches(texts(docs), scan, _SCAN_RESULT_SCHEMA)


class _Match(NamedTuple):
    edits: int
    first_word: int
    end_word: int
    notice: int


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = notices
        self._phrases = [_normalize_phrase(notice.phrase) for notice in notices]
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(notices, self._phrases, strict=True)
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(
            zip(notices, self._phrases, strict=True)
        ):
            seed_bounds = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in pairwise(seed_bounds):
                self._seeds.add_word(
                    phrase[start:end],
                    [*self._seeds.get(phrase[start:end], []), (notice_idx, end)],
                )
        self._seeds.make_automaton()

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], ALPHANUMERIC)
        buffer, spaces = words.single_spaced()
        normalised = (
            buffer[start : end + 1].decode(errors="replace")
            for start, end in pairwise(spaces[words.bounds])
        )
        raw_matches = map(self._matches, normalised)
        matches = [
            self._described(doc_matches, words, i) if doc_matches else []
            for i, doc_matches in enumerate(raw_matches)
        ]
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}

    def _matches(self, text: str) -> list[_Match]:
        """Find notice matches in a normalised text, which has one space before and after each word."""
        hits = self._seeds.iter(text) if self._notices else ()
        candidates = {
            (notice_idx, last_pos + 1 - seed_end)
            for last_pos, seeds in hits
            for notice_idx, seed_end in seeds
        }
        verified = {
            match
            for notice_idx, start in candidates
            for match in self._verified(text, notice_idx, start)
        }
        if not verified:
            return []
        spaces = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), np.uint32) == SPACE
        )
        matches, covered_words = [], defaultdict(set)
        for edits, left_space, right_space, notice_idx in sorted(verified):
            first_word, end_word = np.searchsorted(
                spaces, [left_space, right_space]
            ).tolist()
            if edits == 0 or covered_words[notice_idx].isdisjoint(
                range(first_word, end_word)
            ):
                covered_words[notice_idx].update(range(first_word, end_word))
                matches.append(_Match(edits, first_word, end_word, notice_idx))
        return sorted(matches, key=lambda match: match[1:])

    def _verified(
        self, text: str, notice_idx: int, start: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield matches near ``start`` with their edits and enclosing spaces. An edit shifts an end by at most one."""
        max_edits = self._notices[notice_idx].max_edits
        patterns = self._patterns[notice_idx]
        for left_space in _find_nearby_spaces(text, start - 1, max_edits):
            for right_space in _find_nearby_spaces(
                text, start + len(self._phrases[notice_idx]), max_edits
            ):
                if left_space < right_space and patterns[-1].fullmatch(
                    candidate := text[left_space + 1 : right_space]
                ):
                    edits = next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield edits, left_space, right_space, notice_idx

    def _described(
        self, matches: list[_Match], words: Words, doc_idx: int
    ) -> list[dict]:
        byte_offset = words.text_starts[doc_idx]
        word_offset = words.bounds[doc_idx]
        encoded = np.frombuffer(words.data, np.uint8)[
            byte_offset : words.text_starts[doc_idx + 1]
        ]
        code_point_starts = byte_offset + np.flatnonzero(encoded & 0xC0 != 0x80)
        return [
            {
                "label": self._notices[match.notice].label,
                "phrase": self._notices[match.notice].phrase,
                "first_word": match.first_word,
                "end_word": match.end_word,
                "start": np.searchsorted(
                    code_point_starts, words.starts[word_offset + match.first_word]
                ),
                "end": np.searchsorted(
                    code_point_starts, words.ends[word_offset + match.end_word - 1]
                ),
                "edits": match.edits,
                "similarity": 1 - match.edits / len(self._phrases[match.notice]),
            }
            for match in matches
        ]


def _normalize_phrase(phrase: str) -> str:
    return b" ".join(
        phrase.encode().translate(ALPHANUMERIC.translation()).split()
    ).decode()


def _find_nearby_spaces(text: str, pos: int, radius: int) -> list[int]:
    return [
        i
        for i in range(max(pos - radius, 0), min(pos + radius + 1, len(text)))
        if text[i] == " "
    ]
