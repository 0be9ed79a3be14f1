"""Detect email addresses, IP addresses, card numbers and phone numbers using only DataFrame functions."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripmart.llm.offsets import find_match_spans


@dataclass(frozen=True)
class IdentifierType:
    """A detection rule that accepts the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``clue`` is a cheaper regex used to prefilter texts. ``entity`` normalises a match to its canonical form.
    """

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    entity: Callable[[Column], Column]

    def occurs_in(self, text: Column) -> Column:
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        return text.rlike(self.clue) & exists(
            matches, lambda value: self.is_valid(value)
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds do not change the matches. They ensure linear time and bounded stack depth.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    IdentifierType(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        lower,
    ),
    IdentifierType(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    IdentifierType(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
)


def has_identifier(text: Column) -> Column:
    """Check whether the text contains any identifier. Much cheaper than computing ``mentions``."""
    return text.rlike("[0-9@]") & reduce(
        operator.or_, (id_type.occurs_in(text) for id_type in IDENTIFIER_TYPES)
    )


def mentions(text: Column) -> Column:
    """Return a sorted array of identifiers, each with ``start``, type ``rank``, ``end``, ``kind`` and ``entity``."""

    def find_mentions(rank: int, id_type: IdentifierType) -> Column:
        def build_mention(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(id_type.name).alias("kind"),
                id_type.entity(match["value"]).alias("entity"),
            )

        valid_matches = F.filter(
            find_match_spans(text, id_type.pattern),
            lambda match: id_type.is_valid(match["value"]),
        )
        return when(
            text.rlike(id_type.clue), transform(valid_matches, build_mention)
        ).otherwise(array())

    return sort_array(
        concat(
            *(
                find_mentions(rank, id_type)
                for rank, id_type in enumerate(IDENTIFIER_TYPES)
            )
        )
    )
