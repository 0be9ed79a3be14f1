"""Brute-force reference implementations that compute expected results for the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

Documents = list[tuple[int | None, str | None]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def exact_copies(docs: Documents) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def near_copies(docs: Documents, size: int, threshold: str) -> list[tuple]:
    doc_words = {doc_id: blank_words(lower(text)) for doc_id, text in docs}
    shingles = {
        doc_id: set(word_ngrams(words, min(size, len(words))) if words else ())
        for doc_id, words in doc_words.items()
    }
    component, min_similarity = {doc_id: doc_id for doc_id in shingles}, Fraction(
        threshold
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and component[left_id] != component[right_id]
            and overlap >= min_similarity * (len(left) + len(right) - overlap)
        ):
            min_label, max_label = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


def without_repeated_passages(docs: Documents, size: int) -> list[tuple]:
    """Return (ID, word count, removed word count, remaining text) for each document."""
    first_doc_id = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        for ngram in word_ngrams(blank_words(text), size):
            first_doc_id.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in docs:
        words = blank_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, size))
            if first_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


def compute_contamination(
    docs: Documents, benchmark_items: Documents, size: int
) -> list[tuple]:
    """Return (ID, word count, contaminated word count, matched benchmark item IDs) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := alphanumeric_words(text):
            for ngram in word_ngrams(words, min(size, len(words))):
                item_ids_by_ngram[ngram].add(str(item_id))
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return results


def find_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def backoff_scores(
    docs: Documents, reference: Documents | None, order: int, backoff: float = 0.4
) -> list[tuple]:
    def count_ngrams(text: str | None) -> Counter:
        words = alphanumeric_words(text)
        return Counter(
            ngram for size in range(1, order + 1) for ngram in word_ngrams(words, size)
        ) + Counter({(): len(words)})

    total_counts = Counter()
    for _, text in docs if reference is None else reference:
        total_counts.update(count_ngrams(text))

    def score_ngram(ngram: tuple[str, ...], held_out: Counter) -> float:
        count = total_counts[ngram] - held_out[ngram]
        context_count = total_counts[ngram[:-1]] - held_out[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 1) / (context_count + 1)
        return (
            count / context_count
            if count
            else backoff * score_ngram(ngram[1:], held_out)
        )

    results = []
    for doc_id, text in docs:
        words, held_out = alphanumeric_words(text), (
            count_ngrams(text) if reference is None else Counter()
        )
        ngrams = (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )
        log_score = math.fsum(
            math.log10(score_ngram(ngram, held_out)) for ngram in ngrams
        )
        n_unseen = sum(total_counts[word,] == held_out[word,] for word in words)
        results.append(
            (
                doc_id,
                len(words),
                n_unseen,
                log_score,
                10 ** (-log_score / len(words)) if words else None,
            )
        )
    return results


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
