"""Tests for license notice scanning and benchmark contamination detection."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, create_df, collect_rows
from tripmart.llm import decontamination
from tripmart.llm.decontamination import find_contamination
from tripmart.llm.licenses import LicenseNotice, scan_licenses


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS fingerprint"
    )


def test_fuzzy_match_reports_span_in_original_text(spark):
    # The misspellings are synthetic.
    text = "Ünï 😀 … the GNU Generl -- Pub1ic\nLicense; MIT licence, or MIT  LICENSE. Permit licensees."
    [(_, word_count, matches)] = collect_rows(
        scan_licenses(documents(spark, [(1, text)]))
    )
    assert word_count == 15
    assert [
        (m["label"], m["first_word"], m["edits"], text[m["start"] : m["end"]])
        for m in matches
    ] == [
        ("gpl", 5, 2, "Generl -- Pub1ic\nLicense"),
        ("mit", 8, 1, "MIT licence"),
        ("mit", 11, 0, "MIT  LICENSE"),
    ]


def test_seed_filter_finds_all_matches_within_max_edits(spark):
    notice = LicenseNotice("gpl", "general public license", 3)
    rng = random.Random(0)
    rows = []
    for doc_id in range(600):
        chars = list(notice.phrase)
        for _ in range(doc_id % 6):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "e", "l", "é", " "]
            )
        rows.append(
            (
                doc_id,
                rng.choice(["", "a ", "the "])
                + "".join(chars)
                + rng.choice(["", " e", " text"]),
            )
        )

    def get_min_edit_distance(text):
        candidates = {
            " ".join(ngram)
            for size in range(1, 8)
            for ngram in brute_force.word_ngrams(text.split(), size)
        }
        edits = min(
            brute_force.edit_distance(candidate, notice.phrase)
            for candidate in candidates
        )
        return edits if edits <= notice.max_edits else None

    result_df = scan_licenses(documents(spark, rows), [notice]).selectExpr(
        "doc_id", "array_min(matches.edits)"
    )
    assert_rows_equal(
        result_df, [(doc_id, get_min_edit_distance(text)) for doc_id, text in rows]
    )


def test_rows_are_scanned_fully_and_independently(spark):
    rows = [
        (1, "mit"),
        (2, "license"),
        (None, "MIT License"),
        (3, "mit license " * 2),
        (3, "mit license " * 2),
    ]
    rows += [
        (4, prose(0, 300_000) + " apache license"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    match_counts = [0, 0, 1, 2, 2, 1, *[0] * len(EDGE_CASE_TEXTS)]
    word_counts = [
        (doc_id, len(brute_force.alphanumeric_words(text))) for doc_id, text in rows
    ]
    expected = [
        (*row, match_count)
        for row, match_count in zip(word_counts, match_counts, strict=True)
    ]
    result_df = scan_licenses(documents(spark, rows).coalesce(1))
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "size(matches)"), expected
    )


def test_rejects_notice_that_matches_any_text(spark):
    with pytest.raises(ValueError, match="fewer edits"):
        scan_licenses(documents(spark, []), [LicenseNotice("none", "--")])


@pytest.mark.parametrize(
    "filter_bits", [2**26, 64], ids=["sparse filter", "saturated filter"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    items = [
        (length, prose(length, length, vocabulary=3 if length > 4 else 40))
        for length in range(25)
    ]
    items += [(100, prose(100, 200)), (100, "The Second, text!")]
    items += [(101, None), (102, "la " * 12), (103, "straße İstanbul")]
    excerpts = [
        " ".join(items[25][1].upper().split()[start:end])
        for start, end in ((0, 9), (50, 60), (95, 200))
    ]
    texts = [prose(seed, 200, vocabulary=3 + seed % 2 * 37) for seed in range(200, 260)]
    texts += [
        *excerpts,
        f"{prose(1, 200_000)}, {excerpts[1]}",
        "the second text",
        "the second",
        "text",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, excerpts[1]),
        (None, ""),
        (0, excerpts[2]),
        (0, excerpts[2]),
    ]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.compute_contamination(rows, items, 10),
    )


@pytest.mark.parametrize(("items", "hit"), [([], 0), ([(None, "b c")], 2)])
def test_empty_benchmark_has_no_hits_and_null_item_ids_are_omitted(spark, items, hit):
    result_df = find_contamination(
        documents(spark, [(1, "a b c")]), benchmark(spark, items)
    )
    assert_rows_equal(
        result_df.select("n_hit", "item_ids", "contaminated"), [(hit, [], hit > 0)]
    )
