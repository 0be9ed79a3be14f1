"""Tests for exact, near-duplicate and substring deduplication."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from tests.support import assert_rows_equal, create_df, collect_rows
from tripmart.llm import substrings, verification
from tripmart.llm.exact_dedup import find_exact_duplicates, tree_merge_digests
from tripmart.llm.near_dedup import find_near_duplicates
from tripmart.llm.substrings import remove_repeated_passages


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_exact_dedup_is_independent_of_fan_in(spark, fan_in):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\r\n b",
        "a b ",
        "A b",
        "a b",
        " ",
        *["hot"] * 40,
        *EDGE_CASE_TEXTS,
    ]
    rows = random.Random(0).sample(list(enumerate(texts, start=-5)), len(texts))
    result_df = find_exact_duplicates(documents(spark, rows).repartition(11), fan_in)
    assert_rows_equal(
        result_df.drop("text_key").withColumn("digest", lower(F.hex("digest"))),
        brute_force.exact_copies(rows),
    )


def test_exact_dedup_keeps_one_row_and_prefers_non_null_ids(spark):
    rows = [(7, "a"), (7, "a"), (None, "a"), (7, "b"), (None, "c"), (None, "c")]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows)).select(
            "doc_id", "keep_id", "group_size", "kept"
        ),
        [
            (7, 7, 3, True),
            (7, 7, 3, False),
            (None, 7, 3, False),
            (7, 7, 1, True),
            (None, None, 2, True),
            (None, None, 2, False),
        ],
    )


def test_digest_collisions_are_resolved_by_length_and_checksum(spark, capsys):
    schema = "doc_id long, row long, partition int, digest string, byte_length int, checksum long"
    rows = [
        (1, 1, 0, "d", 5, 9),
        (2, 2, 1, "d", 6, 9),
        (3, 3, 2, "d", 5, 8),
        (4, 4, 7, "d", 5, 9),
    ]
    merged_df = tree_merge_digests(create_df(spark, rows, schema), fan_in=2)
    merged_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 + 3 and "HashAggregate" not in plan
    assert_rows_equal(
        merged_df.select("keeper.doc_id", "group_size"), [(1, 2), (2, 1), (3, 1)]
    )


def test_near_dedup_matches_brute_force_on_clusters_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "TILES_PER_LIST", 3)
    cluster = [
        replace_random_words(prose(1, 100), seed, 1 + seed % 3) for seed in range(150)
    ]
    chain = [prose(2, 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 1_000 + step, 2))
    long_text = prose(3, 60_000)
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 19 falls just below it.
    boundary_texts = [
        " ".join(prose(seed, 30).split()[:n_words])
        for seed, n_words in ((4, 22), (4, 19), (5, 21), (5, 18))
    ]
    texts = [
        *cluster,
        *cluster[:9],
        *chain,
        long_text,
        replace_random_words(long_text, 0, 900),
        *boundary_texts,
        *EDGE_CASE_TEXTS * 2,
        "ONE  two",
        "la la la",
    ]
    rows = list(
        zip(random.Random(0).sample(range(-50, 500), len(texts)), texts, strict=True)
    )
    expected = brute_force.near_copies(rows, 3, "0.85")
    assert 20 < len({component for _, _, component, _ in expected[:150]}) < 130
    result_df = find_near_duplicates(
        documents(spark, rows), 3, 0.85, tile_shingles=1_500
    )
    assert_rows_equal(result_df.drop("text_key"), expected)


def test_pages_sharing_only_a_template_are_pruned_before_comparison(spark):
    pages = [f"{prose(0, 80)} {prose(seed, 20)}" for seed in range(1, 200)]
    pages.append(replace_random_words(pages[7], 0, 1))
    texts_df = create_df(spark, enumerate(pages), "node long, text string")
    cells_df = texts_df.selectExpr(
        "0L AS cell", "node", "98L AS n_shingles", "node AS component", "true AS probe"
    )
    verifier = verification.SimilarityVerifier(
        texts_df, 3, Fraction("0.85"), tile_shingles=1_000
    )
    assert_rows_equal(verifier.without_loners(cells_df).select("node"), [(7,), (199,)])
    assert_rows_equal(verifier.links(cells_df).distinct(), [(199, 7)])


def test_node_exactly_at_similarity_threshold_is_not_pruned(spark):
    words = prose(4, 23).split()
    rows = [(size, " ".join(words[: size + 2])) for size in (17, 20)] + [
        (21, " ".join([*words[:19], *"abcd"]))
    ]
    texts_df = create_df(spark, rows, "node long, text string")
    cells_df = texts_df.selectExpr(
        "0L AS cell", "node", "node AS n_shingles", "node AS component", "true AS probe"
    )
    verifier = verification.SimilarityVerifier(
        texts_df, 3, Fraction("0.85"), tile_shingles=1
    )
    assert_rows_equal(verifier.without_loners(cells_df).select("node"), [(17,), (20,)])


def test_near_dedup_handles_null_and_duplicate_ids(spark):
    text = prose(1, 204)
    rows = [
        (5, text),
        (5, text),
        (None, replace_random_words(text, 1, 1)),
        (5, "other"),
        (None, "alone"),
        (None, None),
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)).drop("text_key"),
        [
            (5, 200, 5, True),
            (5, 200, 5, False),
            (None, 200, 5, False),
            (5, 1, 5, True),
            (None, 1, None, True),
            (None, 0, None, True),
        ],
    )


@pytest.mark.parametrize(("min_words", "block_words"), [(13, 64), (7, 3)])
def test_substring_dedup_matches_brute_force(
    spark, monkeypatch, min_words, block_words
):
    monkeypatch.setattr(substrings, "MERGE_ENTRIES", 50)
    monkeypatch.setattr(substrings, "INDEX_SLICE_BYTES", 2_000)
    passage = prose(0, 70)
    long_text = prose(1, 50_000)
    texts = [prose(seed, 150, vocabulary=3) for seed in range(40)]
    texts += [
        f"{prose(seed, seed)}\n{passage}\t{prose(-seed, 5)}" for seed in range(10, 40)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 2_000),
        passage.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        zip(
            random.Random(0).sample(range(-(2**62), 2**62, 2**50), len(texts)),
            texts,
            strict=True,
        )
    )
    result_df = remove_repeated_passages(
        documents(spark, rows).repartition(5), min_words, block_words
    )
    expected = brute_force.without_repeated_passages(rows, min_words)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_removed", "text"), expected
    )


def test_passage_is_removed_only_if_present_in_document_with_smaller_id(spark):
    rows = [
        (None, "a b c"),
        (2, "a b c a b c"),
        (2, "a b c"),
        (2, "x y z"),
        (3, "a b c - x y z"),
        (3, "a b c - x y z"),
    ]
    result = collect_rows(
        remove_repeated_passages(documents(spark, rows), min_words=3).select(
            "doc_id", "text", "spans"
        )
    )
    assert_rows_equal([row[:2] for row in result], [*rows[:4], (3, "-"), (3, "-")])
    removed_spans = [{"start": 0, "end": 3}, {"start": 4, "end": 7}]
    assert [spans for doc_id, _, spans in result if doc_id == 3] == [
        removed_spans,
        removed_spans,
    ]
