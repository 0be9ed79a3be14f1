"""End-to-end query tests against SQL definitions, brute-force references and held-out labels."""

import zlib

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    table,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from tripmart.definitions import sql_definition
from tripmart.llm import queries


@pytest.fixture(scope="module")
def docs(medium_data):
    return table(medium_data, "documents")


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    passage = prose(0, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        replace_random_words(passage, 0, 1),
        f"{prose(1, 20)} {passage.upper()}",
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = documents(
        spark,
        [
            (9, passage[:200]),
            (10, "one, TWO"),
            (11, "one"),
            (12, None),
            (None, "la la"),
        ],
    )
    benchmark_df.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize(
    "name", ["exact_copies", "near_copies", "repeated_passages", "benchmark_overlap"]
)
def test_query_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), data_dir, sql_definition(name)
    )


def test_exact_copies(spark, medium_data, docs):
    assert_rows_equal(
        queries.exact_copies(spark, medium_data), brute_force.exact_copies(docs)
    )


def test_near_copies(spark, medium_data, docs):
    assert_rows_equal(
        queries.near_copies(spark, medium_data),
        brute_force.near_copies(docs, 3, "0.85"),
    )


def test_repeated_passages(spark, medium_data, docs):
    deduplicated = brute_force.without_repeated_passages(docs, 13)
    expected = [(*counts, brute_force.sha256(text)) for *counts, text in deduplicated]
    assert_rows_equal(queries.repeated_passages(spark, medium_data), expected)


def test_benchmark_overlap(spark, medium_data, docs):
    overlaps = brute_force.compute_contamination(
        docs, table(medium_data, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (*counts, len(items), brute_force.sha256(",".join(items)), bool(items))
        for *counts, items in overlaps
    ]
    assert_rows_equal(queries.benchmark_overlap(spark, medium_data), expected)


def test_fluency_scores(spark, medium_data, docs):
    assert_rows_equal(
        queries.fluency_scores(spark, medium_data),
        brute_force.backoff_scores(docs, None, 3),
    )


def test_license_notices(spark, medium_data, docs):
    phrases = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    expected = []
    for doc_id, text in docs:
        words = brute_force.alphanumeric_words(text)
        ngrams = [
            *enumerate(brute_force.word_ngrams(words, 2)),
            *enumerate(brute_force.word_ngrams(words, 3)),
        ]
        matches = {
            position: phrases[ngram] for position, ngram in ngrams if ngram in phrases
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result = collect_rows(queries.license_notices(spark, medium_data))
    assert_rows_equal([row[:6] for row in result], expected)
    for *_, base_labels, labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
    assert {"cc-by-nc", "proprietary"} <= {row[6] for row in result}


def test_personal_data(spark, medium_data, docs):
    result = {
        row[0]: row for row in collect_rows(queries.personal_data(spark, medium_data))
    }
    assert len(result) == len(docs)
    for doc_id, text in docs:
        spans = [
            ":".join(map(str, span)) for span in brute_force.find_identifiers(text)
        ]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert result[doc_id][1:6] == (*counts, brute_force.sha256(",".join(spans)))
        assert [span for span in result[doc_id][6].split(",") if span in spans] == spans
        assert (result[doc_id][6:] == ("", brute_force.sha256(text))) == (not spans)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_per_class_recall_on_held_out_labels(
    spark, large_data, query, label, folds, held_out, threshold
):
    labels = dict(table(large_data, "labels", "doc_id", label))
    result = collect_rows(query(spark, large_data))
    assert len(result) == len(table(large_data, "documents", "doc_id"))
    for doc_id, is_held_out, score, predicted in result:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    for true_label in (0, 1):
        is_correct = [
            row[3] == true_label
            for row in result
            if row[1] and labels.get(row[0]) == true_label
        ]
        assert sum(is_correct) / len(is_correct) > 0.9
