"""Tests for the classifiers and the language model, using synthetic text."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, create_df, collect_rows
from tripmart.llm import ngram_counts
from tripmart.llm.language_model import score_fluency
from tripmart.llm.quality import fit_quality
from tripmart.llm.toxicity import fit_toxicity
from tripmart.llm.training import SampleLimit, sample_labelled_docs

# Invented words that stand in for insults.
INSULTS = ["grobnik", "snarfle", "plonkhead", "zib"]
LOW_QUALITY_TEXT = "BUY!!! $$$ | " * 32
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, label int").selectExpr(
        "*", "'x' AS text"
    )


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for i in rng.sample(range(words), 3):
        tokens[i] = rng.choice(INSULTS).title() + "!"
    return " ".join(tokens)


def test_attention_locates_low_quality_spans_from_document_labels(spark):
    def make_text(seed, has_spam, chunks_before=3, chunks_after=3):
        return f"{prose(seed, 48 * chunks_before)} {LOW_QUALITY_TEXT * has_spam}{prose(seed + 1_000, 48 * chunks_after)}"

    train_rows = [
        (seed, make_text(seed, seed % 2, seed % 5, 1 + seed % 7)) for seed in range(200)
    ]
    model = fit_quality(
        documents(spark, train_rows),
        labels(spark, [(seed, 1 - seed % 2) for seed in range(200)]),
    )
    test_rows = [
        (100, make_text(500, 0)),
        (101, make_text(501, 1)),
        (102, make_text(502, 0, 4_000)),
        (103, make_text(503, 1, 40, 0)),
    ]
    result = {
        row.doc_id: row
        for row in model.score(documents(spark, test_rows + EDGE_CASE_ROWS)).collect()
    }
    assert [round(result[doc_id].score) for doc_id, _ in test_rows] == [1, 0, 1, 0]
    assert sum(result[101].attention[3:5]) > 0.8 and len(result[102].attention) == 4_003
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-3)
        for row in result.values()
    )
    assert [result[0].score, result[None].score] == pytest.approx(
        [result[1].score, result[3].score]
    )


def test_toxicity_model_detects_sparse_insults_at_any_position(spark, capsys):
    train_rows = [
        (seed, (insulting if seed % 4 == 0 else prose)(seed, 30 + seed % 90))
        for seed in range(300)
    ]
    suffixes = {
        seed: (insulting if seed % 4 == 0 else prose)(seed, 60)
        for seed in range(300, 340)
    }
    train_rows += [
        (seed, f"{prose(seed, 3_000)} {suffix}") for seed, suffix in suffixes.items()
    ]
    # Near-duplicates of one toxic text must not cause its harmless words to be learned as toxic.
    train_rows += [
        (seed, f"{insulting(0, 80)} harmless {seed}") for seed in range(400, 600, 4)
    ]
    model = fit_toxicity(
        documents(spark, train_rows),
        labels(spark, [(seed, int(seed % 4 == 0)) for seed, _ in train_rows]),
    )
    toxic_rows = [
        (100, insulting(700, 50)),
        (101, f"{prose(701, 100_000)} {insulting(702, 50)}"),
    ]
    clean_rows = [
        (102, prose(703, 100_000)),
        (103, "harmless " * 50),
        (104, prose(0, 80)),
        *EDGE_CASE_ROWS,
    ]
    scores_df = model.score(documents(spark, toxic_rows + clean_rows))
    predictions_df = scores_df.selectExpr(
        "doc_id", "score >= 0.7", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        predictions_df,
        [(row[0], row in toxic_rows, True) for row in toxic_rows + clean_rows],
    )

    filtered_df = model.drop_toxic(documents(spark, toxic_rows + clean_rows))
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize("label", [None, 0, 1])
def test_classifier_predicts_sole_class_or_one_half_without_labels(spark, fit, label):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = collect_rows(
        fit(docs_df, labels(spark, [(doc_id, label) for doc_id, _ in EDGE_CASE_ROWS]))
        .score(docs_df)
        .select("score")
    )
    assert np.sign(np.array(scores) - 0.5).ravel().tolist() == [
        {None: 0, 0: -1, 1: 1}[label]
    ] * len(EDGE_CASE_ROWS)


def test_training_sample_respects_size_limits(spark):
    docs_df = documents(
        spark,
        [
            *[(doc_id, f"{doc_id:010d}") for doc_id in range(50)] * 2,
            (50, "x" * 900),
            (None, "y"),
        ],
    )
    labels_df = labels(
        spark, [*((doc_id, 0) for doc_id in range(-500, 500)), (7, 1), (None, 1)]
    )
    sample = sample_labelled_docs(docs_df, labels_df, SampleLimit(100, 1_000))
    assert sorted(zip(*sample.to_pydict().values(), strict=True)) == [
        (f"{n:010d}", int(n == 7)) for n in range(50)
    ]
    assert len(sample_labelled_docs(docs_df, labels_df, SampleLimit(20, 10_000))) == 20
    assert len(sample_labelled_docs(docs_df, labels_df, SampleLimit(100, 125))) == 12


@pytest.mark.parametrize(("order", "separate"), [(1, False), (4, False), (3, True)])
def test_backoff_scores_match_brute_force(spark, monkeypatch, order, separate):
    monkeypatch.setattr(ngram_counts, "MERGE_ENTRIES", 10)
    rows = (
        [(seed, prose(seed, seed, vocabulary=8)) for seed in range(60)]
        + EDGE_CASE_ROWS
        + [(99, prose(99, 30_000))]
    )
    reference = (
        [(0, prose(100, 500, vocabulary=6)), (None, "one two"), (1, None)]
        if separate
        else None
    )
    scores_df = score_fluency(
        documents(spark, rows), reference and documents(spark, reference), order
    )
    assert_rows_equal(scores_df, brute_force.backoff_scores(rows, reference, order))


def test_fluency_scoring_shuffles_only_counts(spark, capsys):
    score_fluency(documents(spark, EDGE_CASE_ROWS), order=1).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_backoff_score_matches_manual_calculation(spark):
    [row] = score_fluency(
        documents(spark, [(1, "A b c, d new")]),
        documents(spark, [(1, "a b c a b a c d")]),
    ).collect()
    # a: 4/9. b given a: 2/3. c given a b: 1/2. d given c (after backoff): 0.4 * 1/2. Unseen word: 0.4 * 0.4 * 1/9.
    assert 10**row.log10_score == pytest.approx(4 / 9 * 2 / 3 * 1 / 2 * 0.2 * 0.16 / 9)
    assert (row.n_words, row.n_unseen) == (5, 1)
