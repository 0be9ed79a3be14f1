"""Tests for the corpus pipeline and for invariants shared by all LLM queries."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_random_words, prose, table
from tests.support import assert_rows_equal, create_df, collect_rows
from tripmart.cli import discover_queries
from tripmart.llm import corpus, queries

QUERIES = discover_queries(queries)
JVM_ONLY_QUERIES = ("exact_copies", "personal_data")


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = {
        "documents": "doc_id long, text string",
        "benchmark": "item_id long, text string",
    }
    for name, schema in (
        schemas | {"labels": "doc_id long, quality int, toxic int"}
    ).items():
        create_df(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_rows(spark, medium_data):
    # The toxic examples are synthetic and use vocabulary from the labelled documents.
    toxic = [(1, f"idiot {prose(1, 20)} stupid {prose(2, 20)} loser")] * 2 + [
        (None, "you worthless moron, " * 20)
    ]
    long_text = prose(3, 50_000)
    clean = [
        (2, long_text),
        (3, None),
        (4, "short"),
        (4, "same id"),
        (None, prose(4, 100)),
    ]
    exact_duplicates = [
        (4, "short"),
        (5, ""),
        (6, long_text.replace(" ", "\n ")),
        (None, "short"),
    ]
    near_duplicates = [(7, replace_random_words(long_text, 0, 300)), (8, "SHORT")]
    (first_item,), (second_item,), *_ = table(medium_data, "benchmark", "text")
    contaminated = [
        (4, f"{prose(9, 300)} {first_item}"),
        (None, f"{prose(10, 300)} {second_item}"),
    ]
    remaining = [toxic, exact_duplicates, near_duplicates, contaminated, clean]
    docs_df = input_df = documents(spark, [row for rows in remaining for row in rows])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, remaining = (
            corpus.checkpoint(stage(spark, docs_df, medium_data)),
            remaining[1:],
        )
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text"),
            [row for rows in remaining for row in rows],
        )
    packed_df = corpus_pipeline.pack(spark, docs_df, medium_data)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in clean]
    )


def test_pipeline_retains_same_documents_as_brute_force(spark, medium_data):
    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, medium_data)
        .filter("predicted = 1")
        .collect()
    }
    docs = dict(table(medium_data, "documents"))
    items = table(medium_data, "benchmark", "item_id", "text")
    expected = [row for row in docs.items() if row[0] not in toxic_ids]
    expected = [
        (row[0], docs[row[0]]) for row in brute_force.exact_copies(expected) if row[3]
    ]
    expected = [
        (row[0], docs[row[0]])
        for row in brute_force.near_copies(expected, 5, "0.8")
        if row[3]
    ]
    expected = [
        row[:1]
        for row in brute_force.compute_contamination(expected, items, 10)
        if not row[2]
    ]
    assert toxic_ids and len(expected) > len(docs) / 2
    assert_rows_equal(
        corpus_pipeline.run(spark, medium_data).filter("piece = 0").select("doc_id"),
        expected,
    )


class RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith("tripmart"), f"A task would import {module}.{name}"
        return (
            (lambda _: None)
            if module == Broadcast.__module__
            else super().find_class(module, name)
        )


@pytest.mark.parametrize("name", [*QUERIES, "pipeline"])
def test_empty_input_returns_no_rows_and_tasks_are_pickled_by_value(
    spark, empty_data, monkeypatch, name
):
    payloads, dumps = [], CloudPickleSerializer.dumps
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *args: payloads.append(dumps(*args)) or payloads[-1],
    )
    assert collect_rows(QUERIES.get(name, corpus_pipeline.run)(spark, empty_data)) == []
    assert bool(payloads) == (name not in JVM_ONLY_QUERIES)
    for payload in payloads:
        RestrictedUnpickler(io.BytesIO(payload)).load()
