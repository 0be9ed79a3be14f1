"""Tests for the corpus operator CLI."""

import pyarrow.parquet as pq

from tests.llm import brute_force
from tests.llm.corpora import table
from tripmart.llm.cli import main


def test_chained_commands_produce_training_sequences(spark, small_data, tmp_path):
    clean_path = str(tmp_path / "clean")
    packed_path = str(tmp_path / "packed")
    main(
        [
            "drop-contaminated",
            "--data",
            small_data,
            "--output",
            clean_path,
            "--parameters",
            '{"span_words": 8}',
        ],
        spark,
    )
    pack_args = [
        "pack",
        "--data",
        small_data,
        "--input",
        clean_path,
        "--output",
        packed_path,
    ]
    main([*pack_args, "--parameters", '{"capacity": 512}'], spark)

    docs = table(small_data, "documents")
    items = table(small_data, "benchmark", "item_id", "text")
    clean_ids = {
        doc_id
        for doc_id, _, n_matched, _ in brute_force.compute_contamination(docs, items, 8)
        if not n_matched
    }
    sequences = pq.read_table(packed_path).to_pylist()
    assert 0 < len(clean_ids) < len(docs)
    assert {
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    } == clean_ids
    assert all(
        len(sequence["ids"]) == 4 * sequence["length"] <= 4 * 512
        for sequence in sequences
    )
