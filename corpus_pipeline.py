"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and
the benchmark. Every stage except the last filters ``docs`` and preserves all input columns, regardless of
their names. All stages treat null text as empty, read texts without truncation, evaluate rows with a null
ID by their text, and return empty output for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.corpus import checkpoint, stored
from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.exact_dedup import drop_copies
from tripmart.llm.near_dedup import drop_near_copies
from tripmart.llm.recipe import TOXICITY_THRESHOLD, packing_plan, toxicity_model
from tripmart.llm.tables import CorpusTables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``'s labels. Duplicate rows get the same outcome."""
    return toxicity_model(CorpusTables(spark, sf_dir)).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID per group."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by five-word shingle similarity (Jaccard >= 0.8) and keep one smallest-ID row per cluster."""
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or an entire shorter item.

    Duplicate rows get the same outcome.
    """
    return drop_contaminated(docs, CorpusTables(spark, sf_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the token pieces of every row, including duplicates, to sequences of at most 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is written as Parquet, read by the next stage, and deleted once that stage finishes.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = CorpusTables(spark, sf_dir).documents
    with ExitStack() as cleanup_stack:
        for stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(stored(stage(spark, docs, sf_dir)))
        return checkpoint(final_stage(spark, docs, sf_dir))
