"""Queries that run each corpus operator on all documents in a data directory and report counts, scores and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from tripmart.llm.decontamination import find_contamination
from tripmart.llm.exact_dedup import find_exact_duplicates
from tripmart.llm.identifiers import IDENTIFIER_TYPES
from tripmart.llm.language_model import score_fluency
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.near_dedup import find_near_duplicates
from tripmart.llm.privacy import sanitise
from tripmart.llm.quality import fit_quality
from tripmart.llm.recipe import (
    TOXICITY_THRESHOLD,
    is_toxicity_holdout,
    packing_plan,
    toxicity_model,
)
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.llm.tables import CorpusTables
from tripmart.llm.training import assign_fold

QUALITY_THRESHOLD = 0.3
# Exact matches of these three licence names are counted separately from all other matches.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A fifth of the labels is ``held_out`` from training."""
    tables = CorpusTables(spark, data_dir)
    is_holdout = assign_fold(5) == 0
    model = fit_quality(tables.documents, tables.labels("quality").filter(~is_holdout))
    return _predictions(model.score(tables.documents), is_holdout, QUALITY_THRESHOLD)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the count and positions of exact ``BASE_PHRASES`` matches.

    ``score`` is the similarity of the best match, or 0 if there are no matches.
    """
    exact_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    scanned_df = scan_licenses(CorpusTables(spark, data_dir).documents).withColumn(
        "base", exact_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(CorpusTables(spark, data_dir).documents)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kind_names = [kind.name for kind in IDENTIFIER_TYPES]
    return sanitise(CorpusTables(spark, data_dir).documents).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    tables = CorpusTables(spark, data_dir)
    return find_contamination(tables.documents, tables.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model of the corpus."""
    return score_fluency(CorpusTables(spark, data_dir).documents)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2,048-token training sequences."""
    return packing_plan(CorpusTables(spark, data_dir).documents, tokenizer_file)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and which member is kept."""
    duplicates = find_exact_duplicates(CorpusTables(spark, data_dir).documents)
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and which member is kept."""
    return find_near_duplicates(
        CorpusTables(spark, data_dir).documents, shingle_words, threshold
    ).drop("text_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A third of the labels is ``held_out`` from training."""
    tables = CorpusTables(spark, data_dir)
    return _predictions(
        toxicity_model(tables).score(tables.documents),
        is_toxicity_holdout(),
        TOXICITY_THRESHOLD,
    )


def _predictions(scores: DataFrame, is_holdout: Column, threshold: float) -> DataFrame:
    """Convert scores to binary predictions. A row with a null id has no label, so it counts as held out."""
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", coalesce(is_holdout, lit(True)).alias("held_out"), "score", predicted
    )
