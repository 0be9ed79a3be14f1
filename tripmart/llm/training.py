"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tripmart.llm.corpus import identity, keyed_texts, checkpoint


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text size of a training sample."""

    documents: int = 6_000
    text_bytes: int = 16 * 2**20


DEFAULT_SAMPLE_LIMIT = SampleLimit()


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string, which is deterministic across machines and runs."""
    return crc32(col("doc_id").cast("string")) % num_folds


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit
) -> pa.Table:
    """Sample documents in ``doc_id`` hash order up to ``bound``, and return their full ``text`` and ``label``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Rows with a null in either are ignored, and the
    maximum label is used if an id has several. Documents are deduplicated, and any document larger
    than a quarter of the byte limit is skipped.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    corpus = keyed_texts(docs)
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = checkpoint(
        doc_labels.join(corpus, "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(bound.documents)
    )
    candidates = checkpoint(
        corpus.join(broadcast(sampled_labels), "doc_id").withColumn(
            "size", octet_length("text")
        )
    )

    sizes = (
        candidates.filter(col("size") <= bound.text_bytes // 4)
        .select("doc_id", "text_key", "size")
        .distinct()
    )
    limited_sizes = sizes.orderBy(*sort_keys, "text_key").limit(bound.documents)
    running_totals = limited_sizes.withColumn(
        "so_far", F.sum("size").over(Window.orderBy(*sort_keys, "text_key"))
    )
    sample_keys = running_totals.filter(col("so_far") <= bound.text_bytes).select(
        identity().alias("identity")
    )
    sample = (
        candidates.withColumn("identity", identity())
        .join(broadcast(sample_keys), "identity")
        .dropDuplicates(["identity"])
    )
    table = sample.select(
        "doc_id", "text_key", "text", col("label").cast("int")
    ).toArrow()
    return table.sort_by([("text_key", "ascending"), ("doc_id", "ascending")]).select(
        ["text", "label"]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
