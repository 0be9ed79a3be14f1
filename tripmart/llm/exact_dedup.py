"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition becomes a sorted *run* of its distinct digests, each with its minimum id and
row count. Runs are then merged in the rounds of a binomial tree. In the round with stride ``s``,
run ``r`` is merged into run ``r - r mod s``, which receives at most ``fan_in`` runs.

Each merged run is partitioned by digest across all tasks, so the root has the same parallelism as
the leaves. The merge tolerates skew: a digest contributes at most ``fan_in`` entries, even if a third
of the corpus is the same text. The texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from tripmart.llm.corpus import (
    filter_by_verdicts,
    keyed_texts,
    skew_safe_lookup,
    doc_sort_key,
    checkpoint,
    checkpoint_with_row_ids,
)

# Matches any whitespace sequence except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# To guard against digest collisions, the length and an independent checksum must also match at every level.
_DEDUP_KEY = ("digest", "byte_length", "checksum")


def find_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are identical after collapsing ASCII whitespace to single spaces.

    For each row, returns ``doc_id``, ``text_key``, ``keep_id`` (the group's minimum id), ``group_size``,
    ``kept`` and ``digest`` (the binary SHA-256 of the normalised text). ``fan_in`` is the radix of the
    tree: 2 gives the classic binomial rounds, and larger values give the same result in fewer shuffles.

    Null and empty texts form one group. Exactly one row per group is kept, even among identical rows.
    Null ids sort last. Other columns are ignored. Empty input gives an empty result.
    """
    normalised = keyed_texts(docs).withColumn(
        "text", regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    digests = normalised.select(
        "doc_id",
        "text_key",
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("byte_length"),
        xxhash64("text").alias("checksum"),
    )
    digests_with_ids = checkpoint_with_row_ids(digests)
    duplicate_groups = checkpoint(
        tree_merge_digests(digests_with_ids, fan_in).filter("group_size > 1")
    )
    return skew_safe_lookup(digests_with_ids, duplicate_groups, _DEDUP_KEY).selectExpr(
        "doc_id",
        "text_key",
        "coalesce(keeper.doc_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keeper.row = row, true) AS kept",
        "digest",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all input columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def tree_merge_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Reduce digests with row ids to one row per deduplication key, with its ``keeper`` and ``group_size``."""
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    max_run_id = digests.agg(F.max("partition")).first()[0] or 0
    runs = _merge_entries(
        digests.withColumns({"keeper": doc_sort_key(), "group_size": lit(1)}),
        col("partition"),
    )
    stride = 1
    while stride <= max_run_id:
        stride *= fan_in
        runs = _merge_entries(runs, col("run") - col("run") % stride)
    return runs.drop("run")


def _merge_entries(entries: DataFrame, target_run: Column) -> DataFrame:
    """Merge entries by target run and key. Spark uses a sort aggregate for struct ``min``, spilling large runs."""
    return entries.groupBy(target_run.alias("run"), *_DEDUP_KEY).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
