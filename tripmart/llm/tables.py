"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TOKENIZER = "word_bpe_49k.json"


@dataclass(frozen=True)
class CorpusTables:
    """Reader for tables stored as ``<folder>/<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table, with ``doc_id``, ``text`` and any additional columns."""
        return self._read("documents")

    @property
    def benchmark(self) -> DataFrame:
        """The benchmark items (``item_id``, ``text``) that must not appear in training data."""
        return self._read("benchmark")

    def labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id`` and the given binary column (``quality`` or ``toxic``), renamed to ``label``."""
        return (
            self._read("labels")
            .select("doc_id", label_col)
            .withColumnRenamed(label_col, "label")
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the default tokenizer path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
