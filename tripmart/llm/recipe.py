"""Settings and steps shared by the pipeline and the queries, so the queries measure the pipeline's behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32

from tripmart.llm.packing import pack_sequences
from tripmart.llm.tables import CorpusTables, default_tokenizer_file
from tripmart.llm.tokens import tokenize_pieces
from tripmart.llm.toxicity import ToxicityModel, fit_toxicity
from tripmart.llm.training import assign_fold

TOXICITY_THRESHOLD = 0.7


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of the documents held out from toxicity model training."""
    return assign_fold(3) == 1


def toxicity_model(tables: CorpusTables) -> ToxicityModel:
    return fit_toxicity(
        tables.documents, tables.labels("toxic").filter(~is_toxicity_holdout())
    )


def packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with their CRC32 checksum."""
    pieces = tokenize_pieces(docs, tokenizer_file or default_tokenizer_file())
    return pack_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
