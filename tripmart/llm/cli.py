"""CLI for the corpus operators. Each command reads a data directory and writes its result as Parquet."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tripmart.execution import release_scratch
from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.exact_dedup import drop_copies
from tripmart.llm.language_model import score_fluency
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.near_dedup import drop_near_copies
from tripmart.llm.packing import assemble_sequences, pack_sequences
from tripmart.llm.privacy import sanitise
from tripmart.llm.quality import fit_quality
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.llm.tables import CorpusTables, default_tokenizer_file
from tripmart.llm.tokens import tokenize_pieces
from tripmart.llm.toxicity import fit_toxicity
from tripmart.session import build_session


def _score_quality(
    docs: DataFrame, tables: CorpusTables, **parameters: object
) -> DataFrame:
    return fit_quality(tables.documents, tables.labels("quality"), **parameters).score(
        docs
    )


def _drop_toxic(
    docs: DataFrame, tables: CorpusTables, **parameters: object
) -> DataFrame:
    return fit_toxicity(tables.documents, tables.labels("toxic")).drop_toxic(
        docs, **parameters
    )


def _drop_contaminated(
    docs: DataFrame, tables: CorpusTables, **parameters: object
) -> DataFrame:
    return drop_contaminated(docs, tables.benchmark, **parameters)


def _pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    chunks = tokenize_pieces(
        docs, tokenizer_file or default_tokenizer_file(), capacity, end_id
    )
    return assemble_sequences(pack_sequences(chunks, capacity))


DOCUMENT_COMMANDS = {
    "scan-licenses": scan_licenses,
    "score-fluency": score_fluency,
    "sanitise": sanitise,
    "remove-repeated-passages": remove_repeated_passages,
    "drop-copies": drop_copies,
    "drop-near-copies": drop_near_copies,
    "pack": _pack,
}
# These commands also read the labels or benchmark table from the data directory.
TABLE_COMMANDS = {
    "score-quality": _score_quality,
    "drop-toxic": _drop_toxic,
    "drop-contaminated": _drop_contaminated,
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmart.llm",
        description="Prepare documents as training data for language models.",
    )
    parser.add_argument(
        "command",
        choices=[*DOCUMENT_COMMANDS, *TABLE_COMMANDS],
        metavar="COMMAND",
        help="%(choices)s",
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--input",
        help="other documents to work on, such as the output of an earlier command",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder to save the result in"
    )
    parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the operator's own parameters, as JSON",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. If ``spark`` is not given, start a session and stop it afterwards."""
    args = build_parser().parse_args(argv)
    with ExitStack() as stack:
        if spark is None:
            spark = stack.enter_context(build_session(args.master))
            stack.callback(release_scratch, spark)
        tables = CorpusTables(spark, args.data)
        docs = spark.read.parquet(args.input) if args.input else tables.documents
        if args.command in TABLE_COMMANDS:
            result = TABLE_COMMANDS[args.command](docs, tables, **args.parameters)
        else:
            result = DOCUMENT_COMMANDS[args.command](docs, **args.parameters)
        result.write.parquet(args.output)
