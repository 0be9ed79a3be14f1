"""Distinguish file corruption, which is not retryable, from storage or cluster failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tripmart.execution import run_concurrently
from tripmart.sources.monthly import MonthlyFile

T = TypeVar("T")

# Java packages that decode bytes after they have been read. Errors raised elsewhere do not indicate corruption.
_DECODER_PACKAGES = (
    "com.github.luben.zstd.",
    "com.univocity.parsers.",
    "java.util.zip.",
    "org.apache.hadoop.io.compress.",
    "org.apache.parquet.",
    "org.apache.spark.sql.execution.datasources.parquet.",
    "org.xerial.snappy.",
    "shaded.parquet.",
)


def get_corruption_reason(error: Py4JJavaError | PySparkException) -> str | None:
    """Return the failure reason if the file is empty or a decoder raised the root cause, otherwise ``None``."""
    if (
        isinstance(error, PySparkException)
        and error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
    ):
        return "The file is empty"
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    if cause is None:
        return None
    while (next_cause := cause.getCause()) is not None:
        cause = next_cause
    frames = cause.getStackTrace()
    from_decoder = len(frames) > 0 and frames[0].getClassName().startswith(
        _DECODER_PACKAGES
    )
    return (
        cause.toString().splitlines()[0]
        if from_decoder and not cause.getClass().getName().endswith("Error")
        else None
    )


def read_undamaged(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    read: Callable[[Sequence[MonthlyFile]], list[T]],
) -> tuple[list[T], dict[MonthlyFile, str]]:
    """Return the results of ``read`` for the readable files, and a failure reason for each corrupt file.

    All files are read in one batch and retried individually only on corruption, so none is read more than twice.
    """
    try:
        return read(files) if files else [], {}
    except (Py4JJavaError, PySparkException) as error:
        if (reason := get_corruption_reason(error)) is None:
            raise
    if len(files) == 1:
        return [], {files[0]: reason}
    results, errors = [], {}
    for result, file_errors in run_concurrently(
        spark, [partial(read_undamaged, spark, [file], read) for file in files]
    ):
        results += result
        errors |= file_errors
    return results, errors
