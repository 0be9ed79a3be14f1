"""Select the first valid file for each month, in order of format preference."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.execution import run_concurrently
from tripmart.filesystem import FileSystem
from tripmart.sources.csv_files import CsvFile, inspect_csv
from tripmart.sources.damage import read_undamaged
from tripmart.sources.manifest import FILE_FORMATS
from tripmart.sources.monthly import MonthlyFile, scan_files, with_file_ids

log = logging.getLogger(__name__)


class ParquetFile(NamedTuple):
    file: MonthlyFile
    schema: StructType


def select_first_valid_files(
    spark: SparkSession, candidates: Sequence[MonthlyFile], quoted: bool = False
) -> list[CsvFile | ParquetFile]:
    """For each month, return the fully readable file in the most preferred format.

    Each file is validated in full before use, so a corrupt file contributes no rows. Fallback
    formats are read only for the months that need them. Storage errors are propagated.
    """
    selected: list[CsvFile | ParquetFile] = []
    for file_format in FILE_FORMATS:
        resolved_months = {info.file.month for info in selected}
        pending = [
            file
            for file in candidates
            if file.file_format == file_format and file.month not in resolved_months
        ]
        if file_format == "parquet":
            valid_files = _find_valid_parquet_files(spark, pending)
        else:
            valid_files = [
                info for info in inspect_csv(spark, pending, quoted)[0] if info.sound
            ]
        selected += valid_files
        for file in set(pending) - {info.file for info in valid_files}:
            log.warning("Passing over the damaged file %s", file.source_url)
    return sorted(selected, key=lambda info: info.file)


def read_parquet_files(
    spark: SparkSession, files: Sequence[ParquetFile]
) -> list[DataFrame]:
    """Read Parquet files with a ``file_id`` column, using one scan per distinct schema."""
    files_by_schema: dict[str, list[ParquetFile]] = {}
    for info in files:
        files_by_schema.setdefault(info.schema.json(), []).append(info)
    dfs = []
    for group in files_by_schema.values():
        group_files = [info.file for info in group]
        raw_df = scan_files(spark, group_files, "parquet", schema=group[0].schema)
        dfs.append(with_file_ids(raw_df, group_files, part_column=None))
    return dfs


def _find_valid_parquet_files(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[ParquetFile]:
    fs = FileSystem(spark)

    def read_metadata(file: MonthlyFile) -> ParquetFile:
        return ParquetFile(file, scan_files(spark, [file], "parquet").schema)

    def validate_files(group: Sequence[MonthlyFile]) -> list[ParquetFile]:
        parquet_files = run_concurrently(
            spark, [partial(read_metadata, file) for file in group]
        )
        writers = [
            df.write.format("noop").mode("overwrite")
            for df in read_parquet_files(spark, parquet_files)
        ]
        run_concurrently(spark, [writer.save for writer in writers])
        return parquet_files

    # Checking the trailing magic bytes catches truncated downloads and error pages without running a Spark job.
    first_parts = {file: next(fs.parts(file.path), None) for file in files}
    candidates = [
        file
        for file, part in first_parts.items()
        if part and fs.ends_with(part, b"PAR1")
    ]
    return read_undamaged(spark, candidates, validate_files)[0]
