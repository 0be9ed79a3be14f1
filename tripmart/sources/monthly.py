"""Discover monthly source files in storage and map scanned rows to their source file.

A *listing* is a DataFrame with one row per file and the columns of ``MonthlyFile``. A monthly file
is either a single file or, for large months, a directory of part files that each repeat the header.
Only listings and header lines are processed on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, xxhash64

from tripmart.execution import create_local_df
from tripmart.filesystem import FileSystem
from tripmart.functions.names import sql_text
from tripmart.schemas import BIGINT, DATE, STRING, schema_of
from tripmart.sources.manifest import FILE_KEY
from tripmart.tuning import limit_listing_parallelism

# A taxi type and the first day of a month.
Month = tuple[str, date]

LISTING_COLUMNS = {
    "file_id": BIGINT,
    "taxi_type": STRING,
    "file_month": DATE,
    "file_format": STRING,
    "source_url": STRING,
    "path": STRING,
}
_FILE_NAME = re.compile(
    r"(\w+)_tripdata_((?!0000)[0-9]{4})-(0[1-9]|1[0-2])\.(csv\.gz|csv|parquet)"
)

# Fail on corrupt or missing files instead of returning partial data, regardless of cluster defaults.
FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


class MonthlyFile(NamedTuple):
    """A trip file for one taxi type and month, published at ``source_url`` and stored at ``path``."""

    file_id: int
    taxi_type: str
    file_month: date
    file_format: str
    source_url: str
    path: str

    @property
    def month(self) -> Month:
        return self.taxi_type, self.file_month


def list_monthly_files(spark: SparkSession, *directories: str) -> DataFrame:
    """Return a listing of the files named ``<type>_tripdata_<yyyy-MM>.<format>`` in the given directories.

    If a file name appears in several directories, the first directory takes precedence.
    """
    fs = FileSystem(spark)
    files: dict[str, MonthlyFile] = {}
    for directory in directories:
        for name in fs.names(directory):
            if (match := _FILE_NAME.fullmatch(name)) and name not in files:
                taxi_type, year, month, file_format = match.groups()
                path = f"{directory.rstrip('/')}/{name}"
                month_start = date(int(year), int(month), 1)
                files[name] = MonthlyFile(
                    len(files) + 1, taxi_type, month_start, file_format, path, path
                )
    return build_listing(spark, list(files.values()))


def build_listing(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    return create_local_df(spark, files, schema_of(**LISTING_COLUMNS))


def collect_listed_files(
    listing_df: DataFrame, manifest_df: DataFrame | None = None
) -> list[MonthlyFile]:
    """Collect the listed files (at most three per taxi type and month), optionally filtered by a manifest."""
    filtered_df = (
        listing_df
        if manifest_df is None
        else listing_df.join(manifest_df, FILE_KEY, "semi")
    )
    return sorted(
        MonthlyFile(*row) for row in filtered_df.select(*MonthlyFile._fields).collect()
    )


class FileStatus(NamedTuple):
    """A file's size in bytes and a metadata fingerprint that changes whenever any part file is written."""

    size: int = 0
    stamp: str = ""


def get_file_statuses(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> dict[MonthlyFile, FileStatus]:
    """Return each file's status from storage metadata, without reading its contents."""
    if not files:
        return {}
    parts_df = scan_files(spark, files, "binaryFile")
    fingerprint = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    status_df = (
        with_file_ids(parts_df, files)
        .groupBy("file_id")
        .agg(F.sum("length"), fingerprint)
    )
    status_by_id = {
        file_id: FileStatus(*fields) for file_id, *fields in status_df.collect()
    }
    return {file: status_by_id.get(file.file_id, FileStatus()) for file in files}


def scan_files(
    spark: SparkSession, files: Sequence[MonthlyFile], source: str, **options: object
) -> DataFrame:
    """Read all part files in one scan with the given Spark data source. ``options`` may include a ``schema``."""
    with limit_listing_parallelism(spark):
        return spark.read.load(
            [file.path for file in files], source, **FILE_OPTIONS, **options
        )


def with_file_ids(
    scan_df: DataFrame, files: Sequence[MonthlyFile], part_column: str | None = "part"
) -> DataFrame:
    """Filter a file scan to rows from ``files``, adding ``file_id`` and optionally the part file path.

    Part files are matched by path prefix to avoid enumerating them. Other files are pruned from the scan.
    """
    fs = FileSystem(scan_df.sparkSession)
    id_by_uri = {fs.uri(file.path): file.file_id for file in files}
    depths = sorted({uri.count("/") + 1 for uri in id_by_uri}) or [0]
    prefix_exprs = [
        f"substring_index(_metadata.file_path, '/', {depth})" for depth in depths
    ]
    uri_literals = ", ".join(map(sql_text, id_by_uri)) or "NULL"
    filtered_df = scan_df.filter(
        " OR ".join(
            f"{prefix_expr} IN ({uri_literals})" for prefix_expr in prefix_exprs
        )
    )
    part_exprs = [f"_metadata.file_path AS {part_column}"] if part_column else []
    exploded_df = filtered_df.selectExpr(
        "*", *part_exprs, f"explode(array({', '.join(prefix_exprs)})) AS _uri"
    )
    lookup_df = create_local_df(
        scan_df.sparkSession, id_by_uri.items(), schema_of(_uri=STRING, file_id=BIGINT)
    )
    # The lookup is small (a few thousand files per century). Broadcasting also preserves row order per part file.
    return exploded_df.join(broadcast(lookup_df), "_uri").drop("_uri")
