"""The landing zone: decompressed monthly CSV files, organised by taxi type and year and queried in place."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tripmart.filesystem import FileSystem
from tripmart.functions.names import (
    LANDING_FOLDER,
    LANDING_PATH,
    landing_path,
    sql_text,
)
from tripmart.functions.times import month_start
from tripmart.operators.columns import union_all
from tripmart.schemas import TAXI_LAYOUTS, TIMESTAMP_NTZ, schema_of
from tripmart.sinks.warehouse import Table, Warehouse
from tripmart.sources.csv_files import (
    CsvFile,
    drop_header_rows,
    list_headers,
    find_readable_csv_files,
)
from tripmart.sources.lines import parse_lines
from tripmart.sources.monthly import (
    FILE_OPTIONS,
    MonthlyFile,
    scan_files,
    with_file_ids,
)


def land_files(
    spark: SparkSession, csv_files: Sequence[CsvFile], root: str
) -> list[CsvFile]:
    """Decompress gzipped files to ``<root>/taxi_data/<type>/<yyyy>/<MM>.csv`` and return their updated metadata.

    Gzip is not splittable, so each part is decompressed by one task; downstream readers can split the
    plain text. Each month is published by an atomic rename, and a marker under ``_editions`` records its
    version. A version that has already landed is skipped, and older ones are archived under ``_superseded``.
    """
    fs = FileSystem(spark)
    rel_paths = {info: _place(info.file) for info in csv_files}
    markers = {
        info: f"{root}/_editions/{rel_path}/{info.edition}"
        for info, rel_path in rel_paths.items()
    }
    if pending := [info for info, marker in markers.items() if not fs.exists(marker)]:
        archive_dir = f"{root}/_superseded/{uuid.uuid4().hex}"
        with fs.work_folder(f"{root}/_unpacking") as staging_dir:
            _decompress_files(
                spark, [info.file for info in pending], f"{staging_dir}/text"
            )
            for info in pending:
                for old_path in (f"_editions/{rel_paths[info]}", rel_paths[info]):
                    if fs.exists(f"{root}/{old_path}"):
                        fs.move(f"{root}/{old_path}", f"{archive_dir}/{old_path}")
                month_dir = f"{staging_dir}/text/file_id={info.file.file_id}"
                staged_path = (
                    next(fs.parts(month_dir))
                    if fs.is_file(info.file.path)
                    else month_dir
                )
                fs.move(staged_path, f"{root}/{rel_paths[info]}")
                fs.make_folder(markers[info])
    return [
        info._replace(
            file=info.file._replace(path=f"{root}/{rel_paths[info]}", file_format="csv")
        )
        for info in csv_files
    ]


def _place(file: MonthlyFile) -> str:
    return LANDING_PATH % (file.taxi_type, file.file_month.year, file.file_month.month)


def _decompress_files(
    spark: SparkSession, files: Sequence[MonthlyFile], output_dir: str
) -> None:
    """Decompress all parts in one job, writing each to its own text file and preserving line order."""
    (
        with_file_ids(scan_files(spark, files, "text"), files)
        .select(
            "file_id",
            xxhash64("part").alias("part_no"),
            monotonically_increasing_id().alias("line"),
            "value",
        )
        .sortWithinPartitions("file_id", "part_no", "line")
        .drop("line")
        .write.partitionBy("file_id", "part_no")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def replace_external_table(warehouse: Warehouse, taxi_type: str, root: str) -> Table:
    """Create or replace ``<type>_taxi_external`` over the raw lines of all landed files of a taxi type.

    Its only column is ``line_text``, because a typed table would map columns by position despite schema drift.
    Replacing or dropping the table does not affect the files.
    """
    fs = FileSystem(warehouse.spark)
    location = fs.absolute(f"{root}/{LANDING_FOLDER % taxi_type}")
    fs.make_folder(location)
    table = warehouse.table(f"{taxi_type}_taxi_external")
    options = ", ".join(
        f"{name} {sql_text(value)}" for name, value in FILE_OPTIONS.items()
    )
    table.drop()
    warehouse.spark.sql(
        f"CREATE TABLE {table.name} (line_text STRING) USING text OPTIONS ({options}) LOCATION {sql_text(location)}"
    )
    return table


def landed_lines(
    warehouse: Warehouse, taxi_type: str, root: str, landed_files: Sequence[CsvFile]
) -> DataFrame:
    """Read a taxi type's files in ``landed_files`` through its external table, excluding header rows."""
    matching_files = [info for info in landed_files if info.file.taxi_type == taxi_type]
    external_table = replace_external_table(warehouse, taxi_type, root)
    return drop_header_rows(
        with_file_ids(external_table.read(), [info.file for info in matching_files]),
        matching_files,
    )


def audit_landed_months(
    warehouse: Warehouse, files: Sequence[MonthlyFile], root: str
) -> DataFrame:
    """Land the gzipped yellow and green files and count, per file, the pickups before, in and after its month."""
    spark = warehouse.spark
    landed_files = land_files(
        spark,
        find_readable_csv_files(
            spark, [file for file in files if file.file_format == "csv.gz"]
        ),
        root,
    )
    lines_df = union_all(
        landed_lines(warehouse, taxi_type, root, landed_files)
        for taxi_type in TAXI_LAYOUTS
    )
    return count_lines_by_month(list_headers(spark, landed_files), lines_df)


def count_lines_by_month(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count, per file, the lines with no valid pickup time and those before, in and after the file's month."""
    schemas = {
        taxi_type: schema_of(**{layout.pickup: TIMESTAMP_NTZ})
        for taxi_type, layout in TAXI_LAYOUTS.items()
    }
    pickup = coalesce(*[layout.pickup for layout in TAXI_LAYOUTS.values()])
    pickup_month = when(isnull("reason"), month_start(pickup))
    file_month = col("file_month")
    count_exprs = {
        "line_count": count("*"),
        "undated_lines": count_if(pickup_month.isNull()),
        "before_month": count_if(pickup_month < file_month),
        "in_month": count_if(pickup_month == file_month),
        "after_month": count_if(pickup_month > file_month),
    }
    counts_df = (
        parse_lines(files_df, lines_df, schemas, carry=["file_month"])
        .groupBy("file_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return (
        files_df.join(counts_df, "file_id", "left")
        .select(
            landing_path(col("taxi_type"), file_month).alias("landing_path"),
            *count_exprs,
        )
        .fillna(0)
    )
