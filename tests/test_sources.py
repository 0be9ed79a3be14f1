"""Tests for source ingestion. All corrupt files and malformed lines are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.monthly_files import (
    GREEN_HEADER,
    YELLOW_HEADER,
    truncate_file,
    make_trip_line,
    write_csv,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    create_df_from_dicts,
    collect_rows,
)
from tripmart.operators.columns import ColumnCollisionError
from tripmart.schemas import LANDED_FILES_SCHEMA, LANDED_LINES_SCHEMA, TAXI_SCHEMAS
from tripmart.sources import monthly
from tripmart.sources.choice import select_first_valid_files
from tripmart.sources.csv_files import read_records, scan_csv_typed, inspect_csv
from tripmart.sources.damage import read_undamaged
from tripmart.sources.headers import column_spellings, infer_column_types
from tripmart.sources.landing import (
    audit_landed_months,
    land_files,
    landed_lines,
    replace_external_table,
)
from tripmart.sources.lines import (
    select_accepted,
    audit_files,
    select_rejected,
    parse_lines,
)
from tripmart.sources.manifest import (
    NoUsableSourceError,
    build_month_manifest,
    resolve_sources,
)
from tripmart.tuning import overridden

JANUARY_PICKUP = "2019-01-05 10:00:00"


def landed(spark, header, *lines):
    file_metadata = {
        "file_id": 1,
        "taxi_type": "yellow",
        "file_month": date(2019, 1, 1),
        "file_format": "csv",
    }
    files_df = create_df_from_dicts(
        spark, [{**file_metadata, "header_line": header}], LANDED_FILES_SCHEMA
    )
    return files_df, create_df(
        spark,
        [(line_id, 1, line) for line_id, line in enumerate(lines)],
        LANDED_LINES_SCHEMA,
    )


def list_source_files(spark, *source_dirs):
    return monthly.collect_listed_files(
        monthly.list_monthly_files(spark, *map(str, source_dirs))
    )


def test_manifest_defaults_to_yellow_and_includes_start_and_end_months(spark):
    file_names_df = (
        build_month_manifest(spark, "2022-01-15", "2022-02-01")
        .filter("priority = 1")
        .select("file_name")
    )
    assert_rows_equal(
        file_names_df,
        [("yellow_tripdata_2022-01.csv.gz",), ("yellow_tripdata_2022-02.csv.gz",)],
    )
    with pytest.raises(ValueError, match="end date is required"):
        build_month_manifest(spark, "2022-01-15", None)


def test_resolve_sources_raises_when_no_month_has_valid_file(spark):
    with pytest.raises(NoUsableSourceError):
        resolve_sources(
            build_month_manifest(spark, "2019-01-01", "2019-02-01"),
            audit_files(*landed(spark, "a,b", "1")),
        )


def test_colliding_header_names_are_rejected(spark):
    with pytest.raises(ColumnCollisionError, match="airport_fee"):
        column_spellings(landed(spark, "Airport_fee,airport_fee")[0])


def test_parse_lines_maps_fields_by_header_and_reports_first_invalid_column(spark):
    header = "TOTAL_amount,trip_type,VendorID"
    files_df, lines_df = landed(
        spark,
        header,
        "9.5,not yellow's,2.0",
        ",,",
        "x,1,y",
        "1,1,2.5",
        "1,1",
        header,
        "  ",
        None,
    )
    parsed_df = parse_lines(files_df, lines_df, TAXI_SCHEMAS)
    accepted_df = select_accepted(parsed_df).select(
        "vendorid", "total_amount", "trip_type", "extra"
    )
    assert_rows_equal(accepted_df, [(2, 9.5, None, None), (None,) * 4])
    assert_rows_equal(
        select_rejected(parsed_df),
        [
            ("bad_value", "TOTAL_amount", "x,1,y"),
            ("bad_value", "VendorID", "1,1,2.5"),
            ("field_count", None, "1,1"),
            ("bad_value", "TOTAL_amount", header),
        ],
    )


def test_single_mismatched_value_widens_inferred_type(spark):
    files_df, lines_df = landed(
        spark,
        "a,b,c,d,e",
        f"1,1,{JANUARY_PICKUP},{JANUARY_PICKUP},",
        f" 2,2.0,{JANUARY_PICKUP},7,",
        "cut",
    )
    inferred_df = (
        infer_column_types(files_df, lines_df)
        .orderBy("column_no")
        .select("inferred_type", "filled_values")
    )
    assert collect_rows(inferred_df) == [
        ("bigint", 2),
        ("double", 2),
        ("timestamp", 2),
        ("string", 2),
        ("string", 0),
    ]


def test_first_directory_containing_file_takes_precedence(spark, tmp_path):
    for name in (
        "a/green_tripdata_2019-01.csv",
        "b/green_tripdata_2019-01.csv",
        "b/green_tripdata_2019-13.csv",
    ):
        write_csv(tmp_path / name, GREEN_HEADER)
    [file] = list_source_files(spark, tmp_path / "a", tmp_path / "b")
    assert (file.month, file.path) == (
        ("green", date(2019, 1, 1)),
        f"{tmp_path}/a/green_tripdata_2019-01.csv",
    )


def test_corrupt_files_fall_back_to_next_format(spark, tmp_path):
    def make_path(month, file_format):
        return tmp_path / f"yellow_tripdata_2019-{month:02d}.{file_format}"

    lines = [make_trip_line(JANUARY_PICKUP, total) for total in range(50_000)]
    arrow_table = pa.table({"VendorID": list(range(50_000))})
    truncate_file(write_csv(make_path(1, "csv.gz"), YELLOW_HEADER, *lines))
    write_csv(make_path(1, "csv"), YELLOW_HEADER, lines[0], "")
    make_path(2, "csv.gz").write_text("<html>not gzip</html>")
    write_csv(make_path(2, "csv"), YELLOW_HEADER, lines[0], "1,2")
    pq.write_table(arrow_table, make_path(2, "parquet"))
    write_csv(make_path(3, "csv.gz"), YELLOW_HEADER)
    pq.write_table(arrow_table, make_path(3, "parquet"))
    make_path(4, "csv").touch()
    make_path(4, "parquet").write_text("no")
    valid_bytes = make_path(3, "parquet").read_bytes()
    make_path(5, "parquet").write_bytes(
        valid_bytes[:4] + bytes(1_000) + valid_bytes[1_004:]
    )
    make_path(6, "parquet").write_bytes(valid_bytes[:-100] + b"PAR1")

    selected_files = [
        inspected.file
        for inspected in select_first_valid_files(
            spark, list_source_files(spark, tmp_path)
        )
    ]
    assert [(file.file_month.month, file.file_format) for file in selected_files] == [
        (1, "csv"),
        (2, "parquet"),
        (3, "csv.gz"),
    ]


def test_scan_csv_typed_quarantines_malformed_lines(spark, warehouse, tmp_path):
    source_dir = tmp_path / "100% odd name"
    write_csv(
        source_dir / "green_tripdata_2019-01.csv.gz", "VendorID,extra", "1,0.5", "#,0.5"
    )
    (source_dir / "green_tripdata_2019-02.csv").write_bytes(
        b"\xef\xbb\xbfextra,VendorID\r\n1.5,2\r\n"
    )
    listing = monthly.list_monthly_files(spark, str(source_dir))
    quarantine_table = warehouse.table("bad")
    assert_rows_equal(
        scan_csv_typed(listing, "green", quarantine_table).select("vendorid", "extra"),
        [(1, 0.5), (2, 1.5)],
    )
    assert_rows_equal(quarantine_table.read(), [(1, "bad_value", "VendorID", "#,0.5")])
    assert scan_csv_typed(listing, "yellow", quarantine_table).isEmpty()


def test_landing_decompresses_month_again_only_when_source_changes(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "source"
    landing_dir = tmp_path / "landing zone"
    lines = [make_trip_line(JANUARY_PICKUP, total) for total in range(500)]
    write_csv(source_dir / "yellow_tripdata_2019-01.csv.gz", YELLOW_HEADER)
    for part in ("a", "b"):
        write_csv(
            source_dir / f"yellow_tripdata_2019-02.csv.gz/{part}.gz",
            YELLOW_HEADER,
            lines[0],
            "cut",
        )
    write_csv(source_dir / "green_tripdata_2018-12.csv.gz", GREEN_HEADER)

    land_files(
        spark,
        inspect_csv(spark, list_source_files(spark, source_dir))[0],
        str(landing_dir),
    )
    write_csv(source_dir / "yellow_tripdata_2019-01.csv.gz", YELLOW_HEADER, *lines)
    assert_rows_equal(
        audit_landed_months(
            warehouse, list_source_files(spark, source_dir), str(landing_dir)
        ),
        [
            ("taxi_data/green/2018/12.csv", 0, 0, 0, 0, 0),
            ("taxi_data/yellow/2019/01.csv", 500, 0, 0, 500, 0),
            ("taxi_data/yellow/2019/02.csv", 4, 2, 2, 0, 0),
        ],
    )
    replace_external_table(warehouse, "yellow", str(landing_dir)).drop()
    assert (landing_dir / "taxi_data/yellow/2019/01.csv").read_text().splitlines() == [
        YELLOW_HEADER,
        *lines,
    ]
    assert not any((landing_dir / "_unpacking").iterdir())
    [superseded_file] = landing_dir.glob("_superseded/*/taxi_data/*/*/*.csv")
    assert superseded_file.read_text().splitlines() == [YELLOW_HEADER]


def test_external_table_scan_reads_only_requested_months(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "source/green_tripdata_2019-01.csv.gz",
        GREEN_HEADER,
        make_trip_line(JANUARY_PICKUP),
    )
    requested_files = land_files(
        spark,
        inspect_csv(spark, list_source_files(spark, tmp_path / "source"))[0],
        str(tmp_path),
    )
    (tmp_path / "taxi_data/green/2019/02.csv.gz").write_text("reading this would fail")
    assert_rows_equal(
        landed_lines(warehouse, "green", str(tmp_path), requested_files),
        [(1, make_trip_line(JANUARY_PICKUP))],
    )


def test_tab_only_line_is_not_treated_as_blank(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    write_csv(
        source_dir / "yellow_tripdata_2019-01.csv.gz",
        YELLOW_HEADER,
        make_trip_line(JANUARY_PICKUP),
        "\t",
        "  ",
    )
    write_csv(
        source_dir / "yellow_tripdata_2019-01.csv",
        "  ",
        YELLOW_HEADER,
        make_trip_line(JANUARY_PICKUP),
    )
    files = list_source_files(spark, source_dir)
    quarantine_table = warehouse.table("bad")

    assert (
        not audit_files(
            *landed(spark, YELLOW_HEADER, make_trip_line(JANUARY_PICKUP), "\t")
        )
        .first()
        .sound
    )
    assert [
        inspected.file.file_format
        for inspected in select_first_valid_files(spark, files)
    ] == ["csv"]
    audit_df = audit_landed_months(warehouse, files, str(tmp_path / "landing"))
    assert_rows_equal(audit_df.select("line_count", "undated_lines"), [(2, 1)])
    assert (
        scan_csv_typed(
            monthly.build_listing(spark, files), "yellow", quarantine_table
        ).count()
        == 2
    )
    assert_rows_equal(
        quarantine_table.read().select("reason", "line_text"), [("field_count", "\t")]
    )


def test_only_first_line_of_each_part_file_is_treated_as_header(spark, tmp_path):
    write_csv(
        tmp_path / "yellow_tripdata_2019-01.csv.gz/a.gz", "a,b", "1,2", "a,b", "a,b"
    )
    write_csv(tmp_path / "yellow_tripdata_2019-01.csv.gz/deeper/b.gz", "a,b", "3,4")
    inspected_files, _ = inspect_csv(spark, list_source_files(spark, tmp_path))
    assert_rows_equal(
        read_records(spark, inspected_files),
        [(1, line) for line in ("1,2", "3,4", "a,b", "a,b")],
    )


def test_single_gzip_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    lines = [make_trip_line(JANUARY_PICKUP, total) for total in range(20_000)]
    write_csv(tmp_path / "yellow_tripdata_2019-01.csv.gz", YELLOW_HEADER, *lines)
    lines = read_records(
        spark, inspect_csv(spark, list_source_files(spark, tmp_path))[0]
    )
    with overridden(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    ):
        partition_counts = collect_rows(lines.groupBy(spark_partition_id()).count())
    assert max(count for _, count in partition_counts) <= 20_000 / 2


@pytest.mark.parametrize("file_format", ["csv.gz", "parquet"])
def test_storage_error_is_not_treated_as_file_corruption(spark, tmp_path, file_format):
    path = tmp_path / f"yellow_tripdata_2019-01.{file_format}"
    if file_format == "parquet":
        pq.write_table(pa.table({"id": [1]}), path)
    else:
        write_csv(path, YELLOW_HEADER)

    def delete_file_during_read(_):
        df = spark.read.load(
            str(path), "parquet" if file_format == "parquet" else "text"
        )
        path.unlink()
        return df.collect()

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_undamaged(
            spark, list_source_files(spark, tmp_path), delete_file_during_read
        )


def test_quoted_fields_preserve_commas_quotes_and_newlines(spark, tmp_path):
    lines = ['" É,x ","say ""hi""\n\n  \nbye\\"', "   ", "", '"",""', '"a","b"', "1,\t"]
    write_csv(tmp_path / "yellow_tripdata_2019-01.csv.gz", " ", '"a","b"', *lines)
    [inspected], _ = inspect_csv(spark, list_source_files(spark, tmp_path), quoted=True)
    assert (inspected.header_line, inspected.sound) == ("a,b", True)
    expected = [[" É,x ", 'say "hi"\n\n  \nbye\\'], ["", ""], ["a", "b"], ["1", "\t"]]
    assert_rows_equal(
        read_records(spark, [inspected]), [(1, fields) for fields in expected]
    )


def test_malformed_quoted_record_invalidates_file(spark, tmp_path):
    records = [
        ['"1"'],
        ['"1","2","3"'],
        ['" "'],
        ["\t"],
        ['"1","2'],
        ['"1","2', '"3","4'],
        ['"1","2"'],
    ]
    for month, lines in enumerate(records, start=1):
        write_csv(
            tmp_path / f"yellow_tripdata_2019-{month:02d}.csv",
            '"a","b"',
            '"1","2"',
            *lines,
        )
    selected_files = select_first_valid_files(
        spark, list_source_files(spark, tmp_path), quoted=True
    )
    assert [inspected.file.file_month.month for inspected in selected_files] == [
        len(records)
    ]
