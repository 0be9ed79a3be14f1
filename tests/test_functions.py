from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import INF, NAN, create_df, collect_rows
from tripmart.functions.identity import fingerprint, row_hash
from tripmart.functions.names import (
    landing_path,
    snake_case,
    snake_case_name,
    source_file_name,
)
from tripmart.functions.numbers import (
    to_money,
    money_difference,
    money_sum,
    nearest_int_sql,
)
from tripmart.functions.parsing import try_parse
from tripmart.functions.times import month_start, time_slot
from tripmart.functions.trips import (
    normalize_base_number,
    payment_label,
    trip_duration,
    trip_revenue,
    vendor_name,
)
from tripmart.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP_NTZ


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that an expression over column ``x`` maps each key in ``cases`` to its expected value."""
    rows = collect_rows(
        create_df(
            spark, [(input_value,) for input_value in cases], f"x {data_type}"
        ).select(expression)
    )
    assert dict(zip(cases, (value for (value,) in rows), strict=True)) == cases


def test_try_parse_timestamp_enforces_strict_format(spark):
    valid = {
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        " 2020-02-29T23:59:59.5 ": datetime(2020, 2, 29, 23, 59, 59, 500_000),
        "2022-01-01 00:00:00.000001": datetime(2022, 1, 1, microsecond=1),
    }
    invalid = [
        None,
        "",
        "2022",
        "2022-01-01",
        "2022-1-1 1:2:3",
        "2021-02-29 10:00:00",
        "2022-01-01 24:00:00",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2022-01-01 10:00:60",
        "2022-01-01 10:00:00Z",
        "2022-01-01 10:00:00\n",
    ]
    invalid += ["2022-01-01 10:00:00.", "2022-01-01 10:00:00.1234567"]
    assert_expression_results(
        spark, "string", try_parse("x", TIMESTAMP_NTZ), valid | dict.fromkeys(invalid)
    )


def test_try_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid = {"7": 7.0, " -1.0 ": -1.0, ".96": 0.96, "3.": 3.0, "+1E-2": 0.01}
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "\t1",
        "n/a",
        "٧",
    ]
    assert_expression_results(
        spark, "string", try_parse("x", DOUBLE), valid | dict.fromkeys(invalid)
    )


def test_try_parse_bigint_preserves_64_bit_precision(spark):
    valid = {"7": 7, " 7.00 ": 7, "-0": 0, ".0": 0, "1.5e1": 15}
    valid |= {f"{2**63 - 1}.0": 2**63 - 1, f"{-(2**63)}": -(2**63)}
    invalid = [None, "12.5", "1e-1", f"{2**63}", "1e19", "n/a"]
    valid |= {
        "9007199254740993e0": 2**53 + 1,
        "-1200e-2": -12,
        "0e999999999999": 0,
        f"{10**60}e-59": 10,
    }
    invalid += [
        "7.00000000000000000001",
        "9.223372036854775808e18",
        "1e-999999999",
        "1e999999999",
        "0.5",
        "0.95",
    ]
    assert_expression_results(
        spark, "string", try_parse("x", BIGINT), valid | dict.fromkeys(invalid)
    )


def test_try_parse_rejects_unsupported_type(spark):
    with pytest.raises(TypeError):
        try_parse("x", DATE)


def test_nearest_int_rounds_half_to_even(spark):
    cases = {
        1.5: 2,
        2.5: 2,
        2.7: 3,
        -0.5: 0,
        -(2**31) - 0.5: -(2**31),
        2**31 - 0.5: None,
        NAN: None,
        INF: None,
    }
    assert_expression_results(spark, "double", expr(nearest_int_sql("x")), cases)


def test_to_money_rounds_decimal_representation(spark):
    cases = {
        0.1: Decimal("0.1"),
        1.0000000005: Decimal("1.000000001"),
        -5e-10: Decimal("-1e-9"),
        1e28: Decimal("1e28"),
    }
    assert_expression_results(
        spark,
        "double",
        to_money(col("x")),
        cases | dict.fromkeys([None, NAN, -INF, 1e29]),
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2], "0.3"),
        ([0.29, 1e20, 1e-9, -1e20, NAN, None], "0.290000001"),
        ([9999.99, 10000.0, 0.005], "19999.995"),
        ([NAN, None], None),
    ],
)
def test_money_sum_is_exact(spark, amounts, total):
    df = create_df(spark, [(amount,) for amount in amounts], "x double")
    sums_df = df.withColumn("exact", to_money(col("x"))).agg(
        money_sum("x"), money_sum("exact")
    )
    assert collect_rows(sums_df) == [(total and Decimal(total),) * 2]


def test_money_difference_preserves_nine_decimal_places(spark):
    df = create_df(
        spark, [(1.000000003, 1e-9), (5e28, 1e28)], "total double, part double"
    )
    difference = money_difference(to_money(col("total")), [to_money(col("part"))] * 2)
    assert collect_rows(df.select(difference)) == [
        (Decimal("1.000000001"),),
        (Decimal("3e28"),),
    ]


def test_vendor_names(spark):
    cases = {1: "Creative Mobile Technologies", 2: "Verifone Inc."} | dict.fromkeys(
        [3, 4, None], "Unknown Vendor"
    )
    assert_expression_results(spark, "bigint", vendor_name("x"), cases)


def test_trip_duration_ignores_dst_and_truncates_toward_zero(spark):
    cases = {
        datetime(2022, 3, 13, 3, 30): 7200,
        datetime(2022, 3, 13, 2, 30, 0, 999_999): 3600,
        datetime(2022, 3, 13, 1, 29, 29, 500_000): -30,
        None: None,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        trip_duration("TIMESTAMP_NTZ '2022-03-13 01:30:00'", "x"),
        cases,
    )


def test_month_start_and_time_slot_handle_pre_epoch_timestamps(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    epoch = datetime(1970, 1, 1)
    assert_expression_results(
        spark,
        "timestamp_ntz",
        month_start(col("x")),
        {pre_epoch: date(1969, 12, 1), None: None},
    )
    df = create_df(spark, [(pre_epoch,), (epoch,)], "x timestamp_ntz")
    [(pre_epoch_slot,), (epoch_slot,)] = collect_rows(
        df.select(time_slot(col("x"), 60))
    )
    assert epoch_slot == pre_epoch_slot + 1


def test_labels_and_revenue(spark):
    assert_expression_results(
        spark, "int", payment_label(col("x")), {1: "1", 7: "7", None: "unknown"}
    )
    assert_expression_results(
        spark, "double", trip_revenue(lit(10.0), col("x")), {2.0: 12.0, None: None}
    )
    assert_expression_results(
        spark,
        "string",
        normalize_base_number(col("x")),
        {" b01 ": "B01", "éß": "éß", "  ": None, None: None},
    )


def test_snake_case_is_consistent_between_python_and_spark(spark):
    cases = {
        "VendorID": "vendor_id",
        "PULocationID": "pu_location_id",
        "RatecodeID": "ratecode_id",
        " Airport_fee ": "airport_fee",
        "zone2Name": "zone2_name",
        "pu_location_id": "pu_location_id",
    }
    assert {name: snake_case_name(name) for name in cases} == cases
    assert_expression_results(spark, "string", snake_case(col("x")), cases)


def test_file_names(spark):
    taxi_type = lit("green")
    month = date(2019, 3, 1)
    assert_expression_results(
        spark,
        "date",
        source_file_name(taxi_type, col("x"), lit("csv")),
        {month: "green_tripdata_2019-03.csv"},
    )
    assert_expression_results(
        spark,
        "date",
        landing_path(taxi_type, col("x")),
        {month: "taxi_data/green/2019/03.csv"},
    )


def test_fingerprints_differ_if_and_only_if_rows_differ(spark):
    noon = datetime(2020, 1, 1, 12)
    schema = "a string, b string, number double, time timestamp_ntz"
    distinct_rows = [
        ("x|1:y", "", 0.0, noon),
        ("x", "y|0:", 0.0, noon),
        ("", None, 0.0, noon),
        (None, "", 0.0, noon),
        (None, None, 0.0, noon),
        (None, None, NAN, noon),
        (None, None, None, noon),
        (None, None, None, noon.replace(microsecond=1)),
    ]
    df = create_df(
        spark,
        [*distinct_rows, (None, None, -0.0, noon), (None, None, NAN, noon)],
        schema,
    )
    for digest in (fingerprint(df.schema), row_hash(df.columns)):
        assert df.select(digest).distinct().count() == len(distinct_rows)
