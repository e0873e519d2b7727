"""Tests that the string parsers accept only their supported formats. Malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tallyhouse.functions.parsing import (
    null_if_missing,
    parse_amount,
    parse_integer,
    parse_timestamp,
)
from tallyhouse.functions.times import format_time
from tests.support import make_df


def assert_parse_results(spark, parser, accepted, rejected=()):
    expected = {**accepted, **dict.fromkeys([*rejected, None])}
    input_df = make_df(
        spark, {"text": "string"}, [(text,) for text in expected]
    ).repartition(2)
    assert dict(input_df.select("text", parser(col("text"))).collect()) == expected


def test_parse_timestamp(spark):
    accepted = {
        "2023-03-04": datetime(2023, 3, 4),
        "2023/03/04T10:15:00": datetime(2023, 3, 4, 10, 15),
        "03/04/2023": datetime(2023, 3, 4),
        "03/04/2023 10:15:00Z": datetime(2023, 3, 4, 10, 15),
        "2023-03-04 10:15:00.123+00": datetime(2023, 3, 4, 10, 15, 0, 123000),
        "2023-03-04T23:59:59.999999999-06:00": datetime(2023, 3, 4, 23, 59, 59, 999999),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
    }
    rejected = [
        *(
            "",
            "now",
            "epoch",
            "2023",
            "2023-03",
            "2023-3-4",
            "2023-03/04",
            "٢٠٢٣-03-04",
        ),
        *(
            "2023-02-29",
            "13/04/2023",
            "0000-01-01",
            "01/01/0000",
            " 2023-03-04",
            "2023-03-04\n",
        ),
        *(
            "2023-03-04Z",
            "2023-03-04 10:15",
            "2023-03-04 24:00:00",
            "2023-03-04 10:15:60",
        ),
        *(
            "2023-03-04 10:15:00.",
            "2023-03-04 10:15:00.1234567890",
            "2023-03-04 10:15:00+0600",
        ),
    ]
    assert_parse_results(spark, parse_timestamp, accepted, rejected)


def test_format_time_truncates_fractional_seconds_in_any_year(spark):
    timestamps = [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2023-03-12 02:30:00",
        "9999-12-31 23:59:59",
    ]
    assert_parse_results(
        spark,
        lambda text: format_time(parse_timestamp(text)),
        {f"{ts}.999": ts for ts in timestamps},
    )


def test_parse_integer(spark):
    accepted = {"7": 7, "+7": 7, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    assert_parse_results(
        spark,
        parse_integer,
        accepted,
        ["", " 7", "7\n", "7.0", "1e2", "٧", "7L", str(2**63)],
    )
    assert_parse_results(
        spark, lambda text: parse_integer(text, "int"), {"5": 5}, [str(2**31)]
    )


def test_parse_amount(spark):
    accepted = {
        "1.": "1",
        "-.5": "-0.5",
        "+12E-1": "1.2",
        "0.000000005": "0.00000001",
        "-5e-9": "-0.00000001",
        "0.0000000049": "0",
        "1e-999999999": "0",
        "0e99": "0",
        "9" * 20: "9" * 20,
        "0" * 50 + "1." + "1" * 50: "1.11111111",
    }
    rejected = [
        "",
        ".",
        "1e",
        "1 ",
        "1,5",
        "$1",
        "--1",
        "1d",
        "Infinity",
        "1e20",
        "1e999999999",
    ]
    assert_parse_results(
        spark,
        parse_amount,
        {text: Decimal(amount) for text, amount in accepted.items()},
        rejected,
    )


def test_null_if_missing_matches_only_exact_null_markers(spark):
    unchanged = {text: text for text in ("null", " NA", "nan", " ")}
    assert_parse_results(spark, null_if_missing, unchanged, ["", "NA", "NULL", "NaN"])
