"""Boundary-value tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from casewright import Period
from casewright.functions.documents import bates_number, bates_prefix
from casewright.functions.text import file_extension, is_one_of, text_key
from casewright.functions.times import time_bucket
from casewright.functions.units import bytes_to_gib, translation_unit_count
from tests.helpers import at, collect_rows


def evaluate_expression(spark, expression, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.withColumn("result", expression)))


def test_gib_is_rounded_half_up_once(spark):
    cases = {
        5_368_709: "0.00",
        5_368_710: "0.01",
        134_217_727: "0.12",
        134_217_728: "0.13",
    }
    expected = {size: Decimal(text) for size, text in cases.items()} | {None: None}
    assert (
        evaluate_expression(spark, bytes_to_gib("value"), "long", expected) == expected
    )


def test_second_translation_unit_starts_at_25125_characters(spark):
    cases = {0: 1, 124: 1, 25_000: 1, 25_124: 1, 25_125: 2, 50_124: 2, 50_125: 3}
    expected = {"📎" * length + "   ": units for length, units in cases.items()} | {
        None: None
    }
    assert (
        evaluate_expression(spark, translation_unit_count("value"), "string", expected)
        == expected
    )


def test_text_key_ignores_only_case_and_trailing_spaces(spark):
    expected = {"ÉA  ": "éa", " a": " a", "a\t": "a\t", "  ": "", None: None}
    assert evaluate_expression(spark, text_key("value"), "string", expected) == expected


def test_is_one_of_propagates_null(spark):
    values = ["HOUSE ", "other", None]
    result = evaluate_expression(spark, is_one_of("value", ["House"]), "string", values)
    assert result == {"HOUSE ": True, "other": False, None: None}
    empty_list_result = evaluate_expression(
        spark, is_one_of("value", []), "string", values
    )
    assert empty_list_result == {"HOUSE ": False, "other": False, None: None}


def test_file_extension(spark):
    expected = {
        "a.b.TIF": ".tif",
        "none": "",
        "x.": ".",
        ".Hidden ": ".hidden ",
        None: None,
    }
    assert (
        evaluate_expression(spark, file_extension("value"), "string", expected)
        == expected
    )


def test_bates_number_and_prefix(spark):
    numbers = {"AB0012 ": 12, "7": 7, "é1-2": 2, "A" + "9" * 18: 10**18 - 1}
    numbers |= {"A" + "0" * 19: None, "AB12x": None, "": None, None: None}
    assert (
        evaluate_expression(spark, bates_number("value"), "string", numbers) == numbers
    )
    prefixes = {"AB0012 ": "ab", "7": "", "É1-2": "é1-", "AB 1": "ab "}
    assert (
        evaluate_expression(spark, bates_prefix("value"), "string", prefixes)
        == prefixes
    )


def test_month_includes_its_first_and_last_instant(spark):
    expected = {
        at("05-31 23:59:59.999999"): False,
        at("06-01"): True,
        at("06-30 23:59:59.999999"): True,
        at("07-01"): False,
    }
    in_period = Period.months("2024-06").covers("value")
    assert evaluate_expression(spark, in_period, "timestamp_ntz", expected) == expected


def test_time_bucket_ignores_daylight_saving(spark):
    times = [at("03-10 01:30"), at("03-10 02:30"), at("03-10 03:30")]
    buckets = evaluate_expression(
        spark, time_bucket("value", timedelta(hours=1)), "timestamp_ntz", times
    )
    assert [buckets[time] - buckets[times[0]] for time in times] == [0, 1, 2]


def test_period_bounds_and_validation():
    period = Period.months("2023-12", "2024-02")
    assert period.billing_months == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    assert period.last == datetime(2024, 2, 29, 23, 59, 59, 999_999)
    with pytest.raises(ValueError, match="single month"):
        assert period.month
    with pytest.raises(ValueError, match="before its start"):
        Period.months("2024-02", "2023-12")
