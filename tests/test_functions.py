"""Boundary-value tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tarnworks.functions import numbers, text, times
from tests.support import collect_rows, table, utc, evaluate_expression


def test_period_respects_utc_offsets_and_include_end(spark):
    timestamps = [
        utc("2023-01-01T04:59:59"),
        utc("2023-01-01T05:00"),
        utc("2023-01-02T05:00"),
        None,
    ]
    bounds = ("2023-01-01T00:00:00-05:00", "2023-01-02T00:00:00-05:00")
    in_period = evaluate_expression(
        spark, times.Period(*bounds).contains("value"), timestamps, "timestamp"
    )
    assert in_period == [False, True, False, None]
    closed_period = times.Period(*bounds, include_end=True)
    assert evaluate_expression(
        spark, closed_period.contains("value"), timestamps, "timestamp"
    ) == [False, True, True, None]


def test_time_buckets_use_utc_regardless_of_session_timezone(spark):
    timestamps = [utc("2020-01-15T23:59:59.999999"), utc("1969-12-31T23:30"), None]
    hours = [utc("2020-01-15T23:00"), utc("1969-12-31T23:00"), None]
    assert (
        evaluate_expression(spark, times.utc_hour("value"), timestamps, "timestamp")
        == hours
    )
    dates = evaluate_expression(spark, times.utc_date("value"), timestamps, "timestamp")
    assert dates == [date(2020, 1, 15), date(1969, 12, 31), None]
    assert evaluate_expression(
        spark, times.format_day_first_date("value"), timestamps, "timestamp"
    ) == ["15/01/2020", "31/12/1969", None]
    assert evaluate_expression(
        spark, times.shift_days("value", -2), hours[:1], "timestamp"
    ) == [utc("2020-01-13T23:00")]


def test_minutes_between_counts_boundaries(spark):
    intervals = [
        ("10:00:59", "10:01:01"),
        ("10:00:00", "10:00:59"),
        ("10:05:00", "10:04:59"),
        ("10:00:00", None),
    ]
    timestamps = [
        [time and utc(f"2022-12-01T{time}") for time in interval]
        for interval in intervals
    ]
    df = table(spark, timestamps, "a timestamp, b timestamp")
    assert collect_rows(df.select(times.minutes_between("a", "b"))) == [
        (1,),
        (0,),
        (-1,),
        (None,),
    ]


def test_parse_day_first_date_accepts_only_valid_dates(spark):
    invalid_dates = [
        "29/02/2025",
        "31/04/2025",
        "1/02/2025",
        "01/02/2025 ",
        "01/02/2025\n",
        "2025-02-01",
        "01/01/0000",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, times.parse_day_first_date("value"), invalid_dates
    ) == [None] * len(invalid_dates)
    assert evaluate_expression(
        spark, times.parse_day_first_date("value"), ["29/02/2024"]
    ) == [utc("2024-02-29")]


def test_price_bucket_is_exact_at_powers_of_ten(spark):
    expected = {
        0.05: "0.1",
        0.1: "0.1",
        0.001: "0.001",
        1.0: "1",
        10.0: "10",
        10.01: "100",
        100.00000000000001: "1000",
        999.0: "1000",
        1e7: "10000000",
        1e23: "1" + "0" * 23,
        0.0: None,
        -5.0: None,
    }
    assert evaluate_expression(
        spark, numbers.price_bucket(col("value")), list(expected), "double"
    ) == list(expected.values())


def test_money_rounds_halves_away_from_zero(spark):
    cents = numbers.round_to_cents(numbers.as_money(col("value")))
    assert evaluate_expression(
        spark, cents, [1.005, -1.005, 2.675, None], "double"
    ) == [1.01, -1.01, 2.68, None]


def test_ratios_return_null_for_zero_or_null_denominator(spark):
    percent = numbers.safe_ratio(lit(1), col("value"), scale=100, digits=2)
    assert evaluate_expression(spark, percent, [32, 0, None], "bigint") == [
        3.13,
        None,
        None,
    ]
    change = numbers.percent_change(lit(150), col("value"))
    assert evaluate_expression(spark, change, [100, 0, -100], "int") == [50, None, -250]


def test_row_hash_distinguishes_null_positions(spark):
    df = table(spark, [(1, None), (None, 1)], "a bigint, b bigint")
    assert len(set(collect_rows(df.select(numbers.row_hash(["a", "b"]))))) == 2


def test_strip_matches_python_strip(spark):
    inputs = [
        " \n a b\t\r\n",
        " x ",
        "\x1c y \x85",
        "",
        "   ",
        "a" + " " * 50_000 + "b",
    ]
    assert evaluate_expression(spark, text.strip("value"), inputs) == [
        value.strip() for value in inputs
    ]


def test_is_affirmative_checks_first_word_of_reply(spark):
    replies = ["Yes, they are.", "\nYES.", "no", "yes!", "", "maybe yes", None]
    assert evaluate_expression(spark, text.is_affirmative("value"), replies) == [
        True,
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_words_are_ascii_only(spark):
    inputs = ["USB-C hub, usb c", "5K café", "™", None]
    assert evaluate_expression(spark, text.distinct_words("value"), inputs) == [
        ["c", "hub", "usb"],
        ["5", "caf"],
        [],
        None,
    ]


def test_truncation_and_concatenation_count_code_points(spark):
    assert evaluate_expression(
        spark, text.text_before("value", "-"), ["a - b-c", "-a", "a"]
    ) == ["a ", "", "a"]
    assert evaluate_expression(
        spark, text.join_and_truncate("value", "value", limit=4), ["😀é", None]
    ) == ["😀é 😀", None]
