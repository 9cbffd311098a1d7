"""Edge case tests for column expressions."""

import calendar
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reviewtide.cluster import create_local_df
from reviewtide.functions import numbers, playtime, sentiment, text, times
from reviewtide.functions.bodies import parse_strict_json_object
from reviewtide.schemas import LONG, record
from tests.support import parse_utc, values


@pytest.fixture
def check(spark):
    def assert_mapping(column_fn, data_type, expected):
        df = create_local_df(
            spark, enumerate(expected), f"place INT, value {data_type}"
        )
        results = values(df, "place", column_fn(F.col("value")))
        assert dict(zip(expected, (result for _, result in results))) == expected

    return assert_mapping


def test_utc_day_and_hour_before_and_after_epoch(check):
    pre_epoch = parse_utc("1969-12-31T23:59:59.999999")
    midnight = parse_utc("2024-03-15")
    check(
        times.utc_day,
        "TIMESTAMP",
        {pre_epoch: date(1969, 12, 31), midnight: date(2024, 3, 15)},
    )
    check(times.utc_hour, "TIMESTAMP", {pre_epoch: 23, midnight: 0})


def test_week_start_supports_monday_and_sunday_weeks(check):
    sunday = date(2024, 1, 7)
    new_year = date(2025, 1, 1)
    check(
        times.week_start,
        "DATE",
        {sunday: date(2024, 1, 1), new_year: date(2024, 12, 30)},
    )
    check(lambda day: times.week_start(day, calendar.SUNDAY), "DATE", {sunday: sunday})


def test_pivot_date_belongs_to_post_pivot_period(check):
    periods = {date(2024, 3, 14): "pre-pivot", date(2024, 3, 15): "post-pivot"}
    check(lambda day: times.pivot_period(day, date(2024, 3, 15)), "DATE", periods)


def test_parse_instant_accepts_only_valid_iso_timestamps(check):
    valid = {
        "2024-01-01 01:02:03": parse_utc("2024-01-01T01:02:03"),
        "  2024-01-01T01:02:03.5Z ": parse_utc("2024-01-01T01:02:03.5"),
        "2024-01-01T01:02:03+23:59": parse_utc("2023-12-31T01:03:03"),
        "2024-01-01T01:02:03.000001-00:30": parse_utc("2024-01-01T01:32:03.000001"),
    }
    invalid = [
        None,
        "",
        "today",
        "2024-01-01",
        "2024-02-30 00:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2024-01-01 25:00:00",
        "2024-01-01 00:00:00+0100",
        "2024-01-01 00:00:00+ab:cd",
    ]
    check(times.parse_instant, "STRING", valid | dict.fromkeys(invalid))


def test_from_epoch_seconds_returns_null_on_overflow(check):
    check(
        times.from_epoch_seconds,
        "LONG",
        {0: parse_utc("1970-01-01"), 10**18: None, None: None},
    )


@pytest.mark.parametrize(
    "value", ["2024-02-30", "soon", "", 20240315, datetime(2024, 3, 15)]
)
def test_parse_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        times.parse_date(value)


def test_half_up_and_half_even_rounding_tolerate_floating_point_error(check):
    inexact_half = (0.1 + 0.2) / 2 - 0.1
    half_up_cases = {
        6.25: 6.3,
        -6.25: -6.3,
        0.15: 0.2,
        0.1499999: 0.1,
        inexact_half: 0.1,
    }
    check(lambda value: numbers.round_half_up(value, 1), "DOUBLE", half_up_cases)
    half_even_cases = {6.25: 6.2, 6.35: 6.4, -6.25: -6.2, inexact_half: 0.0}
    check(lambda value: numbers.round_half_even(value, 1), "DOUBLE", half_even_cases)


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = dict.fromkeys(["", "NaN", "Infinity", "1f", "0x1p3", "1e999", "0,5"])
    check(
        numbers.parse_number,
        "STRING",
        {"0.5": 0.5, "-1E-2": -0.01, ".5": 0.5} | invalid,
    )


def test_left_and_right_closed_playtime_buckets_differ_at_boundaries(check):
    check(
        playtime.playtime_bucket,
        "LONG",
        {None: 4, -1: 1, 0: 1, 600: 2, 3000: 3, 12000: 4},
    )
    check(
        playtime.playtime_bucket_right,
        "LONG",
        {None: None, 0: None, 600: 1, 12000: 3, 12001: 4},
    )
    check(playtime.log_playtime, "LONG", {None: 0, -1: 0, 0: 0})


def test_sentiment_labels_are_case_sensitive_and_thresholds_are_exclusive(check):
    signs = {"positive": 1, "neutral": 0, "negative": -1, "Positive": None, None: None}
    check(sentiment.label_sign, "STRING", signs)
    words = {
        0.16: "positive",
        0.15: "mixed",
        -0.15: "mixed",
        -0.16: "negative",
        None: "mixed",
    }
    check(sentiment.sentiment_word, "DOUBLE", words)


def test_text_length_uses_code_points_and_only_spaces_count_as_blank(check):
    check(
        text.is_scorable,
        "STRING",
        {None: None, "": False, "  ": False, "\n": True, "\t": True},
    )
    check(
        lambda value: text.truncate_text(value, 2),
        "STRING",
        {"😀😀": "😀😀", "😀😀😀": "😀😀...", None: None},
    )


def test_strict_json_parsing_requires_exactly_one_object(check):
    # These bodies are intentionally malformed.
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}x',
        '{"a":1},{}',
        '{"a":1}]}',
    ]
    malformed += ['{"a":1}],"x":[1', '{"a":1},{}],"x":[1', '{"a":[1', '{"a":1,"b":"']
    check(
        lambda body: parse_strict_json_object(body, record(a=LONG)),
        "STRING",
        {' {"a":1,"b":[]}\n': {"a": 1}, "{}": {"a": None}} | dict.fromkeys(malformed),
    )
