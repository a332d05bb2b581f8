"""Edge-case tests for column expressions, run in a session time zone with daylight saving time."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from trailflow.config import DEFAULT_EVENT, Event, Sheet
from trailflow.functions.clock import lenient_reading, strict_reading
from trailflow.functions.numbers import (
    bucketize,
    clip,
    finite_or_null,
    mean_to_one_decimal,
)
from trailflow.functions.text import extract_place, parse_integer
from trailflow.functions.times import (
    format_local_iso,
    format_local_time,
    parse_scan_timestamp,
    window_start,
)
from trailflow.storage import create_small_dataframe

VALUE = "value"


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "no-ansi"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, inputs, data_type="string"):
        df = create_small_dataframe(
            session, list(enumerate(inputs)), f"index int, {VALUE} {data_type}"
        )
        results = dict(
            collect_sorted_rows(df.select("index", expression.alias("result")))
        )
        return {value: results[index] for index, value in enumerate(inputs)}

    return evaluate_expression


def parse_local_time(parser):
    return format_local_iso(
        parser(F.col(VALUE)).on_race_day(DEFAULT_EVENT), DEFAULT_EVENT.zone
    ).substr(9, 8)


def test_lenient_parsing_handles_malformed_times(evaluate):
    expected = {
        "8.5": "06T08:50",
        "8.05": "06T08:05",
        "8": "06T08:00",
        "8.": "06T08:00",
        "7.123": "06T07:12",
        " 9.1 ": "06T09:01",
        "9.10.30": "06T09:10",
        "25.99": "07T02:39",
        "-1.30": "05T23:30",
        "1234567.3": "06T00:30",
        **dict.fromkeys([None, "", "DNF", "7:30"], "06T00:00"),
        **dict.fromkeys(["7.x", "๗.๑๐"]),
    }
    assert evaluate(parse_local_time(lenient_reading), expected) == expected


def test_strict_parsing_accepts_only_valid_times(evaluate):
    expected = {
        " 9.1 ": "06T09:10",
        "8.": "06T08:00",
        "00": "06T00:00",
        "23.59": "06T23:59",
        **dict.fromkeys(
            [
                None,
                "",
                "DNF",
                "7:30",
                "7.123",
                "25.99",
                "24",
                "7.6",
                "-1.30",
                ".5",
                "\t8",
                "8\n",
            ]
        ),
    }
    assert evaluate(parse_local_time(strict_reading), expected) == expected


def test_parsing_uses_wall_clock_time_on_dst_transition_day(evaluate):
    event = replace(DEFAULT_EVENT, day=date(2025, 3, 30), zone="Europe/Berlin")
    expected = {"1.3": datetime(2025, 3, 30, 0, 30), "9": datetime(2025, 3, 30, 7)}
    assert (
        evaluate(lenient_reading(F.col(VALUE)).on_race_day(event), expected) == expected
    )


def test_extreme_hour_values_keep_race_day_utc_offset(evaluate):
    expected = {"-999999": datetime(2025, 12, 5, 17) - timedelta(hours=999999)}
    assert (
        evaluate(lenient_reading(F.col(VALUE)).on_race_day(DEFAULT_EVENT), expected)
        == expected
    )


def test_parse_scan_timestamp_requires_exact_format_and_valid_datetime(evaluate):
    invalid = [
        None,
        "2025-12-06T01:50:00Z",
        "2025-12-06 01:50:00.000Z",
        "2025-12-06T01:50:00.000Z\n",
        "2025-12-06T24:00:00.000Z",
        "2025-12-06T23:59:60.000Z",
        "2025-02-29T01:50:00.000Z",
        "0000-01-01T00:00:00.000Z",
    ]
    expected = {
        "2024-02-29T01:50:00.123Z": datetime(2024, 2, 29, 1, 50, 0, 123000),
        **dict.fromkeys(invalid),
    }
    assert evaluate(parse_scan_timestamp(VALUE), expected) == expected


@pytest.mark.parametrize(
    ("zone", "moment", "text"),
    [
        (DEFAULT_EVENT.zone, "1900-01-01T00:00:00.000Z", "1900-01-01T07:00:00+07:00"),
        ("Asia/Bangkok", "2025-12-06T01:50:00.999Z", "2025-12-06T08:50:00+07:00"),
        ("Asia/Bangkok", "2025-03-08T19:30:00.000Z", "2025-03-09T02:30:00+07:00"),
        ("America/St_Johns", "2025-12-06T01:50:00.000Z", "2025-12-05T22:20:00-03:30"),
        ("UTC", "1969-12-31T23:59:59.999Z", "1969-12-31T23:59:59+00:00"),
    ],
)
def test_local_time_formatting_uses_correct_utc_offset(evaluate, zone, moment, text):
    timestamp = parse_scan_timestamp(VALUE)
    formatted = F.array(
        format_local_iso(timestamp, zone),
        format_local_iso(timestamp, zone, z_suffix=True),
        format_local_time(timestamp, zone),
    )
    assert evaluate(formatted, [moment]) == {
        moment: (text, text[:19] + "Z", text[11:19])
    }


def test_window_start_is_inclusive_and_handles_pre_epoch_timestamps(evaluate):
    expected = {
        datetime(2025, 12, 6, 1, 45, tzinfo=UTC): datetime(2025, 12, 6, 1, 45),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): datetime(1969, 12, 31, 23, 45),
    }
    assert (
        evaluate(window_start(VALUE, timedelta(minutes=15)), expected, "timestamp")
        == expected
    )


def test_extract_place_returns_text_after_last_colon(evaluate):
    expected = {
        "CP3: a b ": "a b",
        "x:y: z": "z",
        "plain ": "plain",
        "end:": "",
        "a:\xa0b\t": "\xa0b\t",
        None: None,
    }
    assert evaluate(extract_place(VALUE), expected) == expected


def test_parse_integer(evaluate):
    expected = {
        " 31 ": 31,
        "+4": 4,
        "-007": -7,
        **dict.fromkeys(["31.5", "n/a", "", "๓๐", "\t3", "9" * 30, None]),
    }
    assert evaluate(parse_integer(VALUE), expected) == expected


def test_bucketize_excludes_upper_bound_and_puts_null_in_last_bucket(evaluate):
    expected = {-1: "low", 9: "low", 10: "mid", 20: "high", None: "high"}
    assert (
        evaluate(
            bucketize(F.col(VALUE), [10, 20], ["low", "mid", "high"]), expected, "long"
        )
        == expected
    )
    with pytest.raises(ValueError, match="ascend"):
        bucketize(F.col(VALUE), [20, 10], ["low", "mid", "high"])


def test_finite_values_are_clipped_and_non_finite_become_null(evaluate):
    expected = {
        -5.0: -1.0,
        0.5: 0.5,
        5.0: 1.0,
        float("nan"): None,
        float("inf"): None,
        None: None,
    }
    assert (
        evaluate(clip(finite_or_null(F.col(VALUE)), 1.0), expected, "double")
        == expected
    )


def test_mean_to_one_decimal_rounds_half_up(spark):
    ages_df = create_small_dataframe(spark, [(20,)] * 19 + [(23,)], "age long")
    assert ages_df.agg(mean_to_one_decimal("age")).first()[0] == 20.2


def test_sheets_for_matches_routes_case_insensitively():
    sheet_names = [
        [sheet.name for sheet in DEFAULT_EVENT.sheets_for(route)]
        for route in ("10km", "all", "42km")
    ]
    assert sheet_names == [["10k"], ["10k", "25k"], ["25k"]]
    with pytest.raises(ValueError, match="distinct"):
        Event(date(2025, 1, 1), "UTC", (Sheet("a", "A", 1), Sheet("b", "B", 1)))
