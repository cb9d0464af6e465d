"""Tests for parsing untrusted text and timestamps, and for the train/test split. Malformed values are synthetic."""

import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from reelwise.functions import text, times
from reelwise.functions.ratings import split_bucket


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, expected, data_type="string"):
        results = (
            table(f"given {data_type}", zip(expected))
            .select(column_fn(F.col("given")))
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_outputs


def test_id_must_be_one_to_eighteen_ascii_digits(check):
    invalid = [None, "", " 7", "7 ", "7\n", "-7", "+7", "7.0", "٧", "1" * 19]
    check(
        text.to_id, {"007": 7, "0": 0, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)}
    )


def test_only_plain_decimals_are_parsed(check):
    invalid = [None, "", "4,5", "4.", ".5", "+4", "4e0", "NaN", "Infinity", " 4", "4f"]
    check(
        text.to_decimal,
        {"4.50": 4.5, "-1": -1.0, "010": 10.0, **dict.fromkeys(invalid)},
    )


def test_genres_are_deduplicated_and_sorted_by_code_point(check):
    expected = {
        "Drama|Action|Drama": ["Action", "Drama"],
        "b| b||B": [" b", "B", "b"],
        "🎬|￮": ["￮", "🎬"],
    }
    check(text.genre_set, {**expected, "|": None, "": None, None: None})


def test_tag_normalisation_only_lowercases_and_trims_spaces(check):
    check(
        text.normal_tag, {" So  Fun ": "so  fun", "\tÉ": "\té", "  ": None, None: None}
    )


def test_csv_records_must_be_well_formed(check):
    valid = [
        "1,a,b",
        ",,",
        '"1","a,""b""",c',
        '1,"a\\",b',
        '1,"' + 'a""' * 50_000 + '",b',
    ]
    invalid = ["", "1,a", "1,a,b,c", '1,"a,b', '1,a"b,c', '1,"a"b,c', '1, "a",b']
    check(
        lambda line: text.is_csv_record(line, 3),
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_csv_fields_preserve_every_character(check):
    titles = {
        '1,"Élan, ""The"" (1999)",b': 'Élan, "The" (1999)',
        "1, a\\ ,b": " a\\ ",
        '1,"""""",b': '""',
    }
    check(
        lambda line: text.csv_fields(line, ["id", "title", "genres"])["title"],
        {**titles, "1,,b": None},
    )


def test_epoch_seconds_are_formatted_in_utc(check):
    expected = {
        "86400": "1970-01-02 00:00:00",
        "9999999999": "2286-11-20 17:46:39",
        "1720000000000": None,
        "-1": None,
    }
    check(
        lambda epoch: times.format_wire_timestamp(times.parse_epoch_seconds(epoch)),
        expected,
    )


def test_wire_timestamp_requires_exact_format_and_valid_datetime(check):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-07-01 24:00:00",
        "2024-07-01 00:00:60",
        "2024-7-1 0:0:0",
        "2024-07-01",
    ]
    expected = {
        "1970-01-02 00:00:00": 86400,
        "1969-12-31 23:59:59": -1,
        **dict.fromkeys(invalid),
    }
    check(lambda ts_text: F.unix_seconds(times.from_wire_time(ts_text)), expected)


def test_days_end_at_utc_midnight(check):
    end_of_june, end_of_1969 = (
        datetime(*day, 23, 59, 59, 999_999, UTC)
        for day in [(2024, 6, 30), (1969, 12, 31)]
    )
    check(
        times.utc_day,
        {end_of_june: date(2024, 6, 30), end_of_1969: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        lambda ts: times.daily_index_name("predictions", ts),
        {end_of_june: "predictions-2024.06.30"},
        "timestamp",
    )


def test_split_bucket_depends_only_on_user_and_movie_ids(table):
    pairs = [(user, movie) for user in (0, 3, -5, 2**62) for movie in range(20)]
    buckets = (
        table("user_id bigint, movie_id bigint", pairs).select(split_bucket()).collect()
    )
    digests = [
        hashlib.md5(f"42|{user}|{movie}".encode()).hexdigest() for user, movie in pairs
    ]
    assert [row[0] for row in buckets] == [
        int(digest[:8], 16) % 100 for digest in digests
    ]
