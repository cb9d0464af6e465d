"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from reelwise.functions import messages
from tests.comparing import collect_sorted_rows

ACTIVITY_SCHEMA = (
    "user_id string, movie_id string, value string, timestamp string, event_type string"
)
PREDICTION_SCHEMA = "user_id bigint, movie_id bigint, prediction float, title string, genres array<string>"


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_activity_fields_are_encoded_in_order_as_strings(table):
    events = [
        ("12", "345", "2.5", "2024-07-01 19:44:00", "rate"),
        ("12", None, 'a|"b"\t', None, "tag"),
    ]
    assert collect_sorted_rows(
        messages.encode_activity(table(ACTIVITY_SCHEMA, events)), "msg_key", "msg_value"
    ) == [
        (
            "12|345|2.5|2024-07-01 19:44:00|rate",
            '{"user_id":"12","movie_id":"345","value":"2.5","timestamp":"2024-07-01 19:44:00","event_type":"rate"}',
        ),
        (
            '12|a|"b"\t|tag',
            '{"user_id":"12","value":"a|\\"b\\"\\t","event_type":"tag"}',
        ),
    ]


def test_predictions_round_trip_through_encoding_and_decoding(table):
    rows = [(1, 2, -0.375, None, None), (2**62, 3, 4.5, 'É "x" \\ 🎬', ["A", "B"])]
    encoded = messages.encode_predictions(table(PREDICTION_SCHEMA, rows))
    without_title, _ = collect_sorted_rows(encoded, "msg_key", "msg_value")
    assert without_title == (
        "1|2|-0.375",
        '{"user_id":1,"movie_id":2,"prediction":-0.375}',
    )
    assert (
        collect_sorted_rows(
            messages.decode_predictions(encoded.select("msg_value")),
            *messages.PREDICTION_FIELDS,
        )
        == rows
    )


@pytest.mark.parametrize(
    "decode", [messages.decode_activity, messages.decode_predictions]
)
def test_parsed_flag_identifies_well_formed_json_objects(table, decode):
    valid = '{"user_id":1,"movie_id":"2","prediction":4.5,"title":"a\\"b","genres":["A",{"x":[]}],"value":null}'
    rng = random.Random(1)
    payloads = [valid[:end] for end in range(len(valid) + 1)]
    payloads += [
        valid + suffix
        for suffix in (" \n", "}", ",", ",{}", "]}", valid, ',{"_bytes":0}', "]} x")
    ]
    for _ in range(500):
        pos = rng.randrange(len(valid))
        payloads.append(
            valid[:pos]
            + rng.choice(["", *"{}[]\",:' \\0\t"])
            + valid[pos + rng.randrange(2) :]
        )
    parsed = dict(
        collect_sorted_rows(
            decode(table("msg_value string", zip(payloads))), "msg_value", "parsed"
        )
    )
    assert parsed == {payload: is_json_object(payload) for payload in payloads}


def test_invalid_activity_field_does_not_affect_other_fields(table):
    payload = '{"extra":[1],"event_type":"tag","timestamp":"soon","value":4.5,"movie_id":7.0,"user_id":7}'
    decoded = messages.decode_activity(table("msg_value string", [(payload,)])).drop(
        "msg_value"
    )
    assert collect_sorted_rows(decoded) == [(True, 7, None, "tag", "4.5", None)]


def test_unquoted_numbers_are_read_verbatim(table):
    expected = {
        '{"user_id":7,"value":4.50}': (7, "4.50"),
        '{ "value" : 0.0001 , "user_id" : 0 }': (0, "0.0001"),
        '{"user_id":-0,"value":4e0}': (None, "4e0"),
        '{"user_id":7E0,"value":"a,\\"value\\":1.0,"}': (None, 'a,"value":1.0,'),
        '{"user_id":07,"value":4}': (None, None),
        '{"user_id":7,"value":4.}': (None, None),
    }
    decoded = messages.decode_activity(table("msg_value string", zip(expected)))
    assert {
        row.msg_value: (row.user_id, row.event_value) for row in decoded.collect()
    } == expected


def test_message_with_spoofed_end_marker_fails_to_parse(table):
    valid = '{"user_id":"1","movie_id":"2"}'
    [(marker,)] = collect_sorted_rows(
        table("text string", [(valid,)]).selectExpr("xxhash64(text) as hash")
    )
    payloads = [
        valid + ',{"_bytes":44}',
        f'{valid},{{"_end":{marker}}}',
        f'{valid},{{"_end":{marker}}}]}}',
    ]
    assert (
        collect_sorted_rows(
            messages.decode_activity(table("msg_value string", zip(payloads))), "parsed"
        )
        == [(False,)] * 3
    )


@pytest.mark.parametrize(
    ("field", "values"),
    {
        "user_id": ["1", 1.5, 2**63, True, [1], {"a": 1}],
        "prediction": ["NaN", "4.5", 1e300, [4.5], {"a": 1}],
        "title": [7, True, ["T"], {"a": "T"}],
        "genres": ["A", [1], ["A", 1], ["A", None], [["A"]]],
    }.items(),
)
def test_prediction_field_with_wrong_type_decodes_to_null(table, field, values):
    valid = {
        "user_id": 1,
        "movie_id": 2,
        "prediction": 4.5,
        "title": "T",
        "genres": ["B", "A", "B"],
    }
    payloads = [json.dumps({**valid, field: value}) for value in values]
    decoded = messages.decode_predictions(
        table("msg_value string", zip(payloads))
    ).select(*valid)
    assert [row.asDict() for row in decoded.collect()] == [
        {**valid, field: None}
    ] * len(values)


def test_event_time_prefilter_finds_old_events_regardless_of_json_formatting(table):
    old_payloads = [
        '{"timestamp":"2020-01-01 00:00:00"}',
        r'{"timestamp":"2020-01-01\u002000:00:00"}',
        '{"value":"2024-02-30 00:00:00 2024-07-01 00:00:00", "timestamp" : "2020-01-01 00:00:00"}',
    ]
    other_payloads = [
        '{"timestamp":"2024-07-01 00:00:00"}',
        '{"timestamp":"2020-02-30 00:00:00"}',
        "{}",
        "",
        None,
    ]
    log = table("msg_value string", zip([*old_payloads, *other_payloads]))

    def is_old(event_time):
        return F.year(event_time) < 2024

    decoded = messages.decode_activity(log).filter(is_old("event_time"))
    assert collect_sorted_rows(
        log.filter(messages.event_time_prefilter(is_old))
    ) == collect_sorted_rows(decoded, "msg_value")
    assert decoded.count() == len(old_payloads)
