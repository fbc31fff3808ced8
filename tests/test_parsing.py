"""Tests for parsing messages and fleet rows, using synthetic and deliberately malformed input."""

import json
import random
from datetime import datetime

from hourcast.operators.cleaning import parse_fleet_reports, parse_messages
from hourcast.schema import AREA_COL
from hourcast.sources.tables import TABLE_SCHEMAS
from tests.support.awkward import ride_message

TIMESTAMP_JSON_FIELD = '"trip_start_timestamp":"2019-04-02 10:15:00 UTC"'
VALID_MESSAGE = ride_message()

EXPECTED_STATUSES = {
    VALID_MESSAGE: "ok",
    f'{{"pickup_community_area":"x","pickup_community_area":8,{TIMESTAMP_JSON_FIELD}}}': "ok",
    f'{{"pickup_community_area" : 8 , "tip":-0, "note":"a:-0", "_end_of_text":[1], {TIMESTAMP_JSON_FIELD}}}': "ok",
    VALID_MESSAGE[:-1] + f',"fare":{"9" * 5001}}}': "ok",
    VALID_MESSAGE[:-1] + f',"{"n" * 50_001}":"]"}}': "ok",
    VALID_MESSAGE[:-1] + f',"deep":{"[" * 1001}{"]" * 1001}}}': "ok",
    VALID_MESSAGE[:-1] + ',"deep":' + '{"a":[' * 20_000 + "]}" * 20_000 + "}": "ok",
    VALID_MESSAGE[:-1] + f',"deep":{"[" * 1001}1,{"]" * 1001}}}': "bad_json",
    VALID_MESSAGE[:-1] + f',"deep":{"[" * 50_000}}}': "bad_json",
    VALID_MESSAGE[:-1] + f',"fare":{"9" * 1001},"tip":NaN}}': "bad_json",
    f'[{"9" * 1001}]': "bad_json",
    f'{{"pickup_community_area":{"9" * 1001},{TIMESTAMP_JSON_FIELD}}}': "bad_area",
    f'{{"pickup_community_area":"\\ud800","fare":{"9" * 1001},{TIMESTAMP_JSON_FIELD}}}': "bad_area",
    VALID_MESSAGE + "]": "bad_json",
    VALID_MESSAGE + ",": "bad_json",
    f"{VALID_MESSAGE},{VALID_MESSAGE}": "bad_json",
    VALID_MESSAGE + ',{"_end_of_text":"1"}]': "bad_json",
    VALID_MESSAGE[:-1] + ',"fare":NaN}': "bad_json",
    VALID_MESSAGE[:-1] + ',"fare":01}': "bad_json",
    VALID_MESSAGE[:-1] + ',"note":"a\tb"}': "bad_json",
    VALID_MESSAGE[:-1] + ",}": "bad_json",
    VALID_MESSAGE.replace('"8"', '"8\n'): "bad_json",
    f'{{"pickup_community_area":8,"pickup_community_area":null,{TIMESTAMP_JSON_FIELD}}}': "bad_area",
    f'{{"pickup_community_area":-0,{TIMESTAMP_JSON_FIELD}}}': "bad_area",
    f'{{"pickup_community_area":8e0,{TIMESTAMP_JSON_FIELD}}}': "bad_area",
    f'{{"pickup_community_area":[8],{TIMESTAMP_JSON_FIELD}}}': "bad_area",
    f'{{"meter":{VALID_MESSAGE}}}': "bad_area",
    ride_message("x", "x"): "bad_area",
    ride_message(time="2019-04-02 10:15:60 UTC"): "bad_time",
    ride_message(time="2019-04-31 10:15:00 UTC"): "bad_time",
    ride_message(time="2019-04-02T10:15:00 UTC"): "bad_time",
    ride_message(time="2019-04-02 10:15:00 UTC\n"): "bad_time",
    ride_message(time=1554200100): "bad_time",
}


def test_message_statuses(spark):
    parsed = parse_messages(
        spark.createDataFrame(
            [(payload,) for payload in EXPECTED_STATUSES], "payload string"
        )
    ).collect()
    assert {row.payload: row.status for row in parsed} == EXPECTED_STATUSES
    for row in parsed:
        expected = (
            (8, datetime(2019, 4, 2, 10, 15)) if row.status == "ok" else (None, None)
        )
        assert (row.pickup_community_area, row.trip_start_timestamp) == expected


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_json_validation_matches_stdlib_on_fuzzed_messages(spark):
    rng, payloads = random.Random(1), []
    tokens = [*'{}[],:"\\ \t\n-+.e01/\x00é', "", "", "null", "\\u0035"]
    for _ in range(5000):
        text = ride_message(
            rng.choice(["5", 5]), fare=6.75, meter={"flags": [1, None, True]}
        )
        for offset in rng.choices(range(len(text) + 1), k=rng.choice([1, 2])):
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.choice([0, 1]) :]
            )
        payloads += [(text,), (text.replace("6.75", "6" * 1001),)]
    parsed = parse_messages(spark.createDataFrame(payloads, "payload string")).collect()
    assert [
        row.payload
        for row in parsed
        if (row.status != "bad_json") != is_json_object(row.payload)
    ] == []


def test_fleet_rows_get_first_matching_rejection_reason(spark):
    rows = [
        (0, "007", "2019-04-02", 23, -1.0),
        (1, "7 ", None, None, None),
        (2, "7", "2019-02-29", 24, None),
        (3, "7", "2019-04-02", 24, None),
        (4, "7", "2019-04-02", 0, float("nan")),
    ]
    parsed = sorted(
        parse_fleet_reports(
            spark.createDataFrame(rows, TABLE_SCHEMAS["fleet_counts"])
        ).collect()
    )
    assert [row.reason for row in parsed] == [
        None,
        "bad_area",
        "bad_date",
        "bad_hour",
        "bad_count",
    ]
    assert parsed[0][AREA_COL] == 7
