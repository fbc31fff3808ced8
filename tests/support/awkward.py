"""Small versions of all input tables, covering boundary values, ties, nulls, duplicates and corrupt data.

All data is synthetic, including the deliberately corrupted messages and files.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.records import make_example, encode_delimited_field, record

NAN, INF = math.nan, math.inf

# Community area IDs, named after the edge case each one covers.
BUSY = 8
WIDE = 9_000_000_001
NEGATIVE = -3
QUIET = 0
OPENS_LATE = 61
RETIRED = 77
TIMELESS = 78
ONE_HOUR = 79
LOADED_LATE = 80

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
START = datetime(2019, 4, 1)
SPLIT = datetime(2019, 4, 20)
END = datetime(2019, 4, 30)

_FLOAT_LIST_TYPE = pa.list_(pa.float32())
WEIGHT_SIZES = {
    "gru_kernel": 15 * 48,
    "gru_recurrent": 16 * 48,
    "gru_bias": 48,
    "dense_kernel": 16 * 8,
    "dense_bias": 8,
    "output_kernel": 8,
    "output_bias": 1,
}


def _make_trips(rng):
    rows = []

    def add_trip(area, start, loaded_at=None, trip_id=None):
        rows.append(
            {
                "trip_id": len(rows) if trip_id is None else trip_id,
                "pickup_community_area": area,
                "trip_start_timestamp": start,
                "dropoff_community_area": rng.choice([BUSY, BUSY, WIDE, None]),
                "trip_seconds": rng.choice([600, None]),
                "trip_miles": rng.choice([1.5, NAN, None]),
                "fare": 7.25,
                "company": rng.choice(["", " Cab ", None]),
                "dispatch_note": rng.choice(["ñ🚕", None]),
                "loaded_at": loaded_at
                or start
                + timedelta(minutes=rng.choice([5, 20, 50, 50, 170, 400, 3000])),
            }
        )

    for step in range(-48, 31 * 24):
        timestamp = START + step * HOUR
        seasonality = 1 + math.sin(2 * math.pi * timestamp.hour / 24)
        rates = {
            BUSY: 5,
            WIDE: 1.5,
            NEGATIVE: 0.8,
            QUIET: 0.04,
            OPENS_LATE: 1 if timestamp >= SPLIT else 0,
        }
        for area, rate in rates.items():
            for _ in range(
                0 if step in (100, 500) else int(rate * seasonality + rng.random())
            ):
                add_trip(
                    area, timestamp + timedelta(minutes=rng.choice([0, 15, 30, 45]))
                )

    for boundary in (START, SPLIT, END, datetime(2019, 4, 14), datetime(2019, 4, 15)):
        add_trip(BUSY, boundary)
        add_trip(BUSY, boundary - MICROSECOND)
        add_trip(WIDE, boundary - HOUR, loaded_at=boundary)
        add_trip(WIDE, boundary - HOUR, loaded_at=boundary - MICROSECOND)
    for delay in (3 * HOUR - MICROSECOND, 3 * HOUR, DAY, DAY + MICROSECOND):
        add_trip(NEGATIVE, SPLIT + 2 * DAY, loaded_at=SPLIT + 2 * DAY + delay)
    for timestamp in (
        "1969-12-31 23:30",
        "2016-01-03 05:00",
        "2018-12-31 00:00",
        "2019-03-10 02:30",
    ):
        add_trip(RETIRED, datetime.fromisoformat(timestamp), loaded_at=START + 3 * DAY)
    for loaded_at in (START, SPLIT, END):
        add_trip(RETIRED, datetime(1582, 10, 10, 12), loaded_at)
        add_trip(RETIRED, datetime.min, loaded_at)
    add_trip(BUSY, datetime(2021, 1, 2, 9), loaded_at=START + DAY)
    add_trip(BUSY, END - 2 * DAY, loaded_at=START + DAY)
    add_trip(TIMELESS, None, loaded_at=START)
    add_trip(None, START + DAY)
    add_trip(None, None, loaded_at=END + 20 * DAY)
    add_trip(ONE_HOUR, START + 5 * DAY)
    add_trip(LOADED_LATE, START + 6 * DAY, loaded_at=END)

    for original in rng.sample(rows[:5000], 240):
        area, start, loaded_at = (
            original["pickup_community_area"],
            original["trip_start_timestamp"],
            original["loaded_at"],
        )
        rows.append(original)
        add_trip(
            rng.choice([area, WIDE, None]),
            rng.choice([start, start + HOUR, None]),
            rng.choice([loaded_at, loaded_at + 12 * DAY]),
            original["trip_id"],
        )
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)


def ride_message(area="8", time="2019-04-02 10:15:00 UTC", **extra):
    return json.dumps(
        {"pickup_community_area": area, "trip_start_timestamp": time, **extra}
    )


def _make_trip_messages(rng):
    start = datetime(2019, 4, 2, 10, 15)
    payloads = [
        *map(
            ride_message,
            (
                8,
                "008",
                "9" * 18,
                "9" * 19,
                " 8",
                "8\n",
                "٨",
                "-8",
                -8,
                8.0,
                "",
                None,
                True,
            ),
        ),
        *(
            ride_message(time=f"2019-{time}")
            for time in ("02-29 10:15:00 UTC", "04-02 24:00:00 UTC", "04-02 10:15:00")
        ),
        ride_message(time="2019-03-10 02:30:00 UTC"),
        ride_message(meter={"pickup_community_area": "x"}, note="🚕" * 5000),
        *(None, "", " ", "null", "8", "{}", "not json", f"[{ride_message()}]"),
        *(
            ride_message()[:-1],
            ride_message() + "x",
            ride_message() * 2,
            f"\n {ride_message()}\t",
        ),
        ride_message().replace("pickup", "Pickup"),
        ride_message().replace('"', "'"),
    ]
    rows = [(payload, start + rng.randrange(40) * HOUR) for payload in payloads]
    rows += [
        (ride_message(), start + 48 * HOUR + offset * MICROSECOND)
        for offset in (0, 0, 1)
    ]
    for hour in range(60):
        timestamp = start + hour // 2 * HOUR
        rows.append(
            (
                ride_message(str(rng.choice([BUSY, WIDE])), f"{timestamp} UTC"),
                timestamp + HOUR,
            )
        )
    messages = [
        {"message_id": i, "received_at": ts, "payload": payload}
        for i, (payload, ts) in enumerate(rows)
    ]
    return pa.Table.from_pylist(messages + rng.sample(messages, 20) + messages[:1] * 50)


def _make_fleet_counts(rng):
    valid_row = {
        "batch_id": 1,
        "pickup_community_area": "8",
        "date": "2019-04-02",
        "hour": 3,
        "n_trips": 2.5,
    }
    variants = {
        "pickup_community_area": [
            "008",
            "0",
            str(WIDE),
            "555",
            "9" * 18,
            "9" * 19,
            "8 ",
            "8\n",
            "8.0",
            "-3",
            "",
            None,
        ],
        "date": [
            "2019-04-30",
            "2019-03-31",
            "2020-02-29",
            "2019-02-29",
            "2019-4-2",
            "2019-04-02 ",
            "04/02/2019",
            None,
        ],
        "hour": [0, 23, 24, -1, None],
        "n_trips": [0.0, -7.0, NAN, INF, -INF, None],
    }
    rows = [
        valid_row | {name: value}
        for name, values in variants.items()
        for value in values
    ]
    rows += [valid_row | {"hour": 9, "n_trips": count} for count in (4.0, -4.0)]
    table = pa.Table.from_pylist(rows + rng.sample(rows[:20], 8))
    return table.set_column(3, "hour", table["hour"].cast(pa.int32()))


def make_raw_features(area, start, rng):
    times = [start + step * HOUR for step in range(24)]
    return {
        "hour": [time.hour for time in times],
        "day_of_week": [time.weekday() for time in times],
        "day_of_month": [time.day for time in times],
        "week_number": [time.isocalendar().week for time in times],
        "month": [time.month for time in times],
        "community_area": [area] * 24,
        "n_trips": [float(rng.randrange(start.day // 2 + 2)) for _ in times],
    }


def _make_scoring_requests(rng):
    variants = [
        *(
            {"hour": value}
            for value in (
                None,
                [],
                [1] * 23,
                [1] * 25,
                [None] + [1] * 23,
                [99, -1] * 12,
            )
        ),
        *(
            {"n_trips": [value] + [1.0] * 23}
            for value in (None, NAN, INF, -INF, -0.0, -2.5, 1e30)
        ),
        {"n_trips": [NAN, INF, None, NAN], "month": None},
        {"community_area": [BUSY, WIDE, 12345] * 8},
        {"community_area": [None, 12345]},
        {"community_area_code": None},
        {"community_area_code": 12345},
        {"requested_at": START},
        {"requested_at": datetime(2019, 4, 14)},
        {"requested_at": datetime(2019, 4, 14) - MICROSECOND},
        {"requested_at": END + 3 * DAY, "hour": None},
        *[{}] * 90,
    ]
    rows = []
    for request_id, overrides in enumerate(variants):
        area = rng.choice([BUSY, BUSY, WIDE, NEGATIVE, QUIET, OPENS_LATE])
        requested_at = (
            SPLIT
            + rng.choice([0, 1, 2, 5, 9]) * DAY
            + timedelta(minutes=rng.randrange(240))
        )
        window = {
            **make_raw_features(area, requested_at - DAY, rng),
            "community_area_code": area,
        }
        rows.append(
            {
                "request_id": request_id,
                "requested_at": requested_at,
                **window,
                **overrides,
            }
        )
    table = pa.Table.from_pylist(rows + rng.sample(rows, 20) + rows[-1:] * 60)
    return table.set_column(8, "n_trips", table["n_trips"].cast(_FLOAT_LIST_TYPE))


def _make_example_shards(rng):
    def make_window(**overrides):
        area = rng.choice([BUSY, WIDE, NEGATIVE, 12345])
        raw_features = make_raw_features(
            area, datetime(2019, 2, 20) + rng.randrange(200) * HOUR, rng
        )
        features = {
            **raw_features,
            "community_area_code": [area],
            "target": [float(rng.randrange(9))],
            **overrides,
        }
        return {
            name: features[name]
            for name in rng.sample(list(features), len(features))
            if features[name]
        }

    def make_valid_records(count):
        return b"".join(record(make_example(make_window())) for _ in range(count))

    def flip_bit(content, position):
        return (
            content[:position]
            + bytes([content[position] ^ 4])
            + content[position + 1 :]
        )

    edge_case_payloads = [
        make_example(make_window(), packed=False),
        make_example(make_window(note=[b"x" * 3000], extra=[1, 2])),
        make_example(make_window()) + encode_delimited_field(7, b"unknown field"),
        make_example(make_window(target=[1.0])) + make_example({"target": [2.0]}),
        make_example(make_window(n_trips=[NAN, NAN] + [1.0] * 22)),
        make_example(make_window(n_trips=[INF] * 24)),
        make_example(make_window(target=[NAN], community_area_code=[4])),
        make_example(make_window(target=[INF])),
        make_example(make_window(month=None)),
        make_example(make_window(hour=[1] * 23)),
        make_example(make_window(hour=[1.0] * 24)),
        make_example(make_window(target=[1.0, 2.0])),
        make_example(make_window())[:-3],
        b"",
        b"\xff" * 20,
    ]
    contents = [
        make_valid_records(12),
        make_valid_records(1) * 3,
        b"".join(map(record, edge_case_payloads)) + make_valid_records(1),
        b"",
        b"short",
        make_valid_records(2) + make_valid_records(1)[:11],
        make_valid_records(2) + make_valid_records(1)[:12],
        make_valid_records(3)[:-1],
        make_valid_records(1) + flip_bit(make_valid_records(2), 5),
        make_valid_records(1) + flip_bit(make_valid_records(2), 9),
        make_valid_records(1) + flip_bit(make_valid_records(2), 40)[:-1],
    ]
    shards = {
        f"a/b c/eval_raw-{i:05d}-of-00011.tfrecords": content
        for i, content in enumerate(contents)
    }
    edge_case_paths = [
        "eval_raw-.tfrecords",
        "a/eval_raw-1.tfrecords.tmp",
        "a/EVAL_RAW-1.tfrecords",
        "a/evalxraw-1.tfrecords",
    ]
    shards |= {
        path: make_valid_records(1)
        for path in [*edge_case_paths, "eval_raw-1/train.tfrecords"]
    }
    return pa.table({"file_path": list(shards), "content": list(shards.values())})


def _make_forecast_log(rng):
    write_times = {
        5: datetime(2019, 3, 12),
        2: datetime(2019, 3, 12),
        9: datetime(2019, 3, 11),
        1: datetime(2019, 3, 14),
    }
    rows = []
    for run_id, written_at in write_times.items():
        for area in (*range(12), WIDE):
            for step in rng.sample(range(48), 9):
                target = rng.randrange(4)
                rows.append(
                    {
                        "run_id": run_id,
                        "written_at": written_at,
                        "community_area": area,
                        "date": date(2019, 3, 9 + step // 24),
                        "hour": step % 24,
                        "target": target,
                        "prediction": (
                            target if run_id == 9 else rng.choice([-1, 0, 1, 2, None])
                        ),
                        "target_norm": rng.choice([target / 3, target / 3, NAN, None]),
                        "prediction_norm": (
                            None
                            if run_id == 2
                            else rng.choice([rng.random(), -0.1, INF, -INF])
                        ),
                    }
                )
    rows.append(rows[0] | {"run_id": 7, "prediction": None})
    rows.append(rows[0] | {"run_id": 8, "prediction": 5_000_000_000})
    return pa.Table.from_pylist(rows + rng.sample(rows, 40) + rows[3:4] * 200)


def _make_model_tables():
    rng = np.random.default_rng(5)
    versions = [
        (4, "area_demand", datetime(2019, 4, 10, 5, 12, 40, 500)),
        (9, "area_demand", datetime(2019, 4, 14)),
        (3, "area_demand", datetime(2019, 4, 22, 1)),
        (2, "area_demand", datetime(2019, 4, 22, 1)),
        (11, "Area_demand", datetime(2019, 4, 25)),
        (-1, "area_demand /", datetime(2019, 4, 26)),
    ]
    columns = dict(
        zip(("version_id", "model_name", "created_at"), map(list, zip(*versions)))
    )
    for name, size in WEIGHT_SIZES.items():
        columns[name] = pa.array(
            rng.normal(0.02, 0.3, (len(versions), size)).tolist(), _FLOAT_LIST_TYPE
        )
    pairs = [
        (version, area)
        for version in (4, 9, 3, 2, 11)
        for area in (BUSY, WIDE, QUIET if version % 2 else 5)
    ]
    embeddings = dict(zip(("version_id", "community_area"), map(list, zip(*pairs))))
    embeddings["embedding"] = pa.array(
        rng.normal(0, 0.5, (len(pairs), 4)).tolist(), _FLOAT_LIST_TYPE
    )
    return {
        "model_versions": pa.table(columns),
        "area_embeddings": pa.table(embeddings),
    }


def _make_events(rng):
    event_types = ["click", "Click", "click ", "", "café", "café", None]
    start = datetime(2023, 12, 31)
    rows = [
        (rng.choice(event_types), start + timedelta(minutes=rng.randrange(32 * 1440)))
        for _ in range(4000)
    ]
    rows += [("new", datetime(2024, 1, 21) + step * HOUR) for step in range(30)] + [
        ("click", None)
    ]
    event_types, times = zip(*rows)
    return pa.table(
        {
            "event_id": [i // 2 for i in range(len(rows))],
            "ts": times,
            "event_type": event_types,
        }
    )


def write_edge_case_tables(output_dir):
    rng = random.Random(11)
    tables = {
        "trips": _make_trips(rng),
        "trip_messages": _make_trip_messages(rng),
        "fleet_counts": _make_fleet_counts(rng),
        "scoring_requests": _make_scoring_requests(rng),
        "example_shards": _make_example_shards(rng),
        "forecast_log": _make_forecast_log(rng),
        "events": _make_events(rng),
        **_make_model_tables(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
