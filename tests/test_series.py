"""Test counts, stats, grids and windows on inputs small enough to verify by hand."""

import random
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from hourcast.functions.clock import calendar_fields, date_hour_columns
from hourcast.functions.scaling import round_trip_count
from hourcast.models.baselines import LastValue
from hourcast.operators import counts, series
from hourcast.operators.features import FeatureScaler, encode, encode_series
from hourcast.operators.metrics import summarize_errors
from hourcast.operators.shapes import require_schema
from hourcast.operators.windows import build_sliding_windows, raw_windows
from hourcast.plans.datasets import compute_dataset_sizes
from hourcast.plans.forecasting import event_series_forecast
from hourcast.schema import (
    AREA_COL,
    CALENDAR_FEATURES,
    COUNTS_COL,
    CYCLICAL_FEATURES,
    CALENDAR_PERIODS,
    RAW_SCHEMA,
    SERVING_SCHEMA,
)
from hourcast.spec import EVAL, TRAIN, DatasetSpec, HourRange, datetime_to_slot
from tests.support.plans import get_query_plan

SPEC = DatasetSpec(date(2019, 4, 1), date(2019, 4, 2), date(2019, 4, 3), window=2)
COUNTS_SCHEMA = f"{AREA_COL} bigint, slot bigint, n bigint"

# (area, event time, number of rides)
RIDES = [
    (77, "2018-01-01 00:00", 1),
    (8, "2019-03-31 23:45", 1),
    (8, "2019-04-01 00:00", 1),
    (8, "2019-04-01 01:15", 3),
    (8, "2019-04-01 03:00", 5),
    (32, "2019-04-01 00:30", 2),
    (32, "2019-04-01 23:45", 2),
    (None, "2019-04-01 01:00", 1),
    (8, None, 1),
    (8, "2019-04-02 00:00", 2),
    (8, "2019-04-02 01:00", 4),
    (8, "2019-04-02 05:00", 6),
    (8, "2019-04-02 06:00", 3),
    (8, "2019-04-02 09:00", 1),
    (8, "2019-04-03 00:00", 1),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (area, time and datetime.fromisoformat(time))
        for area, time, n_rides in RIDES
        for _ in range(n_rides)
    ]
    return spark.createDataFrame(rows, f"{AREA_COL} bigint, event_time timestamp_ntz")


def test_vocabulary_and_stats(events):
    assert sorted(counts.vocabulary(events, [AREA_COL]).collect()) == [
        (8,),
        (32,),
        (77,),
    ]
    assert sorted(counts.fit_stats(events, [AREA_COL], SPEC).collect()) == [
        (8, 3, 3),
        (32, 2, 1),
    ]


def test_std_defaults_to_one_for_single_hour(events):
    single_hour_df = events.filter("hour(event_time) = 3")
    assert counts.fit_stats(single_hour_df, [AREA_COL], SPEC).collect() == [(8, 5, 1)]


def test_first_training_windows(events):
    grid_df = series.build_split_series(
        series.build_full_panel(events, [AREA_COL], SPEC), SPEC, [TRAIN]
    ).filter(f"{AREA_COL} = 8")
    raw_df = (
        raw_windows(grid_df, 2)
        .orderBy("target_date", "target_hour")
        .select(COUNTS_COL, "target")
    )
    assert raw_df.take(3) == [([1, 3], 0), ([3, 0], 5), ([0, 5], 0)]
    first = (
        build_sliding_windows(encode_series(grid_df), [COUNTS_COL], 2)
        .orderBy("target_date", "target_hour")
        .first()
    )
    assert (first.n_trips, first.target) == (pytest.approx([-2 / 3, 0]), -1)


@pytest.mark.parametrize(
    ("correction", "windows", "mean"),
    [
        ({}, 135, 3),
        ({"pad_end_day": False}, 63, 3),
        ({"drop_last": False}, 138, 3),
        ({"stats_include_empty": True}, 135, 9 / 24),
        ({"pad_end_day": False, "drop_last": False}, 66, 3),
    ],
)
def test_spec_corrections_apply_independently(events, correction, windows, mean):
    spec = replace(SPEC, **correction)
    grid_df = series.build_split_series(
        series.build_full_panel(events, [AREA_COL], spec), spec, [TRAIN]
    )
    sizes = compute_dataset_sizes(grid_df, spec).filter(F.col("split") == TRAIN).first()
    assert (
        raw_windows(grid_df, spec.window, spec.drop_last).count()
        == sizes.actual_windows
        == windows
    )
    assert (sizes.n_areas, sizes.reported_windows, sizes.n_trips) == (5, 22, 13)
    assert grid_df.filter(f"{AREA_COL} = 8").first()["mean"] == mean


def test_forecast_windows_skip_gaps(events):
    forecasts_df = LastValue().forecast(
        series.build_holdout_series(events, [AREA_COL], SPEC), 2
    )
    actual_df = forecasts_df.select(*date_hour_columns(), "target", "prediction").drop(
        "date"
    )
    assert sorted(actual_df.collect()) == [(5, 6, 4), (6, 3, 6)]
    assert summarize_errors(forecasts_df).first() == (2, 6.5, pytest.approx(6.5 / 9))


@pytest.mark.parametrize(
    ("scale", "errors"),
    [
        ("sf0.001", (134, 0.231343, 0.115760)),
        ("sf0.01", (1013, 4.772952, 0.747383)),
        ("sf0.1", (1075, 55.315349, 1.452080)),
    ],
)
def test_last_value_forecast_matches_known_error_metrics(
    spark, data_root, scale, errors
):
    forecasts_df = event_series_forecast(spark, f"{data_root}/{scale}")
    assert summarize_errors(forecasts_df).first() == pytest.approx(errors, abs=1e-6)


@pytest.mark.parametrize(("steps", "windows"), [(1, 0), (3, 0), (4, 0), (5, 1)])
def test_window_count_for_short_series(spark, steps, windows):
    counts_df = spark.createDataFrame(
        [(1, slot, 1) for slot in range(steps)], COUNTS_SCHEMA
    )
    observed_df = series.build_observed_series(
        series.build_panel(counts_df, [AREA_COL], HourRange(0, 9)), HourRange(0, 9)
    )
    assert raw_windows(observed_df, window=3).count() == windows


@pytest.mark.parametrize("drop_last", [False, True])
def test_each_window_is_emitted_once_for_any_series_length(spark, drop_last):
    steps = "sequence(0L, id - 1)"
    series_df = spark.range(1, 270).selectExpr(
        f"id AS {AREA_COL}", f"{steps} AS slots", f"{steps} AS counts"
    )
    actual = (
        raw_windows(series_df, 2, drop_last)
        .select(AREA_COL, COUNTS_COL, "target")
        .collect()
    )
    assert sorted(actual) == [
        (size, [n - 2, n - 1], n)
        for size in range(1, 270)
        for n in range(2, size - drop_last)
    ]


def test_zero_fills_random_gaps(spark):
    rng, hours = random.Random(3), HourRange(-20, 20)
    counts_by_key = {
        key: {slot: rng.randint(1, 9) for slot in rng.sample(range(-25, 25), key)}
        for key in range(1, 51)
    }
    rows = [
        (key, slot, n)
        for key, slot_counts in counts_by_key.items()
        for slot, n in slot_counts.items()
    ]
    panel_df = series.build_panel(
        spark.createDataFrame(rows, COUNTS_SCHEMA), [AREA_COL], hours
    )
    filled = {
        row[AREA_COL]: (row.slots, row.counts)
        for row in series.build_zero_filled_series(panel_df, hours, padding=3).collect()
    }
    assert filled == {
        key: (
            list(range(-20, 23)),
            [slot_counts.get(slot, 0) for slot in range(-20, 20)] + [0, 0, 0],
        )
        for key, slot_counts in counts_by_key.items()
    }


def test_out_of_vocabulary_key_raises(spark, events):
    vocabulary_df = spark.createDataFrame([(8,)], f"{AREA_COL} bigint")
    panel_df = series.build_vocabulary_panel(
        counts.count_hourly(events, [AREA_COL], SPEC.hours()),
        vocabulary_df,
        SPEC.hours(),
    )
    with pytest.raises(Exception, match="outside the vocabulary: 32"):
        panel_df.collect()


def test_missing_stats_use_defaults_or_raise(events):
    joined_df = counts.join_stats(
        counts.vocabulary(events, [AREA_COL]),
        counts.fit_stats(events, [AREA_COL], SPEC),
        [AREA_COL],
    )
    assert (77, 0, 1) in counts.fill_missing_stats(joined_df).collect()
    with pytest.raises(Exception, match="no stats for key 77"):
        counts.require_stats(joined_df, [AREA_COL]).collect()


def test_wrong_window_length_fails_schema_validation(events):
    with pytest.raises(Exception, match="does not have 3 steps"):
        require_schema(
            raw_windows(series.grid_series(events, [AREA_COL], SPEC, [EVAL]), 2),
            RAW_SCHEMA,
            3,
        ).collect()


def test_null_step_is_preserved_or_raises_if_required(spark):
    null_step_df = spark.sql(
        f"SELECT 8L AS {AREA_COL}, sequence(0L, 3L) AS slots, array(1L, NULL, 3L, 4L) AS counts"
    )
    assert raw_windows(null_step_df, 2).select(COUNTS_COL, "target").collect() == [
        ([1, None], 3)
    ]
    with pytest.raises(Exception, match="a step without a value"):
        raw_windows(null_step_df, 2, required=[COUNTS_COL]).collect()


@pytest.mark.parametrize(
    ("day", "fields"),
    [
        ("2019-04-01", (0, 1, 14, 4)),
        ("2019-04-21", (6, 21, 16, 4)),
        ("2019-12-30", (0, 30, 1, 12)),
        ("2021-01-03", (6, 3, 53, 1)),
        ("2024-02-29", (3, 29, 9, 2)),
        ("1969-12-31", (2, 31, 1, 12)),
    ],
)
def test_calendar_fields(spark, day, fields):
    slot_df = spark.range(1).select(
        F.lit(datetime_to_slot(date.fromisoformat(day)) + 23).alias("slot")
    )
    assert slot_df.select(*calendar_fields().values()).first() == (23, *fields)


@pytest.mark.parametrize(
    ("time_type", "zone"), [("timestamp_ntz", None), ("timestamp", timezone.utc)]
)
def test_hour_in_session_time_zone_dst_gap_is_counted_in_utc(spark, time_type, zone):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, tzinfo=zone)
    events_df = spark.createDataFrame(
        [("a", dst_gap_time)], f"key string, event_time {time_type}"
    )
    hours = HourRange.between(datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3))
    assert counts.count_hourly(events_df, ["key"], hours).select(
        *date_hour_columns()
    ).collect() == [(date(2024, 3, 10), 2)]


def test_rejects_string_timestamps(spark):
    with pytest.raises(TypeError, match="must be a timestamp"):
        counts.count_hourly(
            spark.createDataFrame(
                [("a", "2019-04-01")], "key string, event_time string"
            ),
            ["key"],
        )


def test_trip_counts_round_half_to_even(spark):
    halves_df = spark.range(1).select(
        F.explode(F.lit([0.5, 1.5, 2.5, -0.5, -1.5])).alias("x")
    )
    assert [n for (n,) in halves_df.select(round_trip_count(F.col("x"))).collect()] == [
        0,
        2,
        2,
        0,
        -2,
    ]


def test_scaler_works_in_saved_ml_pipeline_and_accepts_repeated_hours(
    spark, events, folder
):
    request = (
        [2, 2, 2, 2, 3, 3],
        [2] * 6,
        [12] * 6,
        [3] * 6,
        [1] * 6,
        [8] * 6,
        [3.0, 6.0, 0.0, 9.0, 3.0, 3.0],
        8,
    )
    Pipeline(stages=[FeatureScaler(SPEC)]).fit(events).save(folder)
    encoded = (
        PipelineModel.load(folder)
        .transform(spark.createDataFrame([request], SERVING_SCHEMA))
        .first()
    )
    assert encoded.hour_sin == pytest.approx([0.5] * 4 + [0.707107] * 2, abs=1e-6)
    first_cosines = [
        encoded[f"{field}_cos"][0]
        for field in ("day_of_week", "day_of_month", "week_number", "month")
    ]
    assert first_cosines == pytest.approx(
        [-0.222521, -0.758758, 0.941844, 0.866025], abs=1e-6
    )
    assert encoded.n_trips == [0, 1, -1, 2, 0, 0]


@pytest.mark.parametrize(
    "change",
    [{"window": 0}, {"split": SPEC.start}, {"end": SPEC.split}, {"start": SPEC.end}],
)
def test_rejects_invalid_spec(change):
    with pytest.raises(ValueError):
        replace(SPEC, **change)


def test_transform_uses_constant_lookup_tables_for_calendar_encodings(spark, events):
    array_exprs = (f"array(id) AS {name}" for name in (*CALENDAR_FEATURES, COUNTS_COL))
    encoded_df = (
        FeatureScaler(SPEC)
        .fit(events)
        .transform(spark.range(1).selectExpr(f"id AS {AREA_COL}", *array_exprs))
    )
    assert get_query_plan(encoded_df).count("lambdafunction([") == len(
        CYCLICAL_FEATURES
    )


@pytest.mark.parametrize(
    "periods",
    [
        CALENDAR_PERIODS,
        CALENDAR_PERIODS | {"hour": 1e9, "week_number": 52.18, "month": -12},
    ],
)
@pytest.mark.parametrize("steps", ["steps", "transform(steps, x -> x + 0.5D)"])
def test_lookup_encodings_match_computed_encodings_including_edge_cases(
    spark, periods, steps
):
    edge_cases = [
        None,
        [],
        [None],
        [3, None],
        [3, 3],
        [3, 3],
        [3, -1],
        [3, 2**32 + 3],
        [-(2**63), 2**63 - 1],
    ]
    arrays_df = spark.createDataFrame(
        enumerate([*edge_cases, *([value] for value in range(-2, 60))]),
        "id int, steps array<long>",
    )
    df = arrays_df.selectExpr(
        "id",
        *(f"{steps} AS {name}" for name in (*CALENDAR_FEATURES, COUNTS_COL)),
        "2D AS mean",
        "3D AS std",
    )
    assert encode(df, periods, look_up=True).collect() == encode(df, periods).collect()
