"""Tests for small hand-computed cases, and for properties that unordered row comparisons cannot verify."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from hourcast.inspection import counting, encoding
from hourcast.operators import drift, metrics, profile
from hourcast.operators.series import build_full_panel, build_split_series
from hourcast.plans import anomalies, evaluation
from hourcast.runtime import task_count
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    CALENDAR_FEATURES,
    COUNTS_COL,
    SERVING_FEATURES,
    SERVING_SCHEMA,
)
from hourcast.spec import DEFAULT_SPEC, EVAL, datetime_to_slot

DAY_1, DAY_2, DAY_4 = (date(2019, 4, day) for day in (1, 2, 4))


def test_ordered_counts_are_sorted(spark, awkward):
    rows = counting.ordered_counts(spark, awkward.folder).collect()
    keys = [(row.date, row.hour, row.community_area) for row in rows]
    assert len(keys) > 1000 and keys == sorted(keys)


def test_reshuffle_distributes_areas_across_all_partitions(spark, awkward):
    assignments = (
        encoding.reshuffle(spark, awkward.folder)
        .select(F.spark_partition_id(), AREA_COL)
        .collect()
    )
    partition_sizes = Counter(partition_id for partition_id, _ in assignments)
    assert len(partition_sizes) == task_count(spark) and max(
        partition_sizes.values()
    ) < 2 * len(assignments) / len(partition_sizes)
    assert len(set(assignments)) > 0.9 * 9 * len(partition_sizes)


def test_sample_loss_matches_sampled_rows(spark, pickups, bundle, folder):
    series_df = build_split_series(
        build_full_panel(pickups, [AREA_COL], DEFAULT_SPEC), DEFAULT_SPEC, [EVAL]
    )
    sample = evaluation.score_sample(
        series_df, DEFAULT_SPEC, bundle, 50, 1, folder
    ).collect()
    (loss,) = spark.read.json(f"{folder}/sample_loss").collect()
    assert loss.n_windows == len(sample) == 50
    assert loss.mse_norm == pytest.approx(
        sum((row.target_norm - row.prediction_norm) ** 2 for row in sample) / 50
    )


def test_quantile_edges(spark):
    # The eight values, sorted, are 1 1 1 2 5 5 5 9.
    value_counts_df = spark.createDataFrame(
        [("x", 5, 3), ("x", 1, 3), ("x", 9, 1), ("x", 2, 1)], ["feature", "value", "n"]
    )
    edges = sorted(
        profile.compute_quantile_edges(value_counts_df, buckets=4)
        .drop("feature")
        .collect()
    )
    assert edges == [(0, 1, 3), (1, 1, 3), (2, 2, 4), (3, 5, 7), (4, 9, 8)]


def test_skew_between_splits(spark):
    # The relative frequencies of 0, 1 and 2 are (1/2, 1/2, 0) in split a and (0, 1/2, 1/2) in split b.
    rows = [("x", "a", 0, 1), ("x", "a", 1, 1), ("x", "b", 1, 3), ("x", "b", 2, 3)]
    value_counts_df = spark.createDataFrame(rows, ["feature", "split", "value", "n"])
    (skew,) = profile.compare_splits(value_counts_df, "a", "b").collect()
    expected_distances = {
        "linf_distance": 0.5,
        "js_divergence": 0.5,
        "unseen_share": 0.5,
    }
    assert skew.asDict() == pytest.approx(
        {"feature": "x", "a_mean": 0.5, "b_mean": 1.5, **expected_distances}
    )


def test_daily_ks_distances(spark):
    baseline_df = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 2)], ["value", "n"])
    daily_counts = [
        (DAY_1, 1.0, 1),
        (DAY_1, 3.0, 1),
        (DAY_2, 2.5, 7),
        (DAY_4, 0.0, 3),
        (DAY_4, 9.0, 1),
    ]
    distances_df = drift.compute_daily_ks_distances(
        spark.createDataFrame(daily_counts, ["date", "value", "n"]), baseline_df
    )
    assert sorted(distances_df.collect()) == [
        (DAY_1, 0.25, None),
        (DAY_2, 0.5, 0.5),
        (DAY_4, 0.75, 0.75),
    ]


def test_schema_anomalies(spark):
    valid_request = {
        **dict.fromkeys(CALENDAR_FEATURES, [1, 2]),
        AREA_STEPS_COL: [8, 8],
        COUNTS_COL: [0.0, 5.0],
        AREA_COL: 8,
    }
    overrides = [
        {},
        {"hour": None, COUNTS_COL: [-1.0, 6.0]},
        {"month": [1], AREA_COL: 9},
        {COUNTS_COL: [float("nan"), 7.0]},
    ]
    rows = [
        (request_id, *((valid_request | override)[name] for name in SERVING_FEATURES))
        for request_id, override in enumerate(overrides)
    ]
    requests_df = spark.createDataFrame(
        rows, f"request_id bigint, {SERVING_SCHEMA.toDDL()}"
    )
    constraints = [
        (name, 1 if name == AREA_COL else 2, 0.0, 5.0) for name in SERVING_FEATURES
    ]
    schema_df = spark.createDataFrame(
        constraints, ["feature", "fixed_length", "min_value", "max_value"]
    )
    assert sorted(
        drift.find_anomalies(
            requests_df, schema_df, spark.createDataFrame([(8,)], [AREA_COL]), 2
        ).collect()
    ) == [
        (AREA_COL, "unknown_area", 1, 0.25, 2),
        ("hour", "missing", 1, 0.25, 1),
        ("month", "wrong_length", 1, 0.25, 2),
        (COUNTS_COL, "above_max", 2, 0.5, 1),
        (COUNTS_COL, "below_min", 1, 0.25, 1),
        (COUNTS_COL, "invalid_value", 1, 0.25, 3),
    ]


def test_top_error_areas(spark):
    # The errors are 3 and -3 in area 5, 1 in area 6 and -1 in area 7. Ties go to the earlier hour and the lower area code.
    rows = [
        (1, 5, DAY_1, 9, 0, 3),
        (1, 5, DAY_1, 8, 3, 0),
        (1, 7, DAY_1, 0, 1, 0),
        (1, 6, DAY_2, 1, 4, 5),
    ]
    forecasts_df = spark.createDataFrame(
        rows, ["run_id", "community_area", "date", "hour", "target", "prediction"]
    )
    assert sorted(metrics.get_top_error_areas(forecasts_df, top=2).collect()) == [
        (1, 5, 1, 2, 9.0, 0.0, 0.9, DAY_1, 8),
        (1, 6, 2, 1, 1.0, 1.0, 0.05, DAY_2, 1),
    ]


def test_anomaly_episodes_span_midnight_and_end_at_threshold(spark):
    scores = {21: 2.0, 22: 2.5, 23: 4.0, 24: 3.0, 25: -2.5, 26: -5.0, 27: 0.0, 28: -3.0}
    rows = [
        (8, datetime_to_slot(DAY_1) + hour, score, 0.0, 10, -1)
        for hour, score in scores.items()
    ]
    columns = [
        AREA_COL,
        "slot",
        "target_norm",
        "prediction_norm",
        "target",
        "prediction",
    ]
    forecasts_df = spark.createDataFrame(
        [*rows, (9, datetime_to_slot(DAY_1) + 25, 2.5, 0.0, 1, 0)], columns
    )
    assert sorted(anomalies.find_anomaly_episodes(forecasts_df, 2).collect()) == [
        (8, DAY_1, 22, "surge", 3, 30, -3, 4.0),
        (8, DAY_2, 1, "drop", 2, 20, -2, -5.0),
        (8, DAY_2, 4, "drop", 1, 10, -1, -3.0),
        (9, DAY_2, 1, "surge", 1, 1, 0, 2.5),
    ]
