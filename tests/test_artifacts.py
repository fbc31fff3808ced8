"""Tests for job artifacts: file formats, side outputs and rerun behavior."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourcast.inspection import counting, storage
from hourcast.models.baselines import MovingAverage
from hourcast.models.catalog import LIVE_MODEL
from hourcast.operators.series import build_full_panel
from hourcast.plans import (
    anomalies,
    datasets,
    evaluation,
    forecasting,
    ingest,
    metadata,
    series,
    serving,
    validation,
)
from hourcast.schema import AREA_COL
from hourcast.sources import artifacts, outputs
from hourcast.sources.tables import (
    normalize_pickup_columns,
    read_requests,
    read_source,
    read_table,
)
from hourcast.spec import DEFAULT_SPEC
from tests.support.awkward import BUSY, OPENS_LATE, RETIRED, TIMELESS, WIDE
from tests.support.comparing import assert_same_rows
from tests.support.stopping import stopped_at


def read_output_lines(folder):
    return [
        line
        for path in sorted(Path(folder).rglob("part-*"))
        for line in path.read_text().splitlines()
    ]


def read_sorted_column(spark, folder, column):
    return sorted(row[column] for row in spark.read.parquet(folder).collect())


def test_rerun_overwrites_single_line_metadata_files(pickups, folder):
    Path(folder).mkdir()
    Path(folder, "notes.txt").write_text("not the job's")
    metadata.write_metadata(pickups, DEFAULT_SPEC, folder)
    metadata.write_metadata(
        pickups.filter(F.col(AREA_COL).isin(BUSY, RETIRED, WIDE)), DEFAULT_SPEC, folder
    )
    assert Path(folder, "vocabulary.txt").read_text() == "8,77,9000000001"
    stats = json.loads(Path(folder, "stats.json").read_text())
    assert list(stats) == ["pickup_community_area", "mean", "std"]
    assert stats["pickup_community_area"] == ["8", "9000000001"]
    assert {path.name for path in Path(folder).iterdir()} == {
        "notes.txt",
        "stats.json",
        "vocabulary.txt",
    }


def test_large_vocabulary_and_stats_round_trip_as_single_records(spark, folder):
    ids = range(250_001)
    stats = spark.range(len(ids)).selectExpr(
        f"id - 5 AS {AREA_COL}", "id * 1e9 / 7 AS mean", "1 + id / 3 AS std"
    )
    artifacts.write_vocabulary(stats.repartition(3), folder)
    artifacts.write_stats(stats.repartition(3), folder)
    areas = [str(n - 5) for n in ids]
    assert Path(folder, "vocabulary.txt").read_text().split(",") == areas
    expected = {
        "pickup_community_area": areas,
        "mean": [n * 1e9 / 7 for n in ids],
        "std": [1 + n / 3 for n in ids],
    }
    assert json.loads(Path(folder, "stats.json").read_text()) == expected
    assert (
        spark.read.text(f"{folder}/stats.json", lineSep=",").rdd.getNumPartitions() > 1
    )
    assert_same_rows(artifacts.read_vocabulary(spark, folder), stats.select(AREA_COL))
    assert_same_rows(artifacts.read_stats(spark, folder), stats, tolerance=0)
    assert (
        artifacts.collect_vocabulary_list(stats).count()
        == artifacts.collect_stats_lists(stats).count()
        == 1
    )


def test_collect_vocabulary_list_raises_above_area_limit(spark, monkeypatch):
    monkeypatch.setattr(artifacts, "MAX_LISTED_AREAS", 9)
    with pytest.raises(ValueError, match="10 areas are too many"):
        artifacts.collect_vocabulary_list(spark.range(10).toDF(AREA_COL))


def test_unpack_stats_works_above_area_limit(spark, awkward, monkeypatch):
    monkeypatch.setattr(artifacts, "MAX_LISTED_AREAS", 1)
    stats = counting.znorm_stats(spark, awkward.folder)
    assert stats.count() > 1
    assert_same_rows(storage.unpack_stats(spark, awkward.folder), stats)


def test_read_stats_parses_external_files_and_rejects_malformed_ones(spark, tmp_path):
    stats = {"std": [1, 2.5], "pickup_community_area": ["8", "3"], "mean": [0.5, 1e-3]}
    (tmp_path / "stats.json").write_text(json.dumps(stats, indent=2))
    assert sorted(artifacts.read_stats(spark, str(tmp_path)).collect()) == [
        (3, 1e-3, 2.5),
        (8, 0.5, 1),
    ]
    for malformed in (
        stats | {"std": [1]},
        stats | {"std": [1], "mean": [1, 2, 3]},
        {"mean": [1]},
    ):
        (tmp_path / "stats.json").write_text(json.dumps(malformed))
        with pytest.raises(ValueError, match="all of one length"):
            artifacts.read_stats(spark, str(tmp_path))


def test_rebuilt_datasets_have_no_stale_shards(pickups, folder):
    metadata.write_metadata(pickups, DEFAULT_SPEC, folder)
    datasets.build_datasets(pickups, DEFAULT_SPEC, folder, folder, shards=6)
    rebuilt = datasets.build_datasets(
        pickups, replace(DEFAULT_SPEC, window=6), folder, folder, shards=2
    )
    assert len(list(Path(folder, "train").glob("part-*"))) == 2
    assert rebuilt.transform.window == 6 and rebuilt.manifest["n_areas"] == 11
    assert rebuilt.manifest["windows"]["train"] == {"reported": 450, "actual": 9 * 473}
    assert [rebuilt.read(name).count() for name in rebuilt.manifest["paths"]] == [
        9 * 473,
        9 * 257,
        9 * 257,
    ]


def test_dataset_arrays_use_two_level_parquet_lists(awkward, pickups, folder):
    panel = build_full_panel(pickups, [AREA_COL], DEFAULT_SPEC)
    stored = datasets.write_datasets(panel, DEFAULT_SPEC, folder)
    for name in datasets.DATASET_NAMES:
        shards = list(Path(folder, name).glob("part-*"))
        leaf_columns = [
            leaf for shard in shards for leaf in pq.ParquetFile(shard).schema
        ]
        assert {
            leaf.path.partition(".")[2]
            for leaf in leaf_columns
            if leaf.max_repetition_level
        } == {"array"}
        expected = datasets.build_dataset_windows(panel, DEFAULT_SPEC, name).toArrow()
        for actual in (
            stored.read(name),
            pq.read_table(shards),
            awkward.query(f"FROM '{stored.pattern(name)}'"),
        ):
            assert_same_rows(actual, expected)


def test_write_datasets_preserves_session_parquet_config(spark, pickups, folder):
    original_conf = spark.conf.getAll
    with stopped_at("settings.json"):
        datasets.write_datasets(
            build_full_panel(pickups, [AREA_COL], DEFAULT_SPEC),
            DEFAULT_SPEC,
            folder,
            ["eval_raw"],
        )
    assert spark.conf.getAll == original_conf

    session = spark.newSession()
    conf_key = "spark.sql.parquet.writeLegacyFormat"
    session.conf.set(conf_key, "false")
    with outputs.two_level_lists(session):
        assert session.conf.get(conf_key) == "false"
    assert session.conf.get(conf_key, None) == "false"


def test_datasets_count_duplicate_rides_and_skip_null_area_or_time(spark, folder):
    start = datetime(2019, 4, 22, 5)
    rides = [(8, start), (8, start), (None, start), (9, None)]
    pickups = spark.createDataFrame(
        rides, f"{AREA_COL} bigint, event_time timestamp_ntz"
    )
    metadata.write_metadata(pickups, DEFAULT_SPEC, folder)
    windows = datasets.build_datasets(pickups, DEFAULT_SPEC, folder, folder).read(
        "eval"
    )
    assert sorted(
        windows.groupBy(AREA_COL).agg(F.count("*"), F.sum("target")).collect()
    ) == [(8, 239, 2), (9, 239, 0)]


def test_interrupted_dataset_rebuild_is_atomic(pickups, folder):
    panel = build_full_panel(pickups, [AREA_COL], DEFAULT_SPEC)
    stored = datasets.write_datasets(panel, DEFAULT_SPEC, folder, ["train"])
    for occurrence, window in ((1, 24), (2, 6)):
        with stopped_at("settings.json", occurrence):
            datasets.write_datasets(
                panel, replace(DEFAULT_SPEC, window=6), folder, ["train"]
            )
        assert stored.transform.window == window
        assert (
            stored.read("train").count()
            == stored.manifest["windows"]["train"]["actual"]
            == 9 * (479 - window)
        )


def test_counts_from_custom_source_are_partitioned_by_date_and_sorted(
    spark, pickups, folder
):
    pickups.selectExpr(
        f"{AREA_COL} AS zone", "event_time AS began"
    ).createOrReplaceTempView("other_rides")
    rides = normalize_pickup_columns(
        read_source(spark, "other_rides", "table"), "zone", "began"
    )
    series.write_hourly_counts(rides, DEFAULT_SPEC, folder)
    partitions = list(Path(folder, "hourly_counts").glob("date=*"))
    assert len(partitions) == 29
    for partition in partitions:
        rows = [
            row
            for path in sorted(partition.glob("part-*"))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert rows == sorted(
            rows, key=lambda row: (row["hour"], row["community_area"])
        )


def test_predictions_are_read_by_column_name(spark, tmp_path):
    path = tmp_path / "predictions.csv"
    header = (
        "target_norm,note,hour,prediction,date,target,prediction_norm,community_area"
    )
    path.write_text(f"{header}\n1.5,x,3,4,2019-04-20,6,0.5,8\n")
    assert outputs.read_predictions(spark, str(path)).first()[2:] == (3, 6, 0.5, 4, 1.5)

    evaluation.evaluate_predictions(spark, str(path), str(tmp_path))
    assert [json.loads(line) for line in read_output_lines(tmp_path / "metrics")] == [
        {
            "metrics": [
                {"name": "mse-norm", "numberValue": 1.0, "format": "RAW"},
                {"name": "mse", "numberValue": 4.0, "format": "RAW"},
            ]
        }
    ]
    path.write_text("community_area,date\n8,2019-04-20\n")
    with pytest.raises(ValueError, match="lack the columns"):
        outputs.read_predictions(spark, str(path))


def test_read_chart_series_returns_single_area(spark, awkward, folder):
    stored = evaluation.write_forecast_series(
        read_table(spark, awkward.folder, "forecast_log"), folder
    )
    for area in (3, WIDE):
        assert_same_rows(
            outputs.read_chart_series(spark, folder, area),
            stored.filter(f"community_area = {area}"),
        )


def test_holdout_forecast_reports_missing_stats_and_is_batch_size_invariant(
    spark, pickups, catalog, folder
):
    metadata.write_metadata(pickups, DEFAULT_SPEC, folder)
    results = []
    for batch_size in (512, 7):
        path = forecasting.write_holdout_forecast(
            pickups, DEFAULT_SPEC, catalog, LIVE_MODEL, folder, folder, batch_size
        )
        results.append(outputs.read_predictions(spark, path).toArrow())
    assert_same_rows(*results)
    assert (
        read_output_lines(path)[0]
        == "community_area,date,hour,target,prediction_norm,prediction,target_norm"
    )
    assert read_sorted_column(spark, f"{folder}/missing_stats", AREA_COL) == [
        OPENS_LATE
    ]


def test_gap_filled_forecast_reports_all_areas_missing_stats(
    spark, pickups, bundle, folder
):
    forecasting.write_gap_filled_forecast(pickups, DEFAULT_SPEC, bundle, folder)
    assert read_sorted_column(spark, f"{folder}/missing_stats", AREA_COL) == [
        OPENS_LATE,
        RETIRED,
        TIMELESS,
    ]


def test_rerun_overwrites_anomaly_episodes(spark, pickups, bundle, folder):
    counts = [
        anomalies.write_anomaly_episodes(
            pickups, DEFAULT_SPEC, bundle, folder, threshold
        ).count()
        for threshold in (0.5, 1e9)
    ]
    assert (
        counts[0] > 0 == counts[1] == spark.read.parquet(f"{folder}/episodes").count()
    )
    assert read_sorted_column(spark, f"{folder}/missing_stats", AREA_COL) == [
        OPENS_LATE,
        RETIRED,
        TIMELESS,
    ]


def test_scheduled_forecasts_accumulate_by_hour(pickups, bundle, folder):
    counts = [
        forecasting.issue_next_hour_forecast(
            pickups, DEFAULT_SPEC, bundle.model, run_time, folder
        ).count()
        for run_time in (
            datetime(2019, 4, 25, 9),
            datetime(2019, 4, 25, 9),
            datetime(2019, 4, 25, 10),
        )
    ]
    assert counts == [5, 5, 10]


def test_forecast_events_supports_custom_forecaster_and_event_table(
    spark, awkward, folder
):
    events = read_source(spark, f"{awkward.folder}/events.parquet")
    spec = forecasting.EVENTS_SPEC
    forecasts = forecasting.forecast_events(
        events, ["event_type"], "ts", MovingAverage(), spec, folder
    )
    assert forecasts.select("event_type").distinct().count() == 6
    assert read_sorted_column(spark, f"{folder}/missing_stats", "event_type") == ["new"]


def test_rejected_requests_match_shape_violations(spark, awkward, registry, folder):
    requests = read_requests(spark, awkward.folder)
    serving.write_scores(requests, registry, LIVE_MODEL, folder)
    reasons = dict(
        spark.read.parquet(f"{folder}/rejected")
        .select("request_id", "reason")
        .collect()
    )
    assert set(reasons) == {
        row.request_id
        for row in validation.find_request_violations(requests, 24).collect()
    }
    assert reasons[0] == "hour:missing"
    assert (
        reasons[13]
        == "month:missing, n_trips:wrong_length, n_trips:null_element, n_trips:nan, n_trips:infinite"
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda requests: requests.withColumn(
            "n_trips", F.col("n_trips").cast("array<double>")
        ),
        lambda requests: requests.withColumnRenamed("month", "Month"),
        lambda requests: requests.drop("hour"),
    ],
)
def test_request_schema_mismatch_raises(spark, awkward, folder, change):
    mismatched_df = change(read_requests(spark, awkward.folder))
    mismatched_df.write.parquet(f"{folder}/scoring_requests.parquet")
    with pytest.raises(ValueError, match="differs from the declared schema"):
        validation.check_request_shapes(spark, folder)
    with pytest.raises(ValueError, match="differs from the declared schema"):
        validation.find_request_violations(mismatched_df, 24)


def test_landing_overlapping_extracts_adds_no_duplicates(spark, awkward, folder):
    messages = read_table(spark, awkward.folder, "trip_messages")
    for extract in (messages.filter("message_id < 50"), messages, messages):
        ingest.land_messages(extract, folder)
    landed = ingest.read_landed_messages(spark, folder)
    assert_same_rows(
        landed.select("message_id"), messages.select("message_id").distinct()
    )
    assert Path(folder, "rides", "start_date=2019-04-02").is_dir()


def test_every_fleet_row_is_merged_or_quarantined(spark, awkward, pickups, folder):
    reports = read_table(spark, awkward.folder, "fleet_counts")
    merged_count = (
        ingest.write_fleet_counts(reports, folder).agg(F.sum("n_reports")).first()[0]
    )
    assert (
        merged_count + spark.read.parquet(f"{folder}/quarantine").count()
        == reports.count()
    )
    ingest.write_combined_grid(pickups, reports, DEFAULT_SPEC.hours(), folder)
    assert set(
        read_sorted_column(spark, f"{folder}/unknown_areas", "pickup_community_area")
    ) == {"555", "9" * 18}
