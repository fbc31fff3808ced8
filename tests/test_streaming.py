"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.inspection import counting_sql
from hourcast.models.catalog import LIVE_MODEL
from hourcast.models.registry import ModelRegistry
from hourcast.operators.metrics import summarize_loss
from hourcast.operators.ordering import split_by_arrival
from hourcast.operators.series import build_zero_filled_series, build_panel_with_stats
from hourcast.plans import ingest_sql
from hourcast.schema import AREA_COL
from hourcast.sources.tables import read_table
from hourcast.spec import DEFAULT_SPEC, EVAL, HourRange
from hourcast.streaming import (
    closing,
    closing_sql,
    counts,
    counts_sql,
    learning,
    scoring,
    scoring_sql,
)
from hourcast.streaming.job import STREAM_SCHEMAS, read_file_stream
from hourcast.streaming.replay import replay, replay_in_load_order
from tests.support.comparing import assert_same_rows
from tests.support.counting import null_lists_sent_to_python
from tests.support.stopping import stopped_at


class StreamJobHarness:
    """Feeds input to a streaming job, recreating the job for every batch to simulate a restart."""

    def __init__(self, spark, folder, make_job, *tables):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        self.tables = tables
        for table in tables:
            self.deliver(spark.read.schema(STREAM_SCHEMAS[table]).parquet(), table)

    def deliver(self, df, table=None):
        df.write.parquet(
            f"{self.folder}/inbox/{table or self.tables[0]}", mode="append"
        )
        return self

    def catch_up(self, job=None):
        job = job or self.make_job()
        streams = (
            read_file_stream(self.spark, f"{self.folder}/inbox/{table}", table)
            for table in self.tables
        )
        job.start(*streams).awaitTermination()
        return job

    def stop_before_the_batch_is_acknowledged(self):
        job = self.make_job()
        original_apply = job.apply

        def apply_and_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise RuntimeError("simulated stop")

        with mock.patch.object(job, "apply", apply_and_fail), pytest.raises(
            Exception, match="simulated stop"
        ):
            self.catch_up(job)

    def run_with_stops(self, batches, *commit_points):
        """Run all batches, failing the second before each of ``commit_points`` and again after its final commit."""
        for i, batch_df in enumerate(batches):
            self.deliver(batch_df)
            if i == 1:
                for commit_point in commit_points:
                    with stopped_at(commit_point):
                        self.catch_up()
                self.stop_before_the_batch_is_acknowledged()
            job = self.catch_up()
        job.finish()
        return job


@pytest.fixture
def table(spark, awkward):
    return lambda name: read_table(spark, awkward.folder, name)


def split_into_shuffled_batches(df):
    """Split randomly into three batches, so rows arrive out of order and duplicates span batches."""
    return df.randomSplit([1.0, 1.0, 1.0], seed=4)


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (counts.HourlyCounts, "trips", counts_sql.COUNTS_WITH_LATE_RIDES),
        (counts.AreaStats, "trips", counts_sql.AREA_STATS),
        (scoring.ErrorMonitor, "forecast_log", scoring_sql.SLIDING_ERRORS),
    ],
    ids=["counts", "stats", "errors"],
)
def test_streaming_aggregations_match_reference_sql(
    spark, awkward, table, folder, job, source, sql
):
    harness = StreamJobHarness(spark, folder, lambda: job(spark, folder), source)
    assert_same_rows(
        harness.run_with_stops(
            split_into_shuffled_batches(table(source)), "manifest.json"
        ).result(),
        awkward.query(sql),
    )


def test_each_message_is_counted_quarantined_or_marked_late_exactly_once(
    spark, awkward, table, folder
):
    messages_df = table("trip_messages")
    harness = StreamJobHarness(
        spark, folder, lambda: counts.MessageCountsJob(spark, folder), "trip_messages"
    )
    job = harness.run_with_stops(
        split_into_shuffled_batches(messages_df), "manifest.json"
    )
    assert_same_rows(job.result(), awkward.query(counts_sql.MESSAGE_COUNTS))
    n_counted = job.result().agg(F.sum("n_trips")).first()[0]
    expected_late = awkward.query(
        f"""WITH {ingest_sql.MESSAGE_CTES}
        SELECT message_id FROM messages WHERE status = 'ok' AND received_at > started + INTERVAL 48 HOUR"""
    )
    assert_same_rows(job.late.read().select("message_id"), expected_late)
    assert (
        n_counted + job.quarantine.read().count() + len(expected_late)
        == messages_df.distinct().count()
    )


def test_windows_are_emitted_exactly_once_and_late_trips_are_quarantined(
    spark, awkward, table, folder
):
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: closing.TrainingWindowsJob(spark, folder, DEFAULT_SPEC.hours(), 24),
        "trips",
    )
    job = harness.run_with_stops(
        split_by_arrival(table("trips"), "loaded_at", 5), "manifest.json"
    )
    job.finish()
    assert_same_rows(job.result(), awkward.query(closing_sql.ON_TIME_WINDOWS))
    expected_late = awkward.query(
        """SELECT trip_id, 'not_timely' AS reason FROM trips
        WHERE pickup_community_area IS NOT NULL AND trip_start_timestamp::DATE BETWEEN '2019-04-01' AND '2019-04-29'
            AND loaded_at >= date_trunc('hour', trip_start_timestamp) + INTERVAL 3 HOUR"""
    )
    assert_same_rows(job.set_aside.read().select("trip_id", "reason"), expected_late)


def test_hour_is_emitted_exactly_when_it_closes(spark, folder):
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: closing.TrainingWindowsJob(spark, folder, DEFAULT_SPEC.hours(), 2),
        "trips",
    )

    def collect_windows(job):
        return sorted(job.result().select("target_hour", "n_trips", "target").collect())

    def run_batch(*trips):
        rows = [
            (1, 8, datetime(2019, 4, 1, hour), datetime(2019, 4, 1, *load_time))
            for hour, load_time in trips
        ]
        return harness.deliver(
            spark.createDataFrame(rows, STREAM_SCHEMAS["trips"])
        ).catch_up()

    assert collect_windows(run_batch((0, (0, 30)), (2, (4, 59)))) == []
    assert collect_windows(run_batch((2, (4, 59)), (5, (5, 0)))) == [(2, [1, 0], 2)]
    job = run_batch((2, (3, 0)))
    assert [row.reason for row in job.set_aside.read().collect()] == ["out_of_order"]
    job.finish()
    assert collect_windows(job) == [
        (2, [1, 0], 2),
        (3, [0, 2], 0),
        (4, [2, 0], 0),
        (5, [0, 0], 1),
    ]


def test_batch_rewrites_state_only_for_areas_it_contains(spark, folder):
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: closing.TrainingWindowsJob(spark, folder, DEFAULT_SPEC.hours(), 1),
        "trips",
    )

    def run_batch(*trips):
        rows = [
            (1, area, datetime(2019, 4, 1, hour), datetime(2019, 4, 1, hour))
            for area, hour in trips
        ]
        existing_parts = set(Path(folder, "state").glob("part-*"))
        job = harness.deliver(
            spark.createDataFrame(rows, STREAM_SCHEMAS["trips"])
        ).catch_up()
        (new_part,) = set(Path(folder, "state").glob("part-*")) - existing_parts
        state_df = spark.read.parquet(str(new_part))
        return [
            sorted(row[AREA_COL] for row in df.collect())
            for df in (state_df, job.result())
        ]

    assert run_batch((7, 0), (7, 1), (8, 0), (9, 0)) == [[7, 8, 9], []]
    assert run_batch((8, 6)) == [[8], [7]]


def test_windows_are_independent_of_batch_size(spark, awkward, folder, monkeypatch):
    table_bytes = Path(awkward.folder, "trips.parquet").stat().st_size
    monkeypatch.setattr("hourcast.streaming.replay.BATCH_BYTES", table_bytes / 29.5)
    job = closing.TrainingWindowsJob(spark, folder, DEFAULT_SPEC.hours(), 24)
    assert_same_rows(
        replay_in_load_order(job, awkward.folder, job.hours),
        awkward.query(closing_sql.ON_TIME_WINDOWS),
    )
    assert len(list(Path(folder, "checkpoint", "commits").glob("[0-9]*"))) == 30


def test_forecasts_are_unaffected_by_restarts(spark, awkward, table, bundle, folder):
    hours = DEFAULT_SPEC.hours(EVAL)
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: closing.NextHourForecastJob(spark, folder, hours, bundle),
        "trips",
    )
    boundaries = [
        "2000-01-01",
        "2019-04-22 07:30",
        "2019-04-25",
        "2019-04-25 01:00",
        "2030-01-01",
    ]
    batches = [
        table("trips").filter(f"loaded_at >= '{start}' AND loaded_at < '{end}'")
        for start, end in pairwise(boundaries)
    ]
    job = harness.run_with_stops(batches, "manifest.json")
    assert_same_rows(
        job.result(), closing.stream_next_hour_forecast(spark, awkward.folder)
    )
    assert {row.reason for row in job.set_aside.read().collect()} == {
        "not_timely",
        "no_stats",
    }


def test_requests_are_scored_exactly_once(
    spark, awkward, table, catalog, bundle, folder
):
    transform = bundle.transform
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: scoring.RequestScoringJob(spark, folder, catalog, transform),
        "scoring_requests",
    )
    job = harness.run_with_stops(split_into_shuffled_batches(table("scoring_requests")))
    assert_same_rows(job.result(), scoring.stream_score_requests(spark, awkward.folder))
    rejected_df = job.result().filter("status = 'rejected'")
    assert_same_rows(
        job.quarantine.read().filter("reason != ''").select("request_id"),
        rejected_df.select("request_id"),
    )


@pytest.mark.parametrize(
    ("ahead", "behind"), [("trips", "scoring_requests"), ("scoring_requests", "trips")]
)
def test_stream_join_is_independent_of_arrival_order(
    spark, awkward, table, bundle, folder, ahead, behind
):
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: scoring.ForecastActualsJoinJob(spark, folder, bundle),
        "scoring_requests",
        "trips",
    )
    harness.deliver(table(ahead), ahead).catch_up()
    harness.deliver(table(behind), behind)
    with stopped_at("matches/manifest.json"):
        harness.catch_up()
    harness.stop_before_the_batch_is_acknowledged()
    assert_same_rows(
        harness.catch_up().result(), scoring.stream_match_actuals(spark, awkward.folder)
    )


def test_actuals_join_sends_no_null_arrays_to_python(
    spark, awkward, table, bundle, folder
):
    with null_lists_sent_to_python(table("trips")) as null_count:
        matches_df = replay(
            scoring.ForecastActualsJoinJob(spark, folder, bundle),
            awkward.folder,
            batches=1,
        )
    assert matches_df.filter("actual > 0").count() > 0
    assert null_count.value == 0


def test_online_training_reduces_loss_and_resumes_after_failures(
    spark, table, pickups, bundle, registry, folder
):
    hours = DEFAULT_SPEC.hours()
    batches = split_by_arrival(table("trips"), "loaded_at", 3)
    harness = StreamJobHarness(
        spark,
        folder,
        lambda: learning.OnlineTrainingJob(spark, folder, hours, registry),
        "trips",
    )
    restarted_job = harness.run_with_stops(
        batches, "index.json", "optimiser.json", "model.json", "lessons/"
    )

    baseline_registry = ModelRegistry(spark, f"{folder}/other registry")
    baseline_dir = f"{folder}/unbroken"
    baseline_registry.publish(bundle, LIVE_MODEL)
    harness = StreamJobHarness(
        spark,
        baseline_dir,
        lambda: learning.OnlineTrainingJob(
            spark, baseline_dir, hours, baseline_registry
        ),
        "trips",
    )
    for batch_df in batches:
        baseline_job = harness.deliver(batch_df).catch_up()
    baseline_job.finish()

    # A failure between reserving a version ID and recording it leaves that ID unused.
    assert_same_rows(
        restarted_job.result().drop("version_id"),
        baseline_job.result().drop("version_id"),
    )
    np.testing.assert_allclose(
        registry.load(LIVE_MODEL).model.weights,
        baseline_registry.load(LIVE_MODEL).model.weights,
    )
    updates = restarted_job.result().orderBy("closed_until").collect()
    versions = sorted(row.version_id for row in registry.describe().collect())
    assert (
        versions == [1, *(update.version_id for update in updates)]
        and len(versions) == 4
    )
    assert registry.default_version(LIVE_MODEL) == versions[-1]

    holdout_hours = HourRange.between(updates[-1].closed_from, updates[-1].closed_until)
    series_df = build_zero_filled_series(
        build_panel_with_stats(pickups, [AREA_COL], DEFAULT_SPEC, holdout_hours),
        holdout_hours,
    )
    bundles = (
        registry.load(LIVE_MODEL, version) for version in (versions[0], versions[-2])
    )
    initial_loss, trained_loss = (
        summarize_loss(model_bundle.forecast(series_df, 24)).first()
        for model_bundle in bundles
    )
    assert trained_loss.mse_norm < initial_loss.mse_norm


def test_online_training_processes_each_closed_window_once(spark, tables):
    updates = learning.stream_online_training(spark, tables.folder).collect()
    unbounded_sql = closing_sql.ON_TIME_WINDOWS.replace(
        "t < '2019-04-30'", "t <= loaded_at + INTERVAL 24 HOUR"
    )
    windows_sql = unbounded_sql.replace("2019-04-01", "2019-04-19")
    expected_windows = tables.query(
        f"SELECT * FROM ({windows_sql}) JOIN ({counting_sql.STATS}) USING (community_area_code)"
    )
    assert max(update.closed_until for update in updates) > datetime(2019, 4, 30)
    assert sum(update.n_windows for update in updates) == len(expected_windows)
    assert len(updates) > 1 and all(
        update.loss_after < update.loss_before for update in updates
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_runs_multiple_batches_and_copies_only_single_file_tables(
    spark, awkward, table, folder, n_files
):
    table("trips").repartition(n_files).write.parquet(f"{folder}/trips.parquet")
    result_df = replay(counts.AreaStats(spark, f"{folder}/job"), folder)
    assert_same_rows(result_df, awkward.query(counts_sql.AREA_STATS))
    assert len(list(Path(folder, "job", "checkpoint", "commits").glob("[0-9]"))) == 3
    assert Path(folder, "job", "inbox").exists() == (n_files == 1)


def test_raises_when_output_is_ahead_of_checkpoint(spark, table, folder):
    counts.AreaStats(spark, folder).areas.annotate(batch=5)
    harness = StreamJobHarness(
        spark, folder, lambda: counts.AreaStats(spark, folder), "trips"
    )
    with pytest.raises(Exception, match="ahead of the stream's checkpoint"):
        harness.deliver(table("trips")).catch_up()


def test_stream_preserves_session_config(spark, awkward):
    original_conf = spark.conf.getAll
    counts.stream_hourly_counts(spark, awkward.folder)
    assert spark.conf.getAll == original_conf
