"""Tests that incremental writes give the same tables when input is split, replayed or interrupted."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from hourcast.functions.clock import loaded_before
from hourcast.operators.series import grid_series
from hourcast.operators.windows import raw_windows
from hourcast.plans import incremental, incremental_sql
from hourcast.schema import AREA_COL
from hourcast.sources import files
from hourcast.sources.keyed_table import AggregatingTable, KeyedTable
from hourcast.sources.tables import read_table
from hourcast.spec import DEFAULT_SPEC, TRAIN
from tests.support.comparing import assert_same_rows
from tests.support.stopping import stopped_at

SPLIT = DEFAULT_SPEC.split


def snapshot_data_files(folder):
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("*.parquet")}


def test_keyed_table_keeps_latest_row_across_compactions(spark, folder):
    spark.range(1).selectExpr("id", "-1L AS value").write.parquet(
        f"{folder}/part-of-an-earlier-run"
    )
    files.write_json(
        spark,
        f"{folder}/manifest.json",
        {"parts": ["part-of-an-earlier-run"], "notes": {}},
    )
    initial_files = snapshot_data_files(folder)
    expected = {}
    for i in range(7):
        table = KeyedTable(
            spark, folder, "id bigint, value bigint", ["id"], max_parts=2
        )
        value = None if i % 3 == 2 else i
        table.upsert(
            spark.range(i, i + 3).withColumn("value", F.lit(value).cast("long")), last=i
        )
        expected |= dict.fromkeys(range(i, i + 3), value)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.notes == {"last": 6}
    assert table.lookup(spark.range(4, 5)).collect() == [(4, 4)]
    assert len(
        list(Path(folder).glob("part-*"))
    ) < 8 and initial_files <= snapshot_data_files(folder)


def test_small_upserts_do_not_rewrite_large_table(spark, folder):
    table = KeyedTable(spark, folder, "id bigint, value bigint", ["id"], max_parts=3)
    table.upsert(spark.range(100_000).withColumn("value", F.xxhash64("id")))
    initial_files = snapshot_data_files(folder)
    initial_size = files.size(spark, folder)
    for i in range(8):
        table.upsert(spark.range(i, 8, numPartitions=1).withColumn("value", F.lit(i)))
    assert (
        initial_files <= snapshot_data_files(folder)
        and files.size(spark, folder) < 1.05 * initial_size
    )
    assert_same_rows(
        table.read(),
        spark.range(100_000).selectExpr("id", "IF(id < 8, id, xxhash64(id)) AS value"),
    )


def test_lookup_bytes_read_do_not_grow_with_table_size(spark, folder):
    keys_df, bytes_read = spark.range(0, 1300, 10), []
    for size in (1300, 13_000):
        table = KeyedTable(
            spark,
            f"{folder}/{size}",
            "id bigint",
            ["id"],
            F.least(F.expr("id div 10"), F.lit(140)),
        )
        table.upsert(spark.range(size, numPartitions=1))
        matched_df = table.lookup(keys_df)
        assert_same_rows(matched_df, keys_df)
        bytes_read.append(
            sum(files.size(spark, unquote(path)) for path in matched_df.inputFiles())
        )
    assert 0 < bytes_read[0] == bytes_read[1] < files.size(spark, table.path)


def test_aggregating_table_upserts_without_reading_existing_rows(spark, folder):
    def aggregate_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = AggregatingTable(
        spark, folder, "id bigint, n bigint", ["id"], aggregate_counts, max_parts=3
    )
    with mock.patch.object(table, "_parts", side_effect=AssertionError):
        for size in (1, 2, 3):
            table.upsert(spark.range(size).withColumn("n", F.lit(1)))
    for _ in range(3):
        table.upsert(spark.range(4).selectExpr("id % 2 AS id", "5 AS n"))
    assert sorted(table.read().collect()) == [(0, 33), (1, 32), (2, 1)]
    assert table.lookup(spark.range(1, 2)).collect() == [(1, 32)]


def test_empty_keyed_table_has_declared_schema(spark, folder):
    df = KeyedTable(spark, folder, "id bigint, value string", ["id"]).read()
    assert df.columns == ["id", "value"] and df.isEmpty()


@pytest.mark.parametrize("after_commit", [False, True])
def test_loads_are_merged_exactly_once(awkward, pickups, folder, after_commit):
    initial_table = incremental.merge_loads(
        pickups.filter("day(loaded_at) % 3 = 1"), folder
    )
    initial_rows = initial_table.read().toArrow()
    initial_files = snapshot_data_files(folder)
    with stopped_at("manifest.json", after=after_commit):
        incremental.merge_loads(pickups.filter(~loaded_before(SPLIT)), folder)
    if not after_commit:
        assert_same_rows(initial_table.read(), initial_rows)
    for _ in range(2):
        table = incremental.merge_loads(pickups, folder)
    assert_same_rows(table.read(), awkward.query(incremental_sql.COUNTS_BY_LOAD))
    assert initial_files <= snapshot_data_files(folder)
    assert len(table.notes["loads"]) == len(
        awkward.query("SELECT DISTINCT loaded_at::DATE FROM trips")
    )


def test_upsert_trips_is_idempotent_and_order_independent(spark, awkward, folder):
    trips = read_table(spark, awkward.folder, "trips")
    incremental.upsert_trips(trips.filter(~loaded_before(SPLIT)), folder)
    with stopped_at("manifest.json"):
        incremental.upsert_trips(trips.filter(loaded_before(SPLIT)), folder)
    for _ in range(2):
        table = incremental.upsert_trips(trips.filter(loaded_before(SPLIT)), folder)
    assert_same_rows(
        table.read(), incremental.upsert_trips(trips, f"{folder}/at once").read()
    )


def test_rolling_stats_rerun_overwrites_only_its_date_partition(
    awkward, pickups, folder
):
    incremental.write_rolling_stats(pickups, SPLIT, DEFAULT_SPEC.end, 19, folder)
    initial_files = snapshot_data_files(folder)
    day = date(2019, 4, 23)
    stats = incremental.write_rolling_stats(
        pickups.filter(loaded_before(day)), day, day, 19, folder
    )
    assert {
        path.parent.name for path, _ in initial_files ^ snapshot_data_files(folder)
    } == {"as_of=2019-04-23"}
    assert_same_rows(stats, awkward.query(incremental_sql.ROLLING_STATS))
    remaining = incremental.write_rolling_stats(pickups.limit(0), day, day, 19, folder)
    assert_same_rows(
        remaining,
        awkward.query(
            f"SELECT * FROM ({incremental_sql.ROLLING_STATS}) WHERE as_of != '{day}'"
        ),
    )


def test_upserted_windows_match_full_rebuild(pickups, folder):
    table = incremental.write_training_windows(
        pickups.filter(loaded_before(SPLIT)), DEFAULT_SPEC, folder
    )
    changes = incremental.upsert_changed_windows(pickups, SPLIT, DEFAULT_SPEC, folder)
    assert {row.change for row in changes.select("change").distinct().collect()} == {
        "inserted",
        "updated",
    }
    assert incremental.upsert_changed_windows(
        pickups, SPLIT, DEFAULT_SPEC, folder
    ).isEmpty()
    assert_same_rows(
        table.read(),
        raw_windows(grid_series(pickups, [AREA_COL], DEFAULT_SPEC, [TRAIN]), 24),
    )


def test_one_late_ride_changes_25_windows(pickups, folder):
    early = pickups.filter(loaded_before(SPLIT)).select(
        AREA_COL, "event_time", "loaded_at"
    )
    late = early.sparkSession.sql(
        "SELECT 8L, TIMESTAMP_NTZ '2019-04-10 12:00:00', TIMESTAMP_NTZ '2019-04-21 00:00:00'"
    )
    incremental.write_training_windows(early, DEFAULT_SPEC, folder)
    assert (
        incremental.upsert_changed_windows(
            early.union(late), SPLIT, DEFAULT_SPEC, folder
        ).count()
        == 25
    )


def test_merge_forecasts_handles_partial_and_out_of_order_runs(spark, awkward, folder):
    log = read_table(spark, awkward.folder, "forecast_log")
    table = incremental.merge_forecasts(log.filter("run_id = 1 OR hour < 9"), folder)
    initial_rows = table.read().toArrow()
    with stopped_at("latest/manifest.json"):
        incremental.merge_forecasts(log.filter("run_id != 1"), folder)
    assert_same_rows(table.read(), initial_rows)
    for run_filter in ("run_id != 1", "run_id = 9"):
        incremental.merge_forecasts(log.filter(run_filter), folder)
    assert_same_rows(table.read(), awkward.query(incremental_sql.LATEST_FORECASTS))
