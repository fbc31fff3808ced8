"""Ingest external ride messages and fleet subtotals, quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, in_slot_range
from hourcast.operators.cleaning import STATUS_OK, parse_fleet_reports, parse_messages
from hourcast.operators.counts import count_hourly_with_vocabulary
from hourcast.operators.series import (
    build_zero_filled_series,
    build_panel,
    explode_series,
)
from hourcast.runtime import (
    prepare_for_skew_join,
    materialize,
    create_empty_df,
    new_scratch_folder,
    run_concurrently,
)
from hourcast.schema import AREA_COL
from hourcast.sources import files
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import PICKUP_AREA, START_TIME, read_pickups, read_table
from hourcast.spec import DEFAULT_SPEC, DatasetSpec, HourRange

_RIDES_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {PICKUP_AREA} bigint, {START_TIME} timestamp_ntz, start_date date"
_QUARANTINE_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, payload string, reason string"
)


def land_messages(messages: DataFrame, folder: str) -> None:
    """Append valid messages to ``<folder>/rides``, partitioned by start date, and the rest to ``<folder>/quarantine``.

    Messages already in either table are skipped, so a rerun or a restart adds no duplicates.
    """
    spark = messages.sparkSession
    new_messages = messages.dropDuplicates(["message_id"]).join(
        read_landed_messages(spark, folder), "message_id", "left_anti"
    )
    is_valid = F.col("status") == STATUS_OK
    parsed = materialize(
        parse_messages(new_messages).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
    )
    rides = parsed.filter(is_valid).select(
        "message_id",
        "received_at",
        PICKUP_AREA,
        START_TIME,
        F.col(START_TIME).cast("date").alias("start_date"),
    )
    rejected = parsed.filter(~is_valid).select(
        "message_id", "received_at", "payload", F.col("status").alias("reason")
    )
    run_concurrently(
        spark,
        lambda: rides.hint("rebalance", "start_date").write.parquet(
            f"{folder}/rides", "append", "start_date"
        ),
        lambda: rejected.hint("rebalance").write.parquet(
            f"{folder}/quarantine", "append"
        ),
    )


def read_landed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read every message from both tables written by ``land_messages``, with its status."""

    def read_or_empty(table_name: str, schema: str) -> DataFrame:
        path = f"{folder}/{table_name}"
        return (
            spark.read.schema(schema).parquet(path)
            if files.exists(spark, path)
            else create_empty_df(spark, schema)
        )

    rides = read_or_empty("rides", _RIDES_SCHEMA).select(
        "message_id", F.lit(STATUS_OK).alias("status"), PICKUP_AREA, START_TIME
    )
    rejected = read_or_empty("quarantine", _QUARANTINE_SCHEMA).select(
        "message_id", F.col("reason").alias("status")
    )
    return rides.unionByName(rejected, allowMissingColumns=True)


def _validate_fleet_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fleet reports into valid rows with a parsed area and slot, and raw invalid rows with a reason."""
    parsed = parse_fleet_reports(reports)
    is_valid = F.col("reason").isNull()
    return parsed.filter(is_valid).drop("reason"), parsed.filter(~is_valid).drop(
        AREA_COL, "slot"
    )


def _aggregate_fleet_counts(valid_reports: DataFrame) -> DataFrame:
    return valid_reports.groupBy(AREA_COL, "slot").agg(
        F.sum("n_trips").alias("n_trips"), F.count("*").alias("n_reports")
    )


def write_fleet_counts(reports: DataFrame, folder: str) -> DataFrame:
    """Write fleet subtotals summed by area and hour, sending invalid rows to ``<folder>/quarantine``."""
    valid_reports, invalid_reports = _validate_fleet_reports(reports)
    fleet_counts = _aggregate_fleet_counts(valid_reports).select(
        *area_hour_columns(), "n_trips", "n_reports"
    )
    return run_concurrently(
        reports.sparkSession,
        lambda: write_parquet_table(fleet_counts, folder, "fleet_counts"),
        lambda: write_parquet_table(invalid_reports, folder, "quarantine"),
    )[0]


def write_combined_grid(
    pickups: DataFrame, reports: DataFrame, hours: HourRange, folder: str
) -> DataFrame:
    """Write pickup counts, fleet counts and their total for every known area and every hour in ``hours``.

    Invalid fleet rows go to ``<folder>/quarantine``, and rows with an unmatched area to ``unknown_areas``.
    """
    panel = materialize(
        build_panel(
            count_hourly_with_vocabulary(pickups, [AREA_COL], hours), [AREA_COL], hours
        )
    )
    valid_reports, invalid_reports = _validate_fleet_reports(reports)
    unmatched_reports = valid_reports.join(
        prepare_for_skew_join(panel.select(AREA_COL)), AREA_COL, "left_anti"
    ).select(*reports.columns)
    fleet_counts = _aggregate_fleet_counts(
        valid_reports.filter(in_slot_range(F.col("slot"), hours))
    )
    fleet_trips = F.coalesce("n_trips", F.lit(0.0))
    grid = (
        explode_series(build_zero_filled_series(panel, hours))
        .join(fleet_counts, [AREA_COL, "slot"], "left")
        .select(
            *area_hour_columns(),
            F.col("n").alias("own_trips"),
            fleet_trips.alias("fleet_trips"),
            (F.col("n") + fleet_trips).alias("n_trips"),
        )
    )
    return run_concurrently(
        pickups.sparkSession,
        lambda: write_parquet_table(grid, folder, "grid"),
        lambda: write_parquet_table(invalid_reports, folder, "quarantine"),
        lambda: write_parquet_table(unmatched_reports, folder, "unknown_areas"),
    )[0]


def ingest_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw JSON ride messages and return each one with its status."""
    folder = new_scratch_folder(spark, "messages")
    land_messages(read_table(spark, data_dir, "trip_messages"), folder)
    return read_landed_messages(spark, folder)


def merge_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the external fleet subtotals and sum them by area and hour."""
    return write_fleet_counts(
        read_table(spark, data_dir, "fleet_counts"), new_scratch_folder(spark, "fleet")
    )


def combine_count_sources(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Combine trip counts and fleet subtotals on a single hourly grid."""
    reports = read_table(spark, data_dir, "fleet_counts")
    return write_combined_grid(
        read_pickups(spark, data_dir),
        reports,
        spec.hours(),
        new_scratch_folder(spark, "grid"),
    )
