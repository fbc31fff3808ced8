"""Single-step queries that turn rides into counts, vocabulary, stats and the zero-filled grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, date_hour_columns
from hourcast.operators import counts
from hourcast.operators.series import (
    grid_series,
    build_observed_series,
    build_panel,
    build_vocabulary_panel,
    build_split_series,
    explode_series,
)
from hourcast.schema import AREA_COL
from hourcast.sources.tables import PICKUP_AREA, START_TIME, read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, TRAIN, DatasetSpec

_RIDE_COLUMNS = (PICKUP_AREA, START_TIME)


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two ``trips`` columns used for forecasting."""
    return read_pickups(spark, data_dir).select(*_RIDE_COLUMNS)


def filter_time_range(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return rides from the start date (inclusive) to the end date (exclusive)."""
    pickups = read_pickups(spark, data_dir)
    return pickups.filter(counts.event_time_filter(pickups, spec.hours())).select(
        *_RIDE_COLUMNS
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides with a non-null area and start time."""
    return counts.without_nulls(scan_trips(spark, data_dir), *_RIDE_COLUMNS)


def temporal_split(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the valid rides of both splits, labelled with their split."""
    rides = counts.assign_slots(read_pickups(spark, data_dir), [AREA_COL], spec.hours())
    return rides.select(*_RIDE_COLUMNS, counts.split_label(spec).alias("split"))


def extract_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ride with its date and hour bucket."""
    return counts.assign_slots(read_pickups(spark, data_dir), [AREA_COL]).select(
        *_RIDE_COLUMNS, *date_hour_columns()
    )


def date_arithmetic(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count rides per date, adding the ISO date string, the next date and the days since the start date."""
    daily_counts = (
        extract_date_hour(spark, data_dir)
        .groupBy("date")
        .agg(F.count("*").alias("n_trips"))
    )
    return daily_counts.withColumns(
        {
            "iso_date": F.col("date").cast("string"),
            "next_date": F.date_add("date", 1),
            "days_from_start": F.datediff("date", F.lit(spec.start)).cast("long"),
        }
    )


def area_counts(
    spark: SparkSession, data_dir: str, spec: DatasetSpec, *splits: str
) -> DataFrame:
    """Count ``trips`` per area and hour in the given splits (both by default)."""
    return counts.count_hourly(
        read_pickups(spark, data_dir), [AREA_COL], spec.hours(*splits)
    )


def cast_rows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Cast hourly counts to the string-keyed schema that fleets use to exchange subtotals."""
    return (
        area_counts(spark, data_dir, spec)
        .select(*area_hour_columns(), "n")
        .selectExpr(
            f"string(community_area) AS {PICKUP_AREA}",
            "string(date) AS date",
            "int(hour) AS hour",
            "double(n) AS n_trips",
        )
    )


def ordered_counts(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return hourly counts ordered by date, hour and area."""
    hourly_counts = area_counts(spark, data_dir, spec).select(
        *area_hour_columns(), F.col("n").alias("n_trips")
    )
    return hourly_counts.orderBy("date", "hour", "community_area")


def per_key_series(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each area's non-empty hours with their zero-based position in time order."""
    series = build_observed_series(
        build_panel(area_counts(spark, data_dir, spec), [AREA_COL], spec.hours()),
        spec.hours(),
    )
    return explode_series(series).select(
        *area_hour_columns(),
        F.col("n").alias("n_trips"),
        F.col("position").cast("long"),
    )


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial counts of each daily load into hourly totals."""
    pickups = read_pickups(spark, data_dir).withColumn(
        "load", F.col("loaded_at").cast("date")
    )
    merged_counts = counts.sum_counts(
        counts.count_hourly(pickups, [AREA_COL, "load"]), [AREA_COL]
    )
    return merged_counts.select(*area_hour_columns(), F.col("n").alias("n_trips"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary: the distinct pickup areas across the full history."""
    return counts.vocabulary(read_pickups(spark, data_dir), [AREA_COL])


def znorm_stats(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each area's mean and standard deviation (plus an offset) over its non-empty training hours."""
    return counts.fit_stats(read_pickups(spark, data_dir), [AREA_COL], spec)


def lookup_stats_default(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join hold-out counts with their area's stats, defaulting to mean 0 and std 1."""
    joined_df = counts.join_stats(
        area_counts(spark, data_dir, spec, EVAL),
        znorm_stats(spark, data_dir, spec),
        [AREA_COL],
    )
    return counts.fill_missing_stats(joined_df).select(
        *area_hour_columns(), F.col("n").alias("n_trips"), "mean", "std"
    )


def lookup_stats_strict(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join training counts with their area's stats, failing the job if any are missing."""
    joined_df = counts.join_stats(
        area_counts(spark, data_dir, spec, TRAIN),
        znorm_stats(spark, data_dir, spec),
        [AREA_COL],
    )
    return counts.require_stats(joined_df, [AREA_COL]).select(
        *area_hour_columns(), F.col("n").alias("n_trips"), "mean", "std"
    )


def dense_grid(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return every (area, hour) pair in the training grid."""
    return explode_series(
        grid_series(read_pickups(spark, data_dir), [AREA_COL], spec, [TRAIN])
    ).select(*area_hour_columns())


def zero_fill(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Zero-fill training counts over the grid of a separately supplied vocabulary."""
    vocabulary = distinct_keys(spark, data_dir)
    panel = build_vocabulary_panel(
        area_counts(spark, data_dir, spec, TRAIN), vocabulary, spec.hours(TRAIN)
    )
    return explode_series(build_split_series(panel, spec, [TRAIN])).select(
        *area_hour_columns(), F.col("n").alias("n_trips")
    )
