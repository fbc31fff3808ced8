"""Hourly time series and the sliding windows built from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, calendar_fields, in_slot_range
from hourcast.functions.scaling import encode_cyclic_fields, normalize
from hourcast.operators.counts import (
    count_hourly,
    count_hourly_with_vocabulary,
    fill_missing_stats,
    has_stats,
    join_stats,
    split_label,
    training_stats_aggregates,
)
from hourcast.operators.features import encode_series
from hourcast.operators.series import (
    build_full_panel,
    gap_lengths,
    grid_series,
    build_observed_series,
    build_panel,
    build_split_series,
    explode_series,
)
from hourcast.operators.windows import (
    build_sliding_windows,
    raw_windows,
    element_after_window,
)
from hourcast.runtime import materialize, new_scratch_folder
from hourcast.schema import (
    AREA_COL,
    COUNTS_COL,
    RAW_ARRAY_FEATURES,
    TARGET_COL,
    WINDOW_KEY,
)
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, SPLITS, DatasetSpec

CORRECTED_SPEC = replace(
    DEFAULT_SPEC, window=6, pad_end_day=False, drop_last=False, stats_include_empty=True
)


def compute_indexed_counts(pickups: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count pickups per area and non-empty hour, adding the split and the row number within each area and split."""
    counts = count_hourly(pickups, [AREA_COL], spec.hours()).withColumn(
        "split", split_label(spec)
    )
    position = F.row_number().over(
        Window.partitionBy(AREA_COL, "split").orderBy("slot")
    )
    return counts.select(
        *area_hour_columns(),
        "split",
        F.col("n").alias("n_trips"),
        position.cast("long").alias("position"),
    )


def write_hourly_counts(
    pickups: DataFrame, spec: DatasetSpec, folder: str
) -> DataFrame:
    """Store ``numbered_counts`` in ``<folder>/hourly_counts`` by date, ordered by hour and area."""
    sorted_counts = compute_indexed_counts(pickups, spec).orderBy(
        "date", "hour", "community_area"
    )
    return write_parquet_table(sorted_counts, folder, "hourly_counts", ["date"])


def hourly_counts(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return pickup counts per area and non-empty hour, split into training and hold-out series."""
    return write_hourly_counts(
        read_pickups(spark, data_dir), spec, new_scratch_folder(spark, "counts")
    )


def zero_filled_grid(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return a zero-filled hourly series for each known area and split."""
    hourly_df = explode_series(
        grid_series(read_pickups(spark, data_dir), [AREA_COL], spec)
    )
    return hourly_df.select("split", *area_hour_columns(), F.col("n").alias("n_trips"))


def hourly_feature_table(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return calendar fields, cyclic encodings and the normalised count for each observed area and hour."""
    counts = materialize(count_hourly(read_pickups(spark, data_dir), [AREA_COL]))
    counts_with_stats = join_stats(
        counts,
        counts.groupBy(AREA_COL).agg(*training_stats_aggregates(spec)),
        [AREA_COL],
    )
    calendar_cols = calendar_fields()
    encoding_cols = encode_cyclic_fields()
    features_df = (
        fill_missing_stats(counts_with_stats.withColumn("has_stats", has_stats()))
        .withColumns(calendar_cols)
        .withColumns(encoding_cols)
    )
    return features_df.select(
        *area_hour_columns(),
        F.col("n").alias("n_trips"),
        *(name for name in calendar_cols if name != "hour"),
        *encoding_cols,
        "has_stats",
        normalize(F.col("n")).alias("n_trips_norm"),
    )


def series_coverage(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report the sparsity of each area's series and the reason, if any, that it cannot be forecast."""
    hours = spec.hours()
    counts = count_hourly_with_vocabulary(
        read_pickups(spark, data_dir), [AREA_COL], hours
    )
    observed_hour_aggs = (
        F.count_if(in_slot_range(F.col("slot"), spec.hours(split))).alias(
            f"{split}_hours"
        )
        for split in SPLITS
    )
    n_windows = F.greatest(
        F.col("eval_hours") - (spec.window + spec.drop_last), F.lit(0)
    )
    status = (
        F.when(F.col("train_hours") == 0, "no_stats")
        .when(n_windows == 0, "too_short")
        .otherwise("ok")
    )
    return build_observed_series(
        build_panel(counts, [AREA_COL], hours, *observed_hour_aggs), hours
    ).select(
        F.col(AREA_COL).alias("community_area"),
        "train_hours",
        "eval_hours",
        F.array_max(gap_lengths(hours)).alias("longest_gap"),
        n_windows.alias("n_windows"),
        status.alias("status"),
    )


def sliding_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build raw windows over each area's zero-filled series, labelled with the next hour's count."""
    series = grid_series(read_pickups(spark, data_dir), [AREA_COL], spec)
    return raw_windows(series, spec.window, spec.drop_last, keep=("split", AREA_COL))


def inference_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build raw hold-out windows over non-empty hours only, with each window's span in elapsed hours."""
    hours = spec.hours(EVAL)
    series = build_observed_series(
        build_panel(
            count_hourly(read_pickups(spark, data_dir), [AREA_COL], hours),
            [AREA_COL],
            hours,
        ),
        hours,
    )
    extra_cols = (
        element_after_window("counts", spec.window).alias("count"),
        F.expr("slot - slots[offset] AS span_hours"),
    )
    windows = raw_windows(
        series, spec.window, spec.drop_last, keep=(AREA_COL, *extra_cols)
    )
    return windows.select(
        *WINDOW_KEY, *RAW_ARRAY_FEATURES, F.col("count").alias(TARGET_COL), "span_hours"
    )


def corrected_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = CORRECTED_SPEC
) -> DataFrame:
    """Build normalised windows with no end-day padding, the last target kept, and empty hours included in the stats."""
    series = build_split_series(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec
    )
    return build_sliding_windows(
        encode_series(series),
        [COUNTS_COL],
        spec.window,
        spec.drop_last,
        keep=("split", AREA_COL),
    )
