"""Queries for inspecting pre-training validation and each step from model inputs to metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, date_hour_columns
from hourcast.inspection.counting import distinct_keys
from hourcast.models.base import Forecaster
from hourcast.models.baselines import LastValue
from hourcast.models.catalog import ModelCatalog
from hourcast.operators import metrics, profile
from hourcast.operators.counts import has_stats
from hourcast.operators.series import (
    build_full_panel,
    build_holdout_series,
    build_split_series,
)
from hourcast.plans.datasets import training_minibatches
from hourcast.plans.examples import read_archived_raw_shards
from hourcast.plans.publishing import load_or_fit_transform
from hourcast.plans.validation import (
    STATISTICS_COLUMNS,
    check_request_shapes,
    read_schema,
    count_trip_window_values,
    write_schema,
)
from hourcast.runtime import new_scratch_folder
from hourcast.schema import AREA_COL, CHANNELS, TARGET_COL
from hourcast.sources.shards import filter_conforming_records, scan_shards
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, TRAIN, DatasetSpec


def feature_profile(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute per-feature statistics for the raw training windows without building the windows."""
    return profile.profile_features(
        count_trip_window_values(spark, data_dir, spec, [TRAIN])
    ).select(*STATISTICS_COLUMNS)


def infer_schema(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Infer the schema of the raw holdout windows, write it to a file and read it back."""
    output_dir = new_scratch_folder(spark, "schema")
    write_schema(
        profile.infer_schema(count_trip_window_values(spark, data_dir, spec, [EVAL])),
        output_dir,
    )
    return read_schema(spark, output_dir)


def nan_audit(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """For each model input, count the archived examples that contain a NaN after the transform."""
    examples_df = filter_conforming_records(
        scan_shards(read_archived_raw_shards(spark, data_dir), spec.window)
    )
    encoded_df = load_or_fit_transform(spark, data_dir, spec).transform(examples_df)
    nan_counts_df = encoded_df.agg(
        *(F.count_if(F.exists(name, F.isnan)).alias(name) for name in CHANNELS)
    )
    return nan_counts_df.unpivot([], None, "feature", "n_nan_examples")


def shape_check(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_SPEC.window
) -> DataFrame:
    """Count the requests that fail shape validation, grouped by feature and problem type."""
    problems_df = check_request_shapes(spark, data_dir, window)
    return problems_df.groupBy("feature", "problem").agg(
        F.count("*").alias("n_requests")
    )


def minibatches(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the size and mean target of each training batch, to show how well the windows are shuffled."""
    grouped = training_minibatches(spark, data_dir, spec).groupBy("epoch", "batch")
    return grouped.agg(
        F.count("*").alias("n_windows"), F.avg(TARGET_COL).alias("mean_target")
    )


def key_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's embedding for each area in the vocabulary, or zeros if it has none."""
    return (
        ModelCatalog.read(spark, data_dir)
        .load()
        .with_embedding(distinct_keys(spark, data_dir))
    )


def gru_forward(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Run the live model's forward pass on every zero-filled holdout window."""
    series_df = build_split_series(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec, [EVAL]
    )
    forecasts_df = (
        ModelCatalog.read(spark, data_dir)
        .load()
        .forecast(series_df, spec.window, spec.drop_last)
    )
    return forecasts_df.select(
        AREA_COL, *date_hour_columns("target_"), "prediction_norm"
    )


def _forecast_holdout(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec,
    forecaster: Forecaster | None = None,
) -> DataFrame:
    """Forecast the holdout set with ``forecaster``, defaulting to the live model."""
    series_df = build_holdout_series(
        read_pickups(spark, data_dir), [AREA_COL], spec
    ).filter(has_stats())
    return (forecaster or ModelCatalog.read(spark, data_dir).load()).forecast(
        series_df, spec.window, spec.drop_last
    )


def denormalize(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the live model's normalized predictions, their mean and std, and the denormalized integer trip counts."""
    forecasts_df = _forecast_holdout(spark, data_dir, spec)
    return forecasts_df.select(
        *area_hour_columns(), "prediction_norm", "mean", "std", "prediction"
    )


def mse(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the live model's holdout MSE on integer trip counts, pooled across all areas."""
    return metrics.summarize_errors(_forecast_holdout(spark, data_dir, spec)).drop(
        "mse_norm"
    )


def mse_norm(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the live model's holdout MSE on normalized values, pooled across all areas."""
    return metrics.summarize_errors(_forecast_holdout(spark, data_dir, spec)).drop(
        "mse"
    )


def backtest(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    forecaster: Forecaster = LastValue(),
) -> DataFrame:
    """Compute both MSE metrics for ``forecaster`` from raw trips, in a single lazy plan that persists nothing."""
    return metrics.compute_metrics(
        _forecast_holdout(spark, data_dir, spec, forecaster)
    ).select("name", "number_value")
