"""Evaluate logged forecasts, and evaluate stored models on labelled windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import date_hour_columns
from hourcast.functions.scaling import is_finite
from hourcast.models.base import Forecaster
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import ModelCatalog
from hourcast.operators import metrics
from hourcast.operators.counts import fill_missing_stats
from hourcast.operators.ordering import sample_rows
from hourcast.operators.series import build_full_panel, build_split_series
from hourcast.operators.windows import explode_targets, slice_window
from hourcast.plans.examples import read_archived_raw_shards
from hourcast.plans.publishing import load_or_fit_transform
from hourcast.runtime import materialize, new_scratch_folder, hash_repartition
from hourcast.schema import AREA_COL, CELL_KEY, COUNTS_COL, RAW_SCHEMA, TARGET_COL
from hourcast.sources import outputs
from hourcast.sources.shards import filter_conforming_records, scan_shards
from hourcast.sources.tables import read_pickups, read_table
from hourcast.spec import DEFAULT_SPEC, EVAL, DatasetSpec


def _get_run_columns(predictions: DataFrame) -> list[str]:
    """Return ``["run_id"]`` if that column exists, or an empty list for single-run predictions."""
    return [name for name in predictions.columns if name == "run_id"]


def deduplicate_forecasts(predictions: DataFrame) -> DataFrame:
    """Keep one forecast per run, area, date and hour."""
    return predictions.dropDuplicates([*_get_run_columns(predictions), *CELL_KEY])


def evaluate_predictions(
    spark: SparkSession, predictions_path: str, folder: str
) -> DataFrame:
    """Compute raw and normalized MSE per run from prediction CSV files, and write them to ``<folder>/metrics``."""
    predictions = outputs.read_predictions(spark, predictions_path)
    run_cols = _get_run_columns(predictions)
    run_metrics = materialize(
        metrics.compute_metrics(deduplicate_forecasts(predictions), run_cols)
    )
    outputs.write_metrics(run_metrics, folder, run_cols)
    return run_metrics


def write_forecast_series(predictions: DataFrame, folder: str) -> DataFrame:
    """Write the per-area chart data to ``<folder>/series``."""
    series = metrics.build_chart_series(
        deduplicate_forecasts(predictions), _get_run_columns(predictions)
    )
    return outputs.write_chart_series(series, folder)


def score_sample(
    series: DataFrame,
    spec: DatasetSpec,
    model: Forecaster,
    size: int,
    seed: int,
    folder: str,
) -> DataFrame:
    """Score a uniform sample of the windows of ``series``; its loss goes to ``<folder>/sample_loss``.

    The draw comes first, so only the drawn windows are ever encoded or scored.
    """
    labelled_window_cols = (
        slice_window(name, spec.window + 1) for name in ("slots", "counts")
    )
    windows = explode_targets(series, spec.window, spec.drop_last).select(
        AREA_COL, "slot", "mean", "std", *labelled_window_cols
    )
    sample = hash_repartition(
        sample_rows(windows, [AREA_COL, "slot"], size, seed), AREA_COL, "slot"
    ).drop("slot")
    forecasts = model.forecast(fill_missing_stats(sample), spec.window, drop_last=False)
    scores = forecasts.select(
        AREA_COL, *date_hour_columns("target_"), "target_norm", "prediction_norm"
    )
    stored_scores = outputs.write_parquet_table(scores, folder, "sample")
    outputs.write_json_report(
        metrics.summarize_loss(stored_scores), folder, "sample_loss"
    )
    return stored_scores


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``forecast_log`` as prediction files and compute per-run metrics from them."""
    folder = new_scratch_folder(spark, "metrics")
    forecast_log = read_table(spark, data_dir, "forecast_log").select(
        "run_id", *outputs.PREDICTION_TYPES
    )
    return evaluate_predictions(
        spark, outputs.write_predictions(forecast_log, folder), folder
    )


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast counts for each logged run and area, in time order."""
    return write_forecast_series(
        read_table(spark, data_dir, "forecast_log"), new_scratch_folder(spark, "charts")
    )


def worst_forecast_areas(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the areas that contribute most to each logged run's error."""
    non_null_forecasts = read_table(spark, data_dir, "forecast_log").filter(
        F.col("prediction").isNotNull()
    )
    return metrics.get_top_error_areas(deduplicate_forecasts(non_null_forecasts), top)


def evaluate_holdout(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the live model's loss over all zero-filled windows of each split."""
    series = build_split_series(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec
    )
    forecasts = (
        ModelCatalog.read(spark, data_dir)
        .load()
        .forecast(series, spec.window, spec.drop_last)
    )
    return metrics.summarize_loss(forecasts, "split")


def sampled_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    size: int = 20 * 128,
    seed: int = 0,
) -> DataFrame:
    """Score a random sample of hold-out windows with the live model to estimate its loss cheaply."""
    series = build_split_series(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec, [EVAL]
    )
    model = ModelCatalog.read(spark, data_dir).load()
    return score_sample(
        series, spec, model, size, seed, new_scratch_folder(spark, "sample")
    )


def sliced_model_analysis(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the live model's error on the archived examples, overall and by area, hour and day of week."""
    bundle = Bundle(
        ModelCatalog.read(spark, data_dir).load(),
        load_or_fit_transform(spark, data_dir, spec),
    )
    examples = (
        filter_conforming_records(
            scan_shards(read_archived_raw_shards(spark, data_dir), spec.window)
        )
        .filter(F.forall(COUNTS_COL, is_finite) & is_finite(F.col(TARGET_COL)))
        .select(
            *RAW_SCHEMA.names,
            *(
                F.element_at(name, -1).alias(f"last_{name}")
                for name in ("hour", "day_of_week")
            ),
        )
    )
    slices = {
        "overall": F.lit(0),
        "community_area": F.col(AREA_COL),
        "hour": F.col("last_hour"),
        "day_of_week": F.col("last_day_of_week"),
    }
    return metrics.compute_sliced_errors(
        bundle.score(examples).withColumnRenamed(TARGET_COL, "target_norm"), slices
    )
