"""Forecast jobs: holdout batch scoring, next-hour and day-ahead forecasts, and prediction intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import (
    DATE_SQL,
    area_hour_columns,
    date_hour_columns,
    loaded_before,
)
from hourcast.functions.scaling import denormalize, normalize
from hourcast.models.base import FORECAST_VALUES, Forecaster, LearnedModel
from hourcast.models.baselines import LastValue
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.recurrent import SCORING_BATCH_SIZE, RecurrentModel
from hourcast.models.registry import ModelRegistry
from hourcast.operators.counts import (
    EVENT_TIME_COL,
    count_hourly,
    fit_stats,
    has_stats,
    join_stats,
)
from hourcast.operators.metrics import with_prediction_intervals
from hourcast.operators.series import (
    build_zero_filled_series_between,
    build_zero_filled_series,
    build_full_panel,
    build_holdout_series,
    build_observed_series,
    build_panel,
    build_panel_with_stats,
)
from hourcast.operators.windows import element_after_window, window_count
from hourcast.runtime import materialize, new_scratch_folder
from hourcast.schema import AREA_COL, CELL_KEY, CELL_SCHEMA, CALENDAR_PERIODS
from hourcast.sources.artifacts import read_stats, write_stats
from hourcast.sources.keyed_table import KeyedTable
from hourcast.sources.outputs import (
    read_predictions,
    write_parquet_table,
    write_predictions,
)
from hourcast.sources.tables import read_pickups, read_source, table_path
from hourcast.spec import (
    DEFAULT_SPEC,
    EVAL,
    HOURS_PER_DAY,
    DatasetSpec,
    HourRange,
    datetime_to_slot,
)

EVENTS_SPEC = DatasetSpec(
    start=date(2024, 1, 1), split=date(2024, 1, 20), end=date(2024, 1, 30)
)

_NEXT_HOUR_SCHEMA = (
    f"{CELL_SCHEMA}, recent_trips bigint, prediction_norm double, prediction bigint"
)


def quarantine_missing_stats(
    series: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """The series that have stats. The keys of the others are written to ``<folder>/missing_stats``."""
    series = materialize(series)
    write_parquet_table(
        series.filter(~has_stats()).select(*keys), folder, "missing_stats"
    )
    return series.filter(has_stats())


def write_holdout_forecast(
    pickups: DataFrame,
    spec: DatasetSpec,
    models: ModelRegistry | ModelCatalog,
    model_name: str,
    stats_folder: str,
    folder: str,
    batch_size: int = SCORING_BATCH_SIZE,
) -> str:
    """Forecast each area's non-empty holdout hours with a model's default version.

    Returns the path of the predictions CSV. Areas that have windows but no stats are quarantined.
    """
    model = models.load(model_name).in_batches_of(batch_size)
    hours = spec.hours(EVAL)
    panel = build_panel(count_hourly(pickups, [AREA_COL], hours), [AREA_COL], hours)
    series = build_observed_series(
        join_stats(panel, read_stats(pickups.sparkSession, stats_folder), [AREA_COL]),
        hours,
    )
    valid_series = quarantine_missing_stats(
        series.filter(window_count(spec.window, spec.drop_last) > 0), [AREA_COL], folder
    )
    forecasts = model.forecast(valid_series, spec.window, spec.drop_last)
    return write_predictions(
        forecasts.select(*area_hour_columns(), *FORECAST_VALUES), folder
    )


def forecast_every_hour(
    pickups: DataFrame, spec: DatasetSpec, model: Forecaster, folder: str
) -> DataFrame:
    """Forecast every holdout hour from zero-filled history that starts one window before the split."""
    hours = spec.hours(EVAL).widened(before=spec.window)
    panel = quarantine_missing_stats(
        build_full_panel(pickups, [AREA_COL], spec, hours), [AREA_COL], folder
    )
    return model.forecast(
        build_zero_filled_series(panel, hours), spec.window, drop_last=False
    )


def write_gap_filled_forecast(
    pickups: DataFrame, spec: DatasetSpec, model: Forecaster, folder: str
) -> DataFrame:
    """Write the result of ``forecast_every_hour`` to ``<folder>/forecasts``."""
    forecasts = forecast_every_hour(pickups, spec, model, folder)
    return write_parquet_table(
        forecasts.select(*area_hour_columns(), *FORECAST_VALUES), folder, "forecasts"
    )


def issue_next_hour_forecast(
    pickups: DataFrame,
    spec: DatasetSpec,
    model: LearnedModel,
    run_time: date | datetime,
    folder: str,
) -> DataFrame:
    """Upsert each area's forecast for the hour of ``run_time`` into ``<folder>/forecasts``.

    Only rows loaded before ``run_time`` are used, so a rerun gives the same forecast.
    """
    hours = HourRange(
        datetime_to_slot(run_time) - spec.window, datetime_to_slot(run_time)
    )
    panel = build_full_panel(
        pickups.filter(loaded_before(run_time)), [AREA_COL], spec, hours
    )
    return _upsert_next_hour_forecast(panel, hours, model, CALENDAR_PERIODS, folder)


def serve_next_hour_forecast(
    pickups: DataFrame, bundle: Bundle, run_time: date | datetime, folder: str
) -> DataFrame:
    """Like ``issue_next_hour_forecast``, but use the bundle's saved stats so only one window of rides is read."""
    transform = bundle.transform
    hours = HourRange(
        datetime_to_slot(run_time) - transform.window, datetime_to_slot(run_time)
    )
    recent_panel = build_panel(
        count_hourly(pickups.filter(loaded_before(run_time)), [AREA_COL], hours),
        [AREA_COL],
        hours,
    )
    panel = recent_panel.join(transform.stats, AREA_COL, "full").withColumn(
        "cells", F.coalesce("cells", F.array())
    )
    return _upsert_next_hour_forecast(
        panel, hours, bundle.model, transform.periods, folder
    )


def _upsert_next_hour_forecast(
    panel: DataFrame,
    hours: HourRange,
    model: LearnedModel,
    periods: Mapping[str, float],
    folder: str,
) -> DataFrame:
    series = build_zero_filled_series(
        quarantine_missing_stats(panel, [AREA_COL], folder), hours
    )
    scored = model.score_series(series, len(hours), periods).withColumn(
        "slot", F.lit(hours.end)
    )
    score = F.col("scores")[0]
    table = KeyedTable(
        panel.sparkSession, f"{folder}/forecasts", _NEXT_HOUR_SCHEMA, CELL_KEY
    )
    table.upsert(
        scored.select(
            *area_hour_columns(),
            F.expr("aggregate(counts, 0L, (sum, n) -> sum + n) AS recent_trips"),
            score.alias("prediction_norm"),
            denormalize(score).alias("prediction"),
        )
    )
    return table.read()


def forecast_multi_step(
    pickups: DataFrame,
    spec: DatasetSpec,
    model: RecurrentModel,
    horizon: int,
    days: int = 1,
) -> DataFrame:
    """Forecast ``horizon`` hours ahead recursively, feeding each prediction into the next window.

    Forecasts start at midnight on each ``origin``: the first ``days`` dates from the split onward.
    """
    if horizon < 1 or days < 1:
        raise ValueError("horizon and days must be at least 1")
    first_origin = datetime_to_slot(spec.split)
    last_origin = datetime_to_slot(spec.split + timedelta(days=days - 1))
    panel = build_panel_with_stats(
        pickups,
        [AREA_COL],
        spec,
        HourRange(first_origin - spec.window, last_origin + horizon),
    ).filter(has_stats())
    origins = panel.withColumn(
        "slot",
        F.explode(
            F.sequence(F.lit(first_origin), F.lit(last_origin), F.lit(HOURS_PER_DAY))
        ),
    )
    bounds = {
        "first_slot": F.col("slot") - spec.window,
        "end_slot": F.col("slot") + horizon,
    }
    series = build_zero_filled_series_between(origins.withColumns(bounds), *bounds)
    steps = model.roll_forward(series, spec.window).select(
        "*", F.posexplode("scores").alias("offset", "score")
    )
    target = element_after_window("counts", spec.window)
    return steps.select(
        F.expr(DATE_SQL).alias("origin"),
        F.col(AREA_COL).alias("community_area"),
        (F.col("offset") + 1).cast("long").alias("horizon"),
        F.col("score").alias("prediction_norm"),
        denormalize(F.col("score")).alias("prediction"),
        target.alias("target"),
        normalize(target).alias("target_norm"),
    )


def forecast_with_intervals(
    pickups: DataFrame,
    spec: DatasetSpec,
    model: Forecaster,
    coverage: float,
    calibration_days: int,
) -> DataFrame:
    """Forecast the holdout with prediction intervals at the nominal ``coverage`` level.

    The first ``calibration_days`` of the holdout are used only to estimate each area's errors.
    Training hours are unsuitable for calibration because in-sample errors are too small.
    """
    forecast_hours = HourRange.between(
        spec.split + timedelta(days=calibration_days), spec.end
    )
    hours = spec.hours(EVAL).widened(before=spec.window)
    series = build_zero_filled_series(
        build_panel_with_stats(pickups, [AREA_COL], spec, hours).filter(has_stats()),
        hours,
    )
    intervals = with_prediction_intervals(
        model.forecast(series, spec.window, drop_last=False),
        [AREA_COL],
        forecast_hours.first,
        coverage,
    )
    return intervals.select(*area_hour_columns(), "target", "prediction", "low", "high")


def forecast_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forecaster: Forecaster,
    spec: DatasetSpec,
    folder: str,
) -> DataFrame:
    """Forecast the holdout of any event table, with one series per combination of ``keys`` values."""
    series = build_holdout_series(
        events.select(*keys, F.col(time_col).alias(EVENT_TIME_COL)), keys, spec
    )
    valid_series = quarantine_missing_stats(
        series.filter(window_count(spec.window, spec.drop_last) > 0), keys, folder
    )
    return forecaster.forecast(valid_series, spec.window, spec.drop_last).select(
        *keys, *date_hour_columns(), *FORECAST_VALUES
    )


def batch_forecast(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the live model's holdout forecasts and the actual counts to CSV, then read them back."""
    pickups = read_pickups(spark, data_dir)
    folder = new_scratch_folder(spark, "forecast")
    write_stats(materialize(fit_stats(pickups, [AREA_COL], spec)), folder)
    path = write_holdout_forecast(
        pickups, spec, ModelCatalog.read(spark, data_dir), LIVE_MODEL, folder, folder
    )
    return read_predictions(spark, path)


def gap_filled_forecast(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Forecast every holdout hour with the live model, so that areas with sparse data are covered too."""
    model = ModelCatalog.read(spark, data_dir).load()
    return write_gap_filled_forecast(
        read_pickups(spark, data_dir),
        spec,
        model,
        new_scratch_folder(spark, "forecast"),
    )


def next_hour_forecast(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Run the scheduled next-hour forecast as of the end of the holdout."""
    model = ModelCatalog.read(spark, data_dir).load()
    folder = new_scratch_folder(spark, "forecast")
    return issue_next_hour_forecast(
        read_pickups(spark, data_dir), spec, model, spec.end, folder
    )


def recursive_day_ahead_forecast(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Forecast the entire first holdout day with the live model, as of the start of that day."""
    model = ModelCatalog.read(spark, data_dir).load()
    return forecast_multi_step(
        read_pickups(spark, data_dir), spec, model, HOURS_PER_DAY
    ).drop("origin", "target_norm")


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    coverage: float = 0.9,
) -> DataFrame:
    """Forecast the second half of the holdout with the live model, calibrating intervals on the first half."""
    model = ModelCatalog.read(spark, data_dir).load()
    calibration_days = (spec.end - spec.split).days // 2
    return forecast_with_intervals(
        read_pickups(spark, data_dir), spec, model, coverage, calibration_days
    )


def event_series_forecast(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = EVENTS_SPEC
) -> DataFrame:
    """Return last-value forecasts for the ``events`` table, with one series per event type."""
    events = read_source(spark, table_path(data_dir, "events"))
    return forecast_events(
        events,
        ["event_type"],
        "ts",
        LastValue(),
        spec,
        new_scratch_folder(spark, "events"),
    )
