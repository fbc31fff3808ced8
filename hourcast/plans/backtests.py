"""Backtests that compare models, baselines, split dates, window sizes and horizons. Each scans the trips once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models import baselines
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.recurrent import VERSION_COL
from hourcast.operators.counts import count_hourly, has_stats, stats_aggregates
from hourcast.operators.metrics import summarize_errors
from hourcast.operators.series import (
    build_zero_filled_series,
    build_holdout_series,
    build_observed_series_between,
    build_observed_series,
    build_panel,
    build_panel_with_stats,
    skip_steps,
)
from hourcast.plans.forecasting import forecast_multi_step
from hourcast.runtime import materialize
from hourcast.schema import AREA_COL
from hourcast.sources.tables import DROPOFF_AREA, PICKUP_AREA, read_pickups
from hourcast.spec import (
    DEFAULT_SPEC,
    EVAL,
    HOURS_PER_DAY,
    DatasetSpec,
    HourRange,
    to_naive_utc,
    datetime_to_slot,
)

FORECAST_ORIGINS = (date(2019, 4, 7), date(2019, 4, 14), date(2019, 4, 21))

_HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def _load_holdout_series_with_stats(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec,
    keys: Sequence[str] = (AREA_COL,),
) -> DataFrame:
    return build_holdout_series(read_pickups(spark, data_dir), keys, spec).filter(
        has_stats()
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank all stored model versions by their error on the same hold-out hours, best first."""
    catalog = ModelCatalog.read(spark, data_dir)
    versions = catalog.history()
    live_ids = [
        version.version_id for version in versions if version.model_name == LIVE_MODEL
    ][-1:]
    version_ids = F.lit([version.version_id for version in versions]).cast(
        "array<bigint>"
    )
    series = _load_holdout_series_with_stats(spark, data_dir, spec).withColumn(
        VERSION_COL, F.explode(version_ids)
    )
    errors = summarize_errors(
        catalog.version_set(versions).forecast(series, spec.window, spec.drop_last),
        VERSION_COL,
    )

    # collect_list is safe: it holds one element per version, and the catalog validates the version count.
    # Round the sort key so that identical models tie, since the last digits depend on summation order.
    entry = F.struct(F.round("mse_norm", 12), *errors.columns)
    ranking = errors.agg(F.sort_array(F.collect_list(entry)).alias("all"))
    return ranking.select(F.posexplode("all").alias("position", "entry")).select(
        *(f"entry.{name}" for name in errors.columns),
        (F.col("position") + 1).cast("long").alias("place"),
        F.col(f"entry.{VERSION_COL}").isin(live_ids).alias("is_live"),
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the errors of four naive baselines on the same hold-out hours used to evaluate the model."""
    hours = spec.hours(EVAL).widened(before=_HOURS_PER_WEEK)
    panel = build_panel_with_stats(
        read_pickups(spark, data_dir), [AREA_COL], spec, hours
    ).filter(has_stats())
    with_history = build_zero_filled_series(
        panel.withColumn("kept", F.col("cells")), hours
    ).withColumnsRenamed({"counts": "history", "kept": "cells"})
    methods = {
        "last_value": baselines.LastValue(),
        "yesterday": baselines.SeasonalNaive(HOURS_PER_DAY, hours.first),
        "last_week": baselines.SeasonalNaive(_HOURS_PER_WEEK, hours.first),
        "training_mean": baselines.TrainingMean(),
    }
    series = build_observed_series(with_history, spec.hours(EVAL))
    return summarize_errors(
        baselines.forecast_baselines(series, methods, spec.window, spec.drop_last),
        "method",
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    origins: Sequence[date] = FORECAST_ORIGINS,
) -> DataFrame:
    """Compute per-area errors for each forecast origin, using the stats and model version as of that date.

    Each origin starts a hold-out period of the same length as the one in ``spec``. Origins that
    predate the first model version produce no rows.
    """
    catalog = ModelCatalog.read(spark, data_dir)
    holdout_length = len(spec.hours(EVAL))
    history = catalog.history(LIVE_MODEL)
    version_by_origin = {
        origin: version
        for origin in origins
        for version in history
        if version.created_at < to_naive_utc(origin)
    }
    folds = [
        F.struct(
            F.lit(origin).alias("origin"),
            F.lit(
                version_by_origin[origin].version_id
                if origin in version_by_origin
                else None
            )
            .cast("long")
            .alias(VERSION_COL),
            F.lit(datetime_to_slot(origin)).alias("first_slot"),
            F.lit(datetime_to_slot(origin) + holdout_length).alias("end_slot"),
            *stats_aggregates(
                HourRange.between(spec.start, origin), spec.stats_include_empty
            ),
        )
        for origin in origins
    ]
    hours = HourRange.between(spec.start, max(origins)).widened(after=holdout_length)
    counts = count_hourly(read_pickups(spark, data_dir), [AREA_COL], hours)
    panel = build_panel(
        counts, [AREA_COL], hours, F.array(*folds).alias("folds")
    ).select(AREA_COL, "cells", F.inline("folds"))
    series = build_observed_series_between(
        panel.filter(has_stats() & F.col(VERSION_COL).isNotNull()),
        "first_slot",
        "end_slot",
    )
    forecasts = catalog.version_set(list(version_by_origin.values())).forecast(
        series, spec.window, spec.drop_last
    )
    return summarize_errors(
        forecasts, "origin", F.col(AREA_COL).alias("community_area"), VERSION_COL
    )


def window_size_sweep(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    sizes: Sequence[int] = (6, 12, 24),
) -> DataFrame:
    """Compute the live model's error on the same target hours for each input window size."""
    model = ModelCatalog.read(spark, data_dir).load()
    series = materialize(_load_holdout_series_with_stats(spark, data_dir, spec))
    forecasts = (
        model.forecast(
            skip_steps(series, max(sizes) - size), size, spec.drop_last
        ).withColumn("window_size", F.lit(size).cast("long"))
        for size in sizes
    )
    return summarize_errors(reduce(DataFrame.unionByName, forecasts), "window_size")


def horizon_backtest(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the live model's error by horizon, forecasting each hold-out day from the start of that day."""
    model = ModelCatalog.read(spark, data_dir).load()
    holdout_days = (spec.end - spec.split).days
    return summarize_errors(
        forecast_multi_step(
            read_pickups(spark, data_dir), spec, model, HOURS_PER_DAY, holdout_days
        ),
        "horizon",
    )


def route_series_backtest(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    window: int = 6,
) -> DataFrame:
    """Compute the moving-average forecast error for each observed pair of pickup and drop-off areas."""
    route_keys = (PICKUP_AREA, DROPOFF_AREA)
    forecasts = baselines.MovingAverage().forecast(
        _load_holdout_series_with_stats(spark, data_dir, spec, route_keys),
        window,
        spec.drop_last,
    )
    return summarize_errors(forecasts, *route_keys, "mean", "std")
