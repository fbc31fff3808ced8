"""Detect demand surges and drops: consecutive hours in which an area's demand deviates strongly from its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions.clock import date_hour_columns
from hourcast.models.base import Forecaster
from hourcast.models.catalog import ModelCatalog
from hourcast.plans.forecasting import forecast_every_hour
from hourcast.runtime import new_scratch_folder
from hourcast.schema import AREA_COL
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, DatasetSpec

ANOMALY_THRESHOLD = 2.0


def find_anomaly_episodes(
    forecasts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Group each area's consecutive anomalous hours with the same direction into episodes.

    An hour's score is its normalised count minus its normalised forecast. It is a ``surge`` above
    ``threshold`` and a ``drop`` below ``-threshold``. Only anomalous hours are shuffled, and an area has
    at most one row per hour in the range, regardless of its traffic.
    """
    score = F.col("target_norm") - F.col("prediction_norm")
    anomaly_type = F.when(score > threshold, "surge").when(score < -threshold, "drop")
    anomalies = forecasts.withColumn("kind", anomaly_type).filter(
        F.col("kind").isNotNull()
    )
    # Gaps and islands: slot minus row number is constant across consecutive hours.
    episode_id = F.col("slot") - F.row_number().over(
        Window.partitionBy(AREA_COL, "kind").orderBy("slot")
    )
    aggregates = {
        "n_hours": F.count("*"),
        "actual_trips": F.sum("target"),
        "predicted_trips": F.sum("prediction"),
        "peak_score": F.max_by(score, F.abs(score)),
    }
    return (
        anomalies.withColumn("run", episode_id)
        .groupBy(AREA_COL, "kind", "run")
        .agg(
            F.min("slot").alias("slot"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(
            F.col(AREA_COL).alias("community_area"),
            *date_hour_columns("start_"),
            "kind",
            *aggregates,
        )
    )


def write_anomaly_episodes(
    pickups: DataFrame,
    spec: DatasetSpec,
    model: Forecaster,
    folder: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Overwrite ``<folder>/episodes`` with the hold-out episodes. Areas without stats are written to ``missing_stats``."""
    if not threshold >= 0:
        raise ValueError(f"the threshold must not be negative, got {threshold}")
    return write_parquet_table(
        find_anomaly_episodes(
            forecast_every_hour(pickups, spec, model, folder), threshold
        ),
        folder,
        "episodes",
    )


def detect_demand_anomalies(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Detect surges and drops in the hold-out period, relative to the live model's forecasts."""
    model = ModelCatalog.read(spark, data_dir).load()
    folder = new_scratch_folder(spark, "anomalies")
    return write_anomaly_episodes(
        read_pickups(spark, data_dir), spec, model, folder, threshold
    )
