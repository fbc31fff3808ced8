"""First pipeline stage: compute and save the area vocabulary and normalization stats for downstream stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.counts import (
    count_hourly_with_vocabulary,
    has_stats,
    join_stats,
    training_stats_aggregates,
)
from hourcast.runtime import materialize, new_scratch_folder, run_concurrently
from hourcast.schema import AREA_COL
from hourcast.sources.artifacts import (
    read_stats,
    read_vocabulary,
    write_stats,
    write_vocabulary,
)
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, TRAIN, DatasetSpec


def write_metadata(pickups: DataFrame, spec: DatasetSpec, folder: str) -> None:
    """Overwrite the vocabulary and stats files in ``folder`` using a single scan of ``pickups``."""
    counts = count_hourly_with_vocabulary(pickups, [AREA_COL], spec.hours(TRAIN))
    area_stats = materialize(
        counts.groupBy(AREA_COL).agg(*training_stats_aggregates(spec))
    )
    run_concurrently(
        pickups.sparkSession,
        lambda: write_vocabulary(area_stats, folder),
        lambda: write_stats(area_stats.filter(has_stats()), folder),
    )


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read every area in the saved vocabulary with its stats, which are null if none were saved."""
    area_stats = join_stats(
        read_vocabulary(spark, folder), read_stats(spark, folder), [AREA_COL]
    )
    return area_stats.withColumnRenamed(AREA_COL, "community_area")


def build_area_metadata(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the vocabulary and stats for ``trips``, then read them back as one DataFrame."""
    folder = new_scratch_folder(spark, "metadata")
    write_metadata(read_pickups(spark, data_dir), spec, folder)
    return read_metadata(spark, folder)
