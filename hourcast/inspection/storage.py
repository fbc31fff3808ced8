"""Queries for inspecting storage formats. Each one round-trips an artifact or prepares it for serialization."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.inspection.counting import distinct_keys, znorm_stats
from hourcast.models.catalog import LIVE_MODEL
from hourcast.operators.metrics import compute_metrics
from hourcast.operators.series import build_full_panel
from hourcast.plans.datasets import DATASET_NAMES, build_dataset_windows, write_datasets
from hourcast.plans.evaluation import deduplicate_forecasts
from hourcast.plans.publishing import create_live_registry, load_or_fit_transform
from hourcast.runtime import materialize, new_scratch_folder, task_count
from hourcast.schema import AREA_COL, ENCODED_SCHEMA, TARGET_COL, WINDOW_KEY
from hourcast.sources import artifacts, outputs, shards
from hourcast.sources.tables import read_pickups, read_table
from hourcast.spec import DEFAULT_SPEC, EVAL, DatasetSpec


def collect_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary as the sorted list of strings stored in the vocabulary file."""
    return artifacts.collect_vocabulary_list(
        materialize(distinct_keys(spark, data_dir))
    )


def vocabulary_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary to a text file and read it back."""
    output_dir = new_scratch_folder(spark, "vocabulary")
    artifacts.write_vocabulary(materialize(distinct_keys(spark, data_dir)), output_dir)
    return artifacts.read_vocabulary(spark, output_dir)


def pack_stats(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the normalization stats as the three parallel lists stored in the stats file."""
    return artifacts.collect_stats_lists(
        materialize(znorm_stats(spark, data_dir, spec))
    )


def unpack_stats(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Unpack the parallel lists into one row per area, going through the stats file so no task holds a full list."""
    return stats_json_roundtrip(spark, data_dir, spec)


def stats_json_roundtrip(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the normalization stats to a JSON file and read them back."""
    output_dir = new_scratch_folder(spark, "stats")
    artifacts.write_stats(materialize(znorm_stats(spark, data_dir, spec)), output_dir)
    return artifacts.read_stats(spark, output_dir)


def transform_roundtrip(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the stats and window size of a saved and reloaded transform."""
    transform = load_or_fit_transform(spark, data_dir, spec)
    return transform.stats.withColumn(
        "window_size", F.lit(transform.window).cast("long")
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish and reload the live model, then return the stats and embedding of each area that has stats."""
    bundle = create_live_registry(spark, data_dir, spec).load(LIVE_MODEL)
    return bundle.model.with_embedding(bundle.transform.stats)


def export_examples(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the three Parquet datasets as shuffled shards and read back the key and target of every window."""
    panel = build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec)
    datasets = write_datasets(
        panel, spec, new_scratch_folder(spark, "datasets"), shards=task_count(spark)
    )
    dataset_dfs = (
        datasets.read(name).select(
            F.lit(name).alias("dataset"), *WINDOW_KEY, TARGET_COL
        )
        for name in DATASET_NAMES
    )
    return reduce(DataFrame.unionByName, dataset_dfs)


def scan_examples(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the encoded holdout set to TFRecord shards and read it as a trainer would: by file pattern, with a fixed schema."""
    windows_df = build_dataset_windows(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec, EVAL
    )
    output_dir = shards.write_shards(
        windows_df.select(*ENCODED_SCHEMA.names),
        new_scratch_folder(spark, "shards"),
        EVAL,
    )
    shard_files = shards.read_shard_files(spark, output_dir, shards.shard_pattern(EVAL))
    records_df = shards.scan_shards(shard_files, spec.window, ENCODED_SCHEMA)
    return shards.filter_conforming_records(records_df).select(*ENCODED_SCHEMA.names)


def predictions_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged predictions to CSV and read them back."""
    predictions_df = read_table(spark, data_dir, "forecast_log").select(
        *outputs.PREDICTION_TYPES
    )
    return outputs.read_predictions(
        spark,
        outputs.write_predictions(predictions_df, new_scratch_folder(spark, "csv")),
    )


def metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged run's metrics to JSON and read them back as one row per metric."""
    metrics_df = compute_metrics(
        deduplicate_forecasts(read_table(spark, data_dir, "forecast_log")), ["run_id"]
    )
    documents_df = outputs.write_metrics(
        metrics_df, new_scratch_folder(spark, "metrics"), ["run_id"]
    )
    return documents_df.select("run_id", F.inline("metrics"))
