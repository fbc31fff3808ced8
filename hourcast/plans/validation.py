"""Data validation: profiling, schema inference, anomalies, skew and drift. Findings never fail a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import drift, profile
from hourcast.operators.series import grid_series
from hourcast.operators.shapes import is_scorable, require_columns, shape_violations
from hourcast.operators.windows import raw_windows
from hourcast.plans.datasets import EVAL_RAW, Datasets
from hourcast.plans.examples import read_archived_raw_shards
from hourcast.runtime import materialize, new_scratch_folder, run_concurrently
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    CALENDAR_FEATURES,
    COUNTS_COL,
    RAW_FEATURES,
    RAW_SCHEMA,
    SERVING_FEATURES,
    SERVING_SCHEMA,
    TARGET_COL,
)
from hourcast.sources import shards
from hourcast.sources.artifacts import read_vocabulary, write_vocabulary
from hourcast.sources.outputs import write_parquet_table, write_json_report
from hourcast.sources.tables import deduplicate_requests, read_pickups, read_requests
from hourcast.spec import DEFAULT_SPEC, EVAL, SPLITS, TRAIN, DatasetSpec

STATISTICS_COLUMNS = (
    "feature",
    "feature_type",
    "required",
    "n_present",
    "n_missing",
    "min_length",
    "max_length",
    "n_values",
    "n_zeros",
    "mean",
    "std",
    "min_value",
    "median",
    "max_value",
)
_SCHEMALESS_STATISTICS_COLUMNS = (
    *STATISTICS_COLUMNS[:7],
    "fixed_length",
    "n_values",
    "n_invalid",
    *STATISTICS_COLUMNS[8:],
)
_SAVED_SCHEMA = {
    "feature": "string",
    "feature_type": "string",
    "required": "boolean",
    "fixed_length": "bigint",
    "min_value": "double",
    "max_value": "double",
}


def write_schema(inferred_schema: DataFrame, folder: str) -> None:
    """Write the inferred schema as JSON to ``<folder>/schema`` for validating later data."""
    write_json_report(inferred_schema.select(*_SAVED_SCHEMA), folder, "schema")


def read_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read the schema saved by ``write_schema``, with one row per feature."""
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _SAVED_SCHEMA.items()
    )
    return spark.read.json(f"{folder}/schema", schema=schema_ddl, mode="FAILFAST")


def validate_dataset(spark: SparkSession, pattern: str, folder: str) -> DataFrame:
    """Profile the raw windows in the files matching ``pattern`` and write their statistics and schema."""
    windows = spark.read.schema(RAW_SCHEMA).parquet(pattern)
    recurring_counts = profile.count_window_values(
        windows, [*CALENDAR_FEATURES, AREA_STEPS_COL], recurring=True
    )
    value_counts = recurring_counts.unionByName(
        profile.count_window_values(windows, [COUNTS_COL, AREA_COL, TARGET_COL])
    )
    statistics = write_parquet_table(
        profile.profile_features(value_counts), folder, "statistics"
    )
    write_schema(statistics, folder)
    return statistics.select(*STATISTICS_COLUMNS)


def profile_shards(
    spark: SparkSession, source: str | DataFrame, folder: str
) -> DataFrame:
    """Profile TFRecord files, given as a glob pattern or a DataFrame, without assuming a schema.

    Missing, mistyped and unexpected features therefore appear as rows. Writes ``statistics``, the
    inferred ``schema`` and ``faults``, which lists corrupt files and undecodable records.
    """
    shard_files = (
        shards.read_shard_files(spark, source) if isinstance(source, str) else source
    )
    scanned_df = materialize(shards.scan_features(shard_files))
    n_records, _ = run_concurrently(
        spark,
        shards.filter_conforming_records(scanned_df).count,
        lambda: write_parquet_table(shards.faults(scanned_df), folder, "faults"),
    )
    profile_df = profile.profile_schemaless_features(
        scanned_df.filter(F.col("outcome").isNull()), n_records
    )
    statistics = write_parquet_table(
        profile_df.select(*_SCHEMALESS_STATISTICS_COLUMNS), folder, "statistics"
    )
    write_schema(statistics, folder)
    return statistics


def write_training_schema(pickups: DataFrame, spec: DatasetSpec, folder: str) -> None:
    """Write the schema of the training windows and the vocabulary that defines the valid areas."""
    series = materialize(grid_series(pickups, [AREA_COL], spec, [TRAIN]))
    value_counts = profile.count_series_values(
        series, spec.window, spec.drop_last, SERVING_FEATURES
    )
    run_concurrently(
        pickups.sparkSession,
        lambda: write_schema(profile.infer_schema(value_counts), folder),
        lambda: write_vocabulary(series, folder),
    )


def report_anomalies(
    requests: DataFrame, window: int, schema_folder: str, folder: str
) -> DataFrame:
    """Validate requests against a saved training schema and write the findings to ``<folder>/anomalies``."""
    spark = requests.sparkSession
    schema = read_schema(spark, schema_folder)
    vocabulary = read_vocabulary(spark, schema_folder)
    anomalies = drift.find_anomalies(
        deduplicate_requests(requests), schema, vocabulary, window
    )
    return write_json_report(anomalies, folder, "anomalies")


def find_request_violations(requests: DataFrame, window: int) -> DataFrame:
    """Return one row per request, feature and violation. Only invalid requests are shuffled and inspected."""
    invalid_requests = deduplicate_requests(
        require_columns(requests, SERVING_SCHEMA).filter(~is_scorable(window))
    )
    return invalid_requests.select("request_id", F.inline(shape_violations(window)))


def count_trip_window_values(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec,
    splits: Sequence[str],
    features: Sequence[str] = RAW_FEATURES,
) -> DataFrame:
    """Return feature value counts for the raw ``trips`` windows in the given splits."""
    series = grid_series(read_pickups(spark, data_dir), [AREA_COL], spec, splits)
    return profile.count_series_values(series, spec.window, spec.drop_last, features)


def validate_holdout_dataset(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the raw hold-out windows of ``trips``, then profile the written shards."""
    folder = new_scratch_folder(spark, "validation")
    series = grid_series(read_pickups(spark, data_dir), [AREA_COL], spec, [EVAL])
    write_parquet_table(
        raw_windows(series, spec.window, spec.drop_last), folder, EVAL_RAW
    )
    return validate_dataset(spark, Datasets(spark, folder).pattern(EVAL_RAW), folder)


def profile_example_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each feature name and type found in the archived raw shards."""
    return profile_shards(
        spark,
        read_archived_raw_shards(spark, data_dir),
        new_scratch_folder(spark, "profile"),
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute a histogram with ten equal-width buckets for each feature of the raw hold-out windows."""
    return profile.compute_histograms(
        count_trip_window_values(spark, data_dir, spec, [EVAL])
    )


def feature_quantiles(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute exact deciles for each feature of the raw hold-out windows."""
    return profile.compute_quantile_edges(
        count_trip_window_values(spark, data_dir, spec, [EVAL])
    ).withColumnRenamed("quantile", "decile")


def train_holdout_skew(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Measure each feature's distribution skew between the training and hold-out windows."""
    return profile.compare_splits(
        count_trip_window_values(spark, data_dir, spec, SPLITS), TRAIN, EVAL
    )


def check_request_shapes(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_SPEC.window
) -> DataFrame:
    """Return all serving schema violations in the scoring requests."""
    return find_request_violations(read_requests(spark, data_dir), window)


def infer_request_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type, presence, length and range of each feature in the uncleaned serving traffic."""
    value_counts = profile.count_window_values(
        deduplicate_requests(read_requests(spark, data_dir)), SERVING_FEATURES
    )
    return write_json_report(
        profile.infer_schema(value_counts, SERVING_FEATURES),
        new_scratch_folder(spark, "traffic"),
        "schema",
    )


def schema_anomalies(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Detect anomalies in serving traffic against the schema and value ranges of the training windows."""
    folder = new_scratch_folder(spark, "anomalies")
    write_training_schema(read_pickups(spark, data_dir), spec, folder)
    return report_anomalies(read_requests(spark, data_dir), spec.window, folder, folder)


def serving_drift_by_day(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Measure daily drift (KS distance) of the trip counts in requests against the training data and the previous day."""
    requests = deduplicate_requests(
        read_requests(spark, data_dir).filter(is_scorable(spec.window))
    )
    request_values = requests.select(
        F.col("requested_at").cast("date").alias("date"),
        F.explode(F.col(COUNTS_COL).cast("array<double>")).alias("value"),
    )
    train_counts = count_trip_window_values(
        spark, data_dir, spec, [TRAIN], [COUNTS_COL]
    ).withColumn("value", F.col("value").cast("double"))
    daily_counts, baseline_counts = run_concurrently(
        spark,
        lambda: materialize(
            request_values.groupBy("date", "value").agg(F.count("*").alias("n"))
        ),
        lambda: materialize(train_counts),
    )
    daily_summary = daily_counts.groupBy("date").agg(
        F.expr(f"sum(n) div {spec.window} AS n_requests"),
        F.expr("sum(value * n) / sum(n) AS mean_count"),
    )
    return daily_summary.join(
        drift.compute_daily_ks_distances(daily_counts, baseline_counts), "date"
    )
