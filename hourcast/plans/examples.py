"""Export and import windows as TFRecord shards for external trainers, and validate archived shards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hourcast.functions.scaling import is_finite
from hourcast.operators.counts import has_stats
from hourcast.operators.features import FeatureScaler, FeatureTransform
from hourcast.operators.series import build_full_panel
from hourcast.plans.datasets import (
    DATASET_NAMES,
    EVAL_RAW,
    get_dataset_schema,
    build_dataset_windows,
)
from hourcast.runtime import materialize, new_scratch_folder, run_concurrently
from hourcast.schema import (
    AREA_COL,
    CHANNELS,
    ENCODED_SCHEMA,
    RAW_SCHEMA,
    TARGET_COL,
    WINDOW_KEY,
)
from hourcast.sources import shards
from hourcast.sources.artifacts import write_vocabulary
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import read_pickups, read_table
from hourcast.spec import DEFAULT_SPEC, EVAL, DatasetSpec

RAW_SHARD_PATTERN = shards.shard_pattern(EVAL_RAW)

# Transformed hold-out records also include the window key. The date is stored as days since 1970-01-01.
KEYED_SCHEMA = StructType(
    [*ENCODED_SCHEMA, *(StructField(name, LongType()) for name in WINDOW_KEY)]
)


def export_shards(
    pickups: DataFrame,
    spec: DatasetSpec,
    folder: str,
    names: Sequence[str] = DATASET_NAMES,
) -> dict[str, str]:
    """Write datasets as TFRecord shards along with their transform and vocabulary; return each dataset's folder."""
    panel = materialize(build_full_panel(pickups, [AREA_COL], spec))

    def export_dataset(name: str) -> str:
        windows = build_dataset_windows(panel, spec, name).withColumn(
            "target_date", F.unix_date("target_date")
        )
        feature_cols = (
            KEYED_SCHEMA if name == EVAL else get_dataset_schema(name)
        ).names
        return shards.write_shards(windows.select(*feature_cols), folder, name)

    results = run_concurrently(
        pickups.sparkSession,
        *(partial(export_dataset, name) for name in names),
        lambda: FeatureTransform(panel.filter(has_stats()), spec.window).save(folder),
        lambda: write_vocabulary(panel, folder),
    )
    return dict(zip(names, results))


def import_shards(shard_files: DataFrame, window: int, folder: str) -> DataFrame:
    """Return the schema-conforming raw windows in ``shard_files`` and write all errors to ``<folder>/quarantine``."""
    scanned_records = write_parquet_table(
        shards.scan_shards(shard_files, window), folder, "records"
    )
    write_parquet_table(shards.faults(scanned_records), folder, "quarantine")
    return shards.filter_conforming_records(scanned_records)


def audit_shards(
    shard_files: DataFrame, transform_folder: str, folder: str
) -> DataFrame:
    """Compute per-area NaN counts and target statistics for the transformed examples.

    Every input feature containing a NaN is listed by file and record in ``<folder>/nan_inputs``.
    """
    transform = FeatureTransform.load(transform_folder, shard_files.sparkSession)
    examples = transform.transform(
        shards.filter_conforming_records(
            shards.scan_shards(shard_files, transform.window)
        )
    )
    nan_counts_sql = ", ".join(
        f"named_struct('feature', '{name}', 'n_nans', size(filter({name}, x -> isnan(x))))"
        for name in CHANNELS
    )
    findings = F.expr(
        f"filter(array({nan_counts_sql}), found -> found.n_nans > 0)"
    ).alias("findings")
    audited = materialize(
        examples.select("file_path", "record_index", AREA_COL, TARGET_COL, findings)
    )
    write_parquet_table(
        audited.select("file_path", "record_index", F.inline("findings")),
        folder,
        "nan_inputs",
    )

    finite_target = F.when(is_finite(F.col(TARGET_COL)), F.col(TARGET_COL))
    return audited.groupBy(AREA_COL).agg(
        F.count("*").alias("n_examples"),
        F.count_if(F.size("findings") > 0).alias("n_nan_examples"),
        F.sum(F.expr("aggregate(findings.n_nans, 0L, (sum, n) -> sum + n)")).alias(
            "n_nan_values"
        ),
        F.count_if(F.isnan(TARGET_COL)).alias("n_nan_targets"),
        F.min(finite_target).alias("min_target"),
        F.avg(finite_target).alias("mean_target"),
        F.max(finite_target).alias("max_target"),
    )


def read_archived_raw_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in the ``example_shards`` table that match the raw hold-out shard pattern."""
    return shards.filter_files_by_pattern(
        read_table(spark, data_dir, "example_shards"), RAW_SHARD_PATTERN
    )


def export_example_shards(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Export the datasets built from ``trips`` as shards, then read back and return the raw hold-out set."""
    folders = export_shards(
        read_pickups(spark, data_dir), spec, new_scratch_folder(spark, "shards")
    )
    shard_files = shards.read_shard_files(spark, folders[EVAL_RAW], RAW_SHARD_PATTERN)
    return shards.filter_conforming_records(
        shards.scan_shards(shard_files, spec.window)
    ).select(*RAW_SCHEMA.names)


def read_example_shards(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_SPEC.window
) -> DataFrame:
    """Return the readable archived raw windows with their file path and record index."""
    return import_shards(
        read_archived_raw_shards(spark, data_dir),
        window,
        new_scratch_folder(spark, "import"),
    )


def verify_example_shards(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_SPEC.window
) -> DataFrame:
    """Report the status and usable record count of each archived file."""
    return shards.summarize_files(
        shards.scan_shards(read_table(spark, data_dir, "example_shards"), window)
    )


def audit_examples(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Audit the archived examples using the transform fitted on ``trips``."""
    folder = new_scratch_folder(spark, "audit")
    FeatureScaler(spec).fit(read_pickups(spark, data_dir)).save(folder)
    return audit_shards(read_archived_raw_shards(spark, data_dir), folder, folder)
