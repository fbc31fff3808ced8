"""Training from transformed TFRecord shards from any producer, without rereading the raw trips."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.models.recurrent import RecurrentModel
from hourcast.models.training import TrainingOptions
from hourcast.models.zoo import get_model_kind
from hourcast.operators.features import FeatureTransform
from hourcast.plans.examples import KEYED_SCHEMA, export_shards
from hourcast.plans.training import (
    SCORES_SCHEMA,
    holdout_scores,
    train_and_export,
    run_or_empty_if_untrained,
)
from hourcast.runtime import create_empty_df, new_scratch_folder, run_concurrently
from hourcast.schema import AREA_COL, AREA_STEPS_COL, ENCODED_SCHEMA
from hourcast.sources import files, shards
from hourcast.sources.artifacts import read_vocabulary
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, SPLITS, TRAIN, DatasetSpec


def train_on_shards(
    spark: SparkSession,
    train_pattern: str,
    eval_pattern: str,
    artifacts_folder: str,
    folder: str,
    window: int = DEFAULT_SPEC.window,
    model_name: str = RecurrentModel.name,
    options: TrainingOptions = TrainingOptions(),
) -> str:
    """Train on the files matching ``train_pattern`` and return the export folder.

    ``artifacts_folder`` contains the vocabulary, which sets the embedding table size, and the transform
    that produced the shards, which is exported but not reapplied. Hold-out records also include their
    window key. A corrupt or malformed record fails the job before training starts, and nothing is exported
    if there are no training records. The training record count is written to ``records.json`` in the export folder.
    """
    get_model_kind(model_name)
    transform = FeatureTransform.load(artifacts_folder, spark)
    if window != transform.window:
        raise ValueError(
            f"the saved transform is for windows of {transform.window} hours, not {window}"
        )
    (train_df, n_records), (holdout_df, _), n_areas = run_concurrently(
        spark,
        lambda: _decode_shards(
            spark, train_pattern, window, ENCODED_SCHEMA, folder, TRAIN
        ),
        lambda: _decode_shards(spark, eval_pattern, window, KEYED_SCHEMA, folder, EVAL),
        read_vocabulary(spark, artifacts_folder).count,
    )
    export_folder = train_and_export(
        train_df.withColumn(AREA_COL, F.element_at(AREA_STEPS_COL, -1)),
        holdout_df.withColumn(
            "target_date", F.date_from_unix_date(F.col("target_date").cast("int"))
        ),
        transform,
        folder,
        model_name,
        replace(options, vocabulary_size=n_areas or None),
    )
    files.write_json(spark, f"{export_folder}/records.json", {TRAIN: n_records})
    return export_folder


def _decode_shards(
    spark: SparkSession,
    pattern: str,
    window: int,
    schema: StructType,
    folder: str,
    split: str,
) -> tuple[DataFrame, int]:
    """Decode and validate the matching files once into a Parquet table, and return the records and their count."""
    if not files.glob_exists(spark, pattern):
        return create_empty_df(spark, schema), 0
    scanned_df = shards.scan_shards_packed(
        shards.read_shard_files(spark, pattern), window, schema
    )
    decoded_df = write_parquet_table(scanned_df, f"{folder}/decoded", split)
    if fault := shards.faults(decoded_df).first():
        record_prefix = (
            "" if fault.record_index is None else f"record {fault.record_index} of "
        )
        raise ValueError(
            f"{record_prefix}{fault.file_path} cannot be used: {fault.reason}"
        )
    valid_records = shards.filter_conforming_records(decoded_df)
    return (
        shards.unpack_list_features(valid_records, window, schema),
        valid_records.count(),
    )


def train_from_shards(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Export the ``trips`` datasets as shards, train on only those shards, and return the hold-out scores."""
    folder = new_scratch_folder(spark, "shards")
    shard_folders = export_shards(read_pickups(spark, data_dir), spec, folder, SPLITS)

    def train_and_score() -> DataFrame:
        patterns = (
            f"{shard_folders[split]}/{shards.shard_pattern(split)}" for split in SPLITS
        )
        export_folder = train_on_shards(
            spark, *patterns, folder, f"{folder}/training", spec.window, options=options
        )
        n_records = files.read_json(spark, f"{export_folder}/records.json")[TRAIN]
        return holdout_scores(spark, export_folder).withColumn(
            "n_train_records", F.lit(n_records).cast("long")
        )

    return run_or_empty_if_untrained(
        spark, train_and_score, f"{SCORES_SCHEMA}, n_train_records bigint"
    )
