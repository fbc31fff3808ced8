"""Training jobs: train from scratch, resume from a checkpoint, fine-tune the live model and fit linear models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.base import LearnedModel
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.fine_tuning import fine_tune
from hourcast.models.linear import LinearModel, fit_linear_per_area
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.registry import ModelRegistry
from hourcast.models.training import TrainingOptions, train_recurrent
from hourcast.models.zoo import get_model_kind
from hourcast.operators.counts import has_stats
from hourcast.operators.features import (
    FeatureTransform,
    encode_series,
    build_encoded_windows,
)
from hourcast.operators.metrics import summarize_loss
from hourcast.operators.series import build_full_panel, build_split_series
from hourcast.plans.datasets import Datasets, build_dataset_windows, write_datasets
from hourcast.plans.publishing import publish_versions
from hourcast.runtime import (
    materialize,
    create_empty_df,
    new_scratch_folder,
    create_small_df,
    run_concurrently,
)
from hourcast.schema import AREA_COL, TARGET_COL, WINDOW_KEY
from hourcast.sources import files
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, SPLITS, TRAIN, DatasetSpec

SCORES_SCHEMA = f"{AREA_COL} bigint, target_date date, target_hour bigint, target_norm double, prediction_norm double"

_SCORES_TABLE = "holdout_scores"


class NoTrainingWindowsError(ValueError):
    """Raised when the training set is empty, so that an untrained model is never exported or served."""


def require_training_windows(train_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        raise NoTrainingWindowsError(
            "there are no training windows: the source is empty, or the window exceeds the range"
        )
    return train_df


def run_or_empty_if_untrained(
    spark: SparkSession, job: Callable[[], DataFrame], schema: str = SCORES_SCHEMA
) -> DataFrame:
    """Run a training job and return its result, or an empty DataFrame if there are no training windows."""
    try:
        return job()
    except NoTrainingWindowsError:
        return create_empty_df(spark, schema)


def score_dataset(model: LearnedModel, windows: DataFrame, window: int) -> DataFrame:
    """Return the normalised target and prediction for each encoded window."""
    return model.score_windows(windows, window).select(
        *WINDOW_KEY,
        F.col(TARGET_COL).cast("double").alias("target_norm"),
        "prediction_norm",
    )


def train_and_export(
    train_df: DataFrame,
    holdout_df: DataFrame,
    transform: FeatureTransform,
    folder: str,
    model_name: str = RecurrentModel.name,
    options: TrainingOptions = TrainingOptions(),
) -> str:
    """Train and export the named model. Raises ``NoTrainingWindowsError`` if ``train_df`` is empty."""
    train_fn = get_model_kind(model_name).train
    model, losses = train_fn(
        require_training_windows(train_df),
        transform.window,
        options,
        f"{folder}/checkpoint",
    )
    return export_model(model, losses, holdout_df, transform, folder)


def export_model(
    model: LearnedModel,
    training_losses: list[float],
    holdout_df: DataFrame,
    transform: FeatureTransform,
    folder: str,
) -> str:
    """Export a model with its transform and return the export folder.

    The exported model is then reloaded and evaluated on the hold-out set. Its scores and losses
    are written to ``holdout_scores`` and ``losses.json`` in the export folder.
    """
    spark = holdout_df.sparkSession
    export_folder = Bundle(model, transform).export(f"{folder}/export")
    scores = write_parquet_table(
        score_dataset(
            Bundle.load(spark, export_folder).model, holdout_df, transform.window
        ),
        export_folder,
        _SCORES_TABLE,
    )
    losses = {
        "training": training_losses,
        "holdout": summarize_loss(scores).first().mse_norm,
    }
    files.write_json(spark, f"{export_folder}/losses.json", losses)
    return export_folder


def train_model(
    datasets: Datasets,
    folder: str,
    model_name: str = RecurrentModel.name,
    options: TrainingOptions = TrainingOptions(),
    train_pattern: str | None = None,
    eval_pattern: str | None = None,
) -> str:
    """Run ``train_and_export`` on saved datasets, optionally limited to the shards matching the patterns."""
    train_df = datasets.read(TRAIN, train_pattern)
    holdout_df = datasets.read(EVAL, eval_pattern)
    return train_and_export(
        train_df, holdout_df, datasets.transform, folder, model_name, options
    )


def holdout_scores(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the hold-out scores that ``train_and_export`` wrote to the export folder."""
    return spark.read.parquet(f"{export_folder}/{_SCORES_TABLE}")


def fine_tune_default_version(
    panel: DataFrame,
    spec: DatasetSpec,
    registry: ModelRegistry,
    model_name: str,
    steps: int,
    folder: str,
) -> DataFrame:
    """Fine-tune a model's default version on ``panel`` and publish the result as a new version.

    Returns the training and hold-out loss at each step. A rerun with the same ``folder``
    resumes from its checkpoint and does not publish a duplicate version.
    """
    spark = panel.sparkSession
    version_ids = files.load_or_compute_json(
        spark,
        f"{folder}/versions.json",
        lambda: {
            "origin": registry.default_version(model_name),
            "result": registry.reserve_id(model_name),
        },
    )
    base_bundle = registry.load(model_name, version_ids["origin"])
    series = build_split_series(base_bundle.transform.with_stats(panel), spec)
    model, history = fine_tune(
        base_bundle.model, series, folder, steps, spec.window, spec.drop_last
    )
    if history:
        registry.publish(
            Bundle(model, base_bundle.transform), model_name, version_ids["result"]
        )
    return create_small_df(
        spark, history, "step bigint, train_loss double, eval_loss double"
    )


def prepare_datasets(
    spark: SparkSession, data_dir: str, spec: DatasetSpec, folder: str
) -> Datasets:
    """Build the training and hold-out windows from ``trips`` and write them to ``folder``."""
    return write_datasets(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec),
        spec,
        folder,
        SPLITS,
    )


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train the recurrent model on all areas and return the exported model's hold-out scores."""
    folder = new_scratch_folder(spark, "training")
    datasets = prepare_datasets(spark, data_dir, spec, folder)
    return run_or_empty_if_untrained(
        spark,
        lambda: holdout_scores(spark, train_model(datasets, folder, options=options)),
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    options: TrainingOptions = TrainingOptions(epochs=2),
) -> DataFrame:
    """Return hold-out scores for a run stopped after one epoch, the resumed run and an uninterrupted run."""
    folder = new_scratch_folder(spark, "resume")
    datasets = prepare_datasets(spark, data_dir, spec, folder)

    def train_and_score(
        checkpoint_name: str, epochs: int, prediction_col: str
    ) -> DataFrame:
        model, _ = train_recurrent(
            datasets.read(TRAIN),
            replace(options, epochs=epochs),
            f"{folder}/{checkpoint_name}",
        )
        scores = score_dataset(model, datasets.read(EVAL), spec.window)
        return write_parquet_table(
            scores.withColumnRenamed("prediction_norm", prediction_col),
            folder,
            prediction_col,
        )

    (stopped_scores, resumed_scores), uninterrupted_scores = run_concurrently(
        spark,
        lambda: (
            train_and_score("stopped", 1, "prediction_at_stop"),
            train_and_score("stopped", options.epochs, "prediction_resumed"),
        ),
        lambda: train_and_score("unbroken", options.epochs, "prediction_straight"),
    )
    join_keys = list(WINDOW_KEY)
    return stopped_scores.join(resumed_scores.drop("target_norm"), join_keys).join(
        uninterrupted_scores.drop("target_norm"), join_keys
    )


def fine_tune_live_model(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    steps: int = 10,
) -> DataFrame:
    """Fine-tune the live model on all training windows and return the training and hold-out loss per step."""
    panel = materialize(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec)
    )
    catalog = ModelCatalog.read(spark, data_dir)
    folder = new_scratch_folder(spark, "fine-tuning")
    registry = ModelRegistry(spark, f"{folder}/registry")
    transform = FeatureTransform(panel.filter(has_stats()), spec.window)
    publish_versions(catalog, [catalog.default_version()], transform, registry)
    return fine_tune_default_version(panel, spec, registry, LIVE_MODEL, steps, folder)


def linear_forecaster(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit a global linear model and return its hold-out scores. Fitting takes one pass, so windows are not persisted."""
    panel = materialize(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec)
    )
    train_df, holdout_df = (
        build_dataset_windows(panel, spec, split) for split in SPLITS
    )
    transform = FeatureTransform(panel.filter(has_stats()), spec.window)
    folder = new_scratch_folder(spark, "linear")
    return run_or_empty_if_untrained(
        spark,
        lambda: holdout_scores(
            spark,
            train_and_export(train_df, holdout_df, transform, folder, LinearModel.name),
        ),
    )


def per_area_forecasters(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit one linear model per area and write the models to a table with their training and hold-out errors."""
    series = build_split_series(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec
    )
    models = fit_linear_per_area(
        build_encoded_windows(encode_series(series), spec.window, spec.drop_last)
    )
    return write_parquet_table(
        models.withColumnRenamed(AREA_COL, "community_area"),
        new_scratch_folder(spark, "local-models"),
        "models",
    )
