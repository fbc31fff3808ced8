"""Track training and evaluation loss during training, so overfitting is visible before the run ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.packing import PackedWindows, packed_windows
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.training import TrainingOptions, train_recurrent
from hourcast.operators.features import FeatureTransform
from hourcast.operators.metrics import summarize_loss
from hourcast.plans.training import (
    SCORES_SCHEMA,
    export_model,
    require_training_windows,
    prepare_datasets,
    run_or_empty_if_untrained,
)
from hourcast.runtime import new_scratch_folder, run_concurrently
from hourcast.sources import files
from hourcast.sources.outputs import write_parquet_table
from hourcast.spec import DEFAULT_SPEC, EVAL, TRAIN, DatasetSpec

_HISTORY_SCHEMA = "step bigint, epoch bigint, train_loss double, eval_loss double"


def train_with_evaluation(
    train_df: DataFrame,
    holdout_df: DataFrame,
    transform: FeatureTransform,
    folder: str,
    options: TrainingOptions = TrainingOptions(),
) -> str:
    """Train and export the recurrent model, evaluating it at the start and at every checkpoint.

    Each evaluation is written to a file named after its step before training continues, so a
    resumed run neither skips nor repeats one. Evaluation never modifies the model and uses
    packed windows, so neither dataset is rescanned. Returns the export folder.
    """
    spark = train_df.sparkSession

    def compute_holdout_loss(model: RecurrentModel, epoch: int | None) -> float | None:
        if epoch is None:
            return holdout_windows.loss(model)
        return (
            summarize_loss(
                write_parquet_table(
                    holdout_windows.scores(model), f"{folder}/scores", f"epoch={epoch}"
                )
            )
            .first()
            .mse_norm
        )

    def evaluate_checkpoint(
        model: RecurrentModel,
        step: int,
        epoch: int | None,
        train_windows: PackedWindows,
    ) -> None:
        def compute_losses() -> dict:
            train_loss, eval_loss = run_concurrently(
                spark,
                lambda: train_windows.loss(model),
                lambda: compute_holdout_loss(model, epoch),
            )
            return {
                "step": step,
                "epoch": epoch,
                "train_loss": train_loss,
                "eval_loss": eval_loss,
            }

        files.load_or_compute_json(
            spark, f"{folder}/losses/step-{step}.json", compute_losses
        )

    require_training_windows(train_df)
    with packed_windows(holdout_df, options.shard_count) as holdout_windows:
        model, checkpoint = train_recurrent(
            train_df, options, f"{folder}/checkpoint", evaluate_checkpoint
        )
    return export_model(model, checkpoint.losses, holdout_df, transform, folder)


def read_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the losses recorded so far, even while the job is running.

    Losses are computed over all windows with dropout disabled. ``epoch`` is the number of
    completed epochs, or null for a mid-epoch checkpoint.
    """
    return spark.read.json(f"{folder}/losses", schema=_HISTORY_SCHEMA, mode="FAILFAST")


def read_scores_by_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores for every holdout window after each completed epoch, joined with that epoch's losses."""
    scores = spark.read.schema(f"{SCORES_SCHEMA}, epoch bigint").parquet(
        f"{folder}/scores"
    )
    epoch_losses = (
        read_loss_history(spark, folder).filter(F.col("epoch").isNotNull()).drop("step")
    )
    return scores.join(F.broadcast(epoch_losses), "epoch")


def evaluate_during_training(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train on ``trips`` and return the holdout scores and both losses before training and after each epoch."""
    folder = new_scratch_folder(spark, "learning-curve")
    datasets = prepare_datasets(spark, data_dir, spec, folder)

    def train_and_read_scores() -> DataFrame:
        train_with_evaluation(
            datasets.read(TRAIN),
            datasets.read(EVAL),
            datasets.transform,
            folder,
            options,
        )
        return read_scores_by_epoch(spark, folder)

    return run_or_empty_if_untrained(
        spark,
        train_and_read_scores,
        f"epoch bigint, {SCORES_SCHEMA}, train_loss double, eval_loss double",
    )
