"""End-to-end workflow, from raw trips to a published model and its evaluated forecasts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL
from hourcast.models.recurrent import SCORING_BATCH_SIZE, RecurrentModel
from hourcast.models.registry import ModelRegistry
from hourcast.models.training import TrainingOptions
from hourcast.models.zoo import get_model_kind
from hourcast.plans.datasets import EVAL_RAW, Datasets, build_datasets
from hourcast.plans.evaluation import evaluate_predictions, write_forecast_series
from hourcast.plans.forecasting import write_holdout_forecast
from hourcast.plans.metadata import write_metadata
from hourcast.plans.training import train_model, run_or_empty_if_untrained
from hourcast.plans.validation import validate_dataset
from hourcast.runtime import new_scratch_folder, run_concurrently
from hourcast.sources import files
from hourcast.sources.outputs import PREDICTION_TYPES, read_predictions
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, DatasetSpec


def run_workflow(
    pickups: DataFrame,
    spec: DatasetSpec,
    run_folder: str,
    registry_folder: str,
    model_name: str = RecurrentModel.name,
    options: TrainingOptions = TrainingOptions(),
    scoring_batch: int = SCORING_BATCH_SIZE,
    published_name: str = LIVE_MODEL,
) -> DataFrame:
    """Run each stage on the persisted outputs of its upstream stages and return the predictions.

    Artifacts and per-stage completion markers are written to ``run_folder``. Rerunning with the same
    folder skips completed stages. If there are no training windows, ``NoTrainingWindowsError`` is
    raised and the registry is left unchanged.
    """
    get_model_kind(model_name)
    if scoring_batch < 1:
        raise ValueError(f"scoring batch size must be at least 1, got {scoring_batch}")
    spark = pickups.sparkSession
    parameters = {
        "spec": asdict(spec),
        "options": asdict(options),
        "model": model_name,
        "name": published_name,
    }
    files.record_or_validate_parameters(spark, run_folder, parameters)
    registry = ModelRegistry(spark, registry_folder)

    def run_stage(name: str, stage_fn: Callable[[str], object]) -> str:
        """Run ``stage_fn`` in the stage's folder unless already complete, and return its output path."""
        folder = f"{run_folder}/{name}"
        marker_path = f"{run_folder}/finished/{name}.json"
        if not files.exists(spark, marker_path):
            output = stage_fn(folder)
            files.write_json(
                spark,
                marker_path,
                {"output": output if isinstance(output, str) else folder},
            )
        return files.read_json(spark, marker_path)["output"]

    def publish_model(folder: str) -> None:
        # Persist the version ID first so that a retry does not publish a duplicate version.
        version = files.load_or_compute_json(
            spark, f"{folder}/version.json", lambda: registry.reserve_id(published_name)
        )
        registry.publish(Bundle.load(spark, export_path), published_name, version)

    metadata_path = run_stage(
        "metadata", lambda folder: write_metadata(pickups, spec, folder)
    )
    datasets = Datasets(
        spark,
        run_stage(
            "datasets",
            lambda folder: build_datasets(pickups, spec, metadata_path, folder),
        ),
    )
    export_path, _ = run_concurrently(
        spark,
        lambda: run_stage(
            "training",
            lambda folder: train_model(datasets, folder, model_name, options),
        ),
        lambda: run_stage(
            "validation",
            lambda folder: validate_dataset(spark, datasets.pattern(EVAL_RAW), folder),
        ),
    )
    run_stage("publication", publish_model)
    predictions_path = run_stage(
        "forecast",
        lambda folder: write_holdout_forecast(
            pickups,
            spec,
            registry,
            published_name,
            metadata_path,
            folder,
            scoring_batch,
        ),
    )
    predictions = read_predictions(spark, predictions_path)
    run_concurrently(
        spark,
        lambda: run_stage(
            "evaluation",
            lambda folder: evaluate_predictions(spark, predictions_path, folder),
        ),
        lambda: run_stage(
            "charts", lambda folder: write_forecast_series(predictions, folder)
        ),
    )
    return predictions


def end_to_end_backtest(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Run the full workflow on the ``trips`` table and return the newly trained model's forecasts."""
    pickups = read_pickups(spark, data_dir)
    folder = new_scratch_folder(spark, "workflow")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PREDICTION_TYPES.items()
    )
    return run_or_empty_if_untrained(
        spark,
        lambda: run_workflow(pickups, spec, f"{folder}/run", f"{folder}/registry"),
        schema,
    )
