"""Grid search over learning rate and window size, evaluated on a validation range before the hold-out."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import date_hour_to_slot
from hourcast.models.bundle import Bundle
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.training import TrainingOptions, train_recurrent
from hourcast.operators.counts import has_stats
from hourcast.operators.features import FeatureTransform
from hourcast.operators.metrics import squared_error
from hourcast.operators.series import build_zero_filled_series, build_panel_with_stats
from hourcast.plans.datasets import build_dataset_windows
from hourcast.runtime import (
    materialize,
    create_empty_df,
    new_scratch_folder,
    create_small_df,
    run_concurrently,
)
from hourcast.schema import AREA_COL
from hourcast.sources import files
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, TRAIN, DatasetSpec

# Validate on the end of the default training range so that hold-out data does not leak into tuning.
TUNING_SPEC = DatasetSpec(
    start=DEFAULT_SPEC.start,
    split=date(2019, 4, 15),
    end=DEFAULT_SPEC.split,
    pad_end_day=False,
    drop_last=False,
)
LEARNING_RATES = (0.0005, 0.005)
WINDOW_SIZES = (6, 24)

_TRIAL_METRICS = ("n_train", "n_validation", "target_variance", "mse_norm")
_TRIALS_SCHEMA = """
    learning_rate string, window_size bigint, n_train bigint, n_validation bigint,
    target_variance double, mse_norm double, chosen boolean"""


def run_grid_search(
    pickups: DataFrame,
    spec: DatasetSpec,
    folder: str,
    learning_rates: Sequence[float] = LEARNING_RATES,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    options: TrainingOptions = TrainingOptions(epochs=3),
) -> DataFrame:
    """Train one model per hyperparameter combination concurrently and save the best to ``<folder>/chosen``.

    The hold-out range of ``spec`` is used for validation. All trials use the same targets regardless
    of window size. Each trial persists its result, so a restart skips completed trials.
    """
    spark = pickups.sparkSession
    warmup_hours = max(window_sizes)
    files.record_or_validate_parameters(
        spark,
        folder,
        {"spec": asdict(spec), "options": asdict(options), "skipped": warmup_hours},
    )
    panel = materialize(
        build_panel_with_stats(pickups, [AREA_COL], spec, spec.hours()).filter(
            has_stats()
        )
    )
    if panel.isEmpty():
        return create_empty_df(spark, _TRIALS_SCHEMA)

    param_grid = list(itertools.product(sorted(window_sizes), sorted(learning_rates)))
    trial_folders = [
        f"{folder}/trials/window-{window}-rate-{rate}" for window, rate in param_grid
    ]
    trials = (
        partial(
            _run_trial,
            panel,
            replace(spec, window=window),
            warmup_hours,
            replace(options, learning_rate=rate),
            trial_folder,
        )
        for (window, rate), trial_folder in zip(param_grid, trial_folders)
    )
    results = run_concurrently(spark, *trials)

    # Ties are broken by grid order: smaller window first, then smaller learning rate.
    best_index = min(
        range(len(param_grid)),
        key=lambda index: _loss_sort_key(results[index]["mse_norm"]),
    )
    model = RecurrentModel.load(
        spark, trial_folders[best_index], results[best_index]["model"]
    )
    Bundle(model, FeatureTransform(panel, param_grid[best_index][0])).save(
        f"{folder}/chosen"
    )
    rows = [
        (
            str(rate),
            window,
            *(result[name] for name in _TRIAL_METRICS),
            index == best_index,
        )
        for index, ((window, rate), result) in enumerate(zip(param_grid, results))
    ]
    return create_small_df(spark, rows, _TRIALS_SCHEMA)


def _loss_sort_key(loss: float) -> float:
    return loss if math.isfinite(loss) else math.inf


def _run_trial(
    panel: DataFrame,
    spec: DatasetSpec,
    skipped: int,
    options: TrainingOptions,
    folder: str,
) -> dict:
    """Train on the targets after the first ``skipped`` hours and evaluate on the validation range."""
    spark = panel.sparkSession
    result_path = f"{folder}/result.json"
    if cached_result := files.read_json(spark, result_path, default={}):
        return cached_result

    target_slot = date_hour_to_slot(F.col("target_date"), F.col("target_hour"))
    train_df = build_dataset_windows(panel, spec, TRAIN).filter(
        target_slot >= spec.hours(TRAIN).first + skipped
    )
    model, checkpoint = train_recurrent(train_df, options, f"{folder}/checkpoint")
    validation_series = build_zero_filled_series(
        panel, spec.hours(EVAL).widened(before=spec.window)
    )
    metrics_df = model.forecast(validation_series, spec.window, drop_last=False).agg(
        F.count("*").alias("n_validation"),
        F.var_pop("target_norm").alias("target_variance"),
        F.avg(squared_error("target_norm", "prediction_norm")).alias("mse_norm"),
    )
    result = {
        "n_train": checkpoint.setup["windows"],
        **metrics_df.first().asDict(),
        "model": model.save(folder),
    }
    files.write_json(spark, result_path, result)
    return result


def tune_forecaster(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = TUNING_SPEC
) -> DataFrame:
    """Return the validation error for each learning rate and window size, flagging the best combination."""
    return run_grid_search(
        read_pickups(spark, data_dir), spec, new_scratch_folder(spark, "tuning")
    )
