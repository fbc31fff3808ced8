"""Online training: incrementally update the served model on newly closed hours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL
from hourcast.models.fine_tuning import (
    LEARNING_RATE,
    compute_loss_and_gradient,
    prepare_tuning_inputs,
)
from hourcast.models.network import Adam
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.registry import ModelRegistry
from hourcast.plans.publishing import create_live_registry
from hourcast.runtime import cached, new_scratch_folder
from hourcast.sources import files
from hourcast.spec import (
    DEFAULT_SPEC,
    EVAL,
    HOURS_PER_DAY,
    TRAIN,
    DatasetSpec,
    HourRange,
    slot_to_datetime,
)
from hourcast.streaming.closing import HourlyCountFinalizer, build_newly_closed_series
from hourcast.streaming.replay import replay_in_load_order

_TRAINING_LOG_SCHEMA = """
    closed_from timestamp_ntz, closed_until timestamp_ntz, n_windows bigint, loss_before double,
    loss_after double, n_updates bigint, version_id bigint"""


class OnlineTrainingJob(HourlyCountFinalizer):
    """Runs a few Adam steps on each batch of newly closed windows and publishes the updated model.

    ``loss_before`` is measured on unseen windows, so it tracks the served model's out-of-sample error.
    Updates that do not reduce the loss are discarded and no version is published. The job must be
    the model's only publisher while it runs.

    ``hours`` may be open-ended. Trips with far-future timestamps are quarantined, because they would
    otherwise pad their area's series with years of zeros.
    """

    max_lead_hours = HOURS_PER_DAY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: HourRange,
        registry: ModelRegistry,
        model_name: str = LIVE_MODEL,
        updates: int = 2,
        learning_rate: float = LEARNING_RATE,
    ) -> None:
        self._origin = registry.load(model_name)
        super().__init__(
            spark, folder, hours, self._origin.transform.window, self._origin.transform
        )
        self.registry = registry
        self.model_name = model_name
        self.updates = updates
        self.learning_rate = learning_rate

    def emit(self, panel: DataFrame, closed_hours: HourRange) -> None:
        """Train, checkpoint the optimiser state, then publish. Once checkpointed, a retry only republishes."""
        state_path = f"{self.folder}/optimiser.json"
        initial_state = {
            "closed_until": None,
            "step": 0,
            "state": Adam.starting_at(self._origin.model.weights).state.tolist(),
        }
        training_state = files.read_json(self.spark, state_path, default=initial_state)
        if training_state["closed_until"] != closed_hours.end:
            training_state = self._learn(panel, closed_hours, training_state) | {
                "closed_until": closed_hours.end
            }
            files.write_json(self.spark, state_path, training_state)

        if (log_entry := training_state["lesson"]) is not None:
            if log_entry["version_id"] is not None:
                model = RecurrentModel(
                    training_state["state"][0], self._origin.model.embeddings
                )
                bundle = Bundle(model, self.transform)
                self.registry.publish(
                    bundle,
                    self.model_name,
                    log_entry["version_id"],
                    slot_to_datetime(closed_hours.end),
                )
            files.write_json(
                self.spark, f"{self.folder}/lessons/{closed_hours.end}.json", log_entry
            )

    def _learn(
        self, panel: DataFrame, closed_hours: HourRange, training_state: dict
    ) -> dict:
        series = self.transform.with_stats(
            build_newly_closed_series(panel, closed_hours, self.window)
        )
        optimiser = Adam(np.array(training_state["state"]))
        last_step = training_state["step"] + self.updates
        with cached(
            prepare_tuning_inputs(
                self._origin.model, series.withColumn("split", F.lit(TRAIN))
            )
        ) as inputs:
            initial_eval = current_eval = compute_loss_and_gradient(
                inputs, optimiser.values, self.window, drop_last=False
            )
            if not initial_eval.windows[TRAIN]:
                return training_state | {"lesson": None}
            for step in range(training_state["step"] + 1, last_step + 1):
                optimiser.update(current_eval.gradient, step, self.learning_rate)
                current_eval = compute_loss_and_gradient(
                    inputs,
                    optimiser.values,
                    self.window,
                    drop_last=False,
                    with_gradient=step < last_step,
                )

        improved = current_eval.loss[TRAIN] < initial_eval.loss[TRAIN]
        if improved:
            training_state = {"step": last_step, "state": optimiser.state.tolist()}
        log_entry = {
            "closed_from": slot_to_datetime(closed_hours.first).isoformat(),
            "closed_until": slot_to_datetime(closed_hours.end).isoformat(),
            "n_windows": initial_eval.windows[TRAIN],
            "loss_before": initial_eval.loss[TRAIN],
            "loss_after": current_eval.loss[TRAIN],
            "n_updates": training_state["step"],
            "version_id": (
                self.registry.reserve_id(self.model_name) if improved else None
            ),
        }
        return training_state | {"lesson": log_entry}

    def result(self) -> DataFrame:
        """Return the training log: one row per batch of closed hours with windows, including any published version."""
        files.make_folder(self.spark, f"{self.folder}/lessons")
        return self.spark.read.json(
            f"{self.folder}/lessons", schema=_TRAINING_LOG_SCHEMA, mode="FAILFAST"
        )


def stream_online_training(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay ``trips`` as a stream and return the live model's losses and new versions from the split date on."""
    hours = spec.hours(EVAL).widened(before=spec.window)
    job = OnlineTrainingJob(
        spark,
        new_scratch_folder(spark, "stream"),
        hours.onwards(),
        create_live_registry(spark, data_dir, spec),
    )
    return replay_in_load_order(job, data_dir, hours)
