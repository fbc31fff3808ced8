"""Fine-tune a stored network with exact, full-batch gradients.

Each task sums the gradients of its own series and Spark aggregates the partial sums, so the result
does not depend on partitioning. Embeddings are frozen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.vectors import to_list_array, sum_vectors
from hourcast.models.network import Adam
from hourcast.models.recurrent import SCORING_BATCH_SIZE, RecurrentModel
from hourcast.models.steps import (
    EMBEDDED_AREAS_COL,
    EMBEDDED_VECTORS_COL,
    StepInputs,
    iter_chunks,
)
from hourcast.runtime import cached, ship_package
from hourcast.schema import (
    AREA_STEPS_COL,
    COUNTS_COL,
    ENCODED_ARRAY_FEATURES,
    CYCLICAL_FEATURES,
)
from hourcast.sources import files
from hourcast.spec import EVAL, SPLITS, TRAIN

LEARNING_RATE = 5e-4


@dataclass(frozen=True, eq=False)
class LossMetrics:
    """Window count and mean squared error per split, plus the gradient of the training loss."""

    windows: dict[str, int]
    loss: dict[str, float | None]
    gradient: np.ndarray


def prepare_tuning_inputs(model: RecurrentModel, series: DataFrame) -> DataFrame:
    """Build the input of ``compute_loss_and_gradient`` from series with normalisation stats and a ``split`` column."""
    return model.series_inputs(series).select(
        "split", *ENCODED_ARRAY_FEATURES, EMBEDDED_AREAS_COL, EMBEDDED_VECTORS_COL
    )


def compute_loss_and_gradient(
    inputs: DataFrame,
    weights: np.ndarray,
    window: int,
    drop_last: bool,
    with_gradient: bool = True,
) -> LossMetrics:
    """Compute the training and evaluation losses and the gradient of the training loss in one pass."""
    shape = (len(SPLITS), 2 + len(weights))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in iter_chunks(batches):
            for total, split in zip(sums, SPLITS):
                step_inputs = StepInputs(
                    batch.filter(pc.equal(batch["split"], split)),
                    weights,
                    window,
                    SCORING_BATCH_SIZE,
                )
                total += step_inputs.squared_error(
                    drop_last, with_gradient and split == TRAIN
                )
        yield pa.record_batch({"sums": to_list_array(sums, [sums.size])})

    ship_package(inputs.sparkSession)
    sums = dict(
        zip(
            SPLITS,
            sum_vectors(
                inputs.mapInArrow(aggregate_partition, "sums array<double>"),
                "sums",
                shape,
            ),
        )
    )
    return LossMetrics(
        windows={split: int(total[0]) for split, total in sums.items()},
        loss={
            split: float(total[1] / total[0]) if total[0] else None
            for split, total in sums.items()
        },
        gradient=sums[TRAIN][2:] / max(sums[TRAIN][0], 1),
    )


def _digest(inputs: DataFrame) -> int | None:
    """Return a checksum of the series. Counts are rounded because refitted stats may differ in their last digits."""
    rounded_counts = F.transform(COUNTS_COL, lambda count: F.round(count, 3))
    return inputs.agg(
        F.bit_xor(
            F.xxhash64("split", AREA_STEPS_COL, rounded_counts, *CYCLICAL_FEATURES)
        )
    ).first()[0]


def fine_tune(
    model: RecurrentModel,
    series: DataFrame,
    checkpoint_dir: str,
    steps: int,
    window: int,
    drop_last: bool = True,
    learning_rate: float = LEARNING_RATE,
) -> tuple[RecurrentModel, list[tuple[int, float, float | None]]]:
    """Run ``steps`` Adam updates, resuming from the checkpoint in ``checkpoint_dir`` if there is one.

    Returns the fine-tuned model and the ``(step, training loss, hold-out loss)`` history, starting at step 0.
    """
    spark = series.sparkSession
    checkpoint_path = f"{checkpoint_dir}/checkpoint.json"
    with cached(prepare_tuning_inputs(model, series)) as inputs:
        hyperparams = {
            "window": window,
            "drop_last": drop_last,
            "learning_rate": learning_rate,
        }
        run_config = {
            "origin": model.weights.tolist(),
            "data": _digest(inputs),
            **hyperparams,
        }
        initial_checkpoint = {
            "setup": run_config,
            "step": 0,
            "state": Adam.starting_at(model.weights).state,
            "history": [],
        }
        checkpoint = files.read_json(spark, checkpoint_path, default=initial_checkpoint)
        if checkpoint["setup"] != run_config or checkpoint["step"] > steps:
            raise ValueError(
                f"{checkpoint_dir} holds a checkpoint of another model, other data, other settings or more steps"
            )
        optimizer = Adam(np.array(checkpoint["state"]))
        history = [tuple(entry) for entry in checkpoint["history"]]

        for step in range(checkpoint["step"], steps + 1):
            metrics = compute_loss_and_gradient(
                inputs, optimizer.values, window, drop_last, with_gradient=step < steps
            )
            if not metrics.windows[TRAIN]:
                break
            history.append((step, metrics.loss[TRAIN], metrics.loss[EVAL]))
            if step < steps:
                optimizer.update(metrics.gradient, step + 1, learning_rate)
                progress = {
                    "step": step + 1,
                    "state": optimizer.state.tolist(),
                    "history": history,
                }
                files.write_json(
                    spark, checkpoint_path, {"setup": run_config, **progress}
                )
    return RecurrentModel(optimizer.values, model.embeddings), history
