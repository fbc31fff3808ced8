"""Distributed training of the recurrent network from randomly initialised weights.

Windows are partitioned into *shards* by area. In each *round* (a ``Leg``), every shard runs its own
minibatch updates, starting from the shared weights; Spark then averages weights and optimiser moments
(local SGD: Zinkevich et al. 2010, Stich 2019). A round spans at most one epoch and ends with a checkpoint.

An area's embedding is only updated by the shard that holds the area, so embeddings need no averaging
and stay in a table between rounds. Only the few thousand shared weights are collected to the driver.
Zero-filled areas all have the same number of windows, so a high-volume area cannot skew a shard.

Tasks are deterministic given their stored inputs, the seed and the step. Retrying a task after an
executor is lost, or resuming from the checkpoint in a new run, produces the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.vectors import sum_vectors
from hourcast.models.network import Adam, initialize_weights
from hourcast.models.packing import PackedWindows, packed_windows
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.shard import ROUND_OUTPUT_SCHEMA, Leg
from hourcast.models.steps import get_embedding_width
from hourcast.schema import AREA_COL, CHANNELS
from hourcast.sources import files
from hourcast.sources.outputs import write_parquet_table
from hourcast.spec import SPARE_AREAS

# Table for a run's final embeddings. A resumed run overwrites those of the previous run.
_FINAL_TABLE = "embeddings"


@dataclass(frozen=True)
class TrainingOptions:
    """Settings for a training run. A *step* is one minibatch update on every shard.

    Attributes:
        max_steps: stop after this many steps even if epochs remain.
        checkpoint_steps: the maximum number of steps between checkpoints; every epoch also ends with one.
        shard_windows: the target number of windows per shard. Smaller shards mean more tasks and fewer
            steps per epoch. The trained model depends on this size, but not on the cluster.
        shards: a fixed shard count that overrides ``shard_windows``.
        vocabulary_size: the number of areas used to size the embeddings; defaults to the areas that have windows.
    """

    epochs: int = 10
    batch_size: int = 128
    learning_rate: float = 5e-4
    max_steps: int | None = None
    checkpoint_steps: int = 1000
    seed: int = 0
    shard_windows: int = 8192
    shards: int | None = None
    vocabulary_size: int | None = None

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value is not None and not (value >= 0 if name == "seed" else value > 0):
                raise ValueError(f"{name} is out of range: {value}")

    def shard_count(self, data_summary: Row) -> int:
        """Return the number of shards to use for ``data_summary.windows`` windows."""
        return self.shards or max(
            math.ceil(data_summary.windows / self.shard_windows), 1
        )


@dataclass
class Checkpoint:
    """The state needed to resume training.

    Attributes:
        setup: the data summary and settings that the checkpoint is valid for.
        shared: the shared weights and their two Adam moments.
        table: the folder, next to the checkpoint file, that holds the embeddings and their moments.
        step: the number of completed steps, which also determines the position in the data.
        epochs: the summed squared error and window count of each epoch started so far.
    """

    setup: dict
    shards: int
    shared: list[list[float]]
    table: str | None = None
    step: int = 0
    epochs: list[list[float]] = field(default_factory=list)

    @property
    def losses(self) -> list[float]:
        """The mean training loss of each epoch, measured with dropout enabled."""
        return [error / n_windows for error, n_windows in self.epochs]


def embedding_size(n_areas: int) -> int:
    """Return the embedding width for a vocabulary of ``n_areas`` areas."""
    return math.ceil((n_areas + SPARE_AREAS) ** 0.25) + 1


def train_recurrent(
    windows: DataFrame,
    options: TrainingOptions,
    folder: str,
    callback: (
        Callable[[RecurrentModel, int, int | None, PackedWindows], None] | None
    ) = None,
) -> tuple[RecurrentModel, Checkpoint]:
    """Train on encoded ``windows``, resuming from the checkpoint in ``folder`` if there is one.

    ``callback`` is invoked at the start of the run and at every checkpoint. It receives the model, the
    number of completed steps, the number of completed epochs (``None`` mid-epoch) and the packed windows.
    """
    spark = windows.sparkSession
    saved_state = files.read_json(spark, f"{folder}/checkpoint.json", default={})
    temp_tables = []

    def commit_checkpoint() -> None:
        files.write_json(spark, f"{folder}/checkpoint.json", asdict(checkpoint))
        while temp_tables and temp_tables[0].name != checkpoint.table:
            temp_tables.pop(0).remove()

    def invoke_callback(steps_per_epoch: int) -> None:
        if callback and checkpoint.table:
            epochs, step_in_epoch = divmod(checkpoint.step, steps_per_epoch)
            callback(
                _load_checkpoint_model(spark, checkpoint, folder),
                checkpoint.step,
                None if step_in_epoch else epochs,
                shards,
            )

    with packed_windows(
        windows,
        lambda data_summary: saved_state.get("shards")
        or options.shard_count(data_summary),
    ) as shards:
        checkpoint = _restore_or_init_checkpoint(saved_state, shards, options, folder)
        steps_per_epoch = math.ceil(shards.largest / options.batch_size)
        last_step = min(options.epochs * steps_per_epoch, options.max_steps or math.inf)
        invoke_callback(steps_per_epoch)
        while checkpoint.step < last_step:
            training_round = _plan_next_round(
                checkpoint, options, steps_per_epoch, last_step
            )
            if callback and not checkpoint.table:
                # An empty round only initialises the embeddings, so the callback can receive the untrained model.
                training_round = replace(training_round, batches=range(0))
            temp_tables.append(files.ManagedFolder(spark, folder, _FINAL_TABLE))
            _run_training_round(
                shards, checkpoint, training_round, folder, temp_tables[-1]
            )
            commit_checkpoint()
            invoke_callback(steps_per_epoch)

    if checkpoint.table not in (None, _FINAL_TABLE):
        write_parquet_table(
            _read_embedding_states(spark, checkpoint, folder), folder, _FINAL_TABLE
        )
        checkpoint.table = _FINAL_TABLE
        commit_checkpoint()
    return _load_checkpoint_model(spark, checkpoint, folder), checkpoint


def _load_checkpoint_model(
    spark: SparkSession, checkpoint: Checkpoint, folder: str
) -> RecurrentModel:
    weights = np.array(checkpoint.shared[0])
    states_df = _read_embedding_states(spark, checkpoint, folder)
    return RecurrentModel(
        weights,
        states_df.withColumn(
            "embedding", F.slice("state", 1, get_embedding_width(weights))
        ),
    )


def _restore_or_init_checkpoint(
    saved_state: dict, packed: PackedWindows, options: TrainingOptions, folder: str
) -> Checkpoint:
    """Restore the checkpoint from ``saved_state``, or create a new one. Files no checkpoint references are never read."""
    data_summary = packed.contents
    settings = {
        name: getattr(options, name) for name in ("batch_size", "learning_rate", "seed")
    }
    setup = data_summary.asDict() | settings

    if saved_state:
        if saved_state["setup"] != setup:
            raise ValueError(
                f"{folder} holds a checkpoint of other data or settings: {saved_state['setup']}"
            )
        return Checkpoint(**saved_state)
    weights = initialize_weights(
        len(CHANNELS) + embedding_size(options.vocabulary_size or data_summary.areas),
        options.seed,
    )
    return Checkpoint(
        setup,
        packed.shards,
        Adam.starting_at(weights.astype(np.float32)).state.tolist(),
    )


def _plan_next_round(
    checkpoint: Checkpoint,
    options: TrainingOptions,
    steps_per_epoch: int,
    last_step: int,
) -> Leg:
    epoch, first_batch = divmod(checkpoint.step, steps_per_epoch)
    n_steps = min(
        steps_per_epoch - first_batch,
        options.checkpoint_steps,
        last_step - checkpoint.step,
    )
    return Leg(
        shared=np.array(checkpoint.shared, np.float32),
        steps_done=checkpoint.step,
        epoch=epoch,
        batches=range(first_batch, first_batch + n_steps),
        batch_size=options.batch_size,
        learning_rate=options.learning_rate,
        seed=options.seed,
    )


def _read_embedding_states(
    spark: SparkSession, checkpoint: Checkpoint, folder: str
) -> DataFrame:
    """Read the embedding rows written by the latest round. The result is empty before the first round."""
    paths = [f"{folder}/{checkpoint.table}"] if checkpoint.table else []
    return (
        spark.read.schema(ROUND_OUTPUT_SCHEMA)
        .parquet(*paths)
        .filter(F.col(AREA_COL).isNotNull())
    )


def _run_training_round(
    shards: PackedWindows,
    checkpoint: Checkpoint,
    training_round: Leg,
    folder: str,
    output: files.ManagedFolder,
) -> None:
    """Run one round, write its results to ``output`` and advance ``checkpoint``. The windows are not reshuffled."""
    spark = shards.rows.sparkSession
    shards.apply(
        training_round.run,
        _read_embedding_states(spark, checkpoint, folder),
        ROUND_OUTPUT_SCHEMA,
    ).write.parquet(output.path)
    checkpoint.table = output.name
    if not training_round.batches:
        return

    # Each shard is weighted by the number of windows it processed, so the leading 1 sums to the total window count.
    shard_results_df = (
        spark.read.schema(ROUND_OUTPUT_SCHEMA)
        .parquet(output.path)
        .filter(F.col(AREA_COL).isNull())
    )
    result_vector = F.concat(
        F.array(F.lit(1.0), "loss"), F.col("state").cast("array<double>")
    )
    sums = sum_vectors(
        shard_results_df,
        result_vector,
        (2 + training_round.shared.size,),
        weight=F.col("windows"),
    )
    n_windows = float(sums[0])
    error = float(sums[1])
    averaged_state = sums[2:] / sums[0]

    if training_round.batches.start == 0:
        checkpoint.epochs.append([0.0, 0.0])
    checkpoint.epochs[-1] = [
        checkpoint.epochs[-1][0] + error,
        checkpoint.epochs[-1][1] + n_windows,
    ]
    checkpoint.shared = averaged_state.astype(np.float32).reshape(3, -1).tolist()
    checkpoint.step += len(training_round.batches)
