"""Registry of the model kinds that can be trained and loaded by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hourcast.models.base import LearnedModel
from hourcast.models.linear import LinearModel, fit_linear
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.training import TrainingOptions, train_recurrent


@dataclass(frozen=True)
class ModelKind:
    """A model class and its training function.

    ``train`` takes encoded windows, the window size, training options and a checkpoint folder. It
    returns the model and its training loss per epoch.
    """

    model: type[LearnedModel]
    train: Callable[
        [DataFrame, int, TrainingOptions, str], tuple[LearnedModel, list[float]]
    ]


def _train_recurrent(
    windows: DataFrame, window: int, options: TrainingOptions, folder: str
):
    model, checkpoint = train_recurrent(windows, options, folder)
    return model, checkpoint.losses


def _train_linear(
    windows: DataFrame, window: int, options: TrainingOptions, folder: str
):
    model, loss = fit_linear(windows, window)
    return model, [loss]


MODEL_KINDS = {
    RecurrentModel.name: ModelKind(RecurrentModel, _train_recurrent),
    LinearModel.name: ModelKind(LinearModel, _train_linear),
}


def get_model_kind(name: str) -> ModelKind:
    """Return the model kind registered under ``name``, raising ``ValueError`` if there is none."""
    if name not in MODEL_KINDS:
        raise ValueError(
            f"unknown model {name!r}; registered models are {sorted(MODEL_KINDS)}"
        )
    return MODEL_KINDS[name]
