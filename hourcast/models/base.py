"""The common forecaster interface, which lets jobs accept any model as a parameter."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.scaling import denormalize, normalize
from hourcast.operators.windows import explode_targets, element_after_window
from hourcast.schema import CALENDAR_PERIODS

FORECAST_VALUES = ("target", "prediction_norm", "prediction", "target_norm")


class Forecaster(ABC):
    """Base class for models that forecast the next count of a series from the preceding counts."""

    @abstractmethod
    def forecast(
        self, series: DataFrame, window: int, drop_last: bool = True
    ) -> DataFrame:
        """Forecast each step of ``series`` from the ``window`` steps before it.

        ``series`` must have ``mean`` and ``std`` columns. The result keeps its other columns and has
        one row per forecast hour, with the ``slot`` and ``FORECAST_VALUES`` columns.
        """

    def in_batches_of(self, batch_size: int) -> Forecaster:
        """Return an equivalent forecaster that scores ``batch_size`` windows at a time, if it supports batching."""
        return self


def forecast_targets(
    series: DataFrame, window: int, drop_last: bool, array_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per forecast hour, with its raw and normalised actual count."""
    target = element_after_window("counts", window)
    return explode_targets(series, window, drop_last, array_cols).withColumns(
        {"target": target, "target_norm": normalize(target)}
    )


def forecasts_from_scores(scored: DataFrame, window: int, drop_last: bool) -> DataFrame:
    """Convert series with normalised ``scores`` to the output format of ``Forecaster.forecast``."""
    score = F.expr("scores[offset]")
    return (
        forecast_targets(scored, window, drop_last, ["scores"])
        .withColumns({"prediction_norm": score, "prediction": denormalize(score)})
        .drop("slots", "counts", "scores", "offset")
    )


class LearnedModel(Forecaster):
    """A forecaster with stored weights that maps encoded area windows to a normalised count."""

    name: ClassVar[str]

    @abstractmethod
    def score_series(
        self,
        series: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        """Add a ``scores`` array with one prediction per sliding window of ``window`` steps."""

    @abstractmethod
    def score_windows(self, encoded: DataFrame, window: int) -> DataFrame:
        """Score individual windows, replacing their encoded array columns with ``prediction_norm``."""

    @abstractmethod
    def save(self, folder: str) -> dict:
        """Write any tables to ``folder`` and return the remaining model state as a JSON-serialisable dict."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> LearnedModel:
        """Load a model from ``folder`` and the ``document`` returned by ``save``."""

    def forecast(
        self,
        series: DataFrame,
        window: int,
        drop_last: bool = True,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        return forecasts_from_scores(
            self.score_series(series, window, periods), window, drop_last
        )
