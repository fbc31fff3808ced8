"""Naive baseline forecasters implemented as column expressions. They work with any series key."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.scaling import normalize, round_trip_count
from hourcast.models.base import Forecaster, forecast_targets


class Baseline(Forecaster):
    """A forecaster defined by one expression over raw counts, so values ending in .5 stay exact for rounding."""

    @abstractmethod
    def trips(self, window: int) -> Column:
        """Return the unrounded trip forecast for the step after the window starting at ``offset``."""

    def forecast(
        self, series: DataFrame, window: int, drop_last: bool = True
    ) -> DataFrame:
        return _add_raw_and_normalized_forecasts(
            forecast_targets(series, window, drop_last), self.trips(window)
        )


class LastValue(Baseline):
    """Predicts the last count in the window."""

    def trips(self, window: int) -> Column:
        return F.expr(f"counts[offset + {window - 1}]")


class MovingAverage(Baseline):
    """Predicts the average count over the window."""

    def trips(self, window: int) -> Column:
        return (
            F.expr(" + ".join(f"counts[offset + {step}]" for step in range(window)))
            / window
        )


class TrainingMean(Baseline):
    """Predicts the mean used to normalise the series."""

    def trips(self, window: int) -> Column:
        return F.col("mean")


@dataclass(frozen=True)
class SeasonalNaive(Baseline):
    """Predicts the count observed ``lag`` clock hours before the target.

    That hour may precede the start of the series, so it is read from a zero-filled ``history`` array
    that starts at slot ``history_start``.
    """

    lag: int
    history_start: int

    def trips(self, window: int) -> Column:
        return F.expr(f"history[int(slot - {self.lag + self.history_start})]")


def forecast_baselines(
    series: DataFrame,
    baselines: Mapping[str, Baseline],
    window: int,
    drop_last: bool = True,
) -> DataFrame:
    """Compute the forecasts of several baselines in one pass, identified by the ``method`` column."""
    stack_args = [
        column
        for name, baseline in baselines.items()
        for column in (F.lit(name), baseline.trips(window).cast("double"))
    ]
    stacked = F.stack(F.lit(len(baselines)), *stack_args).alias("method", "trips")
    forecasts = forecast_targets(series, window, drop_last).select("*", stacked)
    return _add_raw_and_normalized_forecasts(forecasts, F.col("trips")).drop("trips")


def _add_raw_and_normalized_forecasts(targets: DataFrame, trips: Column) -> DataFrame:
    forecast_cols = {
        "prediction_norm": normalize(trips),
        "prediction": round_trip_count(trips),
    }
    return targets.withColumns(forecast_cols).drop("slots", "counts", "offset")
