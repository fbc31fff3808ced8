"""Ridge regression on encoded windows, fitted either globally or per area.

The features are the window's normalised counts, oldest first, and the hour and weekday encodings of
its last step. The intercept is not penalised and features are not rescaled. Fitting needs only the
Gram matrix of the features and target, which tasks accumulate in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.vectors import to_list_array, to_matrix, sum_vectors
from hourcast.models.base import LearnedModel
from hourcast.operators.features import encode_series
from hourcast.runtime import ship_package
from hourcast.schema import (
    AREA_COL,
    COUNTS_COL,
    ENCODED_ARRAY_FEATURES,
    CALENDAR_PERIODS,
    TARGET_COL,
)
from hourcast.spec import TRAIN

LAST_STEP_INPUTS = ("hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos")
RIDGE_PENALTY = 1.0

_AREA_MODELS_ARROW_SCHEMA = pa.schema(
    {
        AREA_COL: pa.int64(),
        "intercept": pa.float64(),
        "coefficients": pa.list_(pa.float64()),
        "train_mse": pa.float64(),
        "eval_mse": pa.float64(),
    }
)
AREA_MODELS_SCHEMA = f"{AREA_COL} bigint, intercept double, coefficients array<double>, train_mse double, eval_mse double"


def _observation_vector() -> Column:
    """Assemble a window into one array: a constant 1 for the intercept, the features, and the target."""
    calendar_and_target = F.array(
        *(F.element_at(name, -1) for name in LAST_STEP_INPUTS), TARGET_COL
    )
    return (
        F.concat(F.array(F.lit(1.0)), COUNTS_COL, calendar_and_target)
        .cast("array<double>")
        .alias("observation")
    )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and coefficients from the Gram matrix. Returns zeros if there are no observations."""
    ridge = penalty * np.eye(len(gram) - 1)
    ridge[0, 0] = 0 if gram[0, 0] else 1
    # Avoid ``np.linalg.solve``: for long windows, OpenBLAS's threaded LU can deadlock in a process that has forked.
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1] + ridge)
    return eigenvectors @ (gram[:-1, -1] @ eigenvectors / eigenvalues)


class LinearModel(LearnedModel):
    """A linear model scored as a column expression. ``weights`` holds the intercept, then one coefficient per feature."""

    name = "linear_v1"

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = np.asarray(weights, dtype=np.float64)

    def _output(self, offset: str, window: int) -> str:
        if len(self.weights) != 1 + window + len(LAST_STEP_INPUTS):
            raise ValueError(
                f"the linear model was not fitted on windows of {window} steps"
            )
        terms = [
            "1",
            *(f"{COUNTS_COL}[{offset} + {step}]" for step in range(window)),
            *(f"{name}[{offset} + {window - 1}]" for name in LAST_STEP_INPUTS),
        ]
        return " + ".join(
            f"{weight!r}D * {term}"
            for weight, term in zip(self.weights.tolist(), terms)
        )

    def score_series(
        self,
        series: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        last_steps = f"slice({COUNTS_COL}, {window}, size({COUNTS_COL}))"
        # Bind the arrays to lambda variables so they are encoded once per series rather than once per window.
        scores_sql = (
            f"transform({last_steps}, (_, offset) -> {self._output('offset', window)})"
        )
        for name in LAST_STEP_INPUTS:
            scores_sql = f"transform(array({name}), {name} -> {scores_sql})[0]"
        return (
            encode_series(series, periods)
            .withColumn("scores", F.expr(scores_sql))
            .drop(*ENCODED_ARRAY_FEATURES)
        )

    def score_windows(self, encoded: DataFrame, window: int) -> DataFrame:
        return encoded.withColumn(
            "prediction_norm", F.expr(self._output("0", window))
        ).drop(*ENCODED_ARRAY_FEATURES)

    def save(self, folder: str) -> dict:
        return {"weights": self.weights.tolist()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> LinearModel:
        return cls(document["weights"])


def fit_linear(
    windows: DataFrame, window: int, penalty: float = RIDGE_PENALTY
) -> tuple[LinearModel, float]:
    """Fit one model on all ``windows`` and return it with its training mean squared error."""
    shape = (window + len(LAST_STEP_INPUTS) + 2,) * 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            observations = to_matrix(batch["observation"])
            total += observations.T @ observations
        yield pa.record_batch({"products": to_list_array(total, [total.size])})

    ship_package(windows.sparkSession)
    partial_grams = windows.select(_observation_vector()).mapInArrow(
        compute_partial_gram, "products array<double>"
    )
    gram = sum_vectors(partial_grams, "products", shape)
    weights = _solve_ridge(gram, penalty)
    residual_weights = np.append(weights, -1)
    return LinearModel(weights), float(
        residual_weights @ gram @ residual_weights / max(gram[0, 0], 1)
    )


def fit_linear_per_area(
    windows: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit one model per area on its training windows and report its mean squared error on each ``split``.

    Each group has one row per hour in the splits, so its size does not depend on the area's traffic.
    """

    def fit_area(group: pa.Table) -> pa.Table:
        observations = to_matrix(group["observation"])
        is_train = pc.equal(group["split"], TRAIN).to_numpy()
        train_observations = observations[is_train]
        weights = _solve_ridge(train_observations.T @ train_observations, penalty)
        squared_errors = np.square(observations @ np.append(weights, -1))
        losses = [
            errors.mean() if len(errors) else None
            for errors in (squared_errors[is_train], squared_errors[~is_train])
        ]
        row = [group[AREA_COL][0].as_py(), weights[0], weights[1:], *losses]
        return pa.table([[value] for value in row], schema=_AREA_MODELS_ARROW_SCHEMA)

    ship_package(windows.sparkSession)
    return (
        windows.select(AREA_COL, "split", _observation_vector())
        .groupBy(AREA_COL)
        .applyInArrow(fit_area, AREA_MODELS_SCHEMA)
    )
