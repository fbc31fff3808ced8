"""A quality classifier: kernel ridge regression on text statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the fit is linear:
each partition accumulates its normal equations, and only their sum is solved. Calibration is fitted
on leave-one-out scores, which ridge regression provides without refitting. All labelled rows are used,
and the data collected to the driver does not grow with the row count. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.vectors import to_matrix
from hourcast.llm.batches import sum_matrices
from hourcast.llm.text_statistics import STATISTICS, text_statistics
from hourcast.runtime import materialize, ship_package

NUM_FREQUENCIES = 128
BANDWIDTH = 7.0
L2_PENALTY = 0.01
DECISION_THRESHOLD = 0.5

_CALIBRATION_EDGES = np.linspace(-0.5, 1.5, 1023)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products, minus 1 for the intercept, approximate a Gaussian kernel on standardised inputs."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        num_frequencies: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(mean), num_frequencies)
        )
        return cls(
            mean, normal_samples / (bandwidth * np.where(std > 1e-6, std, 1.0))[:, None]
        )

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        projections = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        num_frequencies: int = NUM_FREQUENCIES,
        bandwidth: float = BANDWIDTH,
        l2_penalty: float = L2_PENALTY,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the model on the ``statistics`` and ``label`` columns, skipping labels other than 0 and 1.

        ``bandwidth`` is measured in standard deviations of the statistics. If only one class is present,
        every text scores that label. With no labelled rows, every text scores 0.5 and is therefore accepted.
        """
        valid_df = train_df.select("statistics", F.col("label").cast("double")).filter(
            F.col("label").isin(0, 1)
        )
        labelled_df = materialize(valid_df)
        stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
        moments = labelled_df.agg(
            F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
        ).first()
        features = FourierFeatures.draw(
            *np.nan_to_num(np.array(moments, dtype=float)),
            num_frequencies,
            bandwidth,
            seed,
        )

        def sum_over_batches(
            batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
            shape: tuple[int, int],
        ) -> np.ndarray:
            def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
                return (
                    batch_fn(features(to_matrix(batch[0])), batch[1].to_numpy())
                    for batch in filter(len, batches)
                )

            return sum_matrices(labelled_df, map_batches, shape)

        normal_equations = sum_over_batches(
            lambda x, y: x.T @ np.column_stack([x, y]),
            (features.size, features.size + 1),
        )
        # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
        eigenvalues, eigenvectors = np.linalg.eigh(normal_equations[:, :-1])
        inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
        weights = inverse @ normal_equations[:, -1]

        def compute_histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            leverage = (x @ inverse * x).sum(axis=1)
            loo_scores = (x @ weights - leverage * y) / (1 - leverage)
            bins = np.digitize(loo_scores, _CALIBRATION_EDGES)
            return np.array(
                [
                    np.bincount(bins, value, len(_CALIBRATION_EDGES) + 1)
                    for value in (None, loo_scores, y)
                ]
            )

        return cls(
            features,
            weights,
            *fit_isotonic_regression(
                sum_over_batches(compute_histogram, (3, len(_CALIBRATION_EDGES) + 1)).T
            ),
        )

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of label 1."""

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in filter(len, batches):
                raw_scores = self.features(to_matrix(batch)) @ self.weights
                yield pa.array(
                    np.interp(raw_scores, self.ridge_scores, self.probabilities).round(
                        6
                    )
                )

        return quality_score(statistics)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or overwrite a ``statistics`` column computed over the full text. Null text is treated as empty."""
    ship_package(docs.sparkSession)
    return docs.withColumn("statistics", text_statistics(text))


def classify(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5, else 0) to the output of ``with_statistics``.

    The score depends only on the text, so identical texts and duplicate rows get the same score. Null
    and empty texts are scored too. Existing columns with the output names are overwritten.
    """
    scored_df = stats_df.withColumn("score", model.score("statistics"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def fit_isotonic_regression(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ordered bins of (row count, score sum, label sum).

    Returns the mean score and the mean label of each pool; both are strictly increasing.
    """
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(
        pools or [[1.0, 0.0, DECISION_THRESHOLD]]
    ).T
    return score_sums / counts, label_sums / counts
