"""Bundle a model with the feature transform it was trained with, for export and serving."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hourcast.models.base import Forecaster, LearnedModel
from hourcast.models.zoo import get_model_kind
from hourcast.operators.features import FeatureTransform
from hourcast.runtime import run_concurrently
from hourcast.sources import files


@dataclass(frozen=True)
class Bundle(Forecaster):
    """Scores raw windows, so callers do not need to know the model's feature encoding."""

    model: LearnedModel
    transform: FeatureTransform

    def score(self, raw_windows: DataFrame) -> DataFrame:
        """Score raw windows, replacing their array columns with ``prediction_norm``, ``mean`` and ``std``.

        The windows must be well-formed or already validated.
        """
        return self.model.score_windows(
            self.transform.transform(raw_windows), self.transform.window
        )

    def forecast(
        self, series: DataFrame, window: int, drop_last: bool = True
    ) -> DataFrame:
        return self.model.forecast(series, window, drop_last, self.transform.periods)

    def in_batches_of(self, batch_size: int) -> Bundle:
        return Bundle(self.model.in_batches_of(batch_size), self.transform)

    def save(self, folder: str) -> None:
        """Save the bundle. ``model.json`` is written last, so a folder without it is incomplete."""
        spark = self.transform.stats.sparkSession
        document, _ = run_concurrently(
            spark, lambda: self.model.save(folder), lambda: self.transform.save(folder)
        )
        files.write_json(
            spark, f"{folder}/model.json", {"kind": self.model.name, **document}
        )

    def export(self, parent_dir: str) -> str:
        """Save the bundle to a new timestamped folder under ``parent_dir`` and return its path."""
        folder = f"{parent_dir}/{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.save(folder)
        return folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Bundle:
        document = files.read_json(spark, f"{folder}/model.json")
        model = get_model_kind(document["kind"]).model.load(spark, folder, document)
        return cls(model, FeatureTransform.load(folder, spark))
