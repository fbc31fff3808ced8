"""Catalog of exported networks, backed by the ``model_versions`` and ``area_embeddings`` tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourcast.models.network import WEIGHT_SHAPES
from hourcast.models.recurrent import (
    VERSION_COL,
    WEIGHTS_COL,
    RecurrentModel,
    MultiVersionModel,
)
from hourcast.runtime import collect_if_small
from hourcast.schema import AREA_COL
from hourcast.sources.tables import read_table

LIVE_MODEL = "area_demand"

# The catalog has one row per training run, so it does not grow with ride volume. Even so, jobs that
# need many versions only collect weights to the driver for up to this many (about 16 MB).
MAX_FETCHED_VERSIONS = 1024
# Listing versions fails above this limit, which is more than a decade of hourly training would produce.
MAX_LISTED_VERSIONS = 100_000


@dataclass(frozen=True, eq=False)
class ModelVersion:
    """One catalog row, including the network's flattened weight vector if it has been fetched."""

    version_id: int
    model_name: str
    created_at: datetime
    weights: np.ndarray | None

    @classmethod
    def of(cls, row: Row) -> ModelVersion:
        weights = np.array(row[WEIGHTS_COL]) if WEIGHTS_COL in row else None
        return cls(row.version_id, row.model_name, row.created_at, weights)


class ModelCatalog:
    """Looks up model versions. The default version is the latest, with ties broken by the highest ID."""

    def __init__(self, versions: DataFrame, embeddings: DataFrame) -> None:
        weights = F.expr(
            f"CAST(concat({', '.join(WEIGHT_SHAPES)}) AS array<double>) AS {WEIGHTS_COL}"
        )
        self._versions = versions.select(
            VERSION_COL, "model_name", "created_at", weights
        )
        self._embeddings = embeddings.withColumnRenamed("community_area", AREA_COL)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ModelCatalog:
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("model_versions", "area_embeddings")
            )
        )

    def default_version(self, model_name: str = LIVE_MODEL) -> ModelVersion:
        latest_row = (
            self._named(model_name)
            .orderBy(F.desc("created_at"), F.desc(VERSION_COL))
            .first()
        )
        if latest_row is None:
            raise LookupError(f"there is no model named {model_name!r}")
        return ModelVersion.of(latest_row)

    def history(self, model_name: str | None = None) -> list[ModelVersion]:
        """Return the versions of one model, or of all models if ``model_name`` is None, oldest first."""
        rows = collect_if_small(self._named(model_name), MAX_FETCHED_VERSIONS)
        if rows is None:
            rows = collect_if_small(
                self._named(model_name).drop(WEIGHTS_COL), MAX_LISTED_VERSIONS
            )
        if rows is None:
            raise ValueError(
                f"more than {MAX_LISTED_VERSIONS} versions cannot be listed; archive the old ones"
            )
        return sorted(
            map(ModelVersion.of, rows),
            key=lambda version: (version.created_at, version.version_id),
        )

    def model(self, version: ModelVersion) -> RecurrentModel:
        version_filter = F.col(VERSION_COL) == version.version_id
        if version.weights is None:
            version = ModelVersion.of(self._versions.filter(version_filter).first())
        return RecurrentModel(version.weights, self._embeddings.filter(version_filter))

    def load(self, model_name: str = LIVE_MODEL) -> RecurrentModel:
        """Load the model's default version."""
        return self.model(self.default_version(model_name))

    def version_set(self, versions: Sequence[ModelVersion]) -> MultiVersionModel:
        weights = {version.version_id: version.weights for version in versions}
        version_filter = F.col(VERSION_COL).isin(list(weights))
        if any(vector is None for vector in weights.values()):
            weights = self._versions.filter(version_filter).select(
                VERSION_COL, WEIGHTS_COL
            )
        return MultiVersionModel(weights, self._embeddings.filter(version_filter))

    def _named(self, model_name: str | None) -> DataFrame:
        return (
            self._versions
            if model_name is None
            else self._versions.filter(F.col("model_name") == model_name)
        )
