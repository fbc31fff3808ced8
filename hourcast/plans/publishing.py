"""Publish exported models and their feature transform to a model registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourcast.models.bundle import Bundle
from hourcast.models.catalog import ModelCatalog, ModelVersion
from hourcast.models.registry import ModelRegistry
from hourcast.operators.features import FeatureScaler, FeatureTransform
from hourcast.runtime import new_scratch_folder
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, DatasetSpec


def publish_versions(
    catalog: ModelCatalog,
    versions: Sequence[ModelVersion],
    transform: FeatureTransform,
    registry: ModelRegistry,
) -> None:
    """Publish catalog versions in the given order. Each becomes its model's default when published."""
    for version in versions:
        bundle = Bundle(catalog.model(version), transform)
        registry.publish(
            bundle, version.model_name, version.version_id, version.created_at
        )


def load_or_fit_transform(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> FeatureTransform:
    """Fit the transform on ``trips``, then save and reload it so later uses read its files instead of refitting."""
    folder = new_scratch_folder(spark, "transform")
    FeatureScaler(spec).fit(read_pickups(spark, data_dir)).save(folder)
    return FeatureTransform.load(folder, spark)


def create_live_registry(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> ModelRegistry:
    """Create a registry that serves the live model with a transform fitted on ``trips``."""
    catalog = ModelCatalog.read(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_folder(spark, "registry"))
    transform = FeatureScaler(spec).fit(read_pickups(spark, data_dir))
    publish_versions(catalog, [catalog.default_version()], transform, registry)
    return registry


def publish_model_versions(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Publish every exported version, oldest first, and return a summary of the registry."""
    catalog = ModelCatalog.read(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_folder(spark, "registry"))
    publish_versions(
        catalog,
        catalog.history(),
        load_or_fit_transform(spark, data_dir, spec),
        registry,
    )
    return registry.describe()
