"""Model promotion: publish a candidate version only if it outperforms the current default."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.registry import ModelRegistry
from hourcast.operators.counts import has_stats
from hourcast.operators.features import FeatureTransform
from hourcast.operators.metrics import summarize_errors
from hourcast.operators.series import build_holdout_series, skip_steps
from hourcast.plans.publishing import publish_versions
from hourcast.runtime import materialize, new_scratch_folder, create_small_df
from hourcast.schema import AREA_COL
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, DatasetSpec

_DECISIONS_SCHEMA = """
    version_id bigint, default_version_id bigint, n_forecasts bigint, mse double, default_mse double,
    promoted boolean"""


class PromotionDecision(NamedTuple):
    """The result of comparing a candidate with the default version at the time of evaluation."""

    version_id: int
    default_version_id: int | None
    n_forecasts: int
    mse: float | None
    default_mse: float | None
    promoted: bool


def promote_if_better(
    series: DataFrame,
    candidate: Bundle,
    registry: ModelRegistry,
    model_name: str,
    version_id: int | None = None,
    min_gain: float = 0.0,
) -> PromotionDecision:
    """Publish ``candidate`` if its relative MSE improvement over the default on ``series`` exceeds ``min_gain``.

    The versions may differ in stats and window size, so they are compared on denormalized trip counts
    over the hours both can forecast. If there are no such hours, the default is kept. A model's first
    version is always published, and an already published version ID is never republished.
    """
    if not 0 <= min_gain < 1:
        raise ValueError(f"the gain must be at least 0 and below 1, got {min_gain}")
    version_id = registry.reserve_id(model_name) if version_id is None else version_id
    default_id = registry.default_version(model_name)
    if default_id is None:
        decision = PromotionDecision(version_id, None, 0, None, None, promoted=True)
    else:
        n_forecasts, mse, default_mse = _compute_mse_on_common_hours(
            series, candidate, registry.load(model_name)
        )
        is_better = n_forecasts > 0 and mse < (1 - min_gain) * default_mse
        promoted = is_better and not registry.is_published(model_name, version_id)
        decision = PromotionDecision(
            version_id, default_id, n_forecasts, mse, default_mse, promoted
        )
    if decision.promoted:
        registry.publish(candidate, model_name, version_id)
    return decision


def _compute_mse_on_common_hours(
    series: DataFrame, candidate: Bundle, baseline: Bundle
) -> tuple[int, float | None, float | None]:
    """Return the number of hours that both bundles forecast and each bundle's MSE on those hours."""
    max_window = max(candidate.transform.window, baseline.transform.window)

    def forecast_common_hours(
        bundle: Bundle, other: Bundle, bundle_index: int
    ) -> DataFrame:
        common_series = series.join(other.transform.stats, AREA_COL, "left_semi")
        series_with_stats = bundle.transform.with_stats(common_series).filter(
            has_stats()
        )
        window = bundle.transform.window
        return bundle.forecast(
            skip_steps(series_with_stats, max_window - window), window
        ).withColumn("side", F.lit(bundle_index))

    forecasts = forecast_common_hours(candidate, baseline, 0).unionByName(
        forecast_common_hours(baseline, candidate, 1)
    )
    metrics = sorted(summarize_errors(forecasts, "side").collect())
    return (
        (metrics[0].n_forecasts, metrics[0].mse, metrics[1].mse)
        if metrics
        else (0, None, None)
    )


def promote_better_version(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Evaluate every version of the other models, oldest first, as a candidate to replace the live model."""
    catalog = ModelCatalog.read(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_folder(spark, "registry"))
    series = materialize(
        build_holdout_series(read_pickups(spark, data_dir), [AREA_COL], spec)
    )
    transform = FeatureTransform(series.filter(has_stats()), spec.window)
    publish_versions(catalog, [catalog.default_version()], transform, registry)
    decisions = [
        promote_if_better(
            series,
            Bundle(catalog.model(version), transform),
            registry,
            LIVE_MODEL,
            version.version_id,
        )
        for version in catalog.history()
        if version.model_name != LIVE_MODEL
    ]
    return create_small_df(spark, decisions, _DECISIONS_SCHEMA)
