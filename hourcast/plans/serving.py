"""Serving jobs: score requests and prepare model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.registry import ModelRegistry
from hourcast.operators.cleaning import STATUS_OK
from hourcast.operators.features import (
    FeatureScaler,
    FeatureTransform,
    encode_series,
    build_step_matrix,
)
from hourcast.operators.series import build_holdout_series
from hourcast.operators.shapes import (
    has_valid_shape,
    rejection_reason,
    get_rejected_windows,
    require_columns,
    flag_invalid_windows,
)
from hourcast.operators.windows import build_sliding_windows
from hourcast.plans.publishing import create_live_registry
from hourcast.runtime import new_scratch_folder
from hourcast.schema import AREA_COL, ENCODED_ARRAY_FEATURES, SERVING_SCHEMA, TARGET_COL
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import deduplicate_requests, read_pickups, read_requests
from hourcast.spec import DEFAULT_SPEC, DatasetSpec

STATUS_REJECTED = "rejected"


def write_scores(
    requests: DataFrame, registry: ModelRegistry, model_name: str, folder: str
) -> DataFrame:
    """Score requests with a model's default version and return each request's status and prediction.

    Results are written to ``<folder>/scores``. Rejected requests are also written to ``<folder>/rejected`` with the reason.
    """
    bundle = registry.load(model_name)
    flagged_requests = flag_invalid_windows(
        deduplicate_requests(require_columns(requests, SERVING_SCHEMA)),
        bundle.transform.window,
    )
    status = (
        F.when(F.col("rejection").isNull(), STATUS_OK)
        .otherwise(STATUS_REJECTED)
        .alias("status")
    )
    scores = bundle.score(flagged_requests).select(
        "request_id", status, "prediction_norm", "rejection"
    )
    saved_scores = write_parquet_table(scores, folder, "scores")
    write_parquet_table(get_rejected_windows(saved_scores), folder, STATUS_REJECTED)
    return saved_scores.drop("rejection")


def transform_requests(
    requests: DataFrame, transform_folder: str, folder: str
) -> DataFrame:
    """Apply a saved transform to requests, writing those with an invalid shape to ``<folder>/quarantine``."""
    transform = FeatureTransform.load(transform_folder, requests.sparkSession)
    is_valid_shape = has_valid_shape(transform.window)
    rejected_requests = deduplicate_requests(
        require_columns(requests, SERVING_SCHEMA).filter(~is_valid_shape)
    )
    write_parquet_table(
        rejected_requests.withColumn("reason", rejection_reason(transform.window)),
        folder,
        "quarantine",
    )
    return transform.transform(
        deduplicate_requests(requests.filter(is_valid_shape))
    ).select("request_id", *ENCODED_ARRAY_FEATURES)


def score_requests(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Score valid requests with the live model and mark the rest as rejected."""
    registry = create_live_registry(spark, data_dir, spec)
    return write_scores(
        read_requests(spark, data_dir),
        registry,
        LIVE_MODEL,
        new_scratch_folder(spark, "scores"),
    )


def apply_saved_transform(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit and save the transform on ``trips``, then encode the requests using only the saved artifacts."""
    folder = new_scratch_folder(spark, "transform")
    FeatureScaler(spec).fit(read_pickups(spark, data_dir)).save(folder)
    return transform_requests(read_requests(spark, data_dir), folder, folder)


def assemble_model_inputs(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the live model's input feature matrix and the label for each hold-out window."""
    model = ModelCatalog.read(spark, data_dir).load()
    series = model.with_embedding(
        build_holdout_series(read_pickups(spark, data_dir), [AREA_COL], spec)
    )
    features_df = encode_series(series).withColumn(
        "features", build_step_matrix(F.col("embedding"))
    )
    return build_sliding_windows(
        features_df, ["features"], spec.window, spec.drop_last
    ).withColumnRenamed(TARGET_COL, "label")
