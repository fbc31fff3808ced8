"""Queries for inspecting each feature engineering step, from trip counts to model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, calendar_fields
from hourcast.functions.scaling import encode_cyclic_fields
from hourcast.inspection.counting import area_counts
from hourcast.operators.features import FeatureScaler, encode_series, build_step_matrix
from hourcast.operators.series import build_full_panel, grid_series, build_split_series
from hourcast.operators.windows import (
    build_sliding_windows,
    raw_windows,
    with_raw_features,
)
from hourcast.runtime import hash_repartition
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    CALENDAR_FEATURES,
    CELL_KEY,
    COUNTS_COL,
    ENCODED_ARRAY_FEATURES,
    CALENDAR_PERIODS,
    TARGET_COL,
    WINDOW_KEY,
)
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, TRAIN, DatasetSpec


def calendar_features(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the calendar fields for each area and hour with at least one trip."""
    return (
        area_counts(spark, data_dir, spec)
        .withColumns(calendar_fields())
        .select(*area_hour_columns(), *CALENDAR_FEATURES[1:])
    )


def scale_by_period(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each calendar field as a fraction of its period."""
    phase_cols = (
        (F.col(field) / period).alias(f"{field}_phase")
        for field, period in CALENDAR_PERIODS.items()
    )
    return calendar_features(spark, data_dir, spec).select(*CELL_KEY, *phase_cols)


def _build_cyclic_features(
    spark: SparkSession, data_dir: str, spec: DatasetSpec, suffix: str
) -> DataFrame:
    encoded_df = calendar_features(spark, data_dir, spec).withColumns(
        encode_cyclic_fields()
    )
    return encoded_df.select(
        *CELL_KEY, *(f"{field}_{suffix}" for field in CALENDAR_FEATURES)
    )


def cyclic_sin(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the sine encoding of each calendar field."""
    return _build_cyclic_features(spark, data_dir, spec, "sin")


def cyclic_cos(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the cosine encoding of each calendar field."""
    return _build_cyclic_features(spark, data_dir, spec, "cos")


def _build_raw_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec, split: str
) -> DataFrame:
    return raw_windows(
        grid_series(read_pickups(spark, data_dir), [AREA_COL], spec, [split]),
        spec.window,
        spec.drop_last,
    )


def next_step_target(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the last count and the target of each training window."""
    windows_df = _build_raw_windows(spark, data_dir, spec, TRAIN)
    return windows_df.select(
        *WINDOW_KEY, F.element_at(COUNTS_COL, -1).alias("last_count"), TARGET_COL
    )


def repeat_key(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the area of each holdout window, repeated for every time step."""
    return _build_raw_windows(spark, data_dir, spec, EVAL).select(
        *WINDOW_KEY, AREA_STEPS_COL
    )


def reshuffle(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Repartition the raw holdout windows by window key so they are distributed evenly regardless of area."""
    return hash_repartition(
        _build_raw_windows(spark, data_dir, spec, EVAL), *WINDOW_KEY
    )


def _build_transformed_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec, split: str
) -> DataFrame:
    pickups_df = read_pickups(spark, data_dir)
    encoded_df = (
        FeatureScaler(spec)
        .fit(pickups_df)
        .transform(
            with_raw_features(grid_series(pickups_df, [AREA_COL], spec, [split]))
        )
    )
    return build_sliding_windows(
        encoded_df, ENCODED_ARRAY_FEATURES, spec.window, spec.drop_last
    )


def fit_transform_train(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit the transform on the training range and return the transformed training windows."""
    return _build_transformed_windows(spark, data_dir, spec, TRAIN)


def transform_eval(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Apply the training transform to the holdout windows without refitting it on holdout data."""
    return _build_transformed_windows(spark, data_dir, spec, EVAL)


def znorm_window(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the normalized counts of each holdout window."""
    return transform_eval(spark, data_dir, spec).select(*WINDOW_KEY, COUNTS_COL)


def znorm_target(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the normalized target of each holdout window."""
    return transform_eval(spark, data_dir, spec).select(*WINDOW_KEY, TARGET_COL)


def split_features_label(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Split each holdout window into a ``features`` struct and a ``label`` column."""
    windows_df = transform_eval(spark, data_dir, spec)
    return windows_df.select(
        *WINDOW_KEY,
        F.struct(*ENCODED_ARRAY_FEATURES).alias("features"),
        F.col(TARGET_COL).alias("label"),
    )


def assemble_tensor(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each holdout window as a (time steps, channels) matrix, without embeddings."""
    series_df = build_split_series(
        build_full_panel(read_pickups(spark, data_dir), [AREA_COL], spec), spec, [EVAL]
    )
    steps_df = encode_series(series_df).withColumn(
        "features", build_step_matrix(F.array())
    )
    return build_sliding_windows(
        steps_df, ["features"], spec.window, spec.drop_last
    ).drop(TARGET_COL)
