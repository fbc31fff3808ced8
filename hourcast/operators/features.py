"""The feature transform: cyclic calendar encodings and per-area normalised counts.

The transform is element-wise, so the same code handles single windows and whole series.
This prevents training-serving skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.scaling import encode_cyclic_arrays, normalize
from hourcast.operators.counts import fill_missing_stats, fit_stats, join_stats
from hourcast.operators.windows import (
    build_sliding_windows,
    require_non_null_elements,
    with_raw_features,
    cast_to_storage_types,
)
from hourcast.schema import (
    AREA_COL,
    CALENDAR_FEATURES,
    CALENDAR_CHANNELS,
    CHANNELS,
    COUNTS_COL,
    ENCODED_ARRAY_FEATURES,
    CALENDAR_PERIODS,
    TARGET_COL,
)
from hourcast.sources import files
from hourcast.spec import DatasetSpec

STATS_SCHEMA = f"{AREA_COL} bigint, mean double, std double"


def encode(
    df: DataFrame,
    periods: Mapping[str, float] = CALENDAR_PERIODS,
    look_up: bool = False,
) -> DataFrame:
    """Replace the raw feature arrays, and ``target`` if present, with their encoded values.

    ``df`` must have ``mean`` and ``std`` columns; where those are null, counts are left unscaled.
    ``look_up`` reads calendar encodings from small lookup tables and gives the same results. It is
    faster for windowed data, where every hour is repeated many times.
    """
    lookup_cols = (
        [name for name, dtype in df.dtypes if dtype == "array<bigint>"]
        if look_up
        else []
    )
    encoded_cols = {
        **encode_cyclic_arrays(periods, look_up=lookup_cols),
        COUNTS_COL: F.transform(COUNTS_COL, normalize),
    }
    if TARGET_COL in df.columns:
        encoded_cols[TARGET_COL] = normalize(F.col(TARGET_COL))
    return fill_missing_stats(df).withColumns(encoded_cols).drop(*CALENDAR_FEATURES)


def encode_series(
    series: DataFrame, periods: Mapping[str, float] = CALENDAR_PERIODS
) -> DataFrame:
    """Add the encoded feature arrays to area series that have ``mean`` and ``std`` columns."""
    return encode(with_raw_features(series), periods)


def build_encoded_windows(
    encoded_series: DataFrame,
    window: int,
    drop_last: bool = True,
    required: Sequence[str] = (),
) -> DataFrame:
    """Build model-ready windows, cast to their storage types, from encoded series with a ``split`` column.

    The ``required`` arrays must not contain null elements.
    """
    typed_series = require_non_null_elements(
        cast_to_storage_types(encoded_series, CHANNELS), required
    )
    return build_sliding_windows(
        typed_series,
        ENCODED_ARRAY_FEATURES,
        window,
        drop_last,
        keep=("split", AREA_COL),
    )


def concat_calendar_channels() -> Column:
    """Concatenate the calendar channels in model order; null unless each is as long as the counts array.

    Spark transfers one long array to Python much faster than ten short ones.
    """
    lengths_match = " AND ".join(
        f"array_size({name}) = array_size({COUNTS_COL})" for name in CALENDAR_CHANNELS
    )
    return F.when(F.expr(lengths_match), F.concat(*CALENDAR_CHANNELS))


def build_step_matrix(extra_features: Column) -> Column:
    """Build one feature vector per time step: the channels in model order, then ``extra_features``."""
    return F.transform(
        F.arrays_zip(*CHANNELS),
        lambda step: F.concat(
            F.array(*(step[name] for name in CHANNELS)), extra_features
        ),
    )


class FeatureTransform(Model, MLWritable, MLReadable):
    """The fitted feature transform. Its only learned state is the stats table, which stays distributed."""

    def __init__(
        self,
        stats: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> None:
        super().__init__()
        self.stats = stats.select(AREA_COL, "mean", "std")
        self.window = window
        self.periods = dict(periods)

    def with_stats(self, df: DataFrame) -> DataFrame:
        """Join the fitted ``mean`` and ``std`` onto ``df``, replacing those columns if they exist."""
        return join_stats(df.drop("mean", "std"), self.stats, [AREA_COL])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encode(self.with_stats(dataset), self.periods, look_up=True)

    def save(self, folder: str) -> None:
        """Save to ``<folder>/transform``. The settings file is written last and acts as the completion marker."""
        self.stats.write.parquet(f"{folder}/transform/stats", mode="overwrite")
        settings = {"window": self.window, "periods": self.periods}
        files.write_json(
            self.stats.sparkSession, f"{folder}/transform/settings.json", settings
        )

    @classmethod
    def load(cls, folder: str, spark: SparkSession | None = None) -> FeatureTransform:
        spark = spark or SparkSession.active()
        settings = files.read_json(spark, f"{folder}/transform/settings.json")
        return cls(
            spark.read.schema(STATS_SCHEMA).parquet(f"{folder}/transform/stats"),
            **settings,
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class _StageWriter(MLWriter):
    """Saves the transform with the metadata that Spark ML needs to resolve this stage's class on load."""

    def __init__(self, transform: FeatureTransform) -> None:
        super().__init__()
        self._transform = transform

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._transform, path, self.sparkSession)
        self._transform.save(path)


class _StageReader(MLReader):
    def load(self, path: str) -> FeatureTransform:
        return FeatureTransform.load(path, self.sparkSession)


class FeatureScaler(Estimator):
    """Fits a ``FeatureTransform`` on the pickups in the training range."""

    def __init__(
        self, spec: DatasetSpec, periods: Mapping[str, float] = CALENDAR_PERIODS
    ) -> None:
        super().__init__()
        self.spec = spec
        self.periods = periods

    def _fit(self, dataset: DataFrame) -> FeatureTransform:
        return FeatureTransform(
            fit_stats(dataset, [AREA_COL], self.spec), self.spec.window, self.periods
        )
