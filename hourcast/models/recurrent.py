"""Spark operators for the recurrent forecaster.

The network has only a few thousand weights, so they are serialized in the task closure. Embeddings
have one row per area and grow with the data, so they stay in a DataFrame and are joined. They are
collected into the closure only after a size check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hourcast.functions.vectors import empty_if_null, flatten_values
from hourcast.models.base import Forecaster, LearnedModel, forecasts_from_scores
from hourcast.models.steps import (
    EMBEDDED_AREAS_COL,
    EMBEDDED_VECTORS_COL,
    Embeddings,
    StepInputs,
    get_embedding_width,
    iter_chunks,
)
from hourcast.operators.features import encode_series, concat_calendar_channels
from hourcast.runtime import prepare_for_skew_join, ship_package
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    CALENDAR_CHANNELS,
    COUNTS_COL,
    ENCODED_ARRAY_FEATURES,
    CALENDAR_CHANNELS_COL,
    CALENDAR_PERIODS,
)

VERSION_COL = "version_id"
WEIGHTS_COL = "weights"
EMBEDDINGS_SCHEMA = f"{AREA_COL} bigint, embedding array<float>"
SCORING_BATCH_SIZE = 512

# Embedding tables with up to this many values are sent in the task closure instead of being joined.
MAX_SHIPPED_NUMBERS = 1_000_000

# Array columns passed to the Python worker for a single window.
_WINDOW_ARRAY_COLS = (
    CALENDAR_CHANNELS_COL,
    COUNTS_COL,
    AREA_STEPS_COL,
    EMBEDDED_AREAS_COL,
    EMBEDDED_VECTORS_COL,
)


@dataclass(frozen=True, eq=False)
class MultiVersionModel(Forecaster):
    """A forecaster that scores each row with the model version given by its ``version_id``.

    Attributes:
        weights: the flat weight vector of each version. If there are too many versions to send to
            every task, pass a DataFrame of ``version_id`` and ``weights`` to be joined instead.
        embeddings: ``version_id``, the area and its ``embedding``.
        batch_size: windows per batch within a task; it does not affect results.
    """

    weights: Mapping[int, np.ndarray] | DataFrame
    embeddings: DataFrame
    batch_size: int = SCORING_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(
                f"scoring batch size must be at least 1, got {self.batch_size}"
            )

    def series_inputs(
        self, series_df: DataFrame, periods: Mapping[str, float] = CALENDAR_PERIODS
    ) -> DataFrame:
        """Encode each series with its area's embedding, joining before encoding while the rows are still narrow."""
        embeddings_df = self.embeddings.select(
            VERSION_COL,
            AREA_COL,
            F.array(AREA_COL).alias(EMBEDDED_AREAS_COL),
            F.col("embedding").alias(EMBEDDED_VECTORS_COL),
        )
        return encode_series(
            series_df.join(embeddings_df, [VERSION_COL, AREA_COL], "left"), periods
        )

    def score_series(
        self,
        series_df: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        return self._run(
            self.series_inputs(series_df, periods), window, StepInputs.score
        )

    def forecast(
        self, series_df: DataFrame, window: int, drop_last: bool = True
    ) -> DataFrame:
        return forecasts_from_scores(
            self.score_series(series_df, window), window, drop_last
        )

    def roll_forward(
        self,
        series_df: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        return self._run(
            self.series_inputs(series_df, periods), window, StepInputs.roll_forward
        )

    def score_windows(self, encoded_df: DataFrame, window: int) -> DataFrame:
        """Score individual windows, using the embedding of each time step's own area.

        Rows with null input arrays or a null version get a null score.
        """
        encoded_df = encoded_df.withColumn(
            CALENDAR_CHANNELS_COL, concat_calendar_channels()
        ).drop(*CALENDAR_CHANNELS)
        if self._small_embeddings is None:
            encoded_df = self._join_step_embeddings(encoded_df)
        non_null_arrays = {
            name: empty_if_null(name)
            for name in encoded_df.columns
            if name in _WINDOW_ARRAY_COLS
        }
        scored_df = self._run(
            encoded_df.withColumns(non_null_arrays),
            window,
            StepInputs.score,
            self._small_embeddings,
        )
        return scored_df.withColumn("prediction_norm", F.get("scores", 0)).drop(
            "scores"
        )

    @cached_property
    def _small_embeddings(self) -> dict[int, Embeddings] | None:
        """Embeddings collected to the driver by version, or ``None`` if they are too large to send to every task."""
        if isinstance(self.weights, DataFrame):
            return None
        widths = {
            version: get_embedding_width(weights)
            for version, weights in self.weights.items()
        }
        max_rows = MAX_SHIPPED_NUMBERS // max(widths.values(), default=1)
        table = self.embeddings.limit(max_rows + 1).toArrow()
        if len(table) > max_rows:
            return None
        tables_by_version = {
            version: table.filter(pc.field(VERSION_COL) == version)
            for version in widths
        }
        return {
            version: Embeddings.of(
                version_table[AREA_COL].to_numpy(),
                flatten_values(version_table["embedding"]),
                widths[version],
            )
            for version, version_table in tables_by_version.items()
        }

    def _join_step_embeddings(self, encoded_df: DataFrame) -> DataFrame:
        """Join each window to the embeddings of its distinct areas (usually just one)."""
        keyed_df = encoded_df.withColumn("area_set", F.array_distinct(AREA_STEPS_COL))
        embeddings_df = (
            keyed_df.select(VERSION_COL, "area_set")
            .distinct()
            .withColumn(AREA_COL, F.explode("area_set"))
            .join(self.embeddings, [VERSION_COL, AREA_COL])
            .groupBy(VERSION_COL, "area_set")
            .agg(F.collect_list(F.struct(AREA_COL, "embedding")).alias("found"))
            .select(
                VERSION_COL,
                "area_set",
                F.col(f"found.{AREA_COL}").alias(EMBEDDED_AREAS_COL),
                F.flatten("found.embedding").alias(EMBEDDED_VECTORS_COL),
            )
        )
        return keyed_df.join(
            prepare_for_skew_join(embeddings_df), [VERSION_COL, "area_set"], "left"
        ).drop("area_set")

    def _run(
        self,
        rows: DataFrame,
        window: int,
        score_fn: Callable[[StepInputs], pa.ListArray],
        embeddings_by_version: Mapping[int, Embeddings] | None = None,
    ) -> DataFrame:
        """Replace the network's input columns with a ``scores`` column computed by ``score_fn``."""
        input_cols = {
            *ENCODED_ARRAY_FEATURES,
            CALENDAR_CHANNELS_COL,
            EMBEDDED_AREAS_COL,
            EMBEDDED_VECTORS_COL,
        }
        passthrough_fields = [
            field for field in rows.schema if field.name not in input_cols
        ]
        passthrough_cols = [field.name for field in passthrough_fields]
        weights_by_version, batch_size, embeddings_by_version = (
            self.weights,
            self.batch_size,
            embeddings_by_version or {},
        )
        if isinstance(weights_by_version, DataFrame):
            rows, weights_by_version = (
                rows.join(weights_by_version, VERSION_COL, "left").sortWithinPartitions(
                    VERSION_COL
                ),
                None,
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_chunks(batches):
                versions = pc.unique(batch[VERSION_COL]).to_pylist()
                for version in versions:
                    version_mask = (
                        pc.is_null(batch[VERSION_COL])
                        if version is None
                        else pc.equal(batch[VERSION_COL], version)
                    )
                    version_batch = (
                        batch if len(versions) == 1 else batch.filter(version_mask)
                    )
                    if version is None:
                        scores = pa.nulls(len(version_batch), pa.list_(pa.float64()))
                    else:
                        weights = (
                            flatten_values(version_batch[WEIGHTS_COL][:1])
                            if weights_by_version is None
                            else weights_by_version[version]
                        )
                        scores = score_fn(
                            StepInputs(
                                version_batch,
                                weights,
                                window,
                                batch_size,
                                embeddings_by_version.get(version),
                            )
                        )
                    yield version_batch.select(passthrough_cols).append_column(
                        "scores", scores
                    )

        ship_package(rows.sparkSession)
        return rows.mapInArrow(
            score_batches,
            StructType(
                [*passthrough_fields, StructField("scores", ArrayType(DoubleType()))]
            ),
        )


class RecurrentModel(LearnedModel):
    """A single version of the network, shared by all areas."""

    name = "rnn_v1"

    def __init__(
        self,
        weights: np.ndarray,
        embeddings: DataFrame,
        batch_size: int = SCORING_BATCH_SIZE,
    ) -> None:
        self.weights = np.asarray(weights, dtype=np.float64)
        self.embeddings = embeddings.select(AREA_COL, "embedding")
        self._alone = MultiVersionModel(
            {0: self.weights}, self._as_version(self.embeddings), batch_size
        )

    @staticmethod
    def _as_version(rows: DataFrame) -> DataFrame:
        return rows.withColumn(VERSION_COL, F.lit(0))

    def in_batches_of(self, batch_size: int) -> RecurrentModel:
        return RecurrentModel(self.weights, self.embeddings, batch_size)

    def with_embedding(self, rows: DataFrame) -> DataFrame:
        """Add the ``embedding`` of each row's area, defaulting to a zero vector."""
        zero_vector = F.array_repeat(F.lit(0.0), get_embedding_width(self.weights))
        embedding = F.coalesce(F.col("embedding").cast("array<double>"), zero_vector)
        return rows.join(self.embeddings, AREA_COL, "left").withColumn(
            "embedding", embedding
        )

    def series_inputs(
        self, series_df: DataFrame, periods: Mapping[str, float] = CALENDAR_PERIODS
    ) -> DataFrame:
        """Return the model inputs for each series: its encoded feature arrays and its embedding."""
        return self._alone.series_inputs(self._as_version(series_df), periods).drop(
            VERSION_COL
        )

    def score_series(
        self,
        series_df: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        return self._alone.score_series(
            self._as_version(series_df), window, periods
        ).drop(VERSION_COL)

    def score_windows(self, encoded_df: DataFrame, window: int) -> DataFrame:
        return self._alone.score_windows(self._as_version(encoded_df), window).drop(
            VERSION_COL
        )

    def roll_forward(
        self,
        series_df: DataFrame,
        window: int,
        periods: Mapping[str, float] = CALENDAR_PERIODS,
    ) -> DataFrame:
        """Add autoregressive ``scores`` for all steps after the first ``window``, ignoring their observed counts.

        Each unrounded prediction is fed back as that hour's count in subsequent windows.
        """
        return self._alone.roll_forward(
            self._as_version(series_df), window, periods
        ).drop(VERSION_COL)

    def save(self, folder: str) -> dict:
        self.embeddings.write.parquet(f"{folder}/embeddings", mode="overwrite")
        return {"weights": self.weights.tolist()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, document: dict) -> RecurrentModel:
        return cls(
            document["weights"],
            spark.read.schema(EMBEDDINGS_SCHEMA).parquet(f"{folder}/embeddings"),
        )
