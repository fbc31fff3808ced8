"""Pack windows into compact, cached shards that are reused for training and evaluation across epochs.

Deserializing a window's array columns costs more than running the network on it, so it is done only once.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hourcast.functions.clock import date_hour_columns, date_hour_to_slot
from hourcast.models.recurrent import RecurrentModel
from hourcast.models.shard import (
    PACKED_SCHEMA,
    PARTS_SCHEMA,
    pack_shard,
    score_shards,
    split_into_parts,
)
from hourcast.operators.features import concat_calendar_channels
from hourcast.runtime import cached, ship_package
from hourcast.schema import (
    AREA_COL,
    CHANNELS,
    COUNTS_COL,
    CALENDAR_CHANNELS_COL,
    TARGET_COL,
)

# Amortize task overhead: startup and file commit cost about a third as much as training one shard.
_SHARDS_PER_TASK = 16

# A task holds all its shards in memory at once, so it is assigned fewer of them if they are large.
_WINDOWS_PER_TASK = 131_072


@dataclass(frozen=True)
class PackedWindows:
    """Cached shards, one per row. Embeddings are co-partitioned with them, so the shards are never reshuffled.

    Attributes:
        shards, tasks: the number of shards that areas are hashed to, and the number of partitions holding them.
        largest: the number of windows in the largest shard.
        contents: a summary with the number of ``areas`` and ``windows``, the ``window`` length and a ``digest``.
    """

    rows: DataFrame
    shards: int
    tasks: int
    largest: int
    contents: Row

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        area_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Cogroup each task's shards with the matching rows of ``area_df`` and apply ``func`` to each group."""
        partitioned_df = _repartition_by_shard(
            area_df.withColumn("shard", _area_shard_id(self.shards)), self.tasks
        )
        cogrouped = self.rows.groupBy("task").cogroup(partitioned_df.groupBy("task"))
        return cogrouped.applyInArrow(
            lambda packed, area_rows: func(packed, area_rows), schema
        )

    def scores(self, model: RecurrentModel) -> DataFrame:
        """Return the key columns, ``target_norm`` and ``prediction_norm``. Requires windows with a target hour."""
        weights = model.weights
        schema = f"{AREA_COL} bigint, slot bigint, target_norm double, prediction_norm double"
        scored_df = self.apply(
            lambda packed, embeddings: score_shards(weights, packed, embeddings),
            model.embeddings,
            schema,
        )
        return scored_df.select(
            AREA_COL, *date_hour_columns("target_"), "target_norm", "prediction_norm"
        )

    def loss(self, model: RecurrentModel) -> float | None:
        """Return the mean squared error over all windows, or ``None`` if there are none."""
        weights = model.weights

        def sum_squared_errors(packed: pa.Table, embeddings: pa.Table) -> pa.Table:
            scored = score_shards(weights, packed, embeddings)
            errors = (
                scored["prediction_norm"].to_numpy() - scored["target_norm"].to_numpy()
            )
            return pa.table(
                {"error": [np.square(errors).sum()], "windows": [len(errors)]}
            )

        partial_sums_df = self.apply(
            sum_squared_errors, model.embeddings, "error double, windows bigint"
        )
        return partial_sums_df.agg(
            F.try_divide(F.sum("error"), F.sum("windows"))
        ).first()[0]


@contextmanager
def packed_windows(
    windows: DataFrame, shard_count: Callable[[Row], int]
) -> Iterator[PackedWindows]:
    """Pack and cache encoded ``windows`` for a ``with`` block. ``shard_count`` maps their summary to a shard count."""
    spark = windows.sparkSession
    ship_package(spark)
    with ExitStack() as stack:
        with cached(_parts(windows)) as parts_df:
            summary = _summarize_parts(parts_df)
            num_shards = shard_count(summary)
            parallelism = spark.sparkContext.defaultParallelism
            min_tasks = max(
                num_shards / _SHARDS_PER_TASK, summary.windows / _WINDOWS_PER_TASK
            )
            num_tasks = min(
                num_shards, parallelism * math.ceil(min_tasks / parallelism)
            )
            packed_df = stack.enter_context(
                cached(_pack_shards(parts_df, num_shards, num_tasks))
            )
            max_shard_size = packed_df.agg(F.max("windows")).first()[0] or 0
        yield PackedWindows(packed_df, num_shards, num_tasks, max_shard_size, summary)


def _place(windows: DataFrame) -> Column:
    """Return the sort key for an area's windows: the target hour if present, otherwise a hash of their values."""
    if "target_date" in windows.columns:
        return date_hour_to_slot(F.col("target_date"), F.col("target_hour"))
    return F.xxhash64(*CHANNELS, TARGET_COL)


def _area_shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64(AREA_COL), F.lit(num_shards)).cast("int")


def _repartition_by_shard(df: DataFrame, num_tasks: int) -> DataFrame:
    """Derive each row's ``task`` from its ``shard`` and repartition by it."""
    return df.withColumn("task", F.col("shard") % num_tasks).repartitionById(
        num_tasks, "task"
    )


def _parts(windows: DataFrame) -> DataFrame:
    derived_cols = {
        "place": _place(windows),
        CALENDAR_CHANNELS_COL: concat_calendar_channels().cast("array<float>"),
    }
    examples_df = windows.withColumns(derived_cols).select(
        F.col(AREA_COL).cast("long"),
        "place",
        F.xxhash64(
            AREA_COL, "place", F.round(F.col(TARGET_COL).cast("double"), 3)
        ).alias("digest"),
        F.xxhash64(CALENDAR_CHANNELS_COL).alias("calendar_id"),
        F.col(TARGET_COL).cast("float"),
        F.col(COUNTS_COL).cast("array<float>"),
        CALENDAR_CHANNELS_COL,
    )
    # Identical plans share a cache entry in Spark. A unique id stops one run from unpersisting another's data.
    return examples_df.mapInArrow(split_into_parts, PARTS_SCHEMA).withColumn(
        "run", F.lit(uuid.uuid4().hex)
    )


def _summarize_parts(parts_df: DataFrame) -> Row:
    agg_exprs = F.max("window").alias("window"), F.bit_xor("digest").alias("digest")
    window_count = F.coalesce(F.sum("windows"), F.lit(0)).alias("windows")
    per_area_df = (
        parts_df.filter(F.col("windows") > 0)
        .groupBy(AREA_COL)
        .agg(window_count, *agg_exprs)
    )
    return per_area_df.agg(
        F.count("*").alias("areas"), window_count, *agg_exprs
    ).first()


def _pack_shards(parts_df: DataFrame, num_shards: int, num_tasks: int) -> DataFrame:
    """Return one row per shard, partitioned so that no downstream step has to shuffle it.

    Windows are shuffled with only a hash of their calendar channels; each distinct calendar is sent once per shard.
    """
    examples_df = parts_df.filter(F.col("windows") > 0).withColumn(
        "shard", _area_shard_id(num_shards)
    )
    calendars_df = (
        parts_df.filter(F.col("calendar_id").isNotNull())
        .select("calendar_id", "calendar")
        .distinct()
    )
    shard_calendar_ids_df = examples_df.select(
        "shard", F.explode("calendar_ids").alias("calendar_id")
    ).distinct()
    combined_df = examples_df.select("shard", "records").unionByName(
        shard_calendar_ids_df.join(calendars_df, "calendar_id"),
        allowMissingColumns=True,
    )
    packed_df = (
        combined_df.repartitionById(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, PACKED_SCHEMA)
    )
    return _repartition_by_shard(packed_df, num_tasks).sortWithinPartitions("task")
