"""Streaming jobs that incrementally maintain hourly trip counts and normalisation stats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, hours_interval
from hourcast.operators.cleaning import STATUS_OK, parse_messages
from hourcast.operators.counts import (
    count_hourly,
    count_hourly_with_vocabulary,
    sum_counts,
    training_stats_aggregates,
)
from hourcast.operators.series import cells_aggregate, build_panel
from hourcast.runtime import new_scratch_folder, hash_repartition, run_concurrently
from hourcast.schema import AREA_COL, CELL_KEY, CELL_SCHEMA
from hourcast.sources.keyed_table import (
    AggregatingTable,
    KeyedTable,
    id_range_partition,
)
from hourcast.sources.tables import START_TIME, normalize_pickup_columns
from hourcast.spec import DEFAULT_SPEC, TRAIN, DatasetSpec
from hourcast.streaming.job import (
    STREAM_SCHEMAS,
    BatchLog,
    StreamJob,
    deduplicate_stream,
    is_batch_applied,
)
from hourcast.streaming.replay import replay

LATE = "late"


def _arrived_after(arrival_col: str, hours: int) -> Column:
    return F.col(arrival_col) > F.col(START_TIME) + hours_interval(hours)


class HourlyCounts(StreamJob):
    """Counts all trips, including late arrivals, and upserts the hourly counts changed by each batch.

    The job deliberately has no watermark: a single trip with a bad timestamp could advance it by years.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, late_hours: int = 24) -> None:
        super().__init__(spark, folder)
        self.late_hours = late_hours
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            f"{CELL_SCHEMA}, n_trips bigint, n_late bigint",
            CELL_KEY,
        )

    def prepare(self, trips: DataFrame) -> DataFrame:
        late_count = F.count_if(_arrived_after("loaded_at", self.late_hours)).alias(
            "n_late"
        )
        counts = count_hourly(
            normalize_pickup_columns(trips), [AREA_COL], None, late_count
        )
        return counts.select(
            *area_hour_columns(), F.col("n").alias("n_trips"), "n_late"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class MessageCountsJob(StreamJob):
    """Deduplicates and counts trip messages, routing invalid and late messages to separate sinks."""

    tables = ("trip_messages",)

    def __init__(self, spark: SparkSession, folder: str, late_hours: int = 48) -> None:
        super().__init__(spark, folder)
        self.late_hours = late_hours
        schema = f"{AREA_COL} bigint, slot bigint, n bigint"
        key_cols = [AREA_COL, "slot"]
        self.counts = AggregatingTable(
            spark,
            f"{folder}/counts",
            schema,
            key_cols,
            lambda df: sum_counts(df, [AREA_COL]),
        )
        rejected_schema = f"{STREAM_SCHEMAS['trip_messages']}, reason string"
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", rejected_schema)
        self.late = BatchLog(spark, f"{folder}/late", rejected_schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        status = F.when(_arrived_after("received_at", self.late_hours), LATE).otherwise(
            F.col("status")
        )
        parsed = parse_messages(
            deduplicate_stream(messages, ["message_id"])
        ).withColumn("status", status)
        return parsed.withColumn(
            "payload", F.when(F.col("status") != STATUS_OK, F.col("payload"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        with self.staged(batch) as messages:

            def write_rejected(sink: BatchLog, condition: Column) -> None:
                rejected_messages = messages.filter(condition).select(
                    "message_id", "received_at", "payload", status.alias("reason")
                )
                sink.append(rejected_messages, batch_id)

            def upsert_counts() -> None:
                if not is_batch_applied(self.counts, batch_id):
                    self.counts.upsert(
                        count_hourly(
                            normalize_pickup_columns(
                                messages.filter(status == STATUS_OK)
                            ),
                            [AREA_COL],
                        ),
                        batch=batch_id,
                    )

            run_concurrently(
                self.spark,
                upsert_counts,
                lambda: write_rejected(self.late, status == LATE),
                lambda: write_rejected(self.quarantine, ~status.isin(STATUS_OK, LATE)),
            )

    def result(self) -> DataFrame:
        return self.counts.read().select(
            *area_hour_columns(), F.col("n").alias("n_trips")
        )


class AreaStats(StreamJob):
    """Maintains the area vocabulary and per-area normalisation stats.

    A late trip changes an existing hourly count, so the stats cannot be updated from running moments
    alone. Each area's row therefore also stores its hourly counts, at most one per hour of the training range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: DatasetSpec = DEFAULT_SPEC
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        schema = f"""
            {AREA_COL} bigint, n_trips bigint, n_hours bigint, mean double, std double,
            cells array<struct<slot bigint, n bigint>>"""
        self.areas = KeyedTable(
            spark, f"{folder}/areas", schema, [AREA_COL], id_range_partition(AREA_COL)
        )

    def prepare(self, trips: DataFrame) -> DataFrame:
        return normalize_pickup_columns(trips)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self.areas, batch_id):
            train_hours = self.spec.hours(TRAIN)
            counts = count_hourly_with_vocabulary(batch, [AREA_COL], train_hours)
            with self.staged(build_panel(counts, [AREA_COL], train_hours)) as updates:
                self.areas.merge(updates, self._refit, batch=batch_id)

    def _refit(self, panels: DataFrame) -> DataFrame:
        counts = sum_counts(
            hash_repartition(panels, AREA_COL).select(
                AREA_COL, F.inline_outer("cells")
            ),
            [AREA_COL],
        )
        return counts.groupBy(AREA_COL).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_trips"),
            F.count("n").alias("n_hours"),
            *training_stats_aggregates(self.spec),
            cells_aggregate(self.spec.hours(TRAIN)),
        )

    def result(self) -> DataFrame:
        return (
            self.areas.read()
            .drop("cells")
            .withColumnRenamed(AREA_COL, "community_area")
        )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``trips`` as a stream and return the hourly counts of all trips and of late trips."""
    return replay(HourlyCounts(spark, new_scratch_folder(spark, "stream")), data_dir)


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``trip_messages`` as a stream and return the hourly counts of valid, on-time messages."""
    return replay(
        MessageCountsJob(spark, new_scratch_folder(spark, "stream")), data_dir
    )


def stream_area_stats(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay ``trips`` as a stream and return every area with its stats."""
    return replay(AreaStats(spark, new_scratch_folder(spark, "stream"), spec), data_dir)
