"""Streaming jobs that process each area-hour once, after its count is final."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import area_hour_columns, timestamp_to_slot
from hourcast.functions.scaling import denormalize
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import ModelCatalog
from hourcast.operators.counts import (
    EVENT_TIME_COL,
    count_hourly,
    has_stats,
    assign_slots,
    sum_counts,
)
from hourcast.operators.features import FeatureTransform
from hourcast.operators.series import (
    cells_aggregate,
    build_zero_filled_series_between,
    build_observed_series,
    build_panel,
)
from hourcast.operators.windows import build_sliding_windows
from hourcast.plans.publishing import load_or_fit_transform
from hourcast.runtime import new_scratch_folder, hash_repartition, run_concurrently
from hourcast.schema import AREA_COL, CELL_SCHEMA, COUNTS_COL
from hourcast.sources.keyed_table import KeyedTable, id_range_partition
from hourcast.sources.tables import normalize_pickup_columns
from hourcast.spec import DEFAULT_SPEC, EVAL, DatasetSpec, HourRange
from hourcast.streaming.job import STREAM_SCHEMAS, BatchLog, StreamJob, is_batch_applied
from hourcast.streaming.replay import replay_in_load_order

# Allowed lateness: a trip is on time if it is loaded less than this many hours after its hour began.
OPEN_HOURS = 3


class HourlyCountFinalizer(StreamJob):
    """Counts on-time trips and passes each hour to ``emit`` when it closes.

    Trips must arrive in ``loaded_at`` order. That column drives the watermark, because the start time
    can be wrong by years: an hour closes once the latest load time passes its allowed lateness. Trips
    that cannot be counted are quarantined in ``set_aside`` with a rejection reason.

    The state table has one row per area, holding its open hours and its last ``window`` closed hours.
    Each batch is pre-aggregated before it is merged into the state, so busy areas do not cause skew,
    and only the rows of areas present in the batch are rewritten.

    Attributes:
        max_lead_hours: if set, trips that start more than this many hours after their load time are quarantined.
    """

    max_lead_hours: int | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: HourRange,
        window: int,
        transform: FeatureTransform | None = None,
    ) -> None:
        """Limit the job to trips that start within ``hours`` and, if ``transform`` is given, to areas with stats."""
        super().__init__(spark, folder)
        self.hours = hours
        self.window = window
        self.transform = transform
        self.set_aside = BatchLog(
            spark, f"{folder}/set_aside", f"{STREAM_SCHEMAS['trips']}, reason string"
        )
        schema = f"{AREA_COL} bigint, cells array<struct<slot bigint, n bigint>>, last_slot bigint"
        self._state = KeyedTable(
            spark, f"{folder}/state", schema, [AREA_COL], id_range_partition(AREA_COL)
        )

    @abstractmethod
    def emit(self, panel: DataFrame, closed_hours: HourRange) -> None:
        """Process the newly closed hours. Implementations must be idempotent.

        ``panel`` contains the areas with trips in ``closed_hours``. Its ``cells`` column holds those
        hours, preceded by up to ``window`` non-empty hours that closed earlier.
        """

    def prepare(self, trips: DataFrame) -> DataFrame:
        return trips

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self._state, batch_id):
            self._take_in(batch, batch_id)
        self._emit_closed_hours()

    def finish(self) -> None:
        self._emit_closed_hours()
        first_open_slot = self._state.notes.get("closed_until", self.hours.first)
        (last_open_slot,) = (
            self._state.read(F.col("last_slot") >= first_open_slot)
            .agg(F.max("last_slot"))
            .first()
        )
        if last_open_slot is not None:
            self._state.annotate(closed_until=last_open_slot + 1)
            self._emit_closed_hours()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the state table and advance the ``closed_until`` watermark in the same commit."""
        first_open_slot = self._state.notes.get("closed_until", self.hours.first)
        delay_hours = timestamp_to_slot(F.col("loaded_at")) - timestamp_to_slot(
            F.col(EVENT_TIME_COL)
        )
        rejection_reason = F.when(
            F.coalesce(delay_hours >= OPEN_HOURS, F.lit(True)), "not_timely"
        )
        if self.max_lead_hours is not None:
            rejection_reason = rejection_reason.when(
                -delay_hours > self.max_lead_hours, "in_the_future"
            )
        trips = normalize_pickup_columns(batch).withColumn("reason", rejection_reason)
        rejected_trips = self._with_reason(
            assign_slots(trips, [AREA_COL], self.hours), first_open_slot
        ).filter(F.col("reason").isNotNull())
        max_load_slot, _ = run_concurrently(
            self.spark,
            lambda: batch.agg(timestamp_to_slot(F.max("loaded_at"))).first()[0],
            lambda: self.set_aside.append(
                rejected_trips.select(*batch.columns, "reason"), batch_id
            ),
        )
        closed_until = (
            first_open_slot
            if max_load_slot is None
            else min(
                max(max_load_slot - OPEN_HOURS + 1, first_open_slot), self.hours.end
            )
        )

        counts = count_hourly(
            trips.filter(rejection_reason.isNull()), [AREA_COL], self.hours
        ).withColumn("reason", F.lit(None))
        valid_counts = self._with_reason(counts, first_open_slot).filter(
            F.col("reason").isNull()
        )

        def merge_panels(panels: DataFrame) -> DataFrame:
            cells = hash_repartition(panels, AREA_COL).select(
                AREA_COL, F.inline(self._cells_from(first_open_slot, self.hours.end))
            )
            by_area = sum_counts(cells, [AREA_COL]).groupBy(AREA_COL)
            return by_area.agg(
                cells_aggregate(self.hours), F.max("slot").alias("last_slot")
            )

        with self.staged(build_panel(valid_counts, [AREA_COL], self.hours)) as updates:
            self._state.merge(
                updates, merge_panels, batch=batch_id, closed_until=closed_until
            )

    def _with_reason(self, df: DataFrame, first_open_slot: int) -> DataFrame:
        """Fill in the rejection ``reason`` for trips or hourly counts. It stays null for valid rows."""
        reason = F.when(F.col("slot") < first_open_slot, "out_of_order")
        if self.transform is not None:
            df = self.transform.with_stats(df)
            reason = reason.when(~has_stats(), "no_stats")
        return df.withColumn("reason", F.coalesce("reason", reason))

    def _emit_closed_hours(self) -> None:
        metadata = self._state.notes
        first_slot, end_slot = (
            metadata.get(key, self.hours.first)
            for key in ("emitted_until", "closed_until")
        )
        if first_slot < end_slot:
            has_newly_closed_cells = F.expr(
                f"exists(cells, cell -> cell.slot >= {first_slot} AND cell.slot < {end_slot})"
            )
            panel = self._state.read(F.col("last_slot") >= first_slot).filter(
                has_newly_closed_cells
            )
            self.emit(
                hash_repartition(
                    panel.select(
                        AREA_COL, self._cells_from(first_slot, end_slot).alias("cells")
                    ),
                    AREA_COL,
                ),
                HourRange(first_slot, end_slot),
            )
            self._state.annotate(emitted_until=end_slot)

    def _cells_from(self, first_slot: int, end_slot: int) -> Column:
        """Return the cells in ``[first_slot, end_slot)`` and up to ``window`` preceding cells."""
        num_expired_sql = (
            f"size(filter(cells, cell -> cell.slot < {first_slot})) - {self.window}"
        )
        return F.expr(
            f"slice(filter(cells, cell -> cell.slot < {end_slot}), greatest({num_expired_sql}, 0) + 1, size(cells))"
        )


def build_newly_closed_series(
    panel: DataFrame, closed_hours: HourRange, window: int
) -> DataFrame:
    """Build zero-filled series whose targets are the newly finalised hours.

    An area's series ends at its last non-empty hour. Trailing empty hours are added only once a
    later trip arrives, so they are finalised together with that trip's hour.
    """
    last_target_sql = (
        f"array_max(filter(cells.slot, slot -> slot < {closed_hours.first}))"
    )
    bounds = {
        "first_slot": F.expr(
            f"greatest(array_min(cells.slot), {last_target_sql} + 1 - {window})"
        ),
        "end_slot": F.expr("array_max(cells.slot) + 1"),
    }
    return build_zero_filled_series_between(panel.withColumns(bounds), *bounds)


class TrainingWindowsJob(HourlyCountFinalizer):
    """Appends each area's zero-filled, labelled windows as their hours close."""

    def __init__(
        self, spark: SparkSession, folder: str, hours: HourRange, window: int
    ) -> None:
        super().__init__(spark, folder, hours, window)
        schema = f"{AREA_COL} bigint, target_date date, target_hour bigint, {COUNTS_COL} array<bigint>, target bigint"
        self.windows = BatchLog(spark, f"{folder}/windows", schema)

    def emit(self, panel: DataFrame, closed_hours: HourRange) -> None:
        series = build_newly_closed_series(panel, closed_hours, self.window).withColumn(
            COUNTS_COL, F.col("counts")
        )
        self.windows.append(
            build_sliding_windows(series, [COUNTS_COL], self.window, drop_last=False),
            closed_hours.end,
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class NextHourForecastJob(HourlyCountFinalizer):
    """Forecasts an area's next clock hour whenever one of its non-empty hours closes."""

    def __init__(
        self, spark: SparkSession, folder: str, hours: HourRange, bundle: Bundle
    ) -> None:
        super().__init__(
            spark, folder, hours, bundle.transform.window, bundle.transform
        )
        self.model = bundle.model
        schema = f"{CELL_SCHEMA}, prediction_norm double, prediction bigint"
        self.forecasts = BatchLog(spark, f"{folder}/forecasts", schema)

    def emit(self, panel: DataFrame, closed_hours: HourRange) -> None:
        series = build_observed_series(self.transform.with_stats(panel), self.hours)
        forecasts = (
            self.model.score_series(series, self.window, self.transform.periods)
            .select("*", F.posexplode("scores").alias("offset", "prediction_norm"))
            .withColumn("slot", F.expr(f"slots[offset + {self.window - 1}] + 1"))
            .filter(F.col("slot") > closed_hours.first)
            .select(
                *area_hour_columns(),
                "prediction_norm",
                denormalize(F.col("prediction_norm")).alias("prediction"),
            )
        )
        self.forecasts.append(forecasts, closed_hours.end)

    def result(self) -> DataFrame:
        return self.forecasts.read()


def stream_sliding_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay ``trips`` as a stream and return the emitted training windows."""
    job = TrainingWindowsJob(
        spark, new_scratch_folder(spark, "stream"), spec.hours(), spec.window
    )
    return replay_in_load_order(job, data_dir, job.hours)


def stream_next_hour_forecast(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay ``trips`` as a stream and return the live model's forecasts for the hold-out period."""
    bundle = Bundle(
        ModelCatalog.read(spark, data_dir).load(),
        load_or_fit_transform(spark, data_dir, spec),
    )
    job = NextHourForecastJob(
        spark, new_scratch_folder(spark, "stream"), spec.hours(EVAL), bundle
    )
    return replay_in_load_order(job, data_dir, job.hours)
