"""Streaming jobs that score requests, join forecasts to actuals and monitor forecast error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import (
    area_hour_columns,
    timestamp_to_slot,
    date_hour_to_slot,
    slot_to_timestamp,
)
from hourcast.functions.scaling import denormalize
from hourcast.models.bundle import Bundle
from hourcast.models.catalog import LIVE_MODEL, ModelCatalog
from hourcast.models.recurrent import VERSION_COL
from hourcast.operators.cleaning import STATUS_OK
from hourcast.operators.counts import count_hourly, has_stats
from hourcast.operators.features import FeatureTransform, encode
from hourcast.operators.metrics import error, squared_error
from hourcast.operators.shapes import (
    is_scorable,
    get_rejected_windows,
    flag_invalid_windows,
)
from hourcast.plans.publishing import load_or_fit_transform
from hourcast.plans.serving import STATUS_REJECTED
from hourcast.runtime import prepare_for_skew_join, new_scratch_folder, run_concurrently
from hourcast.schema import AREA_COL, CELL_KEY
from hourcast.sources.keyed_table import KeyedTable
from hourcast.sources.tables import normalize_pickup_columns
from hourcast.spec import DEFAULT_SPEC, HOURS_PER_DAY, DatasetSpec
from hourcast.streaming.job import (
    STREAM_SCHEMAS,
    BatchLog,
    StreamJob,
    deduplicate_stream,
    is_batch_applied,
)
from hourcast.streaming.replay import replay

# Late trips can be years old. Partition by day modulo this number to limit the partitions written per batch.
_NUM_COUNT_PARTITIONS = 64


class RequestScoringJob(StreamJob):
    """Deduplicates requests and scores each with the model version that was the default at request time.

    The catalog is read at construction, so create a new job instance for each scheduled run.
    """

    tables = ("scoring_requests",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: ModelCatalog,
        transform: FeatureTransform,
        model_name: str = LIVE_MODEL,
    ) -> None:
        super().__init__(spark, folder)
        self.transform = transform
        self._history = catalog.history(model_name)
        self._versions = catalog.version_set(self._history)
        schema = f"request_id bigint, {VERSION_COL} bigint, status string, prediction_norm double"
        self.scores = BatchLog(spark, f"{folder}/scores", schema)
        rejected_schema = f"{STREAM_SCHEMAS['scoring_requests']}, reason string"
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", rejected_schema)

    def _version_when_sent(self) -> Column:
        when_clauses = " ".join(
            f"WHEN requested_at >= TIMESTAMP_NTZ '{version.created_at}' THEN {version.version_id}L"
            for version in reversed(self._history)
        )
        return F.expr(f"CASE {when_clauses} END" if when_clauses else "bigint(NULL)")

    def prepare(self, requests: DataFrame) -> DataFrame:
        flagged_requests = flag_invalid_windows(
            deduplicate_stream(requests, ["request_id"]), self.transform.window
        )
        status = F.when(F.col("rejection").isNotNull(), STATUS_REJECTED).when(
            F.col(VERSION_COL).isNull(), "no_model"
        )
        return flagged_requests.withColumn(
            VERSION_COL, self._version_when_sent()
        ).withColumn("status", status.otherwise(STATUS_OK))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._versions.score_windows(
            self.transform.transform(self.adopt(batch)), self.transform.window
        )
        with self.staged(
            scored.select(
                "request_id", VERSION_COL, "status", "prediction_norm", "rejection"
            )
        ) as results:
            run_concurrently(
                self.spark,
                lambda: self.scores.append(results.drop("rejection"), batch_id),
                lambda: self.quarantine.append(get_rejected_windows(results), batch_id),
            )

    def result(self) -> DataFrame:
        return self.scores.read()


class ForecastActualsJoinJob(StreamJob):
    """Joins each request's forecast to the actual trip count for its hour, regardless of which arrives first.

    A stream-stream join would have to keep every trip in state or limit lateness with a watermark. Instead,
    trips are aggregated to hourly counts, and a joined row is upserted whenever its hour's count changes.
    """

    tables = ("scoring_requests", "trips")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, bundle: Bundle) -> None:
        super().__init__(spark, folder)
        self.bundle = bundle
        self._cell = [AREA_COL, "slot"]
        day = F.floor(F.col("slot") / HOURS_PER_DAY)
        schema = f"{AREA_COL} bigint, slot bigint, n bigint"
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            schema,
            self._cell,
            F.pmod(day, _NUM_COUNT_PARTITIONS),
        )
        schema = f"request_id bigint, {AREA_COL} bigint, slot bigint, prediction bigint, actual bigint"
        self.matches = KeyedTable(
            spark, f"{folder}/matches", schema, ["request_id"], day
        )

    def prepare(self, requests: DataFrame, trips: DataFrame) -> DataFrame:
        valid_requests = deduplicate_stream(
            requests.filter(is_scorable(self.bundle.transform.window)), ["request_id"]
        )
        hourly_counts = count_hourly(normalize_pickup_columns(trips), [AREA_COL])
        return valid_requests.withColumn(
            "slot", timestamp_to_slot(F.col("requested_at"))
        ).unionByName(hourly_counts, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_count = F.col("request_id").isNull()
        with self.staged(self._forecast(self.adopt(batch))) as scored_batch:
            updated_counts = scored_batch.filter(is_count)
            if not is_batch_applied(self._counts, batch_id):
                self._counts.upsert(updated_counts, batch=batch_id)
            if not is_batch_applied(self.matches, batch_id):
                stale_matches = self.matches.lookup(updated_counts, self._cell).drop(
                    "actual"
                )
                with self.staged(
                    scored_batch.filter(~is_count).drop("n").unionByName(stale_matches)
                ) as pending_forecasts:
                    joined = pending_forecasts.join(
                        prepare_for_skew_join(self._counts.lookup(pending_forecasts)),
                        self._cell,
                        "left",
                    )
                    self.matches.upsert(
                        joined.withColumn("actual", F.coalesce("n", F.lit(0))),
                        batch=batch_id,
                    )

    def _forecast(self, batch: DataFrame) -> DataFrame:
        """Score requests whose area has stats and drop the others. Count rows pass through with a null prediction."""
        transform = self.bundle.transform
        valid_df = transform.with_stats(batch).filter(
            has_stats() | F.col("request_id").isNull()
        )
        encoded = encode(valid_df, transform.periods, look_up=True)
        return self.bundle.model.score_windows(encoded, transform.window).select(
            "request_id",
            *self._cell,
            "n",
            denormalize(F.col("prediction_norm")).alias("prediction"),
        )

    def result(self) -> DataFrame:
        forecast_error = (F.col("prediction") - F.col("actual")).alias("error")
        return self.matches.read().select(
            "request_id", *area_hour_columns(), "prediction", "actual", forecast_error
        )


class ErrorMonitor(StreamJob):
    """Tracks each area's forecast error over sliding time windows, using the target hour as event time."""

    tables = ("forecast_log",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.span = window_duration
        self.slide = slide_duration
        schema = "community_area bigint, span_start timestamp_ntz, n_forecasts bigint, mse double, bias double"
        self.metrics = KeyedTable(
            spark, f"{folder}/metrics", schema, ["community_area", "span_start"]
        )

    def prepare(self, forecasts: DataFrame) -> DataFrame:
        valid_forecasts = forecasts.filter(F.col("prediction").isNotNull()).select(
            "run_id", *CELL_KEY, "target", "prediction"
        )
        time_window = F.window(
            slot_to_timestamp(date_hour_to_slot(F.col("date"), F.col("hour"))),
            self.span,
            self.slide,
        )
        return (
            deduplicate_stream(valid_forecasts, ["run_id", *CELL_KEY])
            .groupBy("community_area", time_window)
            .agg(
                F.count("*").alias("n_forecasts"),
                F.avg(squared_error()).alias("mse"),
                F.avg(error()).alias("bias"),
            )
            .withColumn("span_start", F.col("window.start"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.metrics.upsert(batch)

    def result(self) -> DataFrame:
        return self.metrics.read()


def stream_score_requests(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay ``scoring_requests`` as a stream and return the status and prediction of each request."""
    catalog = ModelCatalog.read(spark, data_dir)
    transform = load_or_fit_transform(spark, data_dir, spec)
    return replay(
        RequestScoringJob(
            spark, new_scratch_folder(spark, "stream"), catalog, transform
        ),
        data_dir,
    )


def stream_match_actuals(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay ``scoring_requests`` and ``trips`` as streams and return each live forecast with its actual count."""
    bundle = Bundle(
        ModelCatalog.read(spark, data_dir).load(),
        load_or_fit_transform(spark, data_dir, spec),
    )
    return replay(
        ForecastActualsJoinJob(spark, new_scratch_folder(spark, "stream"), bundle),
        data_dir,
    )


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``forecast_log`` as a stream and return each area's error metrics per 24-hour sliding window."""
    return replay(ErrorMonitor(spark, new_scratch_folder(spark, "stream")), data_dir)
