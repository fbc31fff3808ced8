"""Readers for the standard input tables and other keyed event sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from hourcast.operators.counts import EVENT_DATE_COL, EVENT_TIME_COL
from hourcast.operators.shapes import require_columns
from hourcast.schema import AREA_COL

PICKUP_AREA = "pickup_community_area"
DROPOFF_AREA = "dropoff_community_area"
START_TIME = "trip_start_timestamp"

TABLE_SCHEMAS = {
    "trips": """
        trip_id bigint, pickup_community_area bigint, trip_start_timestamp timestamp_ntz,
        dropoff_community_area bigint, trip_seconds bigint, trip_miles double, fare double,
        company string, dispatch_note string, loaded_at timestamp_ntz""",
    "trip_messages": "message_id bigint, received_at timestamp_ntz, payload string",
    "fleet_counts": """
        batch_id bigint, pickup_community_area string, date string, hour int, n_trips double""",
    "scoring_requests": """
        request_id bigint, requested_at timestamp_ntz, hour array<bigint>,
        day_of_week array<bigint>, day_of_month array<bigint>, week_number array<bigint>,
        month array<bigint>, community_area array<bigint>, n_trips array<float>,
        community_area_code bigint""",
    "example_shards": "file_path string, content binary",
    "forecast_log": """
        run_id bigint, written_at timestamp_ntz, community_area bigint, date date, hour bigint,
        target bigint, prediction bigint, target_norm double, prediction_norm double""",
    "model_versions": """
        version_id bigint, model_name string, created_at timestamp_ntz, gru_kernel array<float>,
        gru_recurrent array<float>, gru_bias array<float>, dense_kernel array<float>,
        dense_bias array<float>, output_kernel array<float>, output_bias array<float>""",
    "area_embeddings": "version_id bigint, community_area bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source(
    spark: SparkSession, source: str, source_format: str = "parquet", **options
) -> DataFrame:
    """Read files in any format that Spark supports, or a catalog table if the format is ``table``."""
    if source_format == "table":
        return spark.read.options(**options).table(source)
    return spark.read.load(source, format=source_format, **options)


def normalize_pickup_columns(
    trips: DataFrame,
    key_col: str = PICKUP_AREA,
    time_col: str = START_TIME,
    date_col: str | None = None,
) -> DataFrame:
    """Map the key and time columns of a trip table to the column names that the operators expect.

    If the table is partitioned by the date of ``time_col``, pass that column as ``date_col`` to enable
    partition pruning on date ranges. Text formats need an explicit schema for these columns.
    """
    key_type = trips.select(key_col).schema[0].dataType
    if not isinstance(key_type, IntegralType):
        raise TypeError(
            f"the key column {key_col} must hold integer ids, not {key_type.simpleString()}: declare the source's "
            "schema, or use plans.forecasting.forecast_events for keys of other types"
        )
    pickups = trips.withColumns(
        {AREA_COL: F.col(key_col).cast("long"), EVENT_TIME_COL: F.col(time_col)}
    )
    return (
        pickups.withColumn(EVENT_DATE_COL, F.col(date_col))
        if date_col
        else pickups.drop(EVENT_DATE_COL)
    )


def read_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``trips`` table as events keyed by pickup area."""
    return normalize_pickup_columns(read_table(spark, data_dir, "trips"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``scoring_requests`` table. It is written by callers, so schema mismatches are rejected."""
    requests = read_source(spark, table_path(data_dir, "scoring_requests"))
    return require_columns(
        requests,
        StructType.fromDDL(TABLE_SCHEMAS["scoring_requests"]),
        allow_others=False,
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Rows with the same id are identical, so filters can and should be applied first."""
    return requests.dropDuplicates(["request_id"])
