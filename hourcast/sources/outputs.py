"""Readers and writers for result tables, reports, predictions and chart data.

Each writer overwrites one named dataset inside the given folder, never the folder itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION_TYPES = {
    "community_area": "bigint",
    "date": "date",
    "hour": "bigint",
    "target": "bigint",
    "prediction_norm": "double",
    "prediction": "bigint",
    "target_norm": "double",
}
_RUN_TYPES = {"run_id": "bigint", "written_at": "timestamp_ntz"}

_NUM_CHART_BUCKETS = 16

_PARQUET_LEGACY_FORMAT_KEY = "spark.sql.parquet.writeLegacyFormat"


def write_parquet_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet table ``<folder>/<name>``, and return the stored table."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def two_level_lists(spark: SparkSession) -> Iterator[None]:
    """Temporarily write arrays with non-nullable elements in Parquet's legacy two-level list format.

    Spark's default three-level format wraps each element in a group, which is much slower to write.
    The setting is session-wide, so a value already set by the caller takes precedence.
    """
    if spark.conf.get(_PARQUET_LEGACY_FORMAT_KEY, None) is not None:
        yield
        return
    spark.conf.set(_PARQUET_LEGACY_FORMAT_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_PARQUET_LEGACY_FORMAT_KEY)


def write_json_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as JSON lines to ``<folder>/<name>``, and return the stored report."""
    path = f"{folder}/{name}"
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def write_predictions(predictions: DataFrame, folder: str) -> str:
    """Write CSV with a header to ``<folder>/predictions``, and return that path."""
    path = f"{folder}/predictions"
    predictions.write.csv(path, mode="overwrite", header=True)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction CSV files with their declared types, regardless of column order.

    Spark applies a CSV schema by position, so the schema is built in header order. A file whose
    header differs from the others fails the read instead of populating the wrong columns.
    """
    column_types = PREDICTION_TYPES | _RUN_TYPES
    header = spark.read.csv(path, header=True).columns
    if missing := [name for name in PREDICTION_TYPES if name not in header]:
        raise ValueError(f"the predictions in {path} lack the columns {missing}")
    schema = ", ".join(
        f"`{name}` {column_types.get(name, 'string')}" for name in header
    )
    df = spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.select(*(name for name in column_types if name in header))


def build_metric_documents(
    metrics: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each group's metric rows into a ``metrics`` array of (name, numberValue, format) structs."""
    metric_struct = F.struct(
        "name", F.col("number_value").alias("numberValue"), "format"
    )
    return metrics.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(metric_struct), asc=False).alias("metrics")
    )


def write_metrics(
    metrics: DataFrame, folder: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write one JSON object per group under ``<folder>/metrics``, and return the stored objects."""
    documents = build_metric_documents(metrics, group_cols)
    path = f"{folder}/metrics"
    documents.write.partitionBy(*group_cols).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return metrics.sparkSession.read.json(path, schema=documents.schema).select(
        *documents.columns
    )


def _chart_bucket(area: Column) -> Column:
    return F.pmod(F.xxhash64(area.cast("long")), F.lit(_NUM_CHART_BUCKETS)).cast("int")


def write_chart_series(series: DataFrame, folder: str) -> DataFrame:
    """Write chart series partitioned by hash bucket and sorted by area, and return the stored table.

    The number of buckets is fixed because partitioning by area would create one small file per area.
    """
    bucketed_df = series.withColumn("bucket", _chart_bucket(F.col("community_area")))
    sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "community_area"
    )
    return write_parquet_table(sorted_df, folder, "series", ["bucket"]).drop("bucket")


def read_chart_series(spark: SparkSession, folder: str, area: int) -> DataFrame:
    """Read one area's chart series, pruning the scan to one partition and its matching row groups."""
    predicate = (F.col("bucket") == _chart_bucket(F.lit(area))) & (
        F.col("community_area") == area
    )
    return spark.read.parquet(f"{folder}/series").filter(predicate).drop("bucket")
