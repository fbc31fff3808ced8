"""Shared streaming utilities: the job base class, an idempotent append sink and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourcast.runtime import create_empty_df, ship_package, task_count
from hourcast.sources import files
from hourcast.sources.keyed_table import KeyedTable
from hourcast.sources.tables import PICKUP_AREA, START_TIME, TABLE_SCHEMAS

# Streaming jobs read only the id, pickup area and timestamp columns of a trip.
STREAM_SCHEMAS = TABLE_SCHEMAS | {
    "trips": f"trip_id bigint, {PICKUP_AREA} bigint, {START_TIME} timestamp_ntz, loaded_at timestamp_ntz"
}

# These jobs accept arbitrarily late data, so their state never expires and is kept on disk in RocksDB.
# Row count tracking for progress reports is disabled because it adds a read to every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and outputs in one folder.

    After a restart, Spark may reprocess the last micro-batch with the same id and rows. ``apply`` must
    therefore be idempotent, even if an earlier attempt failed partway through.

    Attributes:
        tables: names of the standard tables the job consumes as streams, in argument order.
    """

    tables: Sequence[str] = ("trips",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to its input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def finish(self) -> None:
        """Flush any output that is still waiting for late data. Call only after the input has ended."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or restart the query. By default it stops after processing all available input."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger_options or {"availableNow": True}))
            .foreachBatch(self.apply)
        )
        # A query copies the session config on start. Values set by the caller take precedence over these defaults.
        defaults = _STATE_STORE_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(task_count(self.spark))
        }
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def adopt(self, batch: DataFrame) -> DataFrame:
        """Rebind ``batch`` to the job's SparkSession through a union, which inherits its left side's session.

        A stateful stream's session has adaptive query execution disabled, so it would not split skewed joins.
        """
        return create_empty_df(self.spark, batch.schema).unionByName(batch)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialise ``df`` as a temporary Parquet table for reuse, and delete it when the context exits."""
        staging_dir = files.ManagedFolder(self.spark, f"{self.folder}/staging", "batch")
        try:
            df.write.parquet(staging_dir.path)
            yield self.spark.read.schema(df.schema).parquet(staging_dir.path)
        finally:
            staging_dir.remove()


class BatchLog:
    """An append-only table with one folder per batch, so a retried batch overwrites its earlier output."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self._path}/batch-{batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        files.make_folder(self._spark, self._path)
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the ``batch`` entry in the table's latest commit metadata equals ``batch_id``.

    Spark retries only the last batch, so an earlier id means the checkpoint was lost or replaced.
    That raises an error, because skipping such batches would silently drop new rows.
    """
    last_batch_id = table.notes.get("batch", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, ahead of the stream's checkpoint at {batch_id}"
        )
    return last_batch_id == batch_id


def read_file_stream(
    spark: SparkSession, folder: str, table: str, **options
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, using the schema of a standard table."""
    return (
        spark.readStream.schema(STREAM_SCHEMAS[table])
        .options(**options)
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to
    one task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """
    key_cols = list(key_cols)

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_occurrences = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_occurrences["row_min"].to_numpy())

    ship_package(stream.sparkSession)
    return stream.mapInArrow(drop_local_duplicates, stream.schema).dropDuplicates(
        key_cols
    )
