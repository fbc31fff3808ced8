"""Backfill a new streaming job by replaying stored tables in several micro-batches."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import timestamp_to_slot
from hourcast.runtime import run_concurrently
from hourcast.sources import files
from hourcast.sources.tables import table_path
from hourcast.spec import HourRange
from hourcast.streaming.job import STREAM_SCHEMAS, StreamJob, read_file_stream

# Minimum number of batches per table. More are used if the batch size would exceed BATCH_BYTES.
DEFAULT_NUM_BATCHES = 3
BATCH_BYTES = 64 << 30

# Below this many rows per file, small-file overhead outweighs the extra parallelism.
_MIN_FILE_ROWS = 10_000


def replay(
    job: StreamJob, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the input tables through an order-independent job and return its final result."""
    streams = run_concurrently(
        job.spark,
        *(
            partial(_stream_table, job, data_dir, table, batches)
            for table in job.tables
        ),
    )
    job.start(*streams).awaitTermination()
    job.finish()
    return job.result()


def _compute_batch_count(job: StreamJob, folder: str, min_batches: int) -> int:
    return max(min_batches, math.ceil(files.size(job.spark, folder) / BATCH_BYTES))


def _stream_table(job: StreamJob, data_dir: str, table: str, batches: int) -> DataFrame:
    """Read a table as a file stream, in place if it has enough files, or else from a copy split into more files."""
    spark = job.spark
    folder = table_path(data_dir, table)
    batches = _compute_batch_count(job, folder, batches)
    reader = spark.read.schema(STREAM_SCHEMAS[table])
    df = reader.parquet(folder)
    n_files = len(df.inputFiles())
    if n_files < max(batches, 2):
        rows_per_batch = max(math.ceil(df.count() / batches), 1)
        files_per_batch = min(
            math.ceil(rows_per_batch / _MIN_FILE_ROWS),
            spark.sparkContext.defaultParallelism,
        )
        folder = f"{job.folder}/inbox/{table}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(folder)
        n_files = len(reader.parquet(folder).inputFiles())
    files_per_trigger = math.ceil(n_files / batches) if n_files >= 2 * batches else 1
    return read_file_stream(spark, folder, table, maxFilesPerTrigger=files_per_trigger)


def replay_in_load_order(
    job: StreamJob, data_dir: str, hours: HourRange, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay ``trips`` through a job in ``loaded_at`` order and return its final result.

    ``hours`` is split evenly into batches; trips loaded before or after it go to the first or last batch.
    The job starts only after a batch has been moved to the input folder, so it never reads a partial batch.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/waiting"
    input_dir = f"{job.folder}/inbox"
    batches = _compute_batch_count(job, table_path(data_dir, "trips"), batches)
    bucket = F.floor(
        (timestamp_to_slot(F.col("loaded_at")) - hours.first) * batches / len(hours)
    )
    trips = spark.read.schema(STREAM_SCHEMAS["trips"]).parquet(
        table_path(data_dir, "trips")
    )
    clamped_bucket = F.least(F.greatest(bucket, F.lit(0)), F.lit(batches - 1))
    trips.withColumn("delivery", clamped_bucket).write.parquet(
        staging_dir, partitionBy="delivery"
    )

    files.make_folder(spark, input_dir)
    for batch_index in range(batches):
        if files.exists(spark, f"{staging_dir}/delivery={batch_index}"):
            files.move(
                spark,
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/{batch_index}",
            )
            job.start(
                read_file_stream(spark, input_dir, "trips", recursiveFileLookup=True)
            ).awaitTermination()
    job.finish()
    return job.result()
