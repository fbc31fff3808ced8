"""Spark runtime helpers for shared scratch storage, parallelism and shipping code to executors."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

# The jobs repeat many short queries in every epoch or batch. These settings make the codegen cache
# large enough for all of them and disable call-site capture for column expressions. They also let
# Spark clean up the checkpoints written by ``materialize`` once they are no longer referenced.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hourcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/hourcast/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: one per shuffle partition, and at least one per core.

    Spark's default shuffle partition count targets clusters, so local mode only uses an explicitly set value.
    """
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        (spark.conf.get(conf_key, None) or 0)
        if _is_local(spark)
        else spark.conf.get(conf_key)
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` into a fixed number of partitions.

    Adaptive query execution coalesces partitions by input size. That leaves too few tasks for a stage
    whose few rows each expand into hundreds of windows, so such stages set the partition count explicitly.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a DataFrame that may have skewed keys.

    Spark only splits skewed join partitions when both sides come directly from a shuffle, which
    is not the case for an aggregate that is already partitioned by the join keys.
    """
    return aggregated_df.hint("rebalance")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=struct_type.names), struct_type
    )


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return ``None`` if there are more than ``limit``."""
    head = rows.take(limit + 1)
    return head if len(head) <= limit else None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, once per application.

    The archive is written under the ``SparkFiles`` root directory, so Spark can serve it to executors
    for the lifetime of the application even if the shared folder is cleaned up.
    """
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id not in _shipped_app_ids:
            path = Path(
                SparkFiles.getRootDirectory(),
                "outgoing",
                f"hourcast-{uuid.uuid4().hex}.zip",
            )
            _write_package_archive(path)
            spark.sparkContext.addPyFile(str(path))
            _shipped_app_ids.add(app_id)


def _write_package_archive(path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
