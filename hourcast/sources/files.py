"""Helpers for small metadata files on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.getUri().getScheme() == "file":
        # Checksum sidecar files would turn one atomic rename into two.
        file_system = file_system.getRawFileSystem()
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority so that it resolves the same way on every node."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the name of each direct child of ``folder`` to its size. A missing folder yields an empty dict."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, atomically if the file system supports it."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.getUri().getScheme() == "file" or not file_system.exists(
        target_path
    ):
        if not file_system.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")
        return
    # Remote file systems only support overwriting on rename through the FileContext API.
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        target_path.toUri(), file_system.getConf()
    ).rename(source_path, target_path, options)


def write_atomically(
    spark: SparkSession, path: str, pieces: Iterable[bytes | tuple[str, int]]
) -> None:
    """Write to a hidden temporary file and rename it to ``path`` so that readers never see a partial write.

    Each piece is either raw bytes or a ``(path, byte count)`` pair to copy through a small buffer.
    """
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        for piece in pieces:
            if isinstance(piece, bytes):
                stream.write(piece)
                continue
            with closing(
                file_system.open(_resolve_hadoop_path(spark, piece[0])[1])
            ) as source:
                getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge(
                    source, stream, 0, piece[1]
                )
    move(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write ``document`` to ``path`` as JSON, overwriting any existing file."""
    write_atomically(spark, path, [json.dumps(document, default=str).encode()])


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read the JSON file at ``path``. If it is missing, return ``default``, or raise if that is ``None``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    if default is None:
        raise FileNotFoundError(path)
    return default


def load_or_compute_json(
    spark: SparkSession, path: str, decide: Callable[[], Any]
) -> Any:
    """Return the value an earlier attempt saved at ``path``, or save and return the result of ``decide()``."""
    if not exists(spark, path):
        write_json(spark, path, decide())
    return read_json(spark, path)


def record_or_validate_parameters(
    spark: SparkSession, folder: str, parameters: dict
) -> None:
    """Save a restartable job's parameters in ``folder``, and raise if it is restarted with different ones."""
    stored = load_or_compute_json(
        spark, f"{folder}/parameters.json", lambda: parameters
    )
    if stored != json.loads(json.dumps(parameters, default=str)):
        raise ValueError(f"{folder} belongs to a run with other parameters: {stored}")


class ManagedFolder:
    """A uniquely named folder that the current run owns and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
