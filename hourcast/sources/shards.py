"""Read and write windows as sharded TFRecord files.

A regular file is decoded block by block in the task that reads it. So is a file stored as a binary
column value, whose size Spark limits. An *oversized* file is divided into record-aligned *splits*.
TFRecord has no sync markers, so a single task scans the headers to find the split boundaries. The
splits are then validated and decoded in parallel, and only their offsets are shuffled.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, StructField, StructType

from hourcast.functions.vectors import to_list_array, flatten_values, list_lengths
from hourcast.runtime import (
    ship_package,
    create_small_df,
    hash_repartition,
    repartition_small_scan,
)
from hourcast.schema import RAW_SCHEMA
from hourcast.sources import files
from hourcast.sources import record_codec as codec
from hourcast.sources.example_batches import (
    decode_features,
    concat_binary_values,
    unpack_numbers,
)

SHARD_BYTES = 64 * 1024 * 1024
CONFORMING = "conforming"
FEATURE_TYPES = {
    codec.BYTES_LIST: "BYTES",
    codec.FLOAT_LIST: "FLOAT",
    codec.INT64_LIST: "INT",
}

# Files on disk larger than this are treated as oversized.
MAX_FILE_BYTES = 4 * SHARD_BYTES

_READ_BLOCK_BYTES = 256 * 1024
_RECORDS_PER_BATCH = 4096
_TEMP_SHARDS_SCHEMA = "stem string, n_shards bigint, n_records bigint"
_FILE_SPLIT_SCHEMA = "file_path string, start bigint, end bigint, first_index bigint"
_SCAN_SCHEMA = "file_path string, record_index bigint, n_bytes bigint, outcome string"
_RECORD_FIELDS = pa.schema(
    {
        "file_path": pa.string(),
        "record_index": pa.int64(),
        "n_bytes": pa.int64(),
        "outcome": pa.string(),
        "payload": pa.binary(),
    }
)


def shard_pattern(dataset: str) -> str:
    """Return the glob pattern that matches a dataset's finalized shards."""
    return f"{dataset}-*.tfrecords"


def read_shard_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read ``file_path`` and ``content`` of the non-empty files under ``folder`` that match ``pattern``.

    ``folder`` may also be a glob, which must match at least one path.

    An ``oversized`` file has null content. ``scan_shards`` streams it block by block, so it may
    exceed Spark's size limit for a single value.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path = F.col("path").alias("file_path")
    within_limit = F.col("length") <= MAX_FILE_BYTES
    regular_df = files_df.filter(within_limit).select(
        path, "content", F.lit(False).alias("oversized")
    )
    oversized_df = files_df.filter(~within_limit).select(
        path, F.lit(True).alias("oversized")
    )
    return regular_df.unionByName(oversized_df, allowMissingColumns=True)


def filter_files_by_pattern(shards: DataFrame, pattern: str) -> DataFrame:
    """Keep the rows whose file name matches a glob pattern with ``*`` and ``?`` wildcards."""
    like_pattern = (
        re.sub(r"([%_\\])", r"\\\1", pattern).replace("*", "%").replace("?", "_")
    )
    return shards.filter(F.substring_index("file_path", "/", -1).like(like_pattern))


def scan_shards(
    shards: DataFrame, window: int, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Decode each file up to its first corrupt or truncated record.

    Each intact record produces a row with its ``record_index``, ``n_bytes`` and ``outcome``. The
    outcome is either ``conforming``, with the features in ``schema`` populated, or a failure reason.
    Each file also produces a status row with a null index, whose ``n_bytes`` is the number of unread
    bytes and whose outcome is ``ok``, ``empty``, ``truncated`` or ``corrupt``.
    """
    return _scan_files(
        shards, partial(_decode_records, schema=schema, window=window), schema
    )


def scan_shards_packed(shards: DataFrame, window: int, schema: StructType) -> DataFrame:
    """Like ``scan_shards``, but pack each list into one binary value, which is much cheaper to store than an array.

    Records that contain NaN or infinity get the outcome ``not_finite``.
    """
    list_dtypes = _get_list_dtypes(schema)
    fields = [
        StructField(field.name, BinaryType()) if field.name in list_dtypes else field
        for field in schema
    ]
    return _scan_files(
        shards,
        lambda records: _compact(_decode_records(records, schema, window)),
        StructType(fields),
    )


def unpack_list_features(
    records: DataFrame, window: int, schema: StructType
) -> DataFrame:
    """Unpack the features of conforming ``scan_shards_packed`` records into the types in ``schema``."""
    list_dtypes = _get_list_dtypes(schema)

    def unpack_column(name: str, column: pa.Array) -> pa.Array:
        if name not in list_dtypes:
            return column
        return to_list_array(
            np.frombuffer(concat_binary_values(column), list_dtypes[name]),
            np.full(len(column), window),
        )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {name: unpack_column(name, batch[name]) for name in schema.names}
            )

    ship_package(records.sparkSession)
    return records.select(*schema.names).mapInArrow(unpack_batches, schema)


def _get_list_dtypes(schema: StructType) -> dict[str, str]:
    """Map each list feature to the NumPy dtype of its elements."""
    list_fields = (field for field in schema if isinstance(field.dataType, ArrayType))
    return {
        field.name: (
            "<f4" if isinstance(field.dataType.elementType, FloatType) else "<i8"
        )
        for field in list_fields
    }


def _compact(decoded: pa.RecordBatch) -> pa.RecordBatch:
    columns = dict(zip(decoded.schema.names, decoded.columns))
    not_finite = np.zeros(len(decoded), dtype=bool)
    for name, column in columns.items():
        if pa.types.is_list(column.type):
            values = flatten_values(column)
            offsets = np.append(0, np.cumsum(list_lengths(column)))
            not_finite[
                np.searchsorted(
                    offsets, np.flatnonzero(~np.isfinite(values)), side="right"
                )
                - 1
            ] = True
            buffers = [
                None,
                pa.py_buffer(offsets * values.itemsize),
                pa.py_buffer(values),
            ]
            columns[name] = pa.Array.from_buffers(
                pa.large_binary(), len(column), buffers
            ).cast(pa.binary())
        elif pa.types.is_floating(column.type):
            not_finite |= ~np.isfinite(column.fill_null(0).to_numpy())
    return pa.record_batch(
        columns | {"outcome": pc.if_else(not_finite, "not_finite", decoded["outcome"])}
    )


def scan_features(shards: DataFrame) -> DataFrame:
    """Like ``scan_shards``, but without schema validation, so every decodable record conforms.

    Additional rows with a null outcome describe the distinct value lists in those records: their
    ``feature``, ``feature_type``, ``length``, ``numbers`` and occurrence count ``n_lists``.
    """
    feature_ddl = "feature string, feature_type string, length bigint, numbers array<double>, n_lists bigint"
    return _scan_files(shards, _list_features, StructType.fromDDL(feature_ddl))


def _scan_files(
    shards: DataFrame,
    decode_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    decoded_schema: StructType,
) -> DataFrame:
    def decode_in_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while rows := list(itertools.islice(records, _RECORDS_PER_BATCH)):
            yield decode_fn(
                pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_FIELDS)
            )

    def scan_whole_files(files_df: DataFrame) -> DataFrame:
        contents = repartition_small_scan(
            files_df.select("file_path", "content"), "file_path"
        )
        return contents.mapInArrow(
            lambda batches: decode_in_batches(
                _iter_whole_file_rows(_iter_rows(batches))
            ),
            output_schema,
        )

    ship_package(shards.sparkSession)
    output_schema = StructType([*StructType.fromDDL(_SCAN_SCHEMA), *decoded_schema])
    if "oversized" not in shards.columns:
        return scan_whole_files(shards)
    splits = _plan_readable_splits(shards.filter("oversized").select("file_path"))
    split_records = splits.mapInArrow(
        lambda batches: decode_in_batches(_iter_split_rows(_iter_rows(batches))),
        output_schema,
    )
    return scan_whole_files(shards.filter("NOT oversized")).unionByName(split_records)


def _plan_readable_splits(paths: DataFrame) -> DataFrame:
    """Return each file's splits up to and including the first corrupt one, repartitioned across tasks."""
    splits = paths.mapInArrow(
        partial(_compute_file_splits, MAX_FILE_BYTES // 8), _FILE_SPLIT_SCHEMA
    )
    flagged = hash_repartition(splits, "file_path", "start").mapInArrow(
        _flag_corrupt_splits, f"{_FILE_SPLIT_SCHEMA}, faulty boolean"
    )
    first_corrupt_start = F.min(F.when(F.col("faulty"), F.col("start"))).over(
        Window.partitionBy("file_path")
    )
    readable = flagged.withColumn(
        "last", F.coalesce(first_corrupt_start, "start")
    ).filter(F.col("start") <= F.col("last"))
    return hash_repartition(readable.select(*splits.columns), "file_path", "start")


def filter_conforming_records(scan_df: DataFrame) -> DataFrame:
    """Keep only the conforming records from the output of ``scan_shards``."""
    return scan_df.filter(F.col("outcome") == CONFORMING).drop("n_bytes", "outcome")


def faults(scan_df: DataFrame) -> DataFrame:
    """Return non-conforming records, and corrupt or truncated files (with a null ``record_index``)."""
    invalid_df = scan_df.filter(~F.col("outcome").isin(CONFORMING, "ok", "empty"))
    return invalid_df.select(
        "file_path", "record_index", "n_bytes", F.col("outcome").alias("reason")
    )


def summarize_files(scan_df: DataFrame) -> DataFrame:
    """Return each file's status, record counts, and intact and lost byte counts."""
    is_status_row = F.col("record_index").isNull()
    return scan_df.groupBy("file_path").agg(
        F.max(F.when(is_status_row, F.col("outcome"))).alias("status"),
        F.count("record_index").alias("n_records"),
        F.count_if(F.col("outcome") == CONFORMING).alias("n_conforming"),
        F.sum(F.when(is_status_row, 0).otherwise(F.col("n_bytes"))).alias(
            "intact_bytes"
        ),
        F.sum(F.when(is_status_row, F.col("n_bytes"))).alias("lost_bytes"),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _compute_file_splits(
    stretch_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each file at record boundaries. The last split also includes any unparseable trailing bytes."""
    for (path,) in _iter_rows(batches):
        with _open_input_file(path) as stream:
            starts, first_indices = [0], [0]
            for index, start in enumerate(_iter_record_offsets(stream)):
                if start - starts[-1] >= stretch_bytes:
                    starts.append(start)
                    first_indices.append(index)
            ends = [*starts[1:], stream.size()]
        paths = [path] * len(starts)
        yield pa.record_batch(
            {
                "file_path": paths,
                "start": starts,
                "end": ends,
                "first_index": first_indices,
            }
        )


def _iter_record_offsets(stream: pa.NativeFile) -> Iterator[int]:
    """Yield each record's byte offset, stopping at the first invalid header. Payloads are not validated."""
    start = 0
    max_start = stream.size() - codec.HEADER_BYTES
    while start <= max_start:
        block = stream.read_at(_READ_BLOCK_BYTES, start)
        offset = 0
        while offset + codec.HEADER_BYTES <= len(block):
            length = int.from_bytes(block[offset : offset + 8], "little")
            if not block.startswith(codec.record_header(length), offset):
                return
            yield start + offset
            offset += length + codec.FRAMING_BYTES
        start += offset


def _flag_corrupt_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def is_corrupt(path: str, start: int, end: int, _: int) -> bool:
        with _open_input_file(path) as stream:
            return any(error for _, error in _read_blocks(stream, start, end))

    for batch in batches:
        yield batch.append_column(
            "faulty",
            pa.array(itertools.starmap(is_corrupt, _iter_rows([batch])), pa.bool_()),
        )


def _iter_split_rows(splits: Iterable[tuple[str, int, int, int]]) -> Iterator[tuple]:
    for path, start, end, first_index in splits:
        with _open_input_file(path) as stream:
            yield from _iter_record_rows(
                path,
                stream.size() - start,
                _read_blocks(stream, start, end),
                first_index,
            )


def _iter_whole_file_rows(
    contents: Iterable[tuple[str, bytes | None]],
) -> Iterator[tuple]:
    """Yield the rows of unsplit files, buffering files that fit in one block to batch their checksum computation."""
    buffered_files, buffered_bytes = [], 0

    def iter_buffered_rows() -> Iterator[tuple]:
        for (path, content), block in zip(
            buffered_files,
            codec.unframe_records([content for _, content in buffered_files]),
        ):
            yield from _iter_record_rows(path, len(content), [block])

    for path, content in contents:
        if content is None or len(content) > _READ_BLOCK_BYTES:
            with (
                _open_input_file(path) if content is None else pa.BufferReader(content)
            ) as stream:
                yield from _iter_record_rows(
                    path, stream.size(), _read_blocks(stream, 0, stream.size())
                )
            continue
        buffered_files.append((path, content))
        if (buffered_bytes := buffered_bytes + len(content)) >= _READ_BLOCK_BYTES:
            yield from iter_buffered_rows()
            buffered_files, buffered_bytes = [], 0
    yield from iter_buffered_rows()


def _read_blocks(
    stream: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[list[bytes], str | None]]:
    """Yield ``(payloads, error)`` for each block in the byte range ``[start, end)``, stopping at the first error."""
    error, read_size = None, _READ_BLOCK_BYTES
    while start < end and error is None:
        ((payloads, error),) = codec.unframe_records(
            [stream.read_at(min(read_size, end - start), start)]
        )
        if error == "truncated" and start + read_size < end:
            # The record only crosses the block boundary. Double the read size if no complete record fit.
            error = None
            read_size = _READ_BLOCK_BYTES if payloads else 2 * read_size
        start += sum(map(len, payloads)) + len(payloads) * codec.FRAMING_BYTES
        yield payloads, error


def _iter_record_rows(
    path: str,
    remaining_bytes: int,
    blocks: Iterable[tuple[list[bytes], str | None]],
    index: int = 0,
) -> Iterator[tuple]:
    """Yield a ``_RECORD_FIELDS`` row per intact record, then a status row on an error or at end of file."""
    status = "ok" if remaining_bytes else "empty"
    for payloads, error in blocks:
        for payload in payloads:
            n_bytes = len(payload) + codec.FRAMING_BYTES
            yield path, index, n_bytes, None, payload
            remaining_bytes = remaining_bytes - n_bytes
            index = index + 1
        status = error or status
    if status != "ok" or not remaining_bytes:
        yield path, None, remaining_bytes, status, None


def _with_outcomes(
    records: pa.RecordBatch, error_masks: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Drop the payload and set each record's outcome to its first match in ``error_masks``, or ``conforming``."""
    outcome_indices = np.argmax(
        [*error_masks.values(), np.ones(len(records), dtype=bool)], axis=0
    )
    outcomes = pc.coalesce(
        records["outcome"], pa.array([*error_masks, CONFORMING]).take(outcome_indices)
    )
    return records.drop_columns(["outcome", "payload"]).append_column(
        "outcome", outcomes
    )


def _decode_records(
    records: pa.RecordBatch, schema: StructType, window: int
) -> pa.RecordBatch:
    """Replace each record's payload with its validation outcome and, if it conforms, its features."""
    features, is_decodable = decode_features(records["payload"])
    record_indices = features["record"].to_numpy()
    kinds, lengths = (
        np.append(features[name].to_numpy(), -1) for name in ("kind", "length")
    )
    error_masks = {"undecodable": ~is_decodable}
    field_specs = []
    for field in schema:
        is_list = isinstance(field.dataType, ArrayType)
        is_float = isinstance(
            field.dataType.elementType if is_list else field.dataType, FloatType
        )
        kind = codec.FLOAT_LIST if is_float else codec.INT64_LIST
        match_indices = np.flatnonzero(pc.equal(features["name"], field.name.encode()))
        entry_indices = np.full(len(records), -1)
        entry_indices[record_indices[match_indices]] = match_indices
        error_masks[f"{field.name}:missing"] = entry_indices < 0
        error_masks[f"{field.name}:wrong_type"] = kinds[entry_indices] != kind
        error_masks[f"{field.name}:wrong_length"] = lengths[entry_indices] != (
            window if is_list else 1
        )
        field_specs.append((field.name, is_list, kind, entry_indices))

    result = _with_outcomes(records, error_masks)
    is_conforming = ~np.any(list(error_masks.values()), axis=0)
    take_indices = pa.array(np.cumsum(is_conforming) - 1, mask=~is_conforming)
    for name, is_list, kind, entry_indices in field_specs:
        numbers = unpack_numbers(
            features["packed"].take(entry_indices[is_conforming]), kind
        )
        values = (
            to_list_array(numbers, np.full(len(numbers) // window, window))
            if is_list
            else pa.array(numbers)
        )
        result = result.append_column(name, values.take(take_indices))
    return result


def _list_features(records: pa.RecordBatch) -> pa.RecordBatch:
    """Return an outcome row per record, followed by a row per distinct feature value list in the batch."""
    features, is_decodable = decode_features(records["payload"])
    grouped = pa.table(features).group_by(
        ["name", "kind", "length", "packed"], use_threads=False
    )
    distinct_lists = grouped.aggregate([("record", "count")])
    tables = [pa.table(_with_outcomes(records, {"undecodable": ~is_decodable}))]
    for kind, feature_type in FEATURE_TYPES.items():
        lists = distinct_lists.filter(pc.field("kind") == kind)
        numbers = unpack_numbers(lists["packed"].combine_chunks(), kind).astype(
            np.float64
        )
        columns = {
            "feature": lists["name"].cast(pa.string()),
            "feature_type": pa.repeat(feature_type, len(lists)),
            "length": lists["length"],
            "numbers": to_list_array(
                numbers, lists["length"].to_numpy() * (kind != codec.BYTES_LIST)
            ),
            "n_lists": lists["record_count"],
        }
        tables.append(pa.table(columns))
    return pa.concat_batches(
        pa.concat_tables(tables, promote_options="default").to_batches()
    )


def write_shards(
    examples: DataFrame, folder: str, dataset: str, shard_bytes: int = SHARD_BYTES
) -> str:
    """Write every column of ``examples`` as a feature, and return the shard folder.

    Shards are named ``<dataset>-NNNNN-of-NNNNN.tfrecords``. Each task attempt writes uniquely named
    temp files, and only those from attempts that Spark accepted are renamed, so failed or retried
    tasks are safe. The new shards are committed in one step by writing the ``<dataset>.json`` manifest;
    only then is ``<folder>/<dataset>`` overwritten and the shards moved into it.
    ``get_latest_shard_folder`` therefore finds a complete set even if a write is interrupted.
    """
    spark = examples.sparkSession
    final_subdir = f"{dataset}/shards"
    staging = files.ManagedFolder(spark, files.qualify_path(spark, folder), ".staging")
    temp_dir = staging.path
    staged_dir = f"{staging.path}/shards"
    files.make_folder(spark, staged_dir)
    ship_package(spark)
    try:
        # Each task returns a single summary row, regardless of how much it wrote.
        task_results = examples.mapInArrow(
            partial(_write_temp_shards, temp_dir, shard_bytes), _TEMP_SHARDS_SCHEMA
        ).collect()
        *shard_offsets, total = itertools.accumulate(
            (task.n_shards for task in task_results), initial=0
        )
        rename_rows = [
            (*task, offset) for task, offset in zip(task_results, shard_offsets)
        ]
        renames_df = create_small_df(
            spark, rename_rows, f"{_TEMP_SHARDS_SCHEMA}, first bigint"
        )
        renames_df.mapInArrow(
            partial(_name_drafts, f"{staged_dir}/{dataset}", total), renames_df.schema
        ).collect()
    except BaseException:
        staging.remove()
        raise
    files.write_json(
        spark,
        f"{folder}/{dataset}.json",
        {"places": [f"{staging.name}/shards", final_subdir]},
    )
    summary_df = create_small_df(
        spark,
        [(total, sum(task.n_records for task in task_results))],
        "n_shards bigint, n_records bigint",
    )
    summary_df.write.json(f"{folder}/{dataset}", mode="overwrite")
    files.move(spark, staged_dir, f"{folder}/{final_subdir}")
    staging.remove()
    return get_latest_shard_folder(spark, folder, dataset)


def get_latest_shard_folder(spark: SparkSession, folder: str, dataset: str) -> str:
    """Return the folder with the latest complete set of shards that ``write_shards`` committed for a dataset."""
    candidates = (
        f"{folder}/{subdir}"
        for subdir in files.read_json(spark, f"{folder}/{dataset}.json")["places"]
    )
    return next(path for path in candidates if files.exists(spark, path))


def _write_temp_shards(
    folder: str, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one task's examples to ``<stem>-0.tmp``, ``<stem>-1.tmp`` and so on."""
    stem = f"{folder}/{uuid.uuid4().hex}"
    n_shards = 0
    n_records = 0
    chunks = ((len(batch), _encode_batch(batch)) for batch in batches if len(batch))
    for first_chunk in chunks:
        with _open_output_stream(f"{stem}-{n_shards}.tmp") as stream:
            for count, chunk in itertools.chain([first_chunk], chunks):
                stream.write(chunk)
                n_records += count
                if stream.tell() >= shard_bytes:
                    break
        n_shards += 1
    yield pa.record_batch(
        {"stem": [stem], "n_shards": [n_shards], "n_records": [n_records]}
    )


def _name_drafts(
    prefix: str, total: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename each task's temp files to shards numbered from ``first``, tolerating renames by an earlier attempt."""
    file_system, prefix = _resolve_uri(prefix)
    for batch in batches:
        for task in batch.to_pylist():
            _, stem = _resolve_uri(task["stem"])
            for shard_index in range(task["n_shards"]):
                shard_path = f"{prefix}-{task['first'] + shard_index:05d}-of-{total:05d}.tfrecords"
                try:
                    file_system.move(f"{stem}-{shard_index}.tmp", shard_path)
                except OSError:
                    if not file_system.get_file_info(shard_path).is_file:
                        raise
        yield batch


def _encode_batch(batch: pa.RecordBatch) -> bytes:
    features = []
    for name, column in zip(batch.schema.names, batch.columns):
        is_list = pa.types.is_list(column.type)
        if column.null_count or (is_list and column.flatten().null_count):
            raise ValueError(
                f"feature {name} holds a null, which an Example cannot store"
            )
        if is_list:
            features.append(
                codec.encode_feature(name, flatten_values(column), list_lengths(column))
            )
        else:
            features.append(
                codec.encode_feature(name, column.to_numpy(), np.ones(len(column), int))
            )
    return codec.frame_records(codec.encode_examples(features))


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path for use in a Python worker."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", uri), safe="/:@")
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(path)
