import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hourcast.operators.series import grid_series
from hourcast.operators.windows import raw_windows
from hourcast.plans import examples
from hourcast.schema import AREA_COL, ENCODED_SCHEMA, RAW_SCHEMA
from hourcast.sources import files, shards
from hourcast.sources.record_codec import frame_records
from hourcast.sources.tables import read_table
from hourcast.spec import DEFAULT_SPEC
from tests.support import records
from tests.support.awkward import START, make_raw_features
from tests.support.comparing import assert_same_rows
from tests.support.plans import get_query_plan
from tests.support.stopping import fail_first_task_attempt, stopped_at


@pytest.fixture(scope="module")
def windows(pickups):
    return raw_windows(grid_series(pickups, [AREA_COL], DEFAULT_SPEC), 24).select(
        *RAW_SCHEMA.names
    )


def list_shard_names(folder):
    return sorted(
        path.name
        for path in Path(folder).rglob("*")
        if path.suffix in (".tfrecords", ".tmp")
    )


def read_conforming_records(spark, folder, pattern="*.tfrecords", schema=RAW_SCHEMA):
    scanned_df = shards.scan_shards(
        shards.read_shard_files(spark, folder, pattern), 24, schema
    )
    return shards.filter_conforming_records(scanned_df).select(*schema.names)


def test_reference_reader_parses_written_shards(windows, folder):
    subset_df = windows.filter("hour[0] = 3 AND day_of_week[0] = 1")
    shard_dir = shards.write_shards(subset_df, folder, "eval_raw")
    parsed_files = [
        records.parse_tfrecord_file(path.read_bytes())
        for path in Path(shard_dir).iterdir()
    ]
    assert {status for _, status in parsed_files} == {"ok"}
    assert_same_rows(
        subset_df,
        [
            records.raw_window(payload)
            for payloads, _ in parsed_files
            for payload in payloads
        ],
    )


def test_decoding_fuzzed_records_matches_protobuf_reference(spark):
    # The records are synthetic and deliberately corrupted.
    rng, payloads = random.Random(1), []
    for _ in range(1500):
        features = make_raw_features(rng.choice([8, -3]), START, rng) | {
            AREA_COL: [8],
            "target": [1.0],
            "x": [b"extra"],
        }
        payload = bytearray(records.make_example(features, packed=rng.random() < 0.8))
        payload[rng.randrange(len(payload))] = rng.randrange(256)
        payloads.append(
            bytes(payload)
            + rng.choice([b"", b"", b"\x13\x08\x01\x14", b"\x13", b"\x14", b"\x15abcd"])
        )
    archive_df = spark.createDataFrame(
        [("file", frame_records(payloads))], "file_path string, content binary"
    )
    expected = [
        {"record_index": n, **window}
        for n, window in enumerate(map(records.raw_window, payloads))
        if window
    ]
    assert_same_rows(
        shards.filter_conforming_records(shards.scan_shards(archive_df, 24)).drop(
            "file_path"
        ),
        expected,
    )


def test_shard_table_is_scanned_once(spark, awkward):
    plan = get_query_plan(
        shards.scan_shards(read_table(spark, awkward.folder, "example_shards"), 24)
    )
    assert plan.count("content:binary") == 1


@pytest.mark.parametrize("status", ["ok", "truncated", "corrupt"])
def test_oversized_file_is_read_in_blocks_and_decoded_in_parallel(
    spark, folder, monkeypatch, status
):
    # The records are synthetic and deliberately corrupted. One is longer than two blocks.
    rng = random.Random(2)
    features = [
        make_raw_features(8, START, rng) | {AREA_COL: [8], "target": [float(n)]}
        for n in range(800)
    ]
    features[5]["x"] = [bytes(600_000)]
    content = bytearray(
        frame_records([records.make_example(window) for window in features])
    )
    if status == "truncated":
        del content[-7:]
    if status == "corrupt":
        content[-100_000] ^= 1
    Path(folder).mkdir()
    Path(folder, "100% of it.tfrecords").write_bytes(content)
    monkeypatch.setattr(shards, "MAX_FILE_BYTES", 1000)

    scanned_df = shards.scan_shards(shards.read_shard_files(spark, folder), 24)
    payloads, expected_status = records.parse_tfrecord_file(bytes(content))
    summary = shards.summarize_files(scanned_df).first()
    assert summary.status == expected_status == status
    assert summary.intact_bytes + summary.lost_bytes == len(content)
    expected = [
        {"record_index": n, **records.raw_window(payload)}
        for n, payload in enumerate(payloads)
    ]
    assert_same_rows(
        shards.filter_conforming_records(scanned_df).drop("file_path"), expected
    )
    assert (
        scanned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(payloads) / 5
    )

    in_memory_df = spark.createDataFrame(
        [("file", bytes(content))], "file_path string, content binary"
    )
    assert_same_rows(
        shards.scan_shards(in_memory_df, 24).drop("file_path"),
        scanned_df.drop("file_path"),
    )


def test_byte_range_scan_stops_at_first_corruption_without_shuffling_records(
    spark, folder, monkeypatch
):
    # The files are synthetic and deliberately corrupted. Each payload is itself a sequence of framed records.
    rng, contents = random.Random(3), {}
    for i in range(60):
        content = bytearray(
            frame_records(
                [
                    frame_records([rng.randbytes(rng.randrange(9))] * 2)
                    for _ in range(100)
                ]
            )
        )
        for _ in range(i % 3):
            content[rng.randrange(len(content))] ^= 1 << rng.randrange(8)
        contents[f"{i}.tfrecords"] = bytes(
            content[: len(content) - i % 2 * rng.randrange(200)]
        )
    Path(folder).mkdir()
    for name, content in contents.items():
        Path(folder, name).write_bytes(content)
    monkeypatch.setattr(shards, "MAX_FILE_BYTES", 2000)

    def scan(files_df):
        return shards.scan_shards(files_df, 24).withColumn(
            "file_path", F.substring_index("file_path", "/", -1)
        )

    range_scan_df = scan(shards.read_shard_files(spark, folder))
    assert_same_rows(
        range_scan_df,
        scan(
            spark.createDataFrame(contents.items(), "file_path string, content binary")
        ),
    )
    assert "payload" not in get_query_plan(range_scan_df)


def test_shard_folder_is_scanned_once(spark, awkward):
    plan = get_query_plan(
        shards.scan_shards(shards.read_shard_files(spark, awkward.folder), 24)
    )
    assert plan.count("content:binary") == 1


def test_rerun_removes_stale_shards(spark, windows, folder):
    shards.write_shards(windows.repartition(5), folder, "eval_raw")
    assert list_shard_names(folder) == [
        f"eval_raw-{i:05d}-of-00005.tfrecords" for i in range(5)
    ]
    shards.write_shards(windows.repartition(1), folder, "eval_raw")
    assert list_shard_names(folder) == ["eval_raw-00000-of-00001.tfrecords"]
    assert_same_rows(read_conforming_records(spark, folder), windows)


def test_failed_write_preserves_existing_shards(spark, windows, folder):
    shards.write_shards(windows.repartition(2), folder, "eval_raw")
    original_names = list_shard_names(folder)
    invalid_df = windows.withColumn(
        "target", F.when(F.col("target") != 3, F.col("target"))
    ).coalesce(1)
    with pytest.raises(Exception, match="holds a null"):
        shards.write_shards(invalid_df, folder, "eval_raw")
    assert list_shard_names(folder) == original_names
    assert read_conforming_records(spark, folder).count() == windows.count()


def test_crash_at_any_commit_step_leaves_complete_shard_set(spark, windows, folder):
    def count_shards_and_records():
        shard_dir = shards.get_latest_shard_folder(spark, folder, "eval_raw")
        return (
            len(list_shard_names(shard_dir)),
            read_conforming_records(spark, shard_dir).count(),
        )

    def fail_before_rename(spark, source, target):
        if target.endswith("shards"):
            raise RuntimeError("simulated stop")
        original_move(spark, source, target)

    subset_df = windows.limit(100)
    original_move = files.move
    shards.write_shards(subset_df.repartition(2), folder, "eval_raw")
    with stopped_at("eval_raw.json"):
        shards.write_shards(subset_df.repartition(3), folder, "eval_raw")
    assert count_shards_and_records() == (2, 100)
    with mock.patch.object(files, "move", fail_before_rename), pytest.raises(
        RuntimeError
    ):
        shards.write_shards(subset_df.repartition(4), folder, "eval_raw")
    assert count_shards_and_records() == (4, 100)


def test_task_retries_do_not_drop_or_duplicate_records(spark, windows, folder):
    shards.write_shards(
        fail_first_task_attempt(windows.repartition(3)), folder, "eval_raw"
    )
    assert len(list_shard_names(folder)) == 3
    assert_same_rows(read_conforming_records(spark, folder), windows)


def test_rename_task_is_idempotent_on_retry(spark, windows, folder, monkeypatch):
    original_rename = shards._name_drafts

    def fail_after_rename(*args):
        yield from original_rename(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    monkeypatch.setattr(shards, "_name_drafts", fail_after_rename)
    shards.write_shards(windows.repartition(3), folder, "eval_raw")
    assert list_shard_names(folder) == [
        f"eval_raw-{i:05d}-of-00003.tfrecords" for i in range(3)
    ]
    assert_same_rows(read_conforming_records(spark, folder), windows)


def test_writer_rolls_over_to_new_shard_at_size_limit(spark, folder):
    shards.write_shards(
        spark.range(25_000, numPartitions=1), folder, "ids", shard_bytes=1
    )
    assert len(list_shard_names(folder)) == 3


def test_transformed_splits_use_separate_prefixes(spark, pickups, folder):
    examples.export_shards(pickups, DEFAULT_SPEC, folder)
    record_counts = [
        read_conforming_records(
            spark, folder, shards.shard_pattern(name), ENCODED_SCHEMA
        ).count()
        for name in ("train", "eval")
    ]
    assert record_counts == [9 * 455, 9 * 239]


def test_invalid_records_are_quarantined_with_reason(spark, awkward, folder):
    examples.import_shards(
        examples.read_archived_raw_shards(spark, awkward.folder), 24, folder
    )
    assert dict(
        spark.read.parquet(f"{folder}/quarantine").groupBy("reason").count().collect()
    ) == {
        "truncated": 4,
        "corrupt": 3,
        "undecodable": 2,
        "month:missing": 1,
        "community_area_code:missing": 1,
        "hour:wrong_length": 1,
        "hour:wrong_type": 1,
        "target:wrong_length": 1,
    }


def test_audit_reports_all_nan_inputs(spark, awkward, bundle, folder):
    bundle.transform.save(folder)
    examples.audit_shards(
        examples.read_archived_raw_shards(spark, awkward.folder), folder, folder
    )
    nan_inputs = spark.read.parquet(f"{folder}/nan_inputs").collect()
    assert nan_inputs == [("a/b c/eval_raw-00002-of-00011.tfrecords", 4, "n_trips", 2)]
