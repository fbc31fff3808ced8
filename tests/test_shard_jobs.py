"""Tests for profiling and training from TFRecord shards. Handcrafted records are synthetic and deliberately corrupted."""

import math
import random
from collections import defaultdict
from fnmatch import fnmatchcase
from pathlib import Path

import numpy as np
import pytest
from google.protobuf.message import DecodeError

from hourcast.models.bundle import Bundle
from hourcast.models.training import TrainingOptions
from hourcast.operators.counts import fit_stats
from hourcast.operators.series import build_full_panel
from hourcast.plans import examples, shard_training, training, validation
from hourcast.plans.datasets import build_dataset_windows
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    CHANNELS,
    ENCODED_SCHEMA,
    WINDOW_KEY,
)
from hourcast.sources import shards
from hourcast.sources.artifacts import write_vocabulary
from hourcast.sources.record_codec import frame_records
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL
from tests.support import records
from tests.support.comparing import assert_same_rows

TYPES = {"int64_list": "INT", "float_list": "FLOAT", "bytes_list": "BYTES"}


def reference_profile(contents):
    """Yield the expected per-feature statistics, parsing each file's records with the protobuf library."""
    lists_by_feature, n_records = defaultdict(list), 0
    for payload in (
        payload
        for content in contents
        for payload in records.parse_tfrecord_file(content)[0]
    ):
        try:
            features = records.example_class().FromString(payload).features.feature
        except DecodeError:
            continue
        n_records += 1
        for name, feature in features.items():
            if kind := next((kind for kind in TYPES if feature.HasField(kind)), None):
                lists_by_feature[name, TYPES[kind]].append(
                    list(getattr(feature, kind).value)
                )
    for (name, kind), value_lists in lists_by_feature.items():
        lengths, values = set(map(len, value_lists)), [
            value for values in value_lists for value in values
        ]
        finite_values = (
            []
            if kind == "BYTES"
            else [float(value) for value in values if math.isfinite(value)]
        )
        aggregations = {
            "mean": np.mean,
            "std": np.std,
            "min_value": min,
            "median": np.median,
            "max_value": max,
        }
        yield {
            "feature": name,
            "feature_type": kind,
            "required": len(value_lists) == n_records,
            "n_present": len(value_lists),
            "n_missing": n_records - len(value_lists),
            "min_length": min(lengths),
            "max_length": max(lengths),
            "fixed_length": min(lengths) if len(lengths) == 1 else None,
            "n_values": len(values if kind == "BYTES" else finite_values),
            "n_invalid": 0 if kind == "BYTES" else len(values) - len(finite_values),
            "n_zeros": finite_values.count(0),
            **{
                column: float(agg_fn(finite_values)) if finite_values else None
                for column, agg_fn in aggregations.items()
            },
        }


def test_archive_profile_matches_protobuf_reference(spark, tables):
    archive = tables.query("SELECT * FROM example_shards").to_pylist()
    contents = [
        row["content"]
        for row in archive
        if fnmatchcase(Path(row["file_path"]).name, examples.RAW_SHARD_PATTERN)
    ]
    assert_same_rows(
        validation.profile_example_shards(spark, tables.folder),
        list(reference_profile(contents)),
    )


def test_profiles_files_matching_glob_with_arbitrary_or_malformed_records(
    spark, tmp_path, folder
):
    def encode_feature_entry(name, feature):
        return records.encode_delimited_field(
            1,
            records.encode_delimited_field(
                1,
                records.encode_delimited_field(1, name)
                + records.encode_delimited_field(2, feature),
            ),
        )

    payloads = [
        records.make_example(
            {
                "x": [0, 4, -1],
                "X": [1.5, math.nan, -0.0],
                "a:b": [b"", b"c"],
                "é": [2**40],
            }
        ),
        records.make_example({"x": [9]}) + records.make_example({"x": [math.inf]}),
        records.make_example({"x": [7], "gone": [1]}, packed=False)
        + encode_feature_entry(b"gone", b"")
        + encode_feature_entry(b"", b"\x1a\x00"),
        b"",
        b"\x0a\x05 cut",
    ]
    contents = [frame_records(payloads), frame_records(payloads[:2])[:-1]]
    for i, content in enumerate([*contents, contents[0]]):
        (tmp_path / f"{i}.{'tmp' if i == 2 else 'tfrecords'}").write_bytes(content)
    assert_same_rows(
        validation.profile_shards(spark, f"{tmp_path}/*.tfrecords", folder),
        list(reference_profile(contents)),
    )
    faults = spark.read.parquet(f"{folder}/faults").collect()
    assert sorted(row.reason for row in faults) == ["truncated", "undecodable"]
    assert validation.read_schema(spark, folder).count() == 6


def test_model_trained_from_shards_explains_holdout_variance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pickups = read_pickups(spark, data_dir)
    scores_df = shard_training.train_from_shards(spark, data_dir)
    windows_df = build_dataset_windows(
        build_full_panel(pickups, [AREA_COL], DEFAULT_SPEC), DEFAULT_SPEC, EVAL
    )
    targets_df = windows_df.selectExpr(*WINDOW_KEY, "target AS target_norm")
    assert_same_rows(scores_df.select(*targets_df.columns), targets_df)
    assert scores_df.select("n_train_records").distinct().collect() == [
        (scores_df.count() // 239 * 455,)
    ]
    scores_pdf = scores_df.join(
        fit_stats(pickups, [AREA_COL], DEFAULT_SPEC), AREA_COL
    ).toPandas()
    assert np.square(
        scores_pdf.prediction_norm - scores_pdf.target_norm
    ).mean() <= 0.7 * scores_pdf.target_norm.var(ddof=0)


def make_external_record(seed, **overrides):
    rng = random.Random(seed)
    features = {name: [rng.random() for _ in range(24)] for name in CHANNELS}
    return records.make_example(
        {
            "target": [rng.random()],
            AREA_STEPS_COL: [seed % 3] * 24,
            **features,
            **overrides,
        },
        seed % 2,
    )


@pytest.fixture
def train_on(spark, bundle, tmp_path):
    """Return a function that trains on one shard with the given content, using a single-window holdout set."""
    bundle.transform.save(str(tmp_path))
    write_vocabulary(spark.range(100).toDF(AREA_COL), str(tmp_path))

    def run(content, job_name, holdout_target=1.0):
        window_key = {AREA_COL: [1], "target_date": [18_007], "target_hour": [5]}
        (tmp_path / "eval-0.tfrecords").write_bytes(
            frame_records(
                [make_external_record(1, target=[holdout_target], **window_key)]
            )
        )
        (tmp_path / "train-0.tfrecords").write_bytes(content)
        paths = (f"{tmp_path}/{name}" for name in ("train-*", "eval-*", "", job_name))
        return shard_training.train_on_shards(
            spark, *paths, options=TrainingOptions(epochs=1)
        )

    return run


def test_training_on_external_shards_is_independent_of_record_order_and_holdout(
    spark, train_on
):
    payloads = [make_external_record(seed) for seed in range(200)]
    first_export = train_on(frame_records(payloads), "first")
    second_export = train_on(
        frame_records(payloads[::-1]), "second", holdout_target=50.0
    )
    models = [
        Bundle.load(spark, export).model for export in (first_export, second_export)
    ]
    np.testing.assert_array_equal(*(model.weights for model in models))
    assert [len(row.embedding) for row in models[0].embeddings.collect()] == [5] * 3
    (score,) = training.holdout_scores(spark, second_export).collect()
    assert (
        score[AREA_COL],
        str(score.target_date),
        score.target_hour,
        score.target_norm,
    ) == (1, "2019-04-21", 5, 50)


def test_list_features_are_stored_losslessly_as_packed_binary(
    spark, train_on, tmp_path
):
    train_on(frame_records([make_external_record(seed) for seed in range(20)]), "job")
    stored_df = shards.filter_conforming_records(
        spark.read.parquet(f"{tmp_path}/job/decoded/train")
    )
    assert {dict(stored_df.dtypes)[name] for name in (*CHANNELS, AREA_STEPS_COL)} == {
        "binary"
    }
    scanned_df = shards.scan_shards(
        shards.read_shard_files(spark, f"{tmp_path}/train-*"), 24, ENCODED_SCHEMA
    )
    expected_df = shards.filter_conforming_records(scanned_df).select(
        *ENCODED_SCHEMA.names
    )
    assert sorted(
        shards.unpack_list_features(stored_df, 24, ENCODED_SCHEMA).collect()
    ) == sorted(expected_df.collect())


def test_flags_only_records_with_nan_or_infinity(spark):
    overrides = [
        {},
        {"n_trips": [math.nan]},
        {"month_cos": [math.inf] + [0.0] * 23},
        {},
        {"target": [-math.inf]},
    ]
    overrides += [{"n_trips": [0.0] * 23 + [math.nan]}, {}]
    content = frame_records(
        [
            make_external_record(seed, **override)
            for seed, override in enumerate(overrides)
        ]
    )
    files_df = spark.createDataFrame(
        [("a", content), ("b", b"")], "file_path string, content binary"
    )
    scanned_df = shards.scan_shards_packed(files_df, 24, ENCODED_SCHEMA)
    faults = {
        row.record_index: row.reason for row in shards.faults(scanned_df).collect()
    }
    assert faults == {
        1: "n_trips:wrong_length",
        2: "not_finite",
        4: "not_finite",
        5: "not_finite",
    }


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (
            frame_records([make_external_record(0), make_external_record(1)])[:-1],
            "truncated",
        ),
        (
            frame_records(
                [make_external_record(0), make_external_record(1, n_trips=[1.0])]
            ),
            "record 1 of .* n_trips:wrong_length",
        ),
        (
            frame_records([make_external_record(0, hour_sin=[math.nan] * 24)]),
            "not_finite",
        ),
        (b"", "no training windows"),
    ],
    ids=["cut", "short", "nan", "empty"],
)
def test_invalid_shards_raise_without_exporting_model(
    train_on, tmp_path, content, reason
):
    with pytest.raises(ValueError, match=reason):
        train_on(content, "job")
    assert not (tmp_path / "job" / "export").exists()
