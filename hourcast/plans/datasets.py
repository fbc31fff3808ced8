"""Pipeline stage 2: write the model-ready window datasets, their feature transform and their manifest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.functions.clock import date_hour_columns
from hourcast.operators.counts import count_hourly, has_stats, join_stats
from hourcast.operators.features import (
    FeatureTransform,
    encode_series,
    build_encoded_windows,
)
from hourcast.operators.ordering import assign_batches
from hourcast.operators.series import (
    grid_series,
    build_vocabulary_panel,
    build_split_series,
)
from hourcast.operators.shapes import require_schema
from hourcast.operators.windows import (
    explode_targets,
    raw_windows,
    element_after_window,
    window_count,
)
from hourcast.plans.metadata import write_metadata
from hourcast.runtime import materialize, new_scratch_folder, run_concurrently
from hourcast.schema import (
    AREA_COL,
    ENCODED_ARRAY_FEATURES,
    ENCODED_SCHEMA,
    RAW_ARRAY_FEATURES,
    RAW_SCHEMA,
    TARGET_COL,
    WINDOW_KEY,
)
from hourcast.sources import files
from hourcast.sources.artifacts import read_stats, read_vocabulary
from hourcast.sources.outputs import (
    write_parquet_table,
    write_json_report,
    two_level_lists,
)
from hourcast.sources.tables import read_pickups
from hourcast.spec import DEFAULT_SPEC, EVAL, SPARE_AREAS, SPLITS, TRAIN, DatasetSpec

EVAL_RAW = "eval_raw"
DATASET_NAMES = (TRAIN, EVAL, EVAL_RAW)


@dataclass(frozen=True)
class Datasets:
    """Reader for a folder written by ``write_datasets``."""

    spark: SparkSession
    folder: str

    @property
    def manifest(self) -> dict:
        """File patterns, schemas, ``n_areas`` and window counts. Written last, after all other outputs."""
        return files.read_json(self.spark, f"{self.folder}/manifest.json")

    @property
    def transform(self) -> FeatureTransform:
        return FeatureTransform.load(self._place, self.spark)

    @property
    def _place(self) -> str:
        """Current data location: the folder itself, or its staging subfolder during an overwrite."""
        staging_name = files.read_json(
            self.spark, f"{self.folder}/manifest.json", default={}
        ).get("stand_in")
        return f"{self.folder}/{staging_name}" if staging_name else self.folder

    def pattern(self, name: str) -> str:
        return _shard_pattern(self._place, name)

    def read(self, name: str, pattern: str | None = None) -> DataFrame:
        """Read a dataset's shards, or the files matching ``pattern``, using the dataset's saved schema."""
        schema = StructType.fromJson(self.manifest["schemas"][name])
        return self.spark.read.schema(schema).parquet(pattern or self.pattern(name))


def _shard_pattern(folder: str, name: str) -> str:
    return f"{folder}/{name}/part-*.parquet"


def get_dataset_schema(name: str) -> StructType:
    """Return the fixed feature schema for one of ``DATASET_NAMES``."""
    return RAW_SCHEMA if name == EVAL_RAW else ENCODED_SCHEMA


def build_dataset_windows(
    panel: DataFrame, spec: DatasetSpec, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Build the windows for one of ``DATASET_NAMES`` from a panel that includes its stats columns.

    Array columns listed in ``required`` have non-nullable elements.
    """
    series = build_split_series(panel, spec, [TRAIN if name == TRAIN else EVAL])
    if name == EVAL_RAW:
        return raw_windows(series, spec.window, spec.drop_last, required=required)
    return build_encoded_windows(
        encode_series(series), spec.window, spec.drop_last, required=required
    )


def compute_dataset_sizes(
    series: DataFrame, spec: DatasetSpec, batch_size: int = 128
) -> DataFrame:
    """Compute the nominal and actual number of windows and training steps per split.

    The nominal ``reported_windows`` is the window count of a single unpadded series. Both are
    returned because a step budget based on the nominal count covers only a fraction of the data.
    """
    per_area = series.withColumn(
        "windows", window_count(spec.window, spec.drop_last)
    ).selectExpr(
        "split",
        "1 AS areas",
        "windows",
        "aggregate(counts, 0L, (sum, n) -> sum + n) AS trips",
        f"aggregate(slice(counts, {spec.window + 1}, windows), 0L, (sum, n) -> sum + n) AS targets",
        "0 AS reported",
    )
    reported_windows = {split: len(spec.hours(split)) - spec.window for split in SPLITS}
    nominal_rows_sql = ", ".join(
        f"('{split}', {SPARE_AREAS}, 0, 0, 0, {n_windows})"
        for split, n_windows in reported_windows.items()
    )
    return (
        per_area.union(series.sparkSession.sql(f"VALUES {nominal_rows_sql}"))
        .groupBy("split")
        .agg(
            F.sum("areas").alias("n_areas"),
            F.sum("reported").alias("reported_windows"),
            F.ceil(F.sum("reported") / batch_size).alias("steps_per_epoch"),
            F.sum("windows").alias("actual_windows"),
            F.ceil(F.sum("windows") / batch_size).alias("actual_steps_per_epoch"),
            F.sum("trips").alias("n_trips"),
            F.sum("targets").alias("target_sum"),
        )
    )


def write_datasets(
    panel: DataFrame,
    spec: DatasetSpec,
    folder: str,
    names: Sequence[str] = DATASET_NAMES,
    shards: int | None = None,
) -> Datasets:
    """Overwrite the named datasets, the transform and the manifest in ``folder``.

    Only the compact panel is materialized and reused across outputs. Windows are written without
    a shuffle unless ``shards`` is set, in which case they are repartitioned first.

    Existing datasets are not overwritten until the manifest points to a complete staging copy, so
    ``Datasets`` reads either the old or the new set if a rerun is interrupted. Writing to a new
    folder skips the staging copy.
    """
    spark = panel.sparkSession
    panel = materialize(panel)
    manifest_path = f"{folder}/manifest.json"
    staging = files.ManagedFolder(spark, folder, "stand-in")
    if files.exists(spark, manifest_path):
        manifest = _write_dataset_files(panel, spec, staging.path, names, shards)
        files.write_json(spark, manifest_path, manifest | {"stand_in": staging.name})
    files.write_json(
        spark, manifest_path, _write_dataset_files(panel, spec, folder, names, shards)
    )
    staging.remove()
    return Datasets(spark, folder)


def _write_dataset_files(
    panel: DataFrame,
    spec: DatasetSpec,
    folder: str,
    names: Sequence[str],
    shards: int | None,
) -> dict:
    """Write the datasets, their sizes and the transform, and return their manifest."""

    def write_dataset(name: str) -> dict:
        schema = get_dataset_schema(name)
        array_cols = RAW_ARRAY_FEATURES if name == EVAL_RAW else ENCODED_ARRAY_FEATURES
        windows = require_schema(
            build_dataset_windows(panel, spec, name, required=array_cols),
            schema,
            spec.window,
        )
        return write_parquet_table(
            windows.repartition(shards, *WINDOW_KEY) if shards else windows,
            folder,
            name,
        ).schema.jsonValue()

    with two_level_lists(panel.sparkSession):
        *schemas, sizes, _ = run_concurrently(
            panel.sparkSession,
            *(partial(write_dataset, name) for name in names),
            lambda: write_json_report(
                compute_dataset_sizes(build_split_series(panel, spec), spec),
                folder,
                "sizes",
            ).collect(),
            lambda: FeatureTransform(panel.filter(has_stats()), spec.window).save(
                folder
            ),
        )
    return {
        "paths": {name: _shard_pattern(folder, name) for name in names},
        "schemas": dict(zip(names, schemas)),
        "n_areas": sizes[0].n_areas,
        "windows": {
            row.split: {"reported": row.reported_windows, "actual": row.actual_windows}
            for row in sizes
        },
    }


def build_datasets(
    pickups: DataFrame,
    spec: DatasetSpec,
    metadata_folder: str,
    folder: str,
    shards: int | None = None,
) -> Datasets:
    """Write all datasets using the vocabulary and stats saved in ``metadata_folder``."""
    spark, hours = pickups.sparkSession, spec.hours()
    panel = build_vocabulary_panel(
        count_hourly(pickups, [AREA_COL], hours),
        read_vocabulary(spark, metadata_folder),
        hours,
    )
    return write_datasets(
        join_stats(panel, read_stats(spark, metadata_folder), [AREA_COL]),
        spec,
        folder,
        shards=shards,
    )


def build_training_datasets(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Run the metadata and dataset stages on ``trips``, and return the stored training and hold-out windows."""
    pickups = read_pickups(spark, data_dir)
    folder = new_scratch_folder(spark, "datasets")
    write_metadata(pickups, spec, folder)
    datasets = build_datasets(pickups, spec, folder, folder)
    return datasets.read(TRAIN).unionByName(datasets.read(EVAL))


def dataset_manifest(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Write and return the nominal and actual dataset sizes used for training."""
    sizes = compute_dataset_sizes(
        grid_series(read_pickups(spark, data_dir), [AREA_COL], spec), spec
    )
    return write_json_report(sizes, new_scratch_folder(spark, "datasets"), "sizes")


def training_minibatches(
    spark: SparkSession,
    data_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
    epochs: int = 10,
    batch_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Assign all training windows to reproducible mini-batches, reshuffling for each epoch."""
    series = materialize(
        grid_series(read_pickups(spark, data_dir), [AREA_COL], spec, [TRAIN])
    )
    windows = explode_targets(series, spec.window, spec.drop_last).select(
        AREA_COL, "slot", element_after_window("counts", spec.window).alias(TARGET_COL)
    )
    batches = assign_batches(windows, [AREA_COL, "slot"], epochs, batch_size, seed)
    return batches.select(
        "epoch", AREA_COL, *date_hour_columns("target_"), TARGET_COL, "batch"
    )
