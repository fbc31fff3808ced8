"""File-based registry of published model versions, with one default version per model name."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.models.bundle import Bundle
from hourcast.sources import files
from hourcast.spec import to_naive_utc

_INDEX_SCHEMA = """
    model_name string, default_version_id bigint,
    versions array<struct<version_id bigint, version_name string, replaced_version_id bigint>>"""


class ModelRegistry:
    """Stores versions in ``<root>/<model>/version-<id>`` and lists them in ``<model>/index.json``.

    The index is replaced atomically, and only after the version is fully written. An interrupted
    publish is invisible to readers and safe to retry. Assumes a single writer per model at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.root = root

    def publish(
        self,
        bundle: Bundle,
        model_name: str,
        version_id: int | None = None,
        created_at: datetime | None = None,
    ) -> int:
        """Publish a version and make it the default. Publishing an already published id is a no-op.

        If ``version_id`` is omitted, the next available id is reserved. Returns the version id.
        """
        if version_id is None:
            version_id = self.reserve_id(model_name)
        if self.is_published(model_name, version_id):
            return version_id

        bundle.save(self._version_folder(model_name, version_id))
        index = self._index(model_name)
        index["versions"].append(
            {
                "version_id": version_id,
                "version_name": f"v{to_naive_utc(created_at or datetime.now(timezone.utc)):%Y%m%d_%H%M%S}",
                "replaced_version_id": index["default_version_id"],
            }
        )
        self._write_index(index, version_id)
        return version_id

    def set_default(self, model_name: str, version_id: int) -> None:
        """Make a published version the default, for example to roll back."""
        self._require(model_name, version_id)
        self._write_index(self._index(model_name), version_id)

    def is_published(self, model_name: str, version_id: int | None) -> bool:
        return any(
            version["version_id"] == version_id
            for version in self._index(model_name)["versions"]
        )

    def default_version(self, model_name: str) -> int | None:
        return self._index(model_name)["default_version_id"]

    def reserve_id(self, model_name: str) -> int:
        """Reserve a new version id. It is never reissued, even if this job stops before publishing."""
        index = self._index(model_name)
        reserved_id = (
            max(
                [
                    index["reserved_id"],
                    *(version["version_id"] for version in index["versions"]),
                ]
            )
            + 1
        )
        self._write_index(
            index | {"reserved_id": reserved_id}, index["default_version_id"]
        )
        return reserved_id

    def load(self, model_name: str, version_id: int | None = None) -> Bundle:
        """Load the given version, or the default version if ``version_id`` is omitted."""
        if version_id is None:
            version_id = self.default_version(model_name)
        self._require(model_name, version_id)
        return Bundle.load(self._spark, self._version_folder(model_name, version_id))

    def describe(self) -> DataFrame:
        """Return one row per published version, with checksums of its stored artifacts."""
        files.make_folder(self._spark, self.root)
        file_path = F.col("_metadata.file_path")

        def read_files(file_format: str, glob_pattern: str, schema: str) -> DataFrame:
            options = {"recursiveFileLookup": True, "pathGlobFilter": glob_pattern}
            return self._spark.read.load(self.root, file_format, schema, **options)

        version_folder = F.regexp_extract(
            file_path, r".*/([^/]+/version--?[0-9]+)/", 1
        ).alias("folder")
        model_json_df = read_files("json", "model.json", "weights array<double>")
        parquet_df = read_files(
            "parquet", "*.parquet", "embedding array<float>, mean double"
        )
        artifacts_df = model_json_df.select(version_folder, "weights").unionByName(
            parquet_df.select(
                version_folder,
                F.col("embedding").cast("array<double>").alias("weights"),
                "mean",
            ),
            allowMissingColumns=True,
        )
        checksums_df = artifacts_df.groupBy("folder").agg(
            F.sum(F.array_size("weights")).alias("n_weights"),
            F.sum(F.expr("aggregate(weights, 0D, (sum, w) -> sum + abs(w))")).alias(
                "weight_abs_sum"
            ),
            F.count("mean").alias("n_stats"),
        )
        model_folder = F.regexp_extract(file_path, r"([^/]+)/index\.json$", 1).alias(
            "model"
        )
        versions_df = read_files("json", "index.json", _INDEX_SCHEMA).select(
            model_folder, "model_name", "default_version_id", F.inline("versions")
        )
        return versions_df.join(
            checksums_df,
            F.col("folder") == F.concat("model", F.lit("/version-"), "version_id"),
        ).select(
            "version_id",
            "model_name",
            "version_name",
            "replaced_version_id",
            (F.col("version_id") == F.col("default_version_id")).alias("is_default"),
            "n_weights",
            "weight_abs_sum",
            "n_stats",
        )

    def _model_folder(self, model_name: str) -> str:
        """Return the model's path. A hash suffix keeps names that differ only in case or special characters distinct."""
        slug = re.sub(r"[^a-z0-9]+", "-", model_name.lower())[:40]
        return (
            f"{self.root}/{slug}-{hashlib.sha256(model_name.encode()).hexdigest()[:16]}"
        )

    def _version_folder(self, model_name: str, version_id: int) -> str:
        return f"{self._model_folder(model_name)}/version-{version_id}"

    def _index(self, model_name: str) -> dict:
        empty_index = {
            "model_name": model_name,
            "default_version_id": None,
            "reserved_id": 0,
            "versions": [],
        }
        return files.read_json(
            self._spark,
            f"{self._model_folder(model_name)}/index.json",
            default=empty_index,
        )

    def _require(self, model_name: str, version_id: int | None) -> None:
        if not self.is_published(model_name, version_id):
            raise LookupError(
                f"model {model_name!r} has no published version {version_id or ''}".rstrip()
            )

    def _write_index(self, index: dict, default_version_id: int) -> None:
        path = f"{self._model_folder(index['model_name'])}/index.json"
        files.write_json(
            self._spark, path, index | {"default_version_id": default_version_id}
        )
