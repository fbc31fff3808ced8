"""Atomic upserts into plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.runtime import prepare_for_skew_join, create_empty_df
from hourcast.sources import files

_PARTITION_COLUMN = "partition"
_IDS_PER_RANGE_BITS = 12
_NUM_ID_RANGES = 1024

# Folders that this process has written and not yet deleted, keyed by table path.
_written_folders: dict[str, list[files.ManagedFolder]] = defaultdict(list)


def id_range_partition(key: str) -> Column:
    """Partition IDs into ranges of 4,096. Ranges wrap around to bound the partition count for sparse IDs."""
    return F.pmod(F.shiftright(key, _IDS_PER_RANGE_BITS), F.lit(_NUM_ID_RANGES))


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Keys must not be null.

    An upsert writes only the incoming rows to a new folder (a part), then atomically replaces the
    manifest that lists the parts. Readers see the previous snapshot until that commit, so a crash at
    any point loses no data. The manifest also stores writer metadata (``notes``), such as which input
    has been applied, so it is committed together with the rows. When there are more than ``max_parts``
    parts, the newest are compacted.

    ``partition`` is an integer expression derived from the lookup columns, such as a day number or an
    ``id_range_partition``. Lookups prune to the matching partitions, however many there are.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column | None = None,
        max_parts: int = 16,
    ) -> None:
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.keys = list(keys)
        self._spark = spark
        self._partition = partition
        self._max_parts = max_parts

    @property
    def notes(self) -> dict:
        return self._manifest()["notes"]

    def read(self, monotonic_filter: Column | None = None) -> DataFrame:
        """Return the current rows, optionally restricted by ``monotonic_filter``.

        The filter is pushed down to the scans, before row versions are resolved, so once it is true
        for a row, no update may make it false again.
        """
        return self._current(
            [
                part if monotonic_filter is None else part.filter(monotonic_filter)
                for part in self._parts()
            ]
        )

    def lookup(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the keys, or on the immutable columns in ``on``."""
        on = list(on or self.keys)
        join_keys_df = lookup_df.select(*on).distinct()
        if on != self.keys:
            join_keys_df = prepare_for_skew_join(join_keys_df)
        return self._resolve(
            self._parts(lookup_df),
            lambda rows: rows.join(join_keys_df, on, "left_semi"),
        )

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys. Keys in ``rows`` must be unique."""
        manifest = self._manifest()
        parts = [*manifest["parts"], self._write(rows)]
        self._commit(parts, manifest["notes"] | notes)
        if len(parts) > self._max_parts:
            self._compact(parts)

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes
    ) -> None:
        """Union ``rows`` with the existing rows for their keys, apply ``combine`` and upsert the result.

        ``rows`` is evaluated several times, so it should be cheap to compute or already materialized.
        """
        if self._manifest()["parts"]:
            rows = self.lookup(rows).unionByName(rows, allowMissingColumns=True)
        self.upsert(combine(rows), **notes)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the whole table with ``rows``."""
        self._replace_from(0, rows, notes)

    def annotate(self, **notes) -> None:
        """Update ``notes`` in the manifest without changing any rows."""
        manifest = self._manifest()
        self._commit(manifest["parts"], manifest["notes"] | notes)

    def _compact(self, parts: list[str]) -> None:
        """Compact the newest parts, including an older part only once they total at least half its size.

        This limits write amplification: frequent small upserts do not each rewrite a large table, and
        a row is rewritten only a logarithmic number of times.
        """
        sizes = [files.size(self._spark, f"{self.path}/{name}") for name in parts]
        start_index = len(parts) - 2
        while (
            start_index > 0 and 2 * sum(sizes[start_index:]) >= sizes[start_index - 1]
        ):
            start_index -= 1
        self._replace_from(
            start_index,
            self._resolve(self._parts()[start_index:]) if start_index else self.read(),
            {},
        )

    def _replace_from(self, start_index: int, rows: DataFrame, notes: dict) -> None:
        """Replace the parts from ``start_index`` onwards with ``rows``.

        The replaced parts stay on disk for in-flight readers. Parts replaced by earlier commits are
        deleted if this process wrote them.
        """
        manifest = self._manifest()
        new_part = self._write(rows)
        self._commit(
            [*manifest["parts"][:start_index], new_part], manifest["notes"] | notes
        )
        for folder in [
            written
            for written in _written_folders[self.path]
            if written.name not in (*manifest["parts"], new_part)
        ]:
            folder.remove()
            _written_folders[self.path].remove(folder)

    def _manifest(self) -> dict:
        return files.read_json(
            self._spark,
            f"{self.path}/manifest.json",
            default={"parts": [], "notes": {}},
        )

    def _commit(self, parts: list[str], notes: dict) -> None:
        files.write_json(
            self._spark, f"{self.path}/manifest.json", {"parts": parts, "notes": notes}
        )

    def _write(self, rows: DataFrame) -> str:
        folder = files.ManagedFolder(self._spark, self.path, "part")
        _written_folders[self.path].append(folder)
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self._partition is None:
            rows.write.parquet(folder.path)
        else:
            rebalanced_df = rows.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced_df.write.parquet(folder.path, partitionBy=_PARTITION_COLUMN)
        return folder.name

    def _parts(self, lookup_df: DataFrame | None = None) -> list[DataFrame]:
        """Return one DataFrame per part, oldest first, pruned to the partitions of ``lookup_df`` if given."""
        paths = [[f"{self.path}/{name}"] for name in self._manifest()["parts"]]
        if paths and lookup_df is not None and self._partition is not None:
            partitions = {
                f"{_PARTITION_COLUMN}={value}"
                for (value,) in lookup_df.select(self._partition).distinct().collect()
            }
            paths = [self._within(part_path, partitions) for (part_path,) in paths]
        reader = self._spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return [reader.parquet(*part_paths) for part_paths in paths if part_paths] or [
            create_empty_df(self._spark, self.schema)
        ]

    def _within(self, part_path: str, partitions: set[str]) -> list[str]:
        """Return the paths of the given partitions in a part, or all of its data files if it is unpartitioned."""
        names = files.list_folder(self._spark, part_path)
        return [
            f"{part_path}/{name}"
            for name in names
            if name in partitions or name.startswith("part-")
        ]

    def _current(self, parts: list[DataFrame]) -> DataFrame:
        """Return the latest row per key. The base part (oldest and largest) is anti-joined to avoid aggregating it."""
        base_df, *deltas = parts
        if not deltas:
            return base_df
        updates_df = self._resolve(deltas)
        return (
            base_df.join(updates_df, self.keys, "left_anti")
            .unionByName(updates_df)
            .select(*self.schema.names)
        )

    def _resolve(
        self,
        parts: list[DataFrame],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        indexed_parts = (
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
        )
        rows = filter_fn(reduce(DataFrame.unionByName, indexed_parts))
        return (self._one_per_key(rows) if len(parts) > 1 else rows).select(
            *self.schema.names
        )

    def _one_per_key(self, versions_df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_part").alias(name)
            for name in versions_df.columns
            if name not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(*latest_values)


class AggregatingTable(KeyedTable):
    """A ``KeyedTable`` that aggregates rows with the same key (e.g. by sum or max) instead of replacing them.

    ``combine`` must return one row per key and be associative and commutative. Upserts therefore need
    not read existing rows: aggregation across parts is deferred until the table is read or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, keys, max_parts=max_parts)
        self._combine = combine

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Aggregate ``rows``, which may contain duplicate keys, into the existing rows with the same keys."""
        super().upsert(self._combine(rows), **notes)

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes
    ) -> None:
        raise TypeError("every upsert into an accumulating table is a merge")

    def _current(self, parts: list[DataFrame]) -> DataFrame:
        return self._resolve(parts)

    def _one_per_key(self, versions_df: DataFrame) -> DataFrame:
        return self._combine(versions_df)
