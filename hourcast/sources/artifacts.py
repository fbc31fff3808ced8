"""Readers and writers for the vocabulary and stats files produced by the metadata stage.

The vocabulary is one comma-separated line and the stats are one JSON object of parallel arrays. Both
scale to any number of areas because no task holds a whole list: tasks write sorted fragments that
are concatenated as bytes, and the readers split the files on commas.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.runtime import materialize
from hourcast.schema import AREA_COL
from hourcast.sources import files
from hourcast.sources.tables import PICKUP_AREA

VOCABULARY_FILE = "vocabulary.txt"
STATS_FILE = "stats.json"

# An array collected into one row must fit in a single task's memory. The files have no such limit.
MAX_LISTED_AREAS = 5_000_000

_STATS_LISTS = (PICKUP_AREA, "mean", "std")
_STATS_FILE_SCHEMA = (
    f"{PICKUP_AREA} array<string>, mean array<double>, std array<double>"
)


def _collect_sorted_entries(rows: DataFrame) -> DataFrame:
    """Aggregate ``rows`` into an ``entries`` array sorted by area, using structs to keep the fields aligned."""
    if (count := rows.count()) > MAX_LISTED_AREAS:
        raise ValueError(
            f"{count} areas are too many for one row; write them to a file or keep them as a table"
        )
    return rows.agg(
        F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("entries")
    )


def collect_vocabulary_list(areas: DataFrame) -> DataFrame:
    """Return a single row with the sorted area codes as an array of strings."""
    return _collect_sorted_entries(areas.select(AREA_COL)).select(
        F.col(f"entries.{AREA_COL}").cast("array<string>").alias("areas")
    )


def collect_stats_lists(stats: DataFrame) -> DataFrame:
    """Return a single row with the stats as three parallel arrays."""
    return _collect_sorted_entries(stats.select(AREA_COL, "mean", "std")).select(
        F.col(f"entries.{AREA_COL}").cast("array<string>").alias(PICKUP_AREA),
        "entries.mean",
        "entries.std",
    )


def write_vocabulary(areas: DataFrame, folder: str) -> None:
    """Overwrite the vocabulary file in ``folder``. The global sort evaluates ``areas`` twice."""
    spark = areas.sparkSession
    with _temp_fragment_folder(spark, folder) as fragment_folder:
        areas.orderBy(AREA_COL).select(F.col(AREA_COL).cast("string")).write.text(
            fragment_folder, lineSep=","
        )
        files.write_atomically(
            spark,
            f"{folder}/{VOCABULARY_FILE}",
            _list_fragments_without_trailing_comma(spark, fragment_folder),
        )


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the vocabulary file as one row per area."""
    tokens = spark.read.schema("value string").text(
        f"{folder}/{VOCABULARY_FILE}", lineSep=","
    )
    return tokens.filter(F.col("value").rlike(r"\S")).select(
        F.col("value").cast("long").alias(AREA_COL)
    )


def write_stats(stats: DataFrame, folder: str) -> None:
    """Overwrite the stats file in ``folder``. The global sort evaluates ``stats`` twice."""
    spark = stats.sparkSession
    stat_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in ("mean", "std")
    )
    entries = stats.select(
        AREA_COL,
        F.posexplode(F.array(F.format_string('"%d"', AREA_COL), *stat_cols)).alias(
            "list", "value"
        ),
    )
    with _temp_fragment_folder(spark, folder) as fragment_folder:
        entries.orderBy("list", AREA_COL).drop(AREA_COL).write.partitionBy("list").text(
            fragment_folder, lineSep=","
        )
        chunks = []
        for list_index, name in enumerate(_STATS_LISTS):
            prefix = f'],"{name}":[' if list_index else f'{{"{name}":['
            chunks += [
                prefix.encode(),
                *_list_fragments_without_trailing_comma(
                    spark, f"{fragment_folder}/list={list_index}"
                ),
            ]
        files.write_atomically(spark, f"{folder}/{STATS_FILE}", [*chunks, b"]}"])


def read_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stats file as one row per area. Each entry is parsed separately as a single-element array."""
    tokens = spark.read.schema("value string").text(
        f"{folder}/{STATS_FILE}", lineSep=","
    )
    position_cols = {
        "block": F.col("_metadata.file_block_start"),
        "row": F.monotonically_increasing_id(),
    }
    tokens = materialize(tokens.withColumns(position_cols))
    list_name, index = _get_list_position_columns(tokens)
    entry = F.regexp_replace("value", r"(?s)^.*\[|\].*$", "")
    parsed = F.from_json(
        F.format_string('{"%s":[%s]}', list_name, entry),
        _STATS_FILE_SCHEMA,
        {"mode": "FAILFAST"},
    )
    by_area = tokens.select(index.alias("index"), parsed.alias("lists")).groupBy(
        "index"
    )
    rows = by_area.agg(
        *(F.max(F.get(f"lists.{field}", 0)).alias(field) for field in _STATS_LISTS)
    )
    return _select_stats_by_area(rows.filter(F.col(PICKUP_AREA).isNotNull()))


def _get_list_position_columns(tokens: DataFrame) -> tuple[Column, Column]:
    """Return columns for each token's list name and index in that list. Collects one row per file block."""
    json_key = F.regexp_extract("value", r'"(\w+)"\s*:\s*\[', 1)
    list_headers = F.collect_list(F.when(json_key != "", F.struct("row", json_key)))
    blocks = (
        tokens.groupBy("block").agg(F.min("row"), F.count("*"), list_headers).collect()
    )
    block_offsets, list_starts, position = [], [], 0
    for block, first_row, row_count, headers in sorted(blocks):
        block_offsets.append(f"{block}L, {position - first_row}L")
        list_starts += [(row - first_row + position, name) for row, name in headers]
        position += row_count
    length = position // len(_STATS_LISTS)
    bounds = [*sorted(start for start, _ in list_starts), position]
    if {name for _, name in list_starts} != set(_STATS_LISTS) or bounds != [
        length * n for n in range(len(bounds))
    ]:
        raise ValueError(
            f"a stats file must hold the lists {_STATS_LISTS}, all of one length"
        )
    global_index = F.expr(f"row + map({', '.join(block_offsets)})[block]")
    list_names = F.lit([name for _, name in sorted(list_starts)])
    return list_names[F.floor(global_index / length).cast("int")], global_index % length


def _select_stats_by_area(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(PICKUP_AREA).cast("long").alias(AREA_COL), "mean", "std")


@contextmanager
def _temp_fragment_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    fragment_folder = files.ManagedFolder(spark, folder, ".fragments")
    try:
        yield fragment_folder.path
    finally:
        fragment_folder.remove()


def _list_fragments_without_trailing_comma(
    spark: SparkSession, folder: str
) -> list[tuple[str, int]]:
    """Return ``(path, byte count)`` for each fragment in order, excluding the last one's trailing comma."""
    sizes = files.list_folder(spark, folder)
    names = [name for name in sizes if name.startswith("part-") and sizes[name]]
    names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    return [(f"{folder}/{name}", sizes[name] - (name == names[-1])) for name in names]
