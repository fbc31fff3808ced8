"""Build sliding windows from series, each labelled with the next step's count.

Windowing uses only generator functions and array slices, all within codegen, with no sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import calendar_arrays, date_hour_columns
from hourcast.schema import (
    AREA_COL,
    AREA_STEPS_COL,
    COUNTS_COL,
    RAW_ARRAY_FEATURES,
    TARGET_COL,
    feature_field,
)

_WINDOWS_PER_SEGMENT = 128


def window_count(window: int, drop_last: bool) -> Column:
    """Return the number of labelled windows in a series."""
    return F.greatest(F.size("slots") - (window + int(drop_last)), F.lit(0))


def with_raw_features(series: DataFrame) -> DataFrame:
    """Add the raw feature arrays to area series, with one element per step."""
    return series.withColumns(
        {
            **calendar_arrays(),
            AREA_STEPS_COL: F.array_repeat(AREA_COL, F.size("slots")),
            COUNTS_COL: F.col("counts").cast("array<double>"),
        }
    )


def cast_to_storage_types(series: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Downcast ``array_cols`` from the double precision used for computation to their storage types."""
    return series.withColumns(
        {name: F.col(name).cast(feature_field(name).dataType) for name in array_cols}
    )


def require_non_null_elements(
    series: DataFrame, array_cols: Sequence[str]
) -> DataFrame:
    """Make the elements of ``array_cols`` non-nullable, and fail the job if any element is null."""
    null_element_error = F.raise_error(F.lit("a series has a step without a value"))
    return series.withColumns(
        {
            name: F.when(F.exists(name, F.isnull), null_element_error).otherwise(
                F.array_compact(name)
            )
            for name in array_cols
        }
    )


def explode_targets(
    series: DataFrame, window: int, drop_last: bool, array_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode series into one row per labelled window, with the target's ``slot`` and the window's array ``offset``.

    Spark may copy a row's arrays into every exploded row. ``slots``, ``counts`` and the other
    per-step ``array_cols`` are therefore first split into short, overlapping segments, which keeps
    the cost linear in the series length.
    """
    segment_length = _WINDOWS_PER_SEGMENT + window + drop_last
    segment_starts = F.sequence(
        F.lit(1),
        F.greatest(window_count(window, drop_last), F.lit(1)),
        F.lit(_WINDOWS_PER_SEGMENT),
    )
    segments = (
        series.withColumn("segment_start", F.explode(segment_starts))
        .withColumns(
            {
                name: F.expr(f"slice({name}, segment_start, {segment_length})")
                for name in ("slots", "counts", *array_cols)
            }
        )
        .drop("segment_start")
    )
    target_slots = F.slice("slots", window + 1, window_count(window, drop_last))
    return segments.select("*", F.posexplode(target_slots).alias("offset", "slot"))


def slice_window(array_col: str, window: int) -> Column:
    """Return the slice of a series array covered by the window at ``offset``."""
    return F.expr(f"slice({array_col}, offset + 1, {window})").alias(array_col)


def element_after_window(array_col: str, window: int) -> Column:
    """Return the element of a series array that follows the window at ``offset``."""
    return F.expr(f"{array_col}[offset + {window}]")


def build_sliding_windows(
    series: DataFrame,
    array_cols: Sequence[str],
    window: int,
    drop_last: bool = True,
    keep: Sequence[str | Column] = (AREA_COL,),
) -> DataFrame:
    """Build sliding windows over ``array_cols``, oldest step first, with the next ``n_trips`` element as ``target``.

    Rows are keyed by the ``keep`` columns, ``target_date`` and ``target_hour``.
    """
    return explode_targets(series, window, drop_last, [*array_cols, COUNTS_COL]).select(
        *keep,
        *date_hour_columns("target_"),
        *(slice_window(name, window) for name in array_cols),
        element_after_window(COUNTS_COL, window).alias(TARGET_COL),
    )


def raw_windows(
    series: DataFrame,
    window: int,
    drop_last: bool = True,
    keep: Sequence[str | Column] = (AREA_COL,),
    required: Sequence[str] = (),
) -> DataFrame:
    """Build unnormalised windows in the raw schema from area series. The ``required`` arrays must not contain nulls."""
    features = require_non_null_elements(
        cast_to_storage_types(with_raw_features(series), [COUNTS_COL]), required
    )
    return build_sliding_windows(features, RAW_ARRAY_FEATURES, window, drop_last, keep)
