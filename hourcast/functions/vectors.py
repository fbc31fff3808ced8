"""Conversions between Spark array columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_if_null(array_col: Column | str) -> Column:
    """Replace null arrays with empty ones before passing a column to Python.

    Spark computes the Arrow batch size after every row, each time rescanning all null arrays since
    the last non-null one. The cost is therefore quadratic in the number of consecutive nulls.
    """
    return F.coalesce(array_col, F.array())


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the elements of all lists into one flat array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def list_lengths(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(list_array).fill_null(0).to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length lists as the rows of a matrix."""
    return flatten_values(list_array).reshape(len(list_array), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Build an Arrow list array; the inverse of ``flatten_values`` and ``list_lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def sum_vectors(
    df: DataFrame,
    vector_col: Column | str,
    shape: tuple[int, ...],
    weight: Column | None = None,
) -> np.ndarray:
    """Sum an array column element-wise on the executors and collect only the result.

    Each row holds a flattened array of the given ``shape``. The result has that shape regardless of the row count.
    """
    exploded_df = df.select(
        F.posexplode(vector_col).alias("position", "element"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    sums = (
        exploded_df.groupBy("position")
        .agg(F.sum(F.col("element") * F.col("weight")).alias("sum"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["position"].to_numpy()] = sums["sum"].to_numpy()
    return total
