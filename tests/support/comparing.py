"""DuckDB views over a directory of Parquet tables, and order-insensitive comparison of results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


class SqlTables:
    def __init__(self, folder):
        self.folder = folder
        self._connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
            )

    def query(self, sql):
        return self._connection.sql(sql).to_arrow_table()

    def rows(self, sql):
        return self.query(sql).to_pylist()


def _to_arrow_table(data):
    if isinstance(data, DataFrame):
        return data.toArrow()
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data if isinstance(data, pa.Table) else pa.Table.from_pylist(data)


def _flatten_column(name, column):
    """Flatten a nested column, yielding ``(name, values, row_indices)`` for each leaf array and for list lengths."""
    row_indices = np.arange(len(column))
    if pa.types.is_struct(column.type):
        for field, child in zip(column.type, column.flatten()):
            yield from _flatten_column(f"{name}.{field.name}", child)
    elif pa.types.is_list(column.type):
        yield f"length of {name}", pc.list_value_length(column), row_indices
        parent_indices = pc.list_parent_indices(column).to_numpy()
        for leaf_name, values, element_indices in _flatten_column(
            f"{name}[]", column.flatten()
        ):
            yield leaf_name, values, parent_indices[element_indices]
    else:
        yield name, column, row_indices


def _flatten_table(table):
    return [
        leaf
        for name in table.column_names
        for leaf in _flatten_column(name, table[name].combine_chunks())
    ]


def _sort_canonically(table):
    """Sort by non-float columns first, so that floating-point error rarely affects the row order."""
    exact_keys, float_keys = [], []
    for name, values, row_indices in _flatten_table(table):
        is_float = pa.types.is_floating(values.type)
        if is_float or ("[]" in name and pa.types.is_integer(values.type)):
            numbers = values.to_numpy(zero_copy_only=False)
            numbers = (numbers if is_float else numbers % 1_000_003).astype(float)
            positions = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            weighted = np.nan_to_num(
                numbers, nan=-7.7, posinf=9.9, neginf=-9.9
            ) * np.sqrt(positions + 1)
            digest = np.bincount(row_indices, weighted, len(table)).round(4)
            (float_keys if is_float else exact_keys).append(digest)
        elif "[]" not in name and not pa.types.is_null(values.type):
            exact_keys.append(values)
    sort_keys = pa.table({str(i): key for i, key in enumerate(exact_keys + float_keys)})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual, expected, tolerance=1e-9, check_types=False):
    """Assert equal columns and rows, ignoring row order. Float32 columns use a tolerance of at least 1e-6."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert len(actual) == len(expected)
    if not len(expected):
        return
    assert actual.column_names == expected.column_names
    leaf_pairs = zip(
        *(_flatten_table(_sort_canonically(table)) for table in (actual, expected)),
        strict=True,
    )
    for (name, actual_col, _), (_, expected_col, _) in leaf_pairs:
        if check_types:
            assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            col_tolerance = (
                max(tolerance, 1e-6)
                if pa.types.is_float32(actual_col.type)
                else tolerance
            )
            arrays = (
                col.cast(pa.float64()).to_numpy(zero_copy_only=False)
                for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *arrays, rtol=col_tolerance, atol=col_tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name
