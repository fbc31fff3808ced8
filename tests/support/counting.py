"""Helpers for measuring how much input a job reads and what it sends to Python workers."""

from contextlib import contextmanager
from unittest import mock

import pyarrow as pa


def with_read_counter(rows):
    """Return ``rows`` unchanged, along with an accumulator counting the rows read across all scans."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


@contextmanager
def lists_sent_to_python(rows):
    """Record the number of array columns in the input of each ``mapInArrow`` call made in the block.

    ``rows`` only determines which DataFrame class is patched.
    """
    array_column_counts = []
    map_in_arrow = type(rows).mapInArrow

    def map_in_arrow_spy(df, *args):
        array_column_counts.append(
            sum(data_type.startswith("array") for _, data_type in df.dtypes)
        )
        return map_in_arrow(df, *args)

    with mock.patch.object(type(rows), "mapInArrow", map_in_arrow_spy):
        yield array_column_counts


@contextmanager
def null_lists_sent_to_python(rows):
    """Yield an accumulator counting the null arrays passed to ``mapInArrow`` calls made in the block.

    Arrays that are struct fields are included. The patch applies to every DataFrame of the same class as ``rows``.
    """
    null_count = rows.sparkSession.sparkContext.accumulator(0)
    map_in_arrow = type(rows).mapInArrow

    def count_null_lists(batch):
        columns = pa.table(batch).flatten().columns
        null_count.add(
            sum(
                column.null_count for column in columns if pa.types.is_list(column.type)
            )
        )
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_null_lists, batches)), schema
        )

    with mock.patch.object(type(rows), "mapInArrow", map_in_arrow_spy):
        yield null_count
