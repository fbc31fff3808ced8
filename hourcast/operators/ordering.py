"""Running totals, seeded shuffling and sampling that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.runtime import materialize, task_count

_HASH_BITS = 64
_RANGES_PER_TASK = 64


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each of ``sum_exprs``, ordered by ``order``, within groups of any size.

    For an expression named ``x``, adds ``x_so_far``, which includes the current row, and ``x_total``,
    the sum over the whole group. Group keys must not be null.
    """
    # Range boundaries are sampled, so materialize to make both reads see the same partitioning.
    partitioned_df = rows.repartitionByRange(*group_cols, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    return _running_totals_by_range(
        materialize(partitioned_df), group_cols, order, sum_exprs
    )


def _running_totals_by_range(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals within each ``_range`` partition, offset by the sum of the preceding ranges."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_range")
    subtotals = rows.groupBy(*group_cols, "_range").agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items())
    )
    offsets = subtotals.select(
        *group_cols,
        "_range",
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"{name}_so_far")
            for name in sum_exprs
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_exprs),
    )
    range_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(value).over(range_window)
        for name, value in sum_exprs.items()
    }
    return (
        rows.join(offsets, ["_range", *group_cols])
        .withColumns(running_totals)
        .drop("_range")
    )


def seeded_hash(seed: int, *columns: str | Column) -> Column:
    """Return a seeded pseudo-random hash of ``columns`` that is independent of row order and partitioning."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def assign_batches(
    rows: DataFrame, id_cols: Sequence[str], epochs: int, batch_size: int, seed: int = 0
) -> DataFrame:
    """Replicate ``rows`` for each ``epoch`` (1-based) and assign each row a random ``batch`` (0-based).

    Every batch except the last of an epoch has exactly ``batch_size`` rows. Rows are ranked by a hash,
    whose leading bits split the ranking into evenly sized ranges without sampling.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch size must be at least 1")
    range_bits = (_RANGES_PER_TASK * task_count(rows.sparkSession)).bit_length()
    hashed_df = (
        rows.withColumn("epoch", F.explode(F.expr(f"sequence(1L, {epochs}L)")))
        .withColumn("_draw", seeded_hash(seed, "epoch", *id_cols))
        .withColumn("_range", F.shiftright("_draw", _HASH_BITS - range_bits))
    )
    ranked_df = _running_totals_by_range(
        hashed_df, ["epoch"], ["_draw", *id_cols], {"rows": F.lit(1)}
    )
    return ranked_df.select(
        "epoch", *rows.columns, F.expr(f"(rows_so_far - 1) div {batch_size} AS batch")
    )


def sample_rows(
    rows: DataFrame, id_cols: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement. Each task emits only its local top N by hash."""
    hashed_df = rows.withColumn("_draw", seeded_hash(seed, *id_cols))
    return hashed_df.orderBy("_draw", *id_cols).limit(size).drop("_draw")


def split_by_arrival(
    rows: DataFrame, arrival_col: str, num_slices: int
) -> list[DataFrame]:
    """Split ``rows`` into consecutive slices of similar size by ``arrival_col``, which must not contain nulls."""
    if num_slices < 2:
        return [rows]
    percentiles = F.percentile_approx(
        arrival_col, [i / num_slices for i in range(1, num_slices)], 100
    )
    arrival_type = rows.schema[arrival_col].dataType
    cutoffs = rows.agg(percentiles.cast("array<string>")).first()[0] or []
    cutoff_filters = [
        F.lit(False),
        *(F.col(arrival_col) <= F.lit(cutoff).cast(arrival_type) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        rows.filter(~up_to_start & up_to_end)
        for up_to_start, up_to_end in zip(cutoff_filters, cutoff_filters[1:])
    ]
