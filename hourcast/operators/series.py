"""Hourly time series stored as arrays, with one row per key.

A *panel* has the key columns and ``cells``, the key's non-empty hours in time order. A *series* has
two aligned arrays instead, ``slots`` and ``counts``. Array length is bounded by the number of hours
in the requested range, regardless of event volume, so rows stay small and evenly sized. Per-hour
computations run once on these arrays, before windowing duplicates every hour many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import in_slot_range
from hourcast.operators.counts import (
    count_hourly,
    count_hourly_with_vocabulary,
    event_time_filter,
    training_stats_aggregates,
)
from hourcast.runtime import hash_repartition
from hourcast.spec import EVAL, SPLITS, TRAIN, DatasetSpec, HourRange


def cells_aggregate(hours: HourRange) -> Column:
    """Return an aggregate that collects a key's counts within ``hours`` into the sorted ``cells`` array."""
    cell = F.when(in_slot_range(F.col("slot"), hours), F.struct("slot", "n"))
    return F.sort_array(F.collect_list(cell)).alias("cells")


def build_panel(
    counts: DataFrame, keys: Sequence[str], hours: HourRange, *aggregates: Column
) -> DataFrame:
    """Aggregate ``counts`` into a panel covering ``hours``.

    Additional ``aggregates``, such as the stats, run over all of a key's counts and reuse the same shuffle.
    """
    return (
        hash_repartition(counts, *keys)
        .groupBy(*keys)
        .agg(cells_aggregate(hours), *aggregates)
    )


def build_vocabulary_panel(
    counts: DataFrame, vocabulary: DataFrame, hours: HourRange
) -> DataFrame:
    """Build a panel with exactly the keys in ``vocabulary``. Out-of-vocabulary keys fail the job."""
    keys = vocabulary.columns
    combined_df = counts.unionByName(
        vocabulary.withColumn("known", F.lit(True)), allowMissingColumns=True
    )
    unknown_key_error = F.raise_error(
        F.concat(F.lit("key outside the vocabulary: "), F.concat_ws(", ", *keys))
    )
    panel = build_panel(combined_df, keys, hours, F.max("known").alias("known"))
    return panel.filter(F.coalesce("known", unknown_key_error)).drop("known")


def build_full_panel(
    events: DataFrame,
    keys: Sequence[str],
    spec: DatasetSpec,
    hours: HourRange | None = None,
) -> DataFrame:
    """Build a panel of all keys in ``events``, with training stats, in one scan. ``hours`` defaults to both splits."""
    hours = hours or spec.hours()
    train_hours = spec.hours(TRAIN)
    combined_hours = HourRange(
        min(hours.first, train_hours.first), max(hours.end, train_hours.end)
    )
    return build_panel(
        count_hourly_with_vocabulary(events, keys, combined_hours),
        keys,
        hours,
        *training_stats_aggregates(spec),
    )


def build_panel_with_stats(
    events: DataFrame, keys: Sequence[str], spec: DatasetSpec, hours: HourRange
) -> DataFrame:
    """Like ``build_full_panel``, but reads only ``hours`` and the training range, and includes only their keys."""
    train_hours = spec.hours(TRAIN)
    filtered_events = events.filter(
        event_time_filter(events, train_hours) | event_time_filter(events, hours)
    )
    return build_panel(
        count_hourly(filtered_events, keys),
        keys,
        hours,
        *training_stats_aggregates(spec),
    )


def grid_series(
    events: DataFrame,
    keys: Sequence[str],
    spec: DatasetSpec,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Run ``build_split_series`` for all keys in ``events``, without computing stats."""
    hours = spec.hours(*splits)
    return build_split_series(
        build_panel(count_hourly_with_vocabulary(events, keys, hours), keys, hours),
        spec,
        splits,
    )


def build_holdout_series(
    events: DataFrame, keys: Sequence[str], spec: DatasetSpec
) -> DataFrame:
    """Build each key's series of non-empty hold-out hours, with its training stats (null if it has none)."""
    return build_observed_series(
        build_panel_with_stats(events, keys, spec, spec.hours(EVAL)), spec.hours(EVAL)
    )


def build_observed_series(panel: DataFrame, hours: HourRange) -> DataFrame:
    """Build each key's series of non-empty hours within ``hours``, without filling gaps."""
    return _extract_series_between(panel, str(hours.first), str(hours.end))


def build_zero_filled_series(
    panel: DataFrame, hours: HourRange, padding: int = 0
) -> DataFrame:
    """Build each key's dense series over ``hours``, filling gaps with 0 and appending ``padding`` zeros."""
    return _zero_fill(
        build_observed_series(panel, hours), str(hours.first), str(hours.end + padding)
    )


def build_split_series(
    panel: DataFrame, spec: DatasetSpec, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Build one zero-filled series per key and ``split``. No series crosses the split date."""
    stack_args = ", ".join(
        f"'{name}', {spec.hours(name).first}, {spec.hours(name).end}" for name in splits
    )
    split_panel = panel.selectExpr(
        "*", f"stack({len(splits)}, {stack_args}) AS (split, first_slot, end_slot)"
    )
    observed_series = _extract_series_between(split_panel, "first_slot", "end_slot")
    return _zero_fill(observed_series, "first_slot", f"end_slot + {spec.padding}").drop(
        "first_slot", "end_slot"
    )


def build_observed_series_between(
    panel: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Like ``build_observed_series``, with a per-key range given by the columns ``[start_col, end_col)``."""
    return _extract_series_between(panel, start_col, end_col).drop(start_col, end_col)


def build_zero_filled_series_between(
    panel: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Like ``build_zero_filled_series``, with a per-key range given by the columns ``[start_col, end_col)``."""
    return _zero_fill(
        _extract_series_between(panel, start_col, end_col), start_col, end_col
    ).drop(start_col, end_col)


def gap_lengths(hours: HourRange) -> Column:
    """Return the number of empty hours before each element of ``slots``, and after the last one."""
    return F.expr(_gap_lengths_sql(str(hours.first), str(hours.end)))


def skip_steps(series: DataFrame, num_steps: int) -> DataFrame:
    """Drop the first ``num_steps`` steps of each series."""
    return series.withColumns(
        {
            name: F.slice(name, num_steps + 1, F.size(name))
            for name in ("slots", "counts")
        }
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Explode series into one row per step, with its 0-based ``position``, its ``slot`` and its count ``n``."""
    steps = series.select("*", F.posexplode("slots").alias("position", "slot"))
    return steps.withColumn("n", F.expr("counts[position]")).drop("slots", "counts")


def _extract_series_between(
    panel: DataFrame, start_sql: str, end_sql: str
) -> DataFrame:
    cells = F.expr(
        f"filter(cells, cell -> cell.slot >= {start_sql} AND cell.slot < {end_sql})"
    )
    array_exprs = {"slots": F.col("cells.slot"), "counts": F.col("cells.n")}
    return panel.withColumn("cells", cells).withColumns(array_exprs).drop("cells")


def _gap_lengths_sql(start_sql: str, end_sql: str) -> str:
    return f"""zip_with(
        array_prepend(slots, bigint({start_sql}) - 1),
        array_append(slots, bigint({end_sql})),
        (earlier, later) -> later - earlier - 1)"""


def _zero_fill(series: DataFrame, start_sql: str, end_sql: str) -> DataFrame:
    """Fill gaps by inserting zeros before each observed count. Runs in linear time and needs no join."""
    padded_counts_sql = f"""zip_with(
        {_gap_lengths_sql(start_sql, end_sql)},
        array_append(counts, 0L),
        (gap, n) -> array_append(array_repeat(0L, int(gap)), n))"""
    return series.withColumns(
        {
            "slots": F.expr(f"sequence(bigint({start_sql}), bigint({end_sql}) - 1)"),
            "counts": F.expr(
                f"slice(flatten({padded_counts_sql}), 1, int({end_sql} - {start_sql}))"
            ),
        }
    )
