"""Aggregate keyed, timestamped events into hourly counts and compute their normalisation stats.

*Events* have one or more key columns and an ``event_time``. *Counts* have the keys, a ``slot``
and the count ``n``. Counting is the only step that processes raw events. It uses map-side partial
aggregation and shuffles by key and hour, so a hot key is spread over as many tasks as it has hours
and causes no skew downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from hourcast.functions.clock import (
    timestamp_ntz_literal,
    timestamp_to_slot,
    in_slot_range,
)
from hourcast.spec import (
    EVAL,
    TRAIN,
    DatasetSpec,
    HourRange,
    slot_to_datetime,
    datetime_to_slot,
)

EVENT_TIME_COL = "event_time"

# Optional partition column holding the UTC date of the event time.
EVENT_DATE_COL = "event_date"

# Added to every standard deviation to avoid division by zero when normalising a constant series.
STD_OFFSET = 1.0

_SECONDS_PER_HOUR = 3600


def _is_timezone_aware(events: DataFrame) -> bool:
    time_type = events.schema[EVENT_TIME_COL].dataType
    if not isinstance(time_type, (TimestampType, TimestampNTZType)):
        raise TypeError(
            f"the time column must be a timestamp, not {time_type.simpleString()}: declare its type"
        )
    return isinstance(time_type, TimestampType)


def _timestamp_to_slot(events: DataFrame, event_time: Column) -> Column:
    """Convert an event time to its slot. Timezone-aware timestamps are read in UTC; NTZ timestamps are used as is."""
    return (
        F.floor(F.unix_seconds(event_time) / _SECONDS_PER_HOUR)
        if _is_timezone_aware(events)
        else timestamp_to_slot(event_time)
    )


def _slot_to_timestamp(events: DataFrame, slot: int) -> Column:
    """Return the start of ``slot`` as a timestamp of the same type as the event time column."""
    return (
        F.timestamp_seconds(F.lit(slot * _SECONDS_PER_HOUR))
        if _is_timezone_aware(events)
        else timestamp_ntz_literal(slot_to_datetime(slot))
    )


def event_time_filter(events: DataFrame, hours: HourRange) -> Column:
    """Build a time range predicate on untransformed columns, allowing predicate pushdown and date partition pruning."""
    event_time = F.col(EVENT_TIME_COL)
    in_range = (event_time >= _slot_to_timestamp(events, hours.first)) & (
        event_time < _slot_to_timestamp(events, hours.end)
    )
    if EVENT_DATE_COL in events.columns:
        return in_range & F.col(EVENT_DATE_COL).between(
            slot_to_datetime(hours.first).date(), slot_to_datetime(hours.end - 1).date()
        )
    return in_range


def without_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the predicates can be pushed down to the scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def _filter_valid_events(
    events: DataFrame, keys: Sequence[str], hours: HourRange | None
) -> DataFrame:
    non_null_df = without_nulls(events, *keys, EVENT_TIME_COL)
    return (
        non_null_df
        if hours is None
        else non_null_df.filter(event_time_filter(events, hours))
    )


def assign_slots(
    events: DataFrame, keys: Sequence[str], hours: HourRange | None = None
) -> DataFrame:
    """Keep events with non-null keys and event time, within ``hours`` if given, and add their ``slot``."""
    return _filter_valid_events(events, keys, hours).withColumn(
        "slot", _timestamp_to_slot(events, F.col(EVENT_TIME_COL))
    )


def _count_by_hour(
    events: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Count events per key and hour.

    Tumbling windows need only integer arithmetic per event; calendar conversion runs after the aggregation.
    """
    counts = events.groupBy(*keys, F.window(event_time, "1 hour").alias("slot")).agg(
        F.count("*").alias("n"), *aggregates
    )
    return counts.withColumn("slot", _timestamp_to_slot(events, F.col("slot.start")))


def count_hourly(
    events: DataFrame,
    keys: Sequence[str],
    hours: HourRange | None = None,
    *aggregates: Column,
) -> DataFrame:
    """Count events per key and hour, along with any extra ``aggregates``. Hours without events produce no row."""
    return _count_by_hour(
        _filter_valid_events(events, keys, hours),
        keys,
        F.col(EVENT_TIME_COL),
        aggregates,
    )


def count_hourly_with_vocabulary(
    events: DataFrame, keys: Sequence[str], hours: HourRange, *aggregates: Column
) -> DataFrame:
    """Like ``count_hourly``, but add a row with a null slot for each key seen outside ``hours``.

    This yields both the counts for the range and every key in the full history in a single scan.
    """
    event_time = F.when(
        event_time_filter(events, hours), F.col(EVENT_TIME_COL)
    ).otherwise(_slot_to_timestamp(events, hours.end))
    counts = _count_by_hour(without_nulls(events, *keys), keys, event_time, aggregates)
    return counts.withColumn("slot", F.when(F.col("slot") < hours.end, F.col("slot")))


def vocabulary(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys across the full history."""
    return without_nulls(events, *keys).select(*keys).distinct()


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts by key and hour."""
    return counts.groupBy(*keys, "slot").agg(F.sum("n").alias("n"))


def split_label(spec: DatasetSpec) -> Column:
    """Return each row's train/eval split label, based on its ``slot``."""
    return F.when(F.col("slot") < datetime_to_slot(spec.split), TRAIN).otherwise(EVAL)


def stats_aggregates(
    hours: HourRange | None = None, include_empty: bool = False
) -> list[Column]:
    """Return aggregate expressions for the ``mean`` and ``std`` of a key's counts.

    ``std`` is the sample standard deviation (zero for a single hour) plus ``STD_OFFSET``.
    Only counts within ``hours`` are included, and both stats are null for a key that has none. With
    ``include_empty``, missing hours in the range are treated as zeros instead.
    """
    n = (
        F.col("n")
        if hours is None
        else F.when(in_slot_range(F.col("slot"), hours), F.col("n"))
    )
    if not include_empty:
        stddev = F.when(F.count(n) > 0, F.coalesce(F.stddev_samp(n), F.lit(0.0)))
        return [F.avg(n).alias("mean"), (stddev + STD_OFFSET).alias("std")]

    # Combine the moments of the non-empty hours with those of the implicit zeros, without materialising zero rows.
    n_total, n_observed = len(hours), F.count(n)
    mean, variance = (
        F.coalesce(agg_func(n), F.lit(0.0)) for agg_func in (F.avg, F.var_pop)
    )
    sum_of_squares = n_observed * (
        variance + mean * mean * (n_total - n_observed) / n_total
    )
    return [
        (mean * n_observed / n_total).alias("mean"),
        (F.sqrt(sum_of_squares / max(n_total - 1, 1)) + STD_OFFSET).alias("std"),
    ]


def training_stats_aggregates(spec: DatasetSpec) -> list[Column]:
    """Return ``stats_aggregates`` for the training range of ``spec``."""
    return stats_aggregates(spec.hours(TRAIN), spec.stats_include_empty)


def fit_stats(events: DataFrame, keys: Sequence[str], spec: DatasetSpec) -> DataFrame:
    """Compute ``mean`` and ``std`` for every key that has events in the training range."""
    return (
        count_hourly(events, keys, spec.hours(TRAIN))
        .groupBy(*keys)
        .agg(*training_stats_aggregates(spec))
    )


def join_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``mean`` and ``std`` onto ``df``; both are null for keys without stats.

    The stats table grows with key cardinality, so there is no broadcast hint. Spark broadcasts it while
    it is under the auto-broadcast threshold, and otherwise shuffles and splits skewed partitions.
    """
    return df.join(stats.select(*keys, "mean", "std"), list(keys), "left")


def has_stats() -> Column:
    """Return whether a row's key has fitted stats. Must be evaluated before ``fill_missing_stats``."""
    return F.col("mean").isNotNull()


def fill_missing_stats(df: DataFrame) -> DataFrame:
    """Default a null ``mean`` to 0 and a null ``std`` to 1, making normalisation a no-op for keys without stats."""
    return df.withColumns(
        {"mean": F.coalesce("mean", F.lit(0.0)), "std": F.coalesce("std", F.lit(1.0))}
    )


def require_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job with an error naming the key when a row without stats is normalised."""
    missing_stats_error = F.raise_error(
        F.concat(F.lit("no stats for key "), F.concat_ws(", ", *keys))
    )
    return df.withColumns(
        {name: F.coalesce(name, missing_stats_error) for name in ("mean", "std")}
    )
