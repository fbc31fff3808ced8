"""Incremental jobs that update stored tables with late-arriving, duplicate and corrected rows.

All jobs are idempotent: they can be interrupted at any point and rerun with the same input.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import DATE_SQL, area_hour_columns, loaded_before
from hourcast.operators.counts import (
    EVENT_TIME_COL,
    count_hourly,
    count_hourly_with_vocabulary,
    stats_aggregates,
)
from hourcast.operators.ordering import split_by_arrival
from hourcast.operators.series import grid_series, build_panel, build_split_series
from hourcast.operators.windows import raw_windows
from hourcast.runtime import (
    materialize,
    create_empty_df,
    new_scratch_folder,
    hash_repartition,
)
from hourcast.schema import (
    AREA_COL,
    CELL_KEY,
    CELL_SCHEMA,
    COUNTS_COL,
    TARGET_COL,
    WINDOW_KEY,
)
from hourcast.sources.keyed_table import AggregatingTable, KeyedTable
from hourcast.sources.outputs import write_parquet_table
from hourcast.sources.tables import (
    PICKUP_AREA,
    START_TIME,
    normalize_pickup_columns,
    read_pickups,
    read_table,
)
from hourcast.spec import (
    DEFAULT_SPEC,
    HOURS_PER_DAY,
    TRAIN,
    DatasetSpec,
    HourRange,
    datetime_to_slot,
)

_LOADED_COUNTS_SCHEMA = (
    f"{CELL_SCHEMA}, n_trips bigint, n_loads bigint, last_load_date date"
)
_LATEST_FORECASTS_SCHEMA = f"{CELL_SCHEMA}, run_id bigint, written_at timestamp_ntz, target bigint, prediction bigint, n_runs bigint"


def _aggregate_loads(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL_KEY).agg(
        F.sum("n_trips").alias("n_trips"),
        F.sum("n_loads").alias("n_loads"),
        F.max("last_load_date").alias("last_load_date"),
    )


def merge_loads(pickups: DataFrame, folder: str) -> KeyedTable:
    """Add the daily loads in ``pickups`` to the table ``<folder>/hourly_counts``, without reading it.

    A load is all rows with one date of ``loaded_at``, and must be offered whole. The dates applied
    are committed together with the counts, so a load that is offered again is skipped.
    """
    path = f"{folder}/hourly_counts"
    table = AggregatingTable(
        pickups.sparkSession, path, _LOADED_COUNTS_SCHEMA, CELL_KEY, _aggregate_loads
    )
    applied_dates = [date.fromisoformat(day) for day in table.notes.get("loads", [])]
    pending = pickups.withColumn("load", F.col("loaded_at").cast("date")).filter(
        ~F.col("load").isin(applied_dates)
    )

    # Fill null areas and timestamps with placeholders so that the same scan also finds every load date.
    is_valid = F.col(AREA_COL).isNotNull() & F.col(EVENT_TIME_COL).isNotNull()
    placeholder_time = F.col("load").cast(pickups.schema[EVENT_TIME_COL].dataType)
    filled_cols = {
        "usable": is_valid,
        AREA_COL: F.coalesce(AREA_COL, F.lit(0)),
        EVENT_TIME_COL: F.coalesce(EVENT_TIME_COL, placeholder_time),
    }
    counts = materialize(
        count_hourly(pending.withColumns(filled_cols), [AREA_COL, "load", "usable"])
    )
    cells = counts.filter("usable").select(
        *area_hour_columns(),
        F.col("n").alias("n_trips"),
        F.lit(1).alias("n_loads"),
        F.col("load").alias("last_load_date"),
    )
    # Safe to collect: there is only one load per calendar day.
    if new_loads := counts.select("load").distinct().collect():
        table.upsert(
            cells, loads=sorted(applied_dates + [row.load for row in new_loads])
        )
    return table


def upsert_trips(trips: DataFrame, folder: str) -> KeyedTable:
    """Upsert into ``<folder>/trips``, keeping the latest record for each ``trip_id``.

    The greatest ``loaded_at`` wins, then the later start time, then the greater area, with nulls lowest.
    The other columns break remaining ties, so upserts are order-independent and never scan the table.
    """
    order_cols = ["loaded_at", START_TIME, PICKUP_AREA]
    record = F.struct(
        *order_cols,
        *(name for name in trips.columns if name not in ("trip_id", *order_cols)),
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("trip_id")
            .agg(F.max(record).alias("record"))
            .select("trip_id", "record.*")
        )

    table = AggregatingTable(
        trips.sparkSession,
        f"{folder}/trips",
        trips.schema,
        ["trip_id"],
        get_latest_records,
    )
    table.upsert(trips)
    return table


def write_rolling_stats(
    pickups: DataFrame,
    first_date: date,
    last_date: date,
    lookback_days: int,
    folder: str,
) -> DataFrame:
    """Overwrite the ``as_of`` partitions from ``first_date`` through ``last_date`` in ``<folder>/area_stats``.

    Each date's stats cover the preceding ``lookback_days``, using only rows loaded before that date.
    Rides are aggregated once; only the counts are exploded across the dates they contribute to.
    """
    hours = HourRange(
        datetime_to_slot(first_date) - lookback_days * HOURS_PER_DAY,
        datetime_to_slot(last_date),
    )
    event_date = F.expr(DATE_SQL)
    loaded_pickups = pickups.filter(loaded_before(last_date)).withColumn(
        "load", F.col("loaded_at").cast("date")
    )
    first_as_of = F.greatest(
        F.date_add(F.greatest("load", event_date), 1), F.lit(first_date)
    )
    last_as_of = F.least(F.date_add(event_date, lookback_days), F.lit(last_date))
    stats = (
        hash_repartition(
            count_hourly(loaded_pickups, [AREA_COL, "load"], hours), AREA_COL
        )
        .withColumns(
            {"first_day": F.unix_date(first_as_of), "last_day": F.unix_date(last_as_of)}
        )
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .groupBy(AREA_COL, "day", "slot")
        .agg(F.sum("n").alias("n"))
        .groupBy(AREA_COL, "day")
        .agg(F.count("*").alias("n_hours"), *stats_aggregates())
        .selectExpr(
            "date_from_unix_date(day) AS as_of",
            f"{AREA_COL} AS community_area",
            "n_hours",
            "mean",
            "std",
        )
    )
    spark, path, stats = (
        pickups.sparkSession,
        f"{folder}/area_stats",
        materialize(stats),
    )
    stats.hint("rebalance", "as_of").write.save(
        path, "parquet", "overwrite", "as_of", partitionOverwriteMode="dynamic"
    )
    # Dynamic partition overwrite skips dates with no new rows, so clear any stale data in them explicitly.
    requested_dates = {
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    }
    for as_of in requested_dates - {
        row.as_of for row in stats.select("as_of").distinct().collect()
    }:
        write_parquet_table(
            create_empty_df(spark, stats.drop("as_of").schema), path, f"as_of={as_of}"
        )
    return spark.read.schema(stats.schema).parquet(path).select(*stats.columns)


def _get_window_table(windows: DataFrame, folder: str) -> KeyedTable:
    return KeyedTable(
        windows.sparkSession,
        f"{folder}/windows",
        windows.schema,
        WINDOW_KEY,
        F.unix_date("target_date"),
    )


def write_training_windows(
    pickups: DataFrame, spec: DatasetSpec, folder: str
) -> KeyedTable:
    """Write the raw training windows to ``<folder>/windows`` as a keyed table that supports upserts."""
    windows = raw_windows(
        grid_series(pickups, [AREA_COL], spec, [TRAIN]), spec.window, spec.drop_last
    )
    table = _get_window_table(windows, folder)
    table.replace(windows)
    return table


def upsert_changed_windows(
    pickups: DataFrame, since: date | datetime, spec: DatasetSpec, folder: str
) -> DataFrame:
    """Upsert and return the windows changed by rows loaded at or after ``since``.

    Only windows of new areas and windows containing an hour with late-arriving rows are compared
    with the table. The result also includes the ``change`` type and the ``old_target``.
    """
    hours = spec.hours(TRAIN)
    counts = count_hourly_with_vocabulary(
        pickups, [AREA_COL], hours, F.count_if(~loaded_before(since)).alias("n_late")
    )
    is_new = (F.sum("n") == F.sum("n_late")).alias("is_new")
    late_slots = F.collect_list(F.when(F.col("n_late") > 0, F.col("slot"))).alias(
        "late_slots"
    )
    affected_panel = build_panel(counts, [AREA_COL], hours, is_new, late_slots).filter(
        F.col("is_new") | (F.size("late_slots") > 0)
    )
    is_affected = F.expr(
        f"is_new OR arrays_overlap(late_slots, slice(slots, offset + 1, {spec.window + 1})) AS affected"
    )
    windows = raw_windows(
        build_split_series(affected_panel, spec, [TRAIN]),
        spec.window,
        spec.drop_last,
        keep=(AREA_COL, is_affected),
    )
    candidates = materialize(windows.filter("affected").drop("affected"))

    table = _get_window_table(candidates, folder)
    existing = table.lookup(candidates).select(
        *WINDOW_KEY,
        F.col(COUNTS_COL).alias("old_counts"),
        F.col(TARGET_COL).alias("old_target"),
    )
    is_changed = (F.col(COUNTS_COL) != F.col("old_counts")) | (
        F.col(TARGET_COL) != F.col("old_target")
    )
    change_type = F.when(F.col("old_target").isNull(), "inserted").when(
        is_changed, "updated"
    )
    compared = candidates.join(existing, list(WINDOW_KEY), "left").withColumn(
        "change", change_type
    )
    changes = materialize(
        compared.filter(F.col("change").isNotNull()).drop("old_counts")
    )
    if not changes.isEmpty():
        table.upsert(changes)
    return changes


def merge_forecasts(forecasts: DataFrame, folder: str) -> KeyedTable:
    """Merge the latest non-null forecast for each area and hour into ``<folder>/latest``.

    A ledger table tracks which runs have forecast which hours, so ``n_runs`` stays correct when
    a run is replayed or split across batches. Both writes are idempotent.
    """
    spark = forecasts.sparkSession
    key_cols = list(CELL_KEY)
    epoch_day = F.unix_date("date")
    ledger = KeyedTable(
        spark,
        f"{folder}/ledger",
        f"{CELL_SCHEMA}, run_id bigint",
        [*key_cols, "run_id"],
        epoch_day,
    )
    table = KeyedTable(
        spark, f"{folder}/latest", _LATEST_FORECASTS_SCHEMA, key_cols, epoch_day
    )
    forecast_cols = ("written_at", "run_id", "target", "prediction")
    updates = materialize(
        forecasts.filter(F.col("prediction").isNotNull())
        .select(*key_cols, *forecast_cols)
        .distinct()
    )

    def get_latest_forecasts(df: DataFrame) -> DataFrame:
        latest = (
            df.groupBy(*key_cols)
            .agg(F.max(F.struct(*forecast_cols)).alias("winner"))
            .select(*key_cols, "winner.*")
        )
        return latest.join(
            ledger.lookup(updates, key_cols)
            .groupBy(*key_cols)
            .agg(F.count("*").alias("n_runs")),
            key_cols,
        )

    ledger.upsert(updates)
    table.merge(updates, get_latest_forecasts)
    return table


def merge_daily_loads(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Merge hourly counts in three batches: the loads before, during and after the holdout."""
    pickups = read_pickups(spark, data_dir)
    folder = new_scratch_folder(spark, "loads")
    before_split = loaded_before(spec.split)
    before_end = loaded_before(spec.end)
    for batch_filter in (before_split, ~before_split & before_end, ~before_end):
        table = merge_loads(pickups.filter(batch_filter), folder)
    return table.read()


def upsert_trip_corrections(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Upsert trip corrections and return deduplicated trip counts and raw row counts per area and hour."""
    trips = read_table(spark, data_dir, "trips")
    folder = new_scratch_folder(spark, "corrections")
    upsert_trips(trips.filter(loaded_before(spec.split)), folder)
    current_trips = upsert_trips(
        trips.filter(~loaded_before(spec.split)), folder
    ).read()
    combined = current_trips.withColumn("is_current", F.lit(True)).unionByName(
        trips.withColumn("is_current", F.lit(False))
    )
    counts = count_hourly(
        normalize_pickup_columns(combined),
        [AREA_COL],
        None,
        F.count_if("is_current").alias("n_trips"),
    )
    return counts.select(
        *area_hour_columns(), "n_trips", (F.col("n") - F.col("n_trips")).alias("n_rows")
    )


def refresh_area_stats(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each area's point-in-time rolling stats for every date from the split through the end date."""
    lookback_days = (spec.split - spec.start).days
    pickups = read_pickups(spark, data_dir)
    folder = new_scratch_folder(spark, "stats")
    return write_rolling_stats(pickups, spec.split, spec.end, lookback_days, folder)


def refresh_changed_windows(
    spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the training windows as of the split date, apply late-arriving rows and return the changes."""
    pickups = read_pickups(spark, data_dir)
    folder = new_scratch_folder(spark, "repair")
    write_training_windows(pickups.filter(loaded_before(spec.split)), spec, folder)
    changes = upsert_changed_windows(pickups, spec.split, spec, folder)
    return changes.select(*WINDOW_KEY, "change", COUNTS_COL, TARGET_COL, "old_target")


def upsert_latest_forecasts(
    spark: SparkSession, data_dir: str, merges: int = 2
) -> DataFrame:
    """Merge the forecast log in batches and return the latest non-null forecast for each area and hour."""
    folder = new_scratch_folder(spark, "latest")
    for batch in split_by_arrival(
        read_table(spark, data_dir, "forecast_log"), "written_at", merges
    ):
        table = merge_forecasts(batch, folder)
    return table.read()
