"""DuckDB SQL for the hourly series and their windows."""

from hourcast.plans.common_sql import (
    CELL_KEY_COLS,
    FIELDS,
    RAW_ARRAY_COLS,
    TRIP_CTES,
    CYCLICAL_ENCODINGS,
    WINDOW_KEY_COLS,
)

HOURLY_COUNTS = f"""
WITH {TRIP_CTES}
SELECT {CELL_KEY_COLS}, split, n AS n_trips, row_number() OVER (PARTITION BY area, split ORDER BY t) AS position
FROM split_counts"""

ZERO_FILLED_GRID = (
    f"WITH {TRIP_CTES} SELECT split, {CELL_KEY_COLS}, n AS n_trips FROM grid"
)

HOURLY_FEATURE_TABLE = f"""
WITH {TRIP_CTES}
SELECT {CELL_KEY_COLS}, n AS n_trips,
    {", ".join(f"{expr} AS {name}" for name, (expr, _) in FIELDS.items() if name != "hour")},
    {", ".join(f"{expr} AS {name}" for name, expr in CYCLICAL_ENCODINGS.items())},
    area IN (SELECT area FROM stats) AS has_stats, (n - mean) / std AS n_trips_norm
FROM counts JOIN scales USING (area)"""

SERIES_COVERAGE = f"""
WITH {TRIP_CTES},
    hours AS (
        SELECT *, count(*) FILTER (n > 0) OVER (PARTITION BY area ORDER BY t) AS run
        FROM grid JOIN splits USING (split) WHERE t < closes),
    runs AS (
        SELECT area, count(*) FILTER (n = 0) AS gap, count(*) FILTER (n > 0 AND split = 'train') AS train,
            count(*) FILTER (n > 0 AND split = 'eval') AS eval
        FROM hours GROUP BY area, run)
SELECT area AS community_area, sum(train)::BIGINT AS train_hours, sum(eval)::BIGINT AS eval_hours,
    max(gap) AS longest_gap, greatest(eval_hours - 25, 0) AS n_windows,
    CASE WHEN train_hours = 0 THEN 'no_stats' WHEN n_windows = 0 THEN 'too_short' ELSE 'ok' END AS status
FROM runs GROUP BY area"""

SLIDING_WINDOWS = f"WITH {TRIP_CTES} SELECT * FROM raw_windows"

INFERENCE_WINDOWS = f"""
WITH {TRIP_CTES}
SELECT {WINDOW_KEY_COLS}, {RAW_ARRAY_COLS}, n AS target, date_diff('hour', times[1], t) AS span_hours
FROM holdout_windows"""

CORRECTED_WINDOWS = f"""
WITH {TRIP_CTES},
    hours AS (SELECT * FROM grid JOIN splits USING (split) WHERE t < closes),
    fitted AS (
        SELECT area, avg(n) AS mean, stddev_samp(n) + 1 AS std FROM hours WHERE split = 'train' GROUP BY area)
SELECT split, {WINDOW_KEY_COLS},
    list((n - mean) / std) OVER (
        PARTITION BY split, area ORDER BY t ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS n_trips,
    (n - mean) / std AS target
FROM hours JOIN fitted USING (area)
QUALIFY len(n_trips) = 6"""
