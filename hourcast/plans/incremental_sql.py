"""DuckDB SQL that fully recomputes the expected contents of the incrementally maintained tables."""

from hourcast.plans.common_sql import CELL_KEY_COLS
from hourcast.plans.series_sql import SLIDING_WINDOWS

_RIDES_CTE = """
    rides AS (SELECT *, pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS t FROM trips)"""

COUNTS_BY_LOAD = f"""
WITH {_RIDES_CTE}
SELECT {CELL_KEY_COLS}, count(*) AS n_trips, count(DISTINCT loaded_at::DATE) AS n_loads,
    max(loaded_at::DATE) AS last_load_date
FROM rides WHERE area IS NOT NULL AND t IS NOT NULL GROUP BY area, t"""

CORRECTED_COUNTS = f"""
WITH {_RIDES_CTE},
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id
            ORDER BY loaded_at DESC, trip_start_timestamp DESC NULLS LAST, area DESC NULLS LAST) AS place
        FROM rides)
SELECT {CELL_KEY_COLS}, count(*) FILTER (place = 1) AS n_trips, count(*) AS n_rows
FROM ranked WHERE area IS NOT NULL AND t IS NOT NULL GROUP BY area, t"""

ROLLING_STATS = f"""
WITH {_RIDES_CTE},
    counts AS (
        SELECT morning::DATE AS as_of, area, t, count(*) AS n
        FROM generate_series(TIMESTAMP '2019-04-20', TIMESTAMP '2019-04-30', INTERVAL 1 DAY) AS days(morning)
        JOIN rides ON loaded_at < morning AND t < morning AND t >= morning - INTERVAL 19 DAY
        WHERE area IS NOT NULL GROUP BY ALL)
SELECT as_of, area AS community_area, count(*) AS n_hours, avg(n) AS mean, coalesce(stddev_samp(n), 0) + 1 AS std
FROM counts GROUP BY ALL"""

CHANGED_WINDOWS = f"""
WITH early AS (SELECT * FROM trips WHERE loaded_at < '2019-04-20'),
    stored AS (WITH trips AS (SELECT * FROM early) SELECT * FROM ({SLIDING_WINDOWS})),
    rebuilt AS ({SLIDING_WINDOWS})
SELECT community_area_code, target_date, target_hour,
    CASE WHEN stored.target IS NULL THEN 'inserted' ELSE 'updated' END AS change,
    rebuilt.n_trips, rebuilt.target, stored.target AS old_target
FROM rebuilt LEFT JOIN stored USING (split, community_area_code, target_date, target_hour)
WHERE split = 'train'
    AND (rebuilt.n_trips IS DISTINCT FROM stored.n_trips OR rebuilt.target IS DISTINCT FROM stored.target)"""

LATEST_FORECASTS = """
SELECT community_area, date, hour, run_id, written_at, target, prediction, count(*) OVER cell AS n_runs
FROM (SELECT DISTINCT * FROM forecast_log WHERE prediction IS NOT NULL)
WINDOW cell AS (PARTITION BY community_area, date, hour)
QUALIFY row_number() OVER (cell ORDER BY written_at DESC, run_id DESC) = 1"""
