"""DuckDB SQL for the expected training windows after streaming all on-time trips."""

from hourcast.plans.common_sql import WINDOW_KEY_COLS

ON_TIME_CTE = """
    timely AS (
        SELECT pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS t, count(*) AS n
        FROM trips
        WHERE area IS NOT NULL AND t >= '2019-04-01' AND t < '2019-04-30' AND loaded_at < t + INTERVAL 3 HOUR
        GROUP BY ALL)"""

ON_TIME_WINDOWS = f"""
WITH {ON_TIME_CTE},
    hours AS (SELECT area, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t FROM timely GROUP BY area)
SELECT {WINDOW_KEY_COLS},
    list(coalesce(n, 0)) OVER (PARTITION BY area ORDER BY t ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS n_trips,
    coalesce(n, 0) AS target
FROM hours LEFT JOIN timely USING (area, t)
QUALIFY len(n_trips) = 24"""
