"""DuckDB SQL for the expected final output of the streaming count and stats jobs."""

from hourcast.plans.common_sql import CELL_KEY_COLS, TRIP_CTES
from hourcast.plans.ingest_sql import MESSAGE_CTES

COUNTS_WITH_LATE_RIDES = f"""
SELECT {CELL_KEY_COLS}, count(*) AS n_trips, count(*) FILTER (loaded_at > trip_start_timestamp + INTERVAL 24 HOUR) AS n_late
FROM (SELECT *, pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS t FROM trips)
WHERE area IS NOT NULL AND t IS NOT NULL GROUP BY area, t"""

MESSAGE_COUNTS = f"""
WITH {MESSAGE_CTES}
SELECT {CELL_KEY_COLS}, count(*) AS n_trips
FROM (SELECT *, date_trunc('hour', started) AS t FROM messages)
WHERE status = 'ok' AND received_at <= started + INTERVAL 48 HOUR GROUP BY area, t"""

AREA_STATS = f"""
WITH {TRIP_CTES}
SELECT area AS community_area, coalesce(sum(n), 0)::BIGINT AS n_trips, count(n) AS n_hours, mean, std
FROM areas LEFT JOIN stats USING (area) LEFT JOIN (SELECT * FROM split_counts WHERE split = 'train') USING (area)
GROUP BY area, mean, std"""
