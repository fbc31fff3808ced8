"""DuckDB SQL for the individual steps from rides to the zero-filled grid."""

from hourcast.plans.common_sql import CELL_KEY_COLS, TRIP_CTES

RIDES = "SELECT pickup_community_area, trip_start_timestamp FROM trips"

RIDES_IN_RANGE = f"{RIDES} WHERE trip_start_timestamp >= '2019-04-01' AND trip_start_timestamp < '2019-04-30'"

USABLE_RIDES = f"{RIDES} WHERE pickup_community_area IS NOT NULL AND trip_start_timestamp IS NOT NULL"

RIDES_BY_SPLIT = f"""
SELECT *, CASE WHEN trip_start_timestamp < '2019-04-20' THEN 'train' ELSE 'eval' END AS split
FROM ({RIDES_IN_RANGE}) WHERE pickup_community_area IS NOT NULL"""

RIDE_HOURS = f"""
SELECT *, trip_start_timestamp::DATE AS date, hour(trip_start_timestamp) AS hour FROM ({USABLE_RIDES})"""

RIDE_DATES = f"""
SELECT date, count(*) AS n_trips, strftime(date, '%Y-%m-%d') AS iso_date, date + 1 AS next_date,
    date - DATE '2019-04-01' AS days_from_start
FROM ({RIDE_HOURS}) GROUP BY date"""

COUNTS_AS_TEXT = f"""
WITH {TRIP_CTES}
SELECT area::VARCHAR AS pickup_community_area, strftime(t, '%Y-%m-%d') AS date, hour(t)::INTEGER AS hour,
    n::DOUBLE AS n_trips
FROM split_counts"""

ORDERED_COUNTS = f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, n AS n_trips FROM split_counts ORDER BY t, area"

NUMBERED_SERIES = f"""
WITH {TRIP_CTES}
SELECT {CELL_KEY_COLS}, n AS n_trips, row_number() OVER (PARTITION BY area ORDER BY t) - 1 AS position FROM split_counts"""

ALL_COUNTS = f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, n AS n_trips FROM counts"

VOCABULARY = f"WITH {TRIP_CTES} SELECT area AS community_area_code FROM areas"

STATS = f"WITH {TRIP_CTES} SELECT area AS community_area_code, mean, std FROM stats"

HOLDOUT_COUNTS_WITH_STATS = f"""
WITH {TRIP_CTES}
SELECT {CELL_KEY_COLS}, n AS n_trips, mean, std FROM split_counts JOIN scales USING (area) WHERE split = 'eval'"""

TRAINING_COUNTS_WITH_STATS = f"""
WITH {TRIP_CTES}
SELECT {CELL_KEY_COLS}, n AS n_trips, mean, std FROM split_counts JOIN stats USING (area) WHERE split = 'train'"""

TRAINING_GRID = (
    f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS} FROM grid WHERE split = 'train'"
)

FILLED_TRAINING_GRID = f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, n AS n_trips FROM grid WHERE split = 'train'"
