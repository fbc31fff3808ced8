"""DuckDB SQL for ride messages and fleet subtotals."""

from hourcast.plans.common_sql import CELL_KEY_COLS, TRIP_CTES

MESSAGE_CTES = """
    bodies AS (
        SELECT DISTINCT message_id, received_at,
            CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
        FROM trip_messages),
    fields AS (
        SELECT *, body ->> 'pickup_community_area' AS area_text, body ->> 'trip_start_timestamp' AS time_text,
            CASE WHEN regexp_full_match(area_text, '[0-9]{1,18}') THEN area_text::BIGINT END AS area,
            CASE WHEN regexp_full_match(time_text, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2} UTC')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S UTC') END AS started
        FROM bodies),
    messages AS (
        SELECT *, CASE WHEN body IS NULL THEN 'bad_json' WHEN area IS NULL THEN 'bad_area'
            WHEN started IS NULL THEN 'bad_time' ELSE 'ok' END AS status
        FROM fields)"""

_FLEET_CTE = """
    fleet AS (
        SELECT pickup_community_area::BIGINT AS area, date::TIMESTAMP + to_hours(hour) AS t,
            sum(n_trips) AS reported, count(*) AS n_reports
        FROM fleet_counts
        WHERE regexp_full_match(pickup_community_area, '[0-9]{1,18}')
            AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
            AND hour BETWEEN 0 AND 23 AND isfinite(n_trips)
        GROUP BY ALL)"""

MESSAGE_OUTCOMES = f"""
WITH {MESSAGE_CTES}
SELECT message_id, status, CASE WHEN status = 'ok' THEN area END AS pickup_community_area,
    CASE WHEN status = 'ok' THEN started END AS trip_start_timestamp
FROM messages"""

FLEET_COUNTS = f"WITH {_FLEET_CTE} SELECT {CELL_KEY_COLS}, reported AS n_trips, n_reports FROM fleet"

COMBINED_COUNTS = f"""
WITH {TRIP_CTES}, {_FLEET_CTE}
SELECT {CELL_KEY_COLS}, n AS own_trips, coalesce(reported, 0) AS fleet_trips, n + fleet_trips AS n_trips
FROM grid JOIN splits USING (split) LEFT JOIN fleet USING (area, t)
WHERE t < closes"""
