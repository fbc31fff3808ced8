"""DuckDB SQL for the last-value forecast of the events table."""

EVENT_FORECASTS = """
WITH counts AS (
        SELECT event_type, date_trunc('hour', ts) AS t, count(*) AS n
        FROM events WHERE event_type IS NOT NULL AND ts >= '2024-01-01' AND ts < '2024-01-30' GROUP BY ALL),
    stats AS (
        SELECT event_type, avg(n) AS mean, coalesce(stddev_samp(n), 0) + 1 AS std
        FROM counts WHERE t < '2024-01-20' GROUP BY event_type)
SELECT event_type, t::DATE AS date, hour(t) AS hour, n AS target,
    (lag(n) OVER series - mean) / std AS prediction_norm, lag(n) OVER series AS prediction,
    (n - mean) / std AS target_norm
FROM counts JOIN stats USING (event_type) WHERE t >= '2024-01-20'
WINDOW series AS (PARTITION BY event_type ORDER BY t)
QUALIFY row_number() OVER series > 24 AND lead(t) OVER series IS NOT NULL"""
