"""DuckDB SQL for the expected final output of the error monitor."""

SLIDING_ERRORS = """
SELECT community_area, span_start, count(*) AS n_forecasts, avg(error * error) AS mse, avg(error) AS bias
FROM (
    SELECT community_area, prediction::DOUBLE - target AS error,
        date::TIMESTAMP + to_hours(hour // 6 * 6 - unnest([0, 6, 12, 18])) AS span_start
    FROM (SELECT DISTINCT * FROM forecast_log WHERE prediction IS NOT NULL))
GROUP BY community_area, span_start"""
