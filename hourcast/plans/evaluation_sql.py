"""DuckDB reference SQL for evaluating logged forecasts."""

RUN_METRICS = """
WITH log AS (SELECT DISTINCT * FROM forecast_log),
    pairs AS (
        SELECT run_id, 'mse' AS name, target::DOUBLE AS actual, prediction::DOUBLE AS forecast FROM log
        UNION ALL SELECT run_id, 'mse-norm', target_norm, prediction_norm FROM log),
    errors AS (
        SELECT run_id, name, CASE WHEN isfinite(actual) AND isfinite(forecast) THEN actual - forecast END AS error
        FROM pairs)
SELECT run_id, name, avg(error * error) AS number_value, 'RAW' AS format, count(error) AS n_used,
    count(*) - count(error) AS n_skipped
FROM errors GROUP BY run_id, name"""

FORECAST_SERIES = """
SELECT run_id, community_area, count(*) AS n_points, list(date ORDER BY date, hour) AS dates,
    list(hour ORDER BY date, hour) AS hours, list(target ORDER BY date, hour) AS targets,
    list(prediction ORDER BY date, hour) AS predictions
FROM (SELECT DISTINCT * FROM forecast_log) GROUP BY run_id, community_area"""

WORST_AREAS = """
WITH errors AS (SELECT DISTINCT *, prediction::HUGEINT - target AS error FROM forecast_log WHERE prediction IS NOT NULL)
SELECT run_id, community_area,
    row_number() OVER (PARTITION BY run_id ORDER BY sum(error * error) DESC, community_area) AS place,
    count(*) AS n_forecasts, avg(error * error) AS mse, avg(error) AS bias,
    sum(error * error) / nullif(sum(sum(error * error)) OVER (PARTITION BY run_id), 0) AS error_share,
    first(date ORDER BY abs(error) DESC, date, hour) AS worst_date,
    first(hour ORDER BY abs(error) DESC, date, hour) AS worst_hour
FROM errors GROUP BY run_id, community_area QUALIFY place <= 10"""
