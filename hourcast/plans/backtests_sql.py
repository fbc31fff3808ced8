"""DuckDB reference SQL for the baseline backtests."""

from hourcast.plans.common_sql import TRIP_CTES

_ERROR_METRICS = """count(*) AS n_forecasts, avg(pow(n - round_even(forecast, 0), 2)) AS mse,
    avg(pow((n - forecast) / std, 2)) AS mse_norm"""

BASELINE_ERRORS = f"""
WITH {TRIP_CTES},
    forecasts AS (
        SELECT w.n, std, unnest(['last_value', 'yesterday', 'last_week', 'training_mean']) AS method,
            unnest([w.counts[24], coalesce(yesterday.n, 0), coalesce(last_week.n, 0), mean]) AS forecast
        FROM holdout_windows w JOIN stats USING (area)
        LEFT JOIN counts yesterday ON yesterday.area = w.area AND yesterday.t = w.t - INTERVAL 24 HOUR
        LEFT JOIN counts last_week ON last_week.area = w.area AND last_week.t = w.t - INTERVAL 168 HOUR)
SELECT method, {_ERROR_METRICS} FROM forecasts GROUP BY method"""

ROUTE_ERRORS = f"""
WITH counts AS (
        SELECT pickup_community_area, dropoff_community_area,
            date_trunc('hour', trip_start_timestamp) AS t, count(*) AS n
        FROM trips WHERE trip_start_timestamp >= '2019-04-01' AND trip_start_timestamp < '2019-04-30' GROUP BY ALL),
    stats AS (
        SELECT pickup_community_area, dropoff_community_area, avg(n) AS mean, coalesce(stddev_samp(n), 0) + 1 AS std
        FROM counts WHERE t < '2019-04-20' GROUP BY ALL),
    forecasts AS (
        SELECT *, sum(n) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) / 6 AS forecast
        FROM counts WHERE t >= '2019-04-20'
        WINDOW series AS (PARTITION BY pickup_community_area, dropoff_community_area ORDER BY t)
        QUALIFY row_number() OVER series > 6 AND lead(t) OVER series IS NOT NULL)
SELECT pickup_community_area, dropoff_community_area, mean, std, {_ERROR_METRICS}
FROM forecasts JOIN stats USING (pickup_community_area, dropoff_community_area) GROUP BY ALL"""
