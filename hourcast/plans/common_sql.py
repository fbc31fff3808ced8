"""Shared DuckDB CTEs and SQL fragments for the reference queries, using the default dates.

The SQL favors simplicity over scalability and shares no logic with the Spark code, so it serves
as an independent reference to test the Spark results against.
"""

# Calendar field name -> (SQL expression over timestamp `t`, period of its cyclical encoding).
FIELDS = {
    "hour": ("hour(t)", 24),
    "day_of_week": ("(isodow(t) - 1)", 7),
    "day_of_month": ("day(t)", 31),
    "week_number": ("week(t)", 55),
    "month": ("month(t)", 12),
}
CYCLICAL_ENCODINGS = {
    f"{name}_{trig_fn}": f"{trig_fn}(2 * pi() * {expr} / {period})"
    for name, (expr, period) in FIELDS.items()
    for trig_fn in ("sin", "cos")
}
STEP_ENCODINGS = ", ".join(
    CYCLICAL_ENCODINGS[f"{name}_{trig_fn}"]
    for trig_fn in ("sin", "cos")
    for name in FIELDS
)

CELL_KEY_COLS = "area AS community_area, t::DATE AS date, hour(t) AS hour"
WINDOW_KEY_COLS = (
    "area AS community_area_code, t::DATE AS target_date, hour(t) AS target_hour"
)
ARRAY_FEATURE_NAMES = (*FIELDS, "community_area", "n_trips")

# Array feature columns of a window, derived from its `times` and `counts`.
RAW_ARRAY_COLS = ", ".join(
    [
        *(f"[{expr} FOR t IN times] AS {name}" for name, (expr, _) in FIELDS.items()),
        "[area FOR t IN times] AS community_area",
        "counts::FLOAT[] AS n_trips",
    ]
)
ENCODED_ARRAY_COLS = ", ".join(
    [
        *(
            f"[{expr} FOR t IN times] AS {name}"
            for name, expr in CYCLICAL_ENCODINGS.items()
        ),
        "[(c - mean) / std FOR c IN counts] AS n_trips",
        "[area FOR t IN times] AS community_area",
    ]
)

HAS_VALID_SHAPE = "community_area_code IS NOT NULL AND " + " AND ".join(
    f"len({name}) = 24 AND list_count({name}) = 24" for name in ARRAY_FEATURE_NAMES
)
IS_SCORABLE = f"{HAS_VALID_SHAPE} AND list_bool_and([isfinite(x) FOR x IN n_trips])"

_WINDOW_ELEMENTS = " UNION ALL ".join(
    [
        *(
            f"SELECT split, '{name}' AS feature, unnest({name})::BIGINT AS x FROM raw_windows"
            for name in ARRAY_FEATURE_NAMES
        ),
        *(
            f"SELECT split, '{name}', {name}::BIGINT FROM raw_windows"
            for name in ("community_area_code", "target")
        ),
    ]
)
_REQUEST_ARRAYS = " UNION ALL ".join(
    f"SELECT request_id, '{name}' AS feature, {name}::DOUBLE[] AS xs FROM requests"
    for name in ARRAY_FEATURE_NAMES
)

# Common table expressions over `trips`.
TRIP_CTES = f"""
    counts AS (
        SELECT pickup_community_area AS area, date_trunc('hour', trip_start_timestamp) AS t, count(*) AS n
        FROM trips
        WHERE pickup_community_area IS NOT NULL AND trip_start_timestamp IS NOT NULL
        GROUP BY ALL),
    areas AS (
        SELECT DISTINCT pickup_community_area AS area FROM trips WHERE pickup_community_area IS NOT NULL),
    splits(split, opens, closes) AS (VALUES
        ('train', TIMESTAMP '2019-04-01', TIMESTAMP '2019-04-20'),
        ('eval', TIMESTAMP '2019-04-20', TIMESTAMP '2019-04-30')),
    split_counts AS (SELECT split, area, t, n FROM counts JOIN splits ON t >= opens AND t < closes),
    stats AS (
        SELECT area, avg(n) AS mean, coalesce(stddev_samp(n), 0) + 1 AS std
        FROM split_counts WHERE split = 'train' GROUP BY area),
    scales AS (
        SELECT area, coalesce(mean, 0) AS mean, coalesce(std, 1) AS std
        FROM areas LEFT JOIN stats USING (area)),
    grid AS (
        SELECT split, area, t, coalesce(n, 0) AS n
        FROM (SELECT split, area, unnest(range(opens, closes + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS t
              FROM areas, splits)
        LEFT JOIN split_counts USING (split, area, t)),
    grid_windows AS (
        SELECT *, list(t) OVER history AS times, list(n) OVER history AS counts
        FROM grid
        WINDOW history AS (PARTITION BY split, area ORDER BY t ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
        QUALIFY len(times) = 24 AND t < max(t) OVER (PARTITION BY split, area)),
    holdout_windows AS (
        SELECT *, list(t) OVER history AS times, list(n) OVER history AS counts
        FROM split_counts WHERE split = 'eval'
        WINDOW history AS (PARTITION BY area ORDER BY t ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
        QUALIFY len(times) = 24 AND t < max(t) OVER (PARTITION BY area)),
    raw_windows AS (SELECT split, {WINDOW_KEY_COLS}, {RAW_ARRAY_COLS}, n::FLOAT AS target FROM grid_windows),
    elements AS ({_WINDOW_ELEMENTS})"""

# Common table expressions over `scoring_requests`.
REQUEST_CTES = f"""
    requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
    request_features AS (
        {_REQUEST_ARRAYS}
        UNION ALL
        SELECT request_id, 'community_area_code',
            CASE WHEN community_area_code IS NOT NULL THEN [community_area_code::DOUBLE] END
        FROM requests)"""
