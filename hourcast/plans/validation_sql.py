"""DuckDB SQL for profiles, schemas, anomalies, skew and drift."""

from hourcast.plans.common_sql import IS_SCORABLE, REQUEST_CTES, TRIP_CTES

_FEATURE_TYPE = "CASE WHEN feature IN ('n_trips', 'target') THEN 'FLOAT' ELSE 'INT' END AS feature_type"

SPLIT_PROFILES = f"""
WITH {TRIP_CTES},
    sized AS (SELECT *, CASE WHEN feature IN ('community_area_code', 'target') THEN 1 ELSE 24 END AS size FROM elements)
SELECT split, feature, {_FEATURE_TYPE}, true AS required, count(*) // min(size) AS n_present,
    0::BIGINT AS n_missing, min(size)::BIGINT AS min_length, max(size)::BIGINT AS max_length,
    count(*) AS n_values, count(*) FILTER (x = 0) AS n_zeros, avg(x) AS mean, stddev_pop(x) AS std,
    min(x)::DOUBLE AS min_value, median(x::DOUBLE) AS median, max(x)::DOUBLE AS max_value
FROM sized GROUP BY split, feature"""

HOLDOUT_PROFILE = (
    f"SELECT * EXCLUDE (split) FROM ({SPLIT_PROFILES}) WHERE split = 'eval'"
)

FEATURE_HISTOGRAMS = f"""
WITH {TRIP_CTES},
    ranges AS (
        SELECT feature, min(x)::HUGEINT AS lo, max(x)::HUGEINT AS hi
        FROM elements WHERE split = 'eval' GROUP BY feature),
    filled AS (
        SELECT feature, CASE WHEN lo = hi THEN 0 ELSE least(9, 10 * (x - lo) // (hi - lo)) END::BIGINT AS bucket,
            count(*) AS n
        FROM elements JOIN ranges USING (feature) WHERE split = 'eval' GROUP BY ALL)
SELECT feature, bucket, lo + bucket * (hi - lo) / 10 AS low, lo + (bucket + 1) * (hi - lo) / 10 AS high,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 10 END)) AS bucket FROM ranges)
LEFT JOIN filled USING (feature, bucket)"""

FEATURE_QUANTILES = f"""
WITH {TRIP_CTES},
    ranked AS (
        SELECT feature, x, row_number() OVER ascending AS place, count(*) OVER ascending AS n_at_or_below,
            count(*) OVER (PARTITION BY feature) AS total
        FROM elements WHERE split = 'eval'
        WINDOW ascending AS (PARTITION BY feature ORDER BY x))
SELECT feature, decile, x::DOUBLE AS edge, n_at_or_below
FROM ranked JOIN range(11) AS deciles(decile) ON place = greatest(1, ceil(decile * total / 10))"""

TRAIN_HOLDOUT_SKEW = f"""
WITH {TRIP_CTES},
    shares AS (
        SELECT feature, x, a / sum(a) OVER (PARTITION BY feature) AS p, b / sum(b) OVER (PARTITION BY feature) AS q
        FROM (
            SELECT feature, x, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'eval') AS b
            FROM elements GROUP BY ALL))
SELECT feature, sum(x * p) AS train_mean, sum(x * q) AS eval_mean, max(abs(p - q)) AS linf_distance,
    sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
        + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS js_divergence,
    sum(CASE WHEN p = 0 THEN q ELSE 0 END) AS unseen_share
FROM shares GROUP BY feature"""

REQUEST_PROBLEMS = f"""
WITH {REQUEST_CTES}
SELECT request_id, feature, 'missing' AS problem, NULL::BIGINT AS n FROM request_features WHERE xs IS NULL
UNION ALL
SELECT request_id, feature, 'wrong_length', len(xs)
FROM request_features WHERE len(xs) != 24 AND feature != 'community_area_code'
UNION ALL
SELECT request_id, feature,
    CASE WHEN x IS NULL THEN 'null_element' WHEN isnan(x) THEN 'nan' ELSE 'infinite' END, count(*)
FROM (SELECT request_id, feature, unnest(xs) AS x FROM request_features)
WHERE isfinite(x) IS NOT TRUE GROUP BY ALL"""

REQUEST_SCHEMA = f"""
WITH {REQUEST_CTES},
    lengths AS (
        SELECT feature, count(xs) AS n_present, count(*) - count(xs) AS n_missing,
            min(len(xs)) AS min_length, max(len(xs)) AS max_length
        FROM request_features GROUP BY feature),
    usual AS (
        SELECT feature, len(xs) AS usual_length FROM request_features WHERE xs IS NOT NULL GROUP BY feature, len(xs)
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, len(xs)) = 1),
    contents AS (
        SELECT feature, count(finite) AS good, count(*) - count(finite) AS bad,
            min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean
        FROM (SELECT feature, unnest([CASE WHEN isfinite(x) THEN x END FOR x IN xs]) AS finite FROM request_features)
        GROUP BY feature)
SELECT feature, {_FEATURE_TYPE}, n_missing = 0 AS required, n_present, n_missing, min_length, max_length,
    usual_length, CASE WHEN min_length = max_length THEN min_length END AS fixed_length,
    coalesce(good, 0) AS n_values, coalesce(bad, 0) AS n_invalid, min_value, max_value, mean
FROM lengths LEFT JOIN usual USING (feature) LEFT JOIN contents USING (feature)"""

SCHEMA_ANOMALIES = f"""
WITH {TRIP_CTES}, {REQUEST_CTES},
    ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM elements WHERE split = 'train' GROUP BY feature),
    findings AS (
        SELECT request_id, feature,
            CASE WHEN xs IS NULL THEN 'missing'
                WHEN len(xs) != 24 AND feature != 'community_area_code' THEN 'wrong_length' END AS anomaly
        FROM request_features
        UNION
        SELECT request_id, feature,
            CASE WHEN isfinite(x) IS NOT TRUE THEN 'invalid_value'
                WHEN feature LIKE 'community%' THEN CASE WHEN x NOT IN (SELECT area FROM areas) THEN 'unknown_area' END
                WHEN x < lo THEN 'below_min' WHEN x > hi THEN 'above_max' END
        FROM (SELECT request_id, feature, unnest(xs) AS x FROM request_features) LEFT JOIN ranges USING (feature))
SELECT feature, anomaly, count(*) AS n_requests, count(*) / (SELECT count(*) FROM requests) AS share,
    min(request_id) AS first_request_id
FROM findings WHERE anomaly IS NOT NULL GROUP BY feature, anomaly"""

SERVING_DRIFT = f"""
WITH {TRIP_CTES}, {REQUEST_CTES},
    sent AS (
        SELECT requested_at::DATE AS date, request_id, unnest(n_trips)::DOUBLE AS x FROM requests WHERE {IS_SCORABLE}),
    days AS (
        SELECT date, count(DISTINCT request_id) AS n_requests, avg(x) AS mean_count,
            lag(date) OVER (ORDER BY date) AS previous
        FROM sent GROUP BY date),
    trained AS (SELECT x, count(*) AS n FROM elements WHERE split = 'train' AND feature = 'n_trips' GROUP BY x),
    pooled AS (
        SELECT date, x, 1 AS own, 0 AS training, 0 AS earlier FROM sent
        UNION ALL SELECT date, x, 0, n, 0 FROM days, trained
        UNION ALL SELECT days.date, x, 0, 0, 1 FROM days JOIN sent ON sent.date = previous),
    shares AS (
        SELECT date, sum(own) OVER upto / sum(own) OVER whole AS own,
            sum(training) OVER upto / nullif(sum(training) OVER whole, 0) AS training,
            sum(earlier) OVER upto / nullif(sum(earlier) OVER whole, 0) AS earlier
        FROM pooled WINDOW whole AS (PARTITION BY date), upto AS (PARTITION BY date ORDER BY x))
SELECT date, n_requests, mean_count, max(abs(own - training)) AS training_distance,
    max(abs(own - earlier)) AS previous_distance
FROM days JOIN shares USING (date) GROUP BY ALL"""
