"""DuckDB SQL for the expected registry contents after every version has been published."""

from hourcast.plans.common_sql import TRIP_CTES

PUBLISHED_VERSIONS = f"""
WITH {TRIP_CTES},
    numbers AS (
        SELECT version_id,
            unnest(gru_kernel || gru_recurrent || gru_bias || dense_kernel || dense_bias
                || output_kernel || output_bias)::DOUBLE AS w
        FROM model_versions
        UNION ALL SELECT version_id, unnest(embedding) FROM area_embeddings)
SELECT version_id, model_name, strftime(created_at, 'v%Y%m%d_%H%M%S') AS version_name,
    lag(version_id) OVER history AS replaced_version_id, lead(version_id) OVER history IS NULL AS is_default,
    n_weights, weight_abs_sum, (SELECT count(*) FROM stats) AS n_stats
FROM model_versions
JOIN (SELECT version_id, count(*) AS n_weights, sum(abs(w)) AS weight_abs_sum FROM numbers GROUP BY ALL)
    USING (version_id)
WINDOW history AS (PARTITION BY model_name ORDER BY created_at, version_id)"""
