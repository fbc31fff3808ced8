"""DuckDB SQL for transformed requests and assembled model inputs."""

from hourcast.plans.common_sql import (
    FIELDS,
    HAS_VALID_SHAPE,
    REQUEST_CTES,
    STEP_ENCODINGS,
    TRIP_CTES,
    WINDOW_KEY_COLS,
)

LIVE_EMBEDDINGS_CTE = """
    live_embeddings AS (
        SELECT area, coalesce(embedding, [0, 0, 0, 0])::DOUBLE[] AS embedding
        FROM areas LEFT JOIN (
            SELECT community_area AS area, embedding FROM area_embeddings
            WHERE version_id = (
                SELECT version_id FROM model_versions WHERE model_name = 'area_demand'
                ORDER BY created_at DESC, version_id DESC LIMIT 1)) USING (area))"""

_REQUEST_ENCODINGS = ", ".join(
    f"[{trig_func}(2 * pi() * x / {period}) FOR x IN {name}] AS {name}_{trig_func}"
    for name, (_, period) in FIELDS.items()
    for trig_func in ("sin", "cos")
)

TRANSFORMED_REQUESTS = f"""
WITH {TRIP_CTES}, {REQUEST_CTES}
SELECT request_id, {_REQUEST_ENCODINGS},
    [(x - coalesce(mean, 0)) / coalesce(std, 1) FOR x IN n_trips] AS n_trips, community_area
FROM (SELECT * FROM requests WHERE {HAS_VALID_SHAPE}) LEFT JOIN stats ON area = community_area_code"""

MODEL_INPUTS = f"""
WITH {TRIP_CTES}, {LIVE_EMBEDDINGS_CTE}
SELECT {WINDOW_KEY_COLS}, [[{STEP_ENCODINGS}, (counts[i] - mean) / std] || embedding FOR t, i IN times] AS features,
    (n - mean) / std AS label
FROM holdout_windows JOIN scales USING (area) JOIN live_embeddings USING (area)"""
