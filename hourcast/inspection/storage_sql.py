"""DuckDB SQL for the expected contents of each storage format."""

from hourcast.inspection.counting_sql import STATS
from hourcast.plans.common_sql import TRIP_CTES, WINDOW_KEY_COLS
from hourcast.plans.datasets_sql import TRAINING_DATASETS
from hourcast.plans.evaluation_sql import RUN_METRICS
from hourcast.plans.serving_sql import LIVE_EMBEDDINGS_CTE

VOCABULARY_LIST = (
    f"WITH {TRIP_CTES} SELECT list(area::VARCHAR ORDER BY area) AS areas FROM areas"
)

STATS_LISTS = f"""
WITH {TRIP_CTES}
SELECT list(area::VARCHAR ORDER BY area) AS pickup_community_area, list(mean ORDER BY area) AS mean,
    list(std ORDER BY area) AS std
FROM stats"""

SAVED_TRANSFORM = f"SELECT *, 24::BIGINT AS window_size FROM ({STATS})"

SAVED_MODEL = f"""
WITH {TRIP_CTES}, {LIVE_EMBEDDINGS_CTE}
SELECT area AS community_area_code, mean, std, embedding FROM stats JOIN live_embeddings USING (area)"""

DATASET_TARGETS = f"""
WITH {TRIP_CTES}
SELECT split AS dataset, {WINDOW_KEY_COLS}, ((n - mean) / std)::FLOAT AS target FROM grid_windows JOIN scales USING (area)
UNION ALL
SELECT 'eval_raw', {WINDOW_KEY_COLS}, n::FLOAT FROM grid_windows WHERE split = 'eval'"""

ENCODED_HOLDOUT_EXAMPLES = f"""
SELECT * EXCLUDE (split, community_area_code, target_date, target_hour)
FROM ({TRAINING_DATASETS}) WHERE split = 'eval'"""

LOGGED_PREDICTIONS = """
SELECT community_area, date, hour, target, prediction_norm, prediction, target_norm FROM forecast_log"""

METRIC_ENTRIES = (
    f"SELECT run_id, name, number_value AS numberValue, format FROM ({RUN_METRICS})"
)
