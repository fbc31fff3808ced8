"""DuckDB SQL for pre-training validation and the modeling steps that do not run the neural network."""

from hourcast.plans.common_sql import TRIP_CTES
from hourcast.plans.serving_sql import LIVE_EMBEDDINGS_CTE
from hourcast.plans.validation_sql import (
    HOLDOUT_PROFILE,
    REQUEST_PROBLEMS,
    SPLIT_PROFILES,
)

TRAINING_PROFILE = (
    f"SELECT * EXCLUDE (split) FROM ({SPLIT_PROFILES}) WHERE split = 'train'"
)

HOLDOUT_SCHEMA = f"""
SELECT feature, feature_type, required, min_length AS fixed_length, min_value, max_value FROM ({HOLDOUT_PROFILE})"""

PROBLEM_COUNTS = f"SELECT feature, problem, count(*) AS n_requests FROM ({REQUEST_PROBLEMS}) GROUP BY ALL"

AREA_VECTORS = f"""
WITH {TRIP_CTES}, {LIVE_EMBEDDINGS_CTE}
SELECT area AS community_area_code, embedding FROM live_embeddings"""

LAST_VALUE_METRICS = f"""
WITH {TRIP_CTES}
SELECT unnest(['mse', 'mse-norm']) AS name,
    unnest([avg(pow(n - counts[24], 2)), avg(pow((n - counts[24]) / std, 2))]) AS number_value
FROM holdout_windows JOIN stats USING (area)"""
