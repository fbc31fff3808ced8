"""DuckDB reference SQL for the model-ready datasets and their sizes."""

from hourcast.plans.common_sql import (
    ENCODED_ARRAY_COLS,
    TRIP_CTES,
    CYCLICAL_ENCODINGS,
    WINDOW_KEY_COLS,
)

_STORAGE_CASTS = ", ".join(
    f"{name}::FLOAT[] AS {name}" for name in (*CYCLICAL_ENCODINGS, "n_trips")
)

TRAINING_DATASETS = f"""
WITH {TRIP_CTES}
SELECT * REPLACE ({_STORAGE_CASTS})
FROM (
    SELECT split, {WINDOW_KEY_COLS}, {ENCODED_ARRAY_COLS}, ((n - mean) / std)::FLOAT AS target
    FROM grid_windows JOIN scales USING (area))"""

DATASET_MANIFEST = f"""
WITH {TRIP_CTES}
SELECT split, (SELECT count(*) FROM areas) + 2 AS n_areas,
    date_diff('hour', opens, closes) - 24 AS reported_windows,
    ceil(reported_windows / 128)::BIGINT AS steps_per_epoch,
    coalesce(windows, 0) AS actual_windows,
    ceil(actual_windows / 128)::BIGINT AS actual_steps_per_epoch,
    coalesce(rides, 0)::BIGINT AS n_trips,
    coalesce(targets, 0)::BIGINT AS target_sum
FROM splits
LEFT JOIN (SELECT split, count(*) AS windows, sum(n) AS targets FROM grid_windows GROUP BY split) USING (split)
LEFT JOIN (SELECT split, sum(n) AS rides FROM split_counts GROUP BY split) USING (split)"""
