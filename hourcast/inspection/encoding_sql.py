"""DuckDB SQL for each feature engineering step, from trip counts to model inputs."""

from hourcast.plans.common_sql import (
    CELL_KEY_COLS,
    ENCODED_ARRAY_COLS,
    FIELDS,
    STEP_ENCODINGS,
    TRIP_CTES,
    CYCLICAL_ENCODINGS,
    WINDOW_KEY_COLS,
)

_KEY = "community_area_code, target_date, target_hour"
_FIELDS = ", ".join(
    f"{expr} AS {name}" for name, (expr, _) in FIELDS.items() if name != "hour"
)
_PHASES = ", ".join(
    f"{expr} / {period} AS {name}_phase" for name, (expr, period) in FIELDS.items()
)
_SINES = ", ".join(
    f"{expr} AS {name}"
    for name, expr in CYCLICAL_ENCODINGS.items()
    if name.endswith("_sin")
)
_COSINES = ", ".join(
    f"{expr} AS {name}"
    for name, expr in CYCLICAL_ENCODINGS.items()
    if name.endswith("_cos")
)
_ENCODED = f"""
WITH {TRIP_CTES}
SELECT {WINDOW_KEY_COLS}, {ENCODED_ARRAY_COLS}, (n - mean) / std AS target FROM grid_windows JOIN scales USING (area)"""

CALENDAR_FIELDS = (
    f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, {_FIELDS} FROM split_counts"
)

CALENDAR_PHASES = (
    f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, {_PHASES} FROM split_counts"
)

CALENDAR_SINES = f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, {_SINES} FROM split_counts"

CALENDAR_COSINES = (
    f"WITH {TRIP_CTES} SELECT {CELL_KEY_COLS}, {_COSINES} FROM split_counts"
)

TRAINING_TARGETS = f"""
WITH {TRIP_CTES}
SELECT {_KEY}, n_trips[24] AS last_count, target FROM raw_windows WHERE split = 'train'"""

RAW_HOLDOUT = (
    f"WITH {TRIP_CTES} SELECT * EXCLUDE (split) FROM raw_windows WHERE split = 'eval'"
)

REPEATED_AREAS = f"SELECT {_KEY}, community_area FROM ({RAW_HOLDOUT})"

ENCODED_TRAINING = f"{_ENCODED} WHERE split = 'train'"

ENCODED_HOLDOUT = f"{_ENCODED} WHERE split = 'eval'"

NORMALIZED_COUNTS = f"SELECT {_KEY}, n_trips FROM ({ENCODED_HOLDOUT})"

NORMALIZED_TARGETS = f"SELECT {_KEY}, target FROM ({ENCODED_HOLDOUT})"

FEATURES_AND_LABEL = f"""
SELECT {_KEY}, struct_pack({", ".join(CYCLICAL_ENCODINGS)}, n_trips, community_area) AS features, target AS label
FROM ({ENCODED_HOLDOUT})"""

STEP_MATRICES = f"""
WITH {TRIP_CTES}
SELECT {WINDOW_KEY_COLS}, [[{STEP_ENCODINGS}, (counts[i] - mean) / std] FOR t, i IN times] AS features
FROM grid_windows JOIN scales USING (area) WHERE split = 'eval'"""
