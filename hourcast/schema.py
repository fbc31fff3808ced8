"""Column names and schemas for window features."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

# The area code of a series or window, and the array column that repeats it for every time step.
AREA_COL = "community_area_code"
AREA_STEPS_COL = "community_area"
COUNTS_COL = "n_trips"
TARGET_COL = "target"

# Calendar fields in model input order, each with the period of its cyclical encoding.
CALENDAR_PERIODS = {
    "hour": 24,
    "day_of_week": 7,
    "day_of_month": 31,
    "week_number": 55,
    "month": 12,
}
CALENDAR_FEATURES = tuple(CALENDAR_PERIODS)

RAW_ARRAY_FEATURES = (*CALENDAR_FEATURES, AREA_STEPS_COL, COUNTS_COL)
SERVING_FEATURES = (*RAW_ARRAY_FEATURES, AREA_COL)
RAW_FEATURES = (*SERVING_FEATURES, TARGET_COL)

CYCLICAL_FEATURES = tuple(
    f"{field}_{trig_fn}" for field in CALENDAR_FEATURES for trig_fn in ("sin", "cos")
)
ENCODED_ARRAY_FEATURES = (*CYCLICAL_FEATURES, COUNTS_COL, AREA_STEPS_COL)

# Model input channels at each time step, before the area embedding is appended.
CALENDAR_CHANNELS = tuple(
    f"{field}_{trig_fn}" for trig_fn in ("sin", "cos") for field in CALENDAR_FEATURES
)
CHANNELS = (*CALENDAR_CHANNELS, COUNTS_COL)

# Array column holding a window's calendar channels, flattened for transfer to Python workers.
CALENDAR_CHANNELS_COL = "calendar_channels"

FLOAT_FEATURES = (COUNTS_COL, TARGET_COL, *CYCLICAL_FEATURES)

# Key columns of a window, and of a cell (one area and hour) in a result table.
WINDOW_KEY = (AREA_COL, "target_date", "target_hour")
CELL_KEY = ("community_area", "date", "hour")
CELL_SCHEMA = "community_area bigint, date date, hour bigint"


def feature_field(name: str) -> StructField:
    """Return the ``StructField`` used to store a raw or encoded feature."""
    element_type = FloatType() if name in FLOAT_FEATURES else LongType()
    return StructField(
        name,
        element_type if name in (AREA_COL, TARGET_COL) else ArrayType(element_type),
    )


SERVING_SCHEMA = StructType([feature_field(name) for name in SERVING_FEATURES])
RAW_SCHEMA = StructType(
    [feature_field(name) for name in (AREA_COL, *RAW_ARRAY_FEATURES, TARGET_COL)]
)
ENCODED_SCHEMA = StructType(
    [feature_field(name) for name in (*ENCODED_ARRAY_FEATURES, TARGET_COL)]
)
