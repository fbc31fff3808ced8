"""DuckDB reference SQL for the contents of exported shards."""

from hourcast.plans.common_sql import TRIP_CTES

RAW_HOLDOUT_EXAMPLES = f"""
WITH {TRIP_CTES}
SELECT * EXCLUDE (split, target_date, target_hour) FROM raw_windows WHERE split = 'eval'"""
