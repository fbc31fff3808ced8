"""DuckDB SQL for the vocabulary and its stats."""

from hourcast.plans.common_sql import TRIP_CTES

AREA_METADATA = f"""
WITH {TRIP_CTES}
SELECT area AS community_area, mean, std FROM areas LEFT JOIN stats USING (area)"""
