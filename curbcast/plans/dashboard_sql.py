"""DuckDB SQL equivalents of the dashboard queries."""

from curbcast.plans.common_sql import (
    COUNTS_CTE,
    PROFILE_CTE,
    REQUEST_DAY_JOIN_CONDITION,
)

ZONE_LIST = f"""
WITH {COUNTS_CTE} SELECT zone AS pickup_location_id, row_number() OVER (ORDER BY zone) AS position FROM counts GROUP BY zone
"""

CLIMATOLOGY_PROFILE = f"WITH {PROFILE_CTE} SELECT * FROM profile"

TYPICAL_DEMAND_LOOKUP = f"""
WITH {PROFILE_CTE}
SELECT DISTINCT request_id, pickup_location_id, month_num, weekday, hour_of_day, avg_pickups, median_pickups, n_obs
FROM demand_requests JOIN profile ON {REQUEST_DAY_JOIN_CONDITION} AND hour_of_day = target_hour
"""

TYPICAL_DAY_CURVE = f"""
WITH {PROFILE_CTE}
SELECT DISTINCT pickup_location_id, target_date, hour_of_day, avg_pickups
FROM demand_requests JOIN profile ON {REQUEST_DAY_JOIN_CONDITION}
"""
