"""DuckDB reference queries for the expected output of each streaming job once all files are processed."""

from curbcast.plans.common_sql import (
    COUNTS_CTE,
    PANEL_CTE,
    PROFILE_CTE,
    REQUEST_DAY_JOIN_CONDITION,
    SCORED_CTE,
    TRIP_CTE,
)

_USABLE = """
usable AS (FROM trip WHERE zone IS NOT NULL AND ts >= TIMESTAMP '2022-01-01' AND ts < TIMESTAMP '2026-05-01')"""

STREAM_TRIP_INGEST = f"""
WITH {TRIP_CTE}, {_USABLE} SELECT ts AS pickup_datetime, zone AS pickup_location_id, ts::DATE AS pickup_date FROM usable
"""

STREAM_HOURLY_COUNTS = f"""
WITH {COUNTS_CTE} SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count FROM counts
"""

STREAM_NEXT_HOUR_FEATURES = f"""
WITH {PANEL_CTE}, {_USABLE},
aged AS (
    SELECT *, (SELECT max(hr) FROM panel WHERE y > 0) + INTERVAL 1 HOUR AS next_hour FROM panel
),
past AS (SELECT *, date_diff('hour', hr, next_hour) AS age FROM aged WHERE hr < next_hour)
SELECT zone AS pickup_location_id, next_hour,
       max(y) FILTER (age = 1) AS lag_1h, max(y) FILTER (age = 24) AS lag_24h, max(y) FILTER (age = 168) AS lag_168h,
       avg(y) FILTER (age <= 24) AS roll_mean_24h, avg(y) FILTER (age <= 168) AS roll_mean_7d, last_pickup
FROM past JOIN (SELECT zone, max(ts) AS last_pickup FROM usable GROUP BY zone) USING (zone) GROUP BY ALL
"""

STREAM_ERROR_MONITOR = f"""
WITH {SCORED_CTE}
SELECT zone AS pickup_location_id, hr::DATE AS pickup_date, sum(y)::BIGINT AS trips,
       sum(abs(y - naive))::BIGINT AS abs_error, abs_error / nullif(trips, 0) AS wape_naive
FROM scored WHERE naive IS NOT NULL GROUP BY zone, pickup_date HAVING trips > 0 OR abs_error > 0
"""

STREAM_DEMAND_LOOKUP = f"""
WITH {PROFILE_CTE}
SELECT DISTINCT request_id, if(n_obs IS NULL, 'no_match', 'ok') AS status, avg_pickups, coalesce(n_obs, 0) AS n_obs
FROM demand_requests LEFT JOIN profile ON {REQUEST_DAY_JOIN_CONDITION} AND hour_of_day = target_hour
"""
