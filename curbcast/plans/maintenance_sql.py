"""DuckDB reference queries that compute the expected final state of the maintained tables from scratch."""

from curbcast.plans.common_sql import (
    FEATURES_CTE,
    PANEL_CTE,
    TRIP_CTE,
    build_dense_panel_sql,
    feature_rows,
    hourly_counts,
)
from curbcast.plans.quality_sql import SOURCE_AND_MIRROR_CTE

_EARLIER_TRIPS_CTE = "earlier AS (FROM trip WHERE file_year < 2026)"

MIRROR_BACKFILL = f"""
WITH {SOURCE_AND_MIRROR_CTE},
agreeing AS (
    SELECT ts::DATE AS day, count(*) FROM source GROUP BY ALL
    INTERSECT SELECT ts::DATE, count(*) FROM mirror GROUP BY ALL
)
SELECT ts AS pickup_datetime, zone AS pickup_location_id, 'mirror' AS origin FROM mirror
WHERE ts::DATE IN (SELECT day FROM agreeing)
UNION ALL
SELECT ts, zone, 'source' FROM source WHERE ts::DATE NOT IN (SELECT day FROM agreeing)
"""

HOURLY_COUNTS_MERGE = f"""
WITH {TRIP_CTE}, {_EARLIER_TRIPS_CTE}
SELECT zone AS pickup_location_id, hr AS spine_hour, at_start.y AS previous_count, at_end.y AS pickup_count,
       CASE WHEN at_start.y IS NULL THEN 'inserted' WHEN at_end.y > at_start.y THEN 'updated' ELSE 'unchanged' END
           AS action
FROM ({hourly_counts()}) at_end LEFT JOIN ({hourly_counts("earlier")}) at_start USING (zone, hr)
"""

FEATURE_TABLE_REFRESH = f"""
WITH {FEATURES_CTE}, {_EARLIER_TRIPS_CTE},
first_panel AS ({build_dense_panel_sql("earlier", end="2026-01-01")}),
at_start AS ({feature_rows("first_panel")})
SELECT pickup_location_id, spine_hour, if(s.pickup_count IS NULL, 'inserted', 'updated') AS action,
       f.* EXCLUDE (pickup_location_id, spine_hour)
FROM features f LEFT JOIN at_start s USING (pickup_location_id, spine_hour)
WHERE f.pickup_count IS DISTINCT FROM s.pickup_count OR abs(f.roll_mean_7d - s.roll_mean_7d) > 1e-9
"""

FORECAST_TABLE_UPSERT = f"""
WITH {PANEL_CTE},
runs AS (
    SELECT issued_at, unnest(range(336)) AS ahead
    FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-26', INTERVAL 7 DAY) sundays(issued_at)
),
latest AS (
    SELECT issued_at + to_hours(ahead) AS spine_hour, issued_at, issued_at + to_hours(ahead % 168 - 168) AS hr
    FROM runs QUALIFY issued_at = max(issued_at) OVER (PARTITION BY spine_hour)
)
SELECT zone AS pickup_location_id, spine_hour, issued_at, y AS prediction FROM latest JOIN panel USING (hr)
"""
