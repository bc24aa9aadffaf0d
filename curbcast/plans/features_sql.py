"""DuckDB SQL equivalents of the feature jobs."""

from curbcast.plans.common_sql import (
    COUNTS_CTE,
    FEATURES_CTE,
    HOLIDAY_WINDOWS,
    PANEL_CTE,
    TRIP_CTE,
)

BUCKET_COUNTS = f"""
WITH {TRIP_CTE},
grained AS (
    SELECT unnest(['hour', 'day']) AS grain, zone, ts FROM trip
    WHERE zone IS NOT NULL AND ts >= TIMESTAMP '2022-01-01' AND ts < TIMESTAMP '2026-05-01'
)
SELECT grain, zone AS pickup_location_id, date_trunc(grain, ts) AS bucket_start, count(*) AS pickup_count
FROM grained GROUP BY ALL
"""

DENSE_HOURLY_PANEL = f"WITH {PANEL_CTE} SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count FROM panel"

_JANUARY_CTE = f"""{COUNTS_CTE},
january AS (SELECT zone, sum(y)::BIGINT AS trips FROM counts WHERE hr < TIMESTAMP '2022-02-01' GROUP BY zone),
floors AS (SELECT unnest([7400, 1000, 200, 20])::BIGINT AS min_trips)"""

BUSY_ZONE_SELECTION = f"""
WITH {_JANUARY_CTE}
SELECT min_trips, zone AS pickup_location_id, trips AS jan_trips,
       row_number() OVER (PARTITION BY min_trips ORDER BY trips DESC, zone) AS position
FROM floors JOIN january ON trips >= min_trips
"""

VOLUME_FLOOR_AUDIT = f"""
WITH {_JANUARY_CTE}
SELECT min_trips,
       (SELECT count(*) FROM january WHERE trips >= min_trips) AS zones_kept,
       (SELECT count(*) FROM january WHERE trips < min_trips) AS zones_dropped,
       (SELECT coalesce(sum(trips), 0)::BIGINT FROM january WHERE trips >= min_trips) AS trips_kept,
       (SELECT coalesce(sum(trips), 0)::BIGINT FROM january WHERE trips < min_trips) AS trips_dropped
FROM floors
"""

ZONE_ATTRIBUTE_JOIN = f"""
WITH {COUNTS_CTE},
lookup AS (
    SELECT DISTINCT ON (zone_id) zone_id, zone_name, borough FROM zones
    ORDER BY zone_id, zone_name NULLS LAST, borough NULLS LAST
)
SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count, zone_name, borough,
       zone_id IS NOT NULL AS in_lookup
FROM counts LEFT JOIN lookup ON zone = zone_id::VARCHAR
"""

HOLIDAY_CALENDAR_DAYS = f"""
WITH days AS (SELECT DISTINCT region, primary_date AS calendar_date FROM holidays WHERE primary_date IS NOT NULL),
flagged AS (
    SELECT *, 1::BIGINT AS is_holiday, 0::BIGINT AS is_holiday_adjacent FROM days
    UNION ALL SELECT *, 0, 1 FROM (({HOLIDAY_WINDOWS}) EXCEPT FROM days)
)
SELECT * FROM flagged WHERE region IS NOT NULL
"""

HOURLY_FEATURE_TABLE = f"WITH {FEATURES_CTE} SELECT * FROM features"

WEATHER_FEATURE_TABLE = f"""
WITH {PANEL_CTE},
readings AS (
    SELECT obs_date, avg(temp) FILTER (temp <> 9999.9 AND NOT isnan(temp)) AS temp,
           avg(prcp) FILTER (prcp <> 99.99 AND NOT isnan(prcp)) AS prcp
    FROM weather_daily WHERE stn = 'WX0001' GROUP BY obs_date
)
SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count, today.temp, today.prcp,
       yesterday.temp AS temp_prev_day, yesterday.prcp AS prcp_prev_day
FROM panel
LEFT JOIN readings today ON today.obs_date = hr::DATE
LEFT JOIN readings yesterday ON yesterday.obs_date = hr::DATE - 1
"""

DAY_AHEAD_FEATURE_TABLE = f"""
WITH {PANEL_CTE}, stepped AS (SELECT *, hour(hr) + 1 AS step FROM panel)
SELECT zone AS pickup_location_id, hr AS spine_hour, hr::DATE::TIMESTAMP AS issued_at, step, y AS pickup_count,
       lag(y, 24) OVER series AS lag_24h, lag(y, 168) OVER series AS lag_168h, lag(y, step) OVER series AS last_count,
       avg(y) OVER (series ROWS BETWEEN step + 23 PRECEDING AND step PRECEDING) AS prior_day_mean,
       avg(y) OVER (series ROWS BETWEEN step + 167 PRECEDING AND step PRECEDING) AS prior_week_mean
FROM stepped WINDOW series AS (PARTITION BY zone ORDER BY hr) QUALIFY hr >= TIMESTAMP '2022-01-08'
"""

POINT_IN_TIME_FEATURES = f"""
WITH {PANEL_CTE},
before_origin AS (
    SELECT p.zone, hr, ts >= hr - INTERVAL 1 HOUR AS in_hour, ts >= hr - INTERVAL 24 HOUR AS in_day,
           ts IS NOT NULL AS in_week, file_month < hr::DATE AS known
    FROM (FROM panel WHERE hr = date_trunc('month', hr) AND hr >= TIMESTAMP '2022-02-01') p
    LEFT JOIN trip t ON t.zone = p.zone AND ts < hr AND ts >= hr - INTERVAL 168 HOUR
)
SELECT zone AS pickup_location_id, hr AS spine_hour, count(*) FILTER (in_hour) AS lag_1h,
       count(*) FILTER (in_day) / 24 AS roll_mean_24h, count(*) FILTER (in_week) / 168 AS roll_mean_7d,
       count(*) FILTER (known AND in_hour) AS known_lag_1h,
       count(*) FILTER (known AND in_day) / 24 AS known_roll_mean_24h,
       count(*) FILTER (known AND in_week) / 168 AS known_roll_mean_7d
FROM before_origin GROUP BY ALL
"""

TRAINING_FRAME_EXPORT = f"""
WITH {FEATURES_CTE}
SELECT pickup_location_id,
       CASE WHEN spine_hour >= TIMESTAMP '2026-03-01' THEN 'holdout'
            WHEN spine_hour >= TIMESTAMP '2025-09-30 17:00:00' THEN 'validation'
            ELSE 'train' END AS split_name,
       count(*) AS n_rows, min(spine_hour) AS first_hour, max(spine_hour) AS last_hour,
       sum(pickup_count)::BIGINT AS label_sum, sum(lag_168h)::BIGINT AS lag_168h_sum,
       sum(is_holiday)::BIGINT AS holiday_hours
FROM features WHERE spine_hour >= TIMESTAMP '2022-01-08' GROUP BY ALL
"""

ZONE_CATEGORY_CODES = f"""
WITH {COUNTS_CTE},
volumes AS (
    SELECT zone, sum(if(hr < TIMESTAMP '2026-03-01', y, 0))::BIGINT AS train_trips,
           sum(if(hr >= TIMESTAMP '2026-03-01', y, 0))::BIGINT AS holdout_trips
    FROM counts GROUP BY zone
)
SELECT zone AS pickup_location_id,
       (SELECT count(*) FROM volumes seen WHERE seen.train_trips > 0 AND (seen.zone < v.zone OR v.train_trips = 0))
           AS category_code,
       train_trips = 0 AS is_unseen, train_trips, holdout_trips
FROM volumes v
"""
