"""DuckDB reference queries for the demand analysis reports."""

from curbcast.plans.common_sql import DAILY_CTE, FEATURES_CTE, PANEL_CTE, US_HOLIDAYS

FEATURE_DRIFT_PROFILE = f"""
WITH {FEATURES_CTE},
long AS (
    SELECT date_trunc('month', spine_hour)::DATE AS month_start,
           unnest(['pickup_count', 'lag_1h', 'lag_24h', 'lag_168h', 'roll_mean_24h', 'roll_mean_7d']) AS feature,
           unnest([pickup_count, lag_1h, lag_24h, lag_168h, roll_mean_24h, roll_mean_7d]) AS v
    FROM features
)
SELECT month_start, feature, count(*) AS n_rows, count(*) - count(v) AS n_null, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev_value
FROM long GROUP BY ALL
"""

ZONE_SPARSITY_PROFILE = f"""
WITH {PANEL_CTE},
numbered AS (SELECT *, sum(y) OVER (PARTITION BY zone ORDER BY hr) AS trips_so_far FROM panel),
silences AS (SELECT zone, count(*) AS hours, min(hr) AS opens FROM numbered WHERE y = 0 GROUP BY zone, trips_so_far),
per_zone AS (
    SELECT zone, count(*) AS n, max(hours) AS longest, first(opens ORDER BY hours DESC, opens) AS opens
    FROM silences GROUP BY zone
)
SELECT zone AS pickup_location_id, sum(y)::BIGINT AS trips, count(*) FILTER (y > 0) AS active_hours,
       min(hr) FILTER (y > 0) AS first_active_hour, max(hr) FILTER (y > 0) AS last_active_hour,
       avg((y = 0)::INT) AS zero_share, coalesce(max(n), 0) AS n_silences,
       coalesce(max(longest), 0) AS longest_silence_hours, max(opens) AS longest_silence_start
FROM panel LEFT JOIN per_zone USING (zone) GROUP BY zone
"""

HOLIDAY_DEMAND_EFFECT = f"""
WITH {DAILY_CTE},
wanted AS (SELECT *, day + unnest([-14, -7, 7, 14]) AS nearby FROM daily WHERE day IN ({US_HOLIDAYS})),
ordinary AS (FROM daily WHERE day NOT IN ({US_HOLIDAYS}))
SELECT w.zone AS pickup_location_id, w.day AS holiday_date, w.y AS trips, count(o.y) AS n_comparison_days,
       avg(o.y) AS usual_trips, w.y / nullif(avg(o.y), 0) AS demand_ratio
FROM wanted w LEFT JOIN ordinary o ON o.zone = w.zone AND o.day = w.nearby GROUP BY w.zone, w.day, w.y
"""

RAIN_DEMAND_EFFECT = f"""
WITH {DAILY_CTE},
rain AS (
    SELECT obs_date AS day, max(prcp) AS inches FROM weather_daily
    WHERE stn = 'WX0001' AND prcp <> 99.99 AND NOT isnan(prcp) GROUP BY obs_date
),
normed AS (SELECT *, avg(y) OVER (PARTITION BY zone, month(day), dayofweek(day)) AS norm FROM daily)
SELECT zone AS pickup_location_id,
       CASE WHEN inches IS NULL THEN 'unknown' WHEN inches >= 0.3 THEN 'heavy' WHEN inches > 0 THEN 'light'
            ELSE 'dry' END AS rain_band,
       count(*) AS n_days, sum(y)::BIGINT AS trips, sum(norm) AS expected_trips,
       sum(y) / nullif(sum(norm), 0) AS demand_ratio
FROM normed LEFT JOIN rain USING (day) GROUP BY ALL
"""

LAG_AUTOCORRELATION = f"""
WITH {PANEL_CTE},
with_past AS (
    SELECT zone, y, [{", ".join(f"lag(y, {hours}) OVER series" for hours in range(1, 169))}] AS past
    FROM panel WHERE hr < TIMESTAMP '2026-03-01' WINDOW series AS (PARTITION BY zone ORDER BY hr)
),
pairs AS (SELECT zone, y, unnest(range(1, 169)) AS lag_hours, unnest(past) AS earlier FROM with_past)
SELECT zone AS pickup_location_id, lag_hours, count(*) AS n_pairs,
       CASE WHEN min(y) < max(y) AND min(earlier) < max(earlier) THEN corr(y, earlier) END AS correlation
FROM pairs WHERE earlier IS NOT NULL GROUP BY ALL
"""

SEASONAL_DECOMPOSITION = f"""
WITH {PANEL_CTE},
trended AS (
    SELECT *, sum(y) OVER (series ROWS BETWEEN 83 PRECEDING AND 83 FOLLOWING) / 168
              + (lag(y, 84) OVER series + lead(y, 84) OVER series) / 336 AS trend
    FROM panel WINDOW series AS (PARTITION BY zone ORDER BY hr)
),
parts AS (
    SELECT *, avg(y - trend) OVER (PARTITION BY zone, hour(hr)) AS daily,
           avg(y - trend) OVER (PARTITION BY zone, dayofweek(hr), hour(hr)) AS weekly, y - trend - weekly AS rest
    FROM trended
)
SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count, trend,
       if(abs(daily) <= 1e-12, 0, daily) AS daily_pattern, if(abs(weekly) <= 1e-12, 0, weekly) AS weekly_pattern,
       if(abs(rest) <= 1e-12, 0, rest) AS remainder
FROM parts
"""

DEMAND_QUANTILES = f"""
WITH {PANEL_CTE},
groups AS (
    SELECT coalesce(zone, 'all') AS pickup_location_id, yr, count(*) AS n_hours, avg(y) AS mean_count,
           max(y) AS max_count, list_sort(list(y)) AS counts
    FROM (SELECT *, year(hr) AS yr FROM panel) GROUP BY GROUPING SETS ((zone, yr), (yr))
)
SELECT * EXCLUDE (counts), counts[(50 * n_hours + 99) // 100] AS p50, counts[(90 * n_hours + 99) // 100] AS p90,
       counts[(99 * n_hours + 99) // 100] AS p99
FROM groups
"""
