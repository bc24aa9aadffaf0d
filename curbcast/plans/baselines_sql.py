"""DuckDB reference queries for the rule-based forecasts and their accuracy reports."""

from curbcast.plans.common_sql import (
    PANEL_CTE,
    SCORED_CTE,
    TRIAL_PANEL_CTE,
    US_HOLIDAYS,
)

_WAPE_COLUMNS = """
    sum(abs(y - forecast)) / nullif(sum(y), 0) AS wape_model, sum(abs(y - naive)) / nullif(sum(y), 0) AS wape_naive"""

NAIVE_BASELINE_ERRORS = f"""
WITH {TRIAL_PANEL_CTE}
SELECT actual.zone AS pickup_location_id, sum(actual.y)::BIGINT AS holdout_trips,
       avg(abs(actual.y - earlier.y)) AS mae_naive, sqrt(avg((actual.y - earlier.y) ** 2)) AS rmse_naive
FROM panel actual JOIN panel earlier ON earlier.zone = actual.zone AND earlier.hr = actual.hr - INTERVAL 7 DAY
WHERE actual.hr >= TIMESTAMP '2022-01-25' GROUP BY ALL
"""

SEASONAL_NAIVE_FORECAST = f"""
WITH {PANEL_CTE}, shifted AS (SELECT zone, hr + INTERVAL 7 DAY AS hr, y AS prediction FROM panel)
SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count, prediction
FROM shifted LEFT JOIN panel USING (zone, hr) WHERE hr >= TIMESTAMP '2026-03-01'
"""

WAPE_BY_ZONE = f"""
WITH {SCORED_CTE}
SELECT zone AS pickup_location_id, {_WAPE_COLUMNS}, sum(y)::BIGINT AS holdout_trips,
       row_number() OVER (ORDER BY sum(y) DESC, zone) AS position
FROM holdout GROUP BY zone
"""

WAPE_OVERALL = f"""
WITH {SCORED_CTE}
SELECT count(*) AS n_rows, coalesce(sum(y), 0)::BIGINT AS holdout_trips, {_WAPE_COLUMNS},
       1 - wape_model / nullif(wape_naive, 0) AS improvement
FROM holdout
"""

WAPE_SUMMARY = f"""
WITH {SCORED_CTE}, by_zone AS (SELECT {_WAPE_COLUMNS} FROM holdout GROUP BY zone)
SELECT count(*) AS zones_total, count(*) FILTER (wape_model < wape_naive) AS zones_beat,
       zones_beat / nullif(zones_total, 0) AS share_beat, quantile_disc(wape_model, 0.5) AS median_wape,
       quantile_disc(wape_model, 0.9) AS p90_wape, quantile_disc(wape_naive, 0.5) AS median_wape_naive
FROM by_zone
"""

ZONE_SCORECARD = f"""
WITH {SCORED_CTE}
SELECT zone AS pickup_location_id, sum(abs(y - forecast)) / greatest(sum(y), 1) AS wape,
       sum(y)::BIGINT AS total_actual, sum(forecast) AS total_predicted
FROM holdout GROUP BY zone
"""

MASE_BY_ZONE = f"""
WITH {SCORED_CTE}
SELECT zone AS pickup_location_id, train_mae_naive, holdout_mae, holdout_mae / nullif(train_mae_naive, 0) AS mase,
       holdout_mae_naive / nullif(train_mae_naive, 0) AS mase_naive
FROM (SELECT zone, avg(abs(y - naive)) AS train_mae_naive FROM scored WHERE hr < TIMESTAMP '2026-03-01' GROUP BY zone)
JOIN (
    SELECT zone, avg(abs(y - forecast)) AS holdout_mae, avg(abs(y - naive)) AS holdout_mae_naive
    FROM holdout GROUP BY zone
) USING (zone)
"""

FORECASTER_COMPARISON = f"""
WITH {SCORED_CTE},
long AS (
    SELECT zone, y, unnest(['last_hour', 'last_day', 'last_week', 'four_week_mean']) AS model,
           unnest([last_hour, last_day, naive, forecast]) AS guess
    FROM holdout
),
errors AS (SELECT zone, model, avg(abs(y - guess)) AS mae, sqrt(avg((y - guess) ** 2)) AS rmse FROM long GROUP BY ALL)
SELECT zone AS pickup_location_id, model, mae, rmse,
       CASE WHEN model = 'last_week' THEN 'baseline'
            WHEN mae >= max(mae) FILTER (model = 'last_week') OVER (PARTITION BY zone) THEN 'lost'
            WHEN mae = min(mae) OVER (PARTITION BY zone) THEN 'best'
            ELSE 'beat' END AS verdict
FROM errors
"""

ERROR_BY_CALENDAR_SEGMENT = f"""
WITH {SCORED_CTE},
flagged AS (SELECT *, (hr::DATE IN ({US_HOLIDAYS}))::BIGINT AS holiday FROM holdout),
long AS (
    SELECT *, unnest(['hour_of_day', 'day_of_week', 'is_holiday']) AS dimension,
           unnest([hour(hr), dayofweek(hr) + 1, holiday]) AS segment
    FROM flagged
)
SELECT dimension, segment, count(*) AS n_rows, sum(y)::BIGINT AS trips, {_WAPE_COLUMNS}, avg(forecast - y) AS bias
FROM long GROUP BY dimension, segment
"""

ERROR_BY_VOLUME_TIER = f"""
WITH {SCORED_CTE},
tiers AS (
    SELECT zone, 1 + 5 * (row_number() OVER (ORDER BY sum(y) DESC, zone) - 1) // count(*) OVER () AS tier
    FROM panel WHERE hr < TIMESTAMP '2026-03-01' GROUP BY zone
)
SELECT tier, count(DISTINCT zone) AS n_zones, sum(y)::BIGINT AS holdout_trips, avg(abs(y - forecast)) AS mae_model,
       {_WAPE_COLUMNS}
FROM holdout JOIN tiers USING (zone) GROUP BY tier
"""

BOROUGH_ERROR_ROLLUP = f"""
WITH {SCORED_CTE},
names AS (
    SELECT zone_id::VARCHAR AS zone, min(lower(trim(borough, ' '))) AS name FROM zones
    WHERE trim(borough, ' ') <> '' GROUP BY zone_id
),
placed AS (SELECT coalesce(name, 'unknown') AS borough, holdout.* FROM holdout LEFT JOIN names USING (zone)),
net AS (
    SELECT borough, sum(miss) AS net_error
    FROM (SELECT borough, abs(sum(y - forecast)) AS miss FROM placed GROUP BY borough, hr) GROUP BY borough
)
SELECT borough, count(DISTINCT zone) AS n_zones, sum(y)::BIGINT AS holdout_trips,
       sum(abs(y - forecast)) / nullif(sum(y), 0) AS wape_zones, max(net_error) / nullif(sum(y), 0) AS wape_borough
FROM placed JOIN net USING (borough) GROUP BY borough
"""

FORECAST_INTERVALS = f"""
WITH {SCORED_CTE},
bands AS (
    SELECT zone, hour(hr) AS hour_of_day, count(*) AS n_errors, avg(abs(y - forecast)) AS train_mae,
           list_sort(list(y - forecast))[(5 * count(*) + 99) // 100] AS lower_offset,
           list_sort(list(y - forecast))[(95 * count(*) + 99) // 100] AS upper_offset
    FROM scored WHERE hr >= TIMESTAMP '2022-01-29' AND hr < TIMESTAMP '2026-03-01' GROUP BY ALL
)
SELECT b.zone AS pickup_location_id, hour_of_day, n_errors, train_mae, count(*) AS holdout_hours,
       lower_offset, upper_offset,
       count(*) FILTER (y - forecast BETWEEN lower_offset AND upper_offset) AS covered_hours
FROM bands b JOIN holdout h ON h.zone = b.zone AND hour(hr) = hour_of_day GROUP BY ALL
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {SCORED_CTE},
slotted AS (SELECT *, date_trunc('month', hr)::DATE AS origin, strftime(hr, '%a %H') AS slot FROM scored),
months AS (SELECT zone, slot, origin, sum(y) AS total, count(*) AS hours FROM slotted GROUP BY ALL),
profiles AS (
    SELECT m.zone, m.slot, m.origin, sum(past.total) / sum(past.hours) AS typical
    FROM months m JOIN months past ON past.zone = m.zone AND past.slot = m.slot AND past.origin < m.origin
    GROUP BY ALL
)
SELECT zone AS pickup_location_id, origin, sum(y)::BIGINT AS trips,
       avg(abs(y - typical)) AS mae_profile, avg(abs(y - naive)) AS mae_naive,
       sum(abs(y - typical)) / nullif(sum(y), 0) AS wape_profile, sum(abs(y - naive)) / nullif(sum(y), 0) AS wape_naive
FROM slotted JOIN profiles USING (zone, slot, origin) GROUP BY zone, origin
"""

SPARSE_ZONE_FORECAST = f"""
WITH {SCORED_CTE},
training AS (
    SELECT zone, y, row_number() OVER (PARTITION BY zone ORDER BY hr) AS number FROM panel
    WHERE hr < TIMESTAMP '2026-03-01'
),
demands AS (
    SELECT *, number - lag(number, 1, 0) OVER (PARTITION BY zone ORDER BY number) AS gap FROM training WHERE y > 0
),
smoothed AS (
    SELECT zone,
           list_reduce(list(y::DOUBLE ORDER BY number), lambda s, v: s + (v - s) / 10) AS smoothed_size,
           list_reduce(list(gap::DOUBLE ORDER BY number), lambda s, v: s + (v - s) / 10) AS smoothed_gap
    FROM demands GROUP BY zone
),
rates AS (
    SELECT *, coalesce(smoothed_size / smoothed_gap, 0) AS hourly_rate
    FROM (SELECT zone FROM training GROUP BY zone HAVING 2 * count(*) FILTER (y = 0) > count(*))
    LEFT JOIN smoothed USING (zone)
)
SELECT zone AS pickup_location_id, smoothed_size, smoothed_gap, hourly_rate,
       sqrt(avg((y - hourly_rate) ** 2)) AS rmse, sqrt(avg((y - naive) ** 2)) AS rmse_naive
FROM rates JOIN holdout USING (zone) GROUP BY ALL
"""
