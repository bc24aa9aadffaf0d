"""DuckDB reference query for the fixed-order ARIMA forecast."""

from curbcast.plans.common_sql import PANEL_CTE

ARIMA_FIXED_ORDER_FORECAST = f"""
WITH RECURSIVE {PANEL_CTE},
changes AS (
    SELECT *, y - lag(y) OVER (PARTITION BY zone ORDER BY hr) AS x FROM panel WHERE hr < TIMESTAMP '2026-03-01'
),
lagged AS (
    SELECT *, lag(x, 1) OVER series AS a, lag(x, 2) OVER series AS b
    FROM changes WINDOW series AS (PARTITION BY zone ORDER BY hr) QUALIFY b IS NOT NULL
),
fitted AS (
    SELECT zone, nullif(sum(a * a) * sum(b * b) - sum(a * b) * sum(a * b), 0) AS determinant,
           coalesce((sum(x * a) * sum(b * b) - sum(x * b) * sum(a * b)) / determinant, 0) AS phi1,
           coalesce((sum(x * b) * sum(a * a) - sum(x * a) * sum(a * b)) / determinant, 0) AS phi2,
           arg_max(y, hr) AS last_y, arg_max(x, hr) AS last_x, arg_max(a, hr) AS last_a
    FROM lagged GROUP BY zone
),
walk(zone, step, phi1, phi2, level, newer, older) AS (
    SELECT zone, 0::BIGINT, phi1, phi2, last_y::DOUBLE, last_x::DOUBLE, last_a::DOUBLE FROM fitted
    UNION ALL
    SELECT zone, step + 1, phi1, phi2, level + (phi1 * newer + phi2 * older), phi1 * newer + phi2 * older, newer
    FROM walk WHERE step < 168
)
SELECT zone AS pickup_location_id, step, TIMESTAMP '2026-03-01' + to_hours(step - 1) AS spine_hour, phi1, phi2,
       if(abs(level) <= 1e-12, 0, level) AS prediction
FROM walk WHERE step > 0
"""
