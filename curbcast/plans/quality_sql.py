"""DuckDB reference queries for the data quality reports."""

from curbcast.plans.common_sql import (
    TRIP_CTE,
    YEARS,
    build_dense_panel_sql,
    hourly_counts,
    trip_rows,
)

MONTHLY_COVERAGE = f"""
WITH {TRIP_CTE}
SELECT year(ts) AS yr, month(ts) AS mo, count(*) AS trips FROM trip WHERE year(ts) >= 2022 GROUP BY ALL
"""

_YEARLY_COLUMN_STATS = " UNION ALL ".join(f"""
    SELECT {year} AS file_year, lower(column_name) AS column_name, filled,
           lower(column_type).replace('integer', 'int').replace('varchar', 'string')
               .replace('timestamp', 'timestamp_ntz') AS data_type
    FROM (DESCRIBE trips_{year})
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips_{year}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
        USING (column_name)""" for year in YEARS)
_YEARLY_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT {year}::BIGINT AS file_year, count(*) AS n_rows FROM trips_{year}"
    for year in YEARS
)

SCHEMA_DRIFT_REPORT = f"""
WITH present AS ({_YEARLY_COLUMN_STATS}),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT column_name) FROM present)) AS column_name FROM ({_YEARLY_ROW_COUNTS})
),
described AS (
    SELECT file_year, column_name, coalesce(data_type, 'absent') AS data_type, n_rows,
           n_rows - coalesce(filled, 0) AS n_null
    FROM expected LEFT JOIN present USING (file_year, column_name)
)
SELECT *, data_type <> lag(data_type, 1, data_type) OVER (PARTITION BY column_name ORDER BY file_year) AS changed
FROM described
"""

LATE_ROW_REPORT = f"""
WITH {TRIP_CTE}
SELECT file_month, date_diff('month', ts::DATE, file_month) AS months_late, count(*) AS n_rows,
       count(DISTINCT zone || ' ' || date_trunc('hour', ts)) AS zone_hours,
       min(ts) AS first_pickup, max(ts) AS last_pickup
FROM trip WHERE ts IS NOT NULL GROUP BY ALL
"""

REPEATED_TRIP_AUDIT = " UNION ALL ".join(
    f"""
    SELECT {year}::BIGINT AS file_year, file_month, sum(copies)::BIGINT AS n_rows, count(*) AS distinct_rows,
           sum(copies - 1)::BIGINT AS surplus_rows, max(copies) AS max_copies
    FROM (SELECT *, count(*) AS copies FROM trips_{year} GROUP BY ALL) GROUP BY file_month"""
    for year in YEARS
)

TIMELINE_HOLES = f"""
WITH {TRIP_CTE},
daily AS (
    SELECT day::DATE AS day, count(ts) AS y
    FROM range(DATE '2022-01-01', DATE '2026-05-01', INTERVAL 1 DAY) days(day)
    LEFT JOIN trip ON ts::DATE = day::DATE GROUP BY ALL
),
judged AS (SELECT *, (median(y) OVER ())::BIGINT AS middle, 10 * y < middle AS thin FROM daily),
numbered AS (SELECT *, count(*) FILTER (NOT thin) OVER (ORDER BY day) AS run FROM judged)
SELECT min(day) AS first_date, max(day) AS last_date, count(*) AS n_days, sum(y)::BIGINT AS trips,
       max(middle) AS median_daily_trips
FROM numbered WHERE thin GROUP BY run
"""

SOURCE_AND_MIRROR_CTE = f"""
source AS (SELECT ts, zone FROM ({trip_rows([2022])}) WHERE ts IS NOT NULL),
mirror AS (
    SELECT pickup_datetime AS ts, pickup_location_id::VARCHAR AS zone FROM mirror_trips WHERE ts IS NOT NULL
)"""

MIRROR_RECONCILIATION = f"""
WITH {SOURCE_AND_MIRROR_CTE},
labelled AS (
    SELECT ts, 'source' AS side FROM source
    UNION ALL SELECT ts, 'mirror' FROM mirror
    UNION ALL SELECT ts, 'missing' FROM (FROM source EXCEPT ALL FROM mirror)
    UNION ALL SELECT ts, 'extra' FROM (FROM mirror EXCEPT ALL FROM source)
)
SELECT ts::DATE AS pickup_date,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'mirror') AS mirror_rows,
       count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'extra') AS extra_rows
FROM labelled GROUP BY ALL
"""

MIRROR_LAG_DAMAGE = f"""
WITH {SOURCE_AND_MIRROR_CTE},
either AS (FROM source UNION ALL FROM mirror),
sides AS (
    SELECT zone, hr, coalesce(s.y, 0) AS a, p.y - a AS b
    FROM ({build_dense_panel_sql("either", end="2023-01-01")}) p LEFT JOIN ({hourly_counts("source")}) s USING (zone, hr)
),
compared AS (
    SELECT zone, hr, a <> b AS label_differs, lag(a, 168) OVER series <> lag(b, 168) OVER series AS lag_differs,
           sum(a) OVER last_week <> sum(b) OVER last_week AS sum_differs
    FROM sides
    WINDOW series AS (PARTITION BY zone ORDER BY hr),
           last_week AS (PARTITION BY zone ORDER BY hr ROWS 168 PRECEDING EXCLUDE CURRENT ROW)
)
SELECT zone AS pickup_location_id, month(hr) AS month_num, count(*) AS n_hours,
       count(*) FILTER (label_differs) AS wrong_labels, count(*) FILTER (lag_differs) AS wrong_lags,
       count(*) FILTER (sum_differs) AS wrong_means
FROM compared GROUP BY ALL
"""
