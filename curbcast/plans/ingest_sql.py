"""DuckDB SQL equivalents of the ingest jobs."""

from curbcast.plans.common_sql import TRIP_CTE, YEARS

LANDING_AUDIT = """
WITH expected AS (
    SELECT listed_at,
           strftime(unnest(range(DATE '2022-01-01', DATE '2026-05-01', INTERVAL 1 MONTH)), '%Y-%m') AS expected_month
    FROM (SELECT DISTINCT listed_at FROM landing_files)
)
SELECT e.listed_at, expected_month, size_bytes,
       CASE WHEN coalesce(size_bytes, 0) = 0 THEN 'missing' WHEN size_bytes < 1000000 THEN 'partial' ELSE 'ok' END
           AS status
FROM expected e
LEFT JOIN landing_files f
    ON f.listed_at = e.listed_at AND f.file_name = 'yellow_tripdata_' || expected_month || '.parquet'
"""

RAW_YEARLY_LOAD = " UNION ALL ".join(f"""
    SELECT {year}::BIGINT AS file_year, file_month, count(*) AS n_rows, count(tpep_pickup_datetime) AS n_with_time,
           count(pulocationid) AS n_with_zone, count(passenger_count) AS n_with_passengers,
           (SELECT count(*) FROM (DESCRIBE trips_{year})) AS n_columns,
           lower(any_value(typeof(passenger_count))).replace('integer', 'int') AS passenger_type
    FROM trips_{year} GROUP BY file_month""" for year in YEARS)

DECLARED_SCHEMA_SCAN = " UNION ALL ".join(
    f"SELECT tpep_pickup_datetime, pulocationid FROM trips_{year}" for year in YEARS
)

RAW_UNION_WIDENED = " UNION ALL BY NAME ".join(
    f"SELECT {year}::BIGINT AS file_year, * FROM trips_{year}" for year in YEARS
)

TRIP_TABLE_BUILD = f"""
WITH {TRIP_CTE} SELECT ts AS pickup_datetime, zone AS pickup_location_id, ts::DATE AS pickup_date FROM trip
"""

TRIP_RANGE_SCAN = f"""
WITH {TRIP_CTE}
SELECT ts AS pickup_datetime, zone AS pickup_location_id FROM trip
WHERE zone IS NOT NULL AND strftime(ts, '%Y-%m') = '2022-01'
"""

TRIP_VALIDATION = f"""
WITH {TRIP_CTE},
counted AS (
    SELECT file_month,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN ts < TIMESTAMP '2022-01-01' THEN 'before_span'
                WHEN ts >= TIMESTAMP '2026-05-01' THEN 'after_span'
                WHEN zone IS NULL THEN 'no_zone'
                ELSE 'valid' END AS verdict,
           count(*) AS n_rows
    FROM trip GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY file_month) AS share FROM counted
"""
