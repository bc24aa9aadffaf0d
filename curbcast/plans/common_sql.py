"""CTEs and SQL fragments shared by the ``*_sql`` modules.

Those modules define DuckDB reference queries that compute each job's expected output, at its default
settings, from the input tables. Tests use them to validate the Spark jobs, so they favour simplicity over speed.
"""

YEARS = range(2022, 2027)


def trip_rows(years=YEARS) -> str:
    return " UNION ALL ".join(
        f"SELECT tpep_pickup_datetime AS ts, pulocationid::VARCHAR AS zone, file_month, {year} AS file_year "
        f"FROM trips_{year}"
        for year in years
    )


def hourly_counts(
    trips_table: str = "trip", start: str = "2022-01-01", end: str = "2026-05-01"
) -> str:
    return f"""
    SELECT zone, date_trunc('hour', ts) AS hr, count(*) AS y FROM {trips_table}
    WHERE zone IS NOT NULL AND ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}' GROUP BY ALL"""


def build_dense_panel_sql(
    trips_table: str = "trip", start: str = "2022-01-01", end: str = "2026-05-01"
) -> str:
    return f"""
    WITH seen AS ({hourly_counts(trips_table, start, end)})
    SELECT zone, hr, sum(y)::BIGINT AS y FROM (
        SELECT * FROM seen
        UNION ALL
        SELECT zone, unnest(range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)), 0
        FROM (SELECT DISTINCT zone FROM seen)
    ) GROUP BY ALL"""


def feature_rows(panel_table: str = "panel") -> str:
    return f"""
    SELECT zone AS pickup_location_id, hr AS spine_hour, y AS pickup_count,
           lag(y, 1) OVER series AS lag_1h, lag(y, 24) OVER series AS lag_24h, lag(y, 168) OVER series AS lag_168h,
           avg(y) OVER (series ROWS 24 PRECEDING EXCLUDE CURRENT ROW) AS roll_mean_24h,
           avg(y) OVER (series ROWS 168 PRECEDING EXCLUDE CURRENT ROW) AS roll_mean_7d,
           hour(hr) AS hour_of_day, dayofweek(hr) + 1 AS day_of_week, month(hr) AS month_of_year,
           (hr::DATE IN ({US_HOLIDAYS}))::BIGINT AS is_holiday,
           (hr::DATE IN (SELECT day FROM ({HOLIDAY_WINDOWS}) WHERE region = 'US' EXCEPT {US_HOLIDAYS}))::BIGINT
               AS is_holiday_adjacent
    FROM {panel_table} WINDOW series AS (PARTITION BY zone ORDER BY hr)"""


US_HOLIDAYS = (
    "SELECT primary_date FROM holidays WHERE region = 'US' AND primary_date IS NOT NULL"
)

HOLIDAY_WINDOWS = """
    SELECT region, primary_date + unnest(generate_series(-preholiday_days, postholiday_days))::INT AS day
    FROM holidays WHERE primary_date IS NOT NULL"""

TRIP_CTE = f"trip AS ({trip_rows()})"
COUNTS_CTE = f"{TRIP_CTE}, counts AS ({hourly_counts()})"
PANEL_CTE = f"{TRIP_CTE}, panel AS ({build_dense_panel_sql()})"
TRIAL_PANEL_CTE = f"{TRIP_CTE}, panel AS ({build_dense_panel_sql(end='2022-02-01')})"
DAILY_CTE = f"{PANEL_CTE}, daily AS (SELECT zone, hr::DATE AS day, sum(y)::BIGINT AS y FROM panel GROUP BY ALL)"
FEATURES_CTE = f"{PANEL_CTE}, features AS ({feature_rows()})"

SCORED_CTE = f"""{PANEL_CTE},
scored AS (
    SELECT zone, hr, y, lag(y, 1) OVER series AS last_hour, lag(y, 24) OVER series AS last_day,
           lag(y, 168) OVER series AS naive,
           (naive + lag(y, 336) OVER series + lag(y, 504) OVER series + lag(y, 672) OVER series) / 4 AS forecast
    FROM panel WINDOW series AS (PARTITION BY zone ORDER BY hr)
),
holdout AS (SELECT * FROM scored WHERE hr >= TIMESTAMP '2026-03-01')"""

PROFILE_CTE = f"""{PANEL_CTE},
profile AS (
    SELECT zone AS pickup_location_id, month(hr) AS month_num, dayname(hr) AS weekday, hour(hr) AS hour_of_day,
           avg(y) AS avg_pickups, count(*) AS n_obs, list_sort(list(y))[(count(*) + 1) // 2] AS median_pickups
    FROM panel GROUP BY ALL
)"""

REQUEST_DAY_JOIN_CONDITION = """
    pickup_location_id = zone_id::VARCHAR AND month_num = month(target_date) AND weekday = dayname(target_date)"""
