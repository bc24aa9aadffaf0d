"""Column names shared between operators."""

PICKUP = "pickup_datetime"
PICKUP_DATE = "pickup_date"
ZONE = "pickup_location_id"
FILE_MONTH = "file_month"
FILE_YEAR = "file_year"

HOUR = "spine_hour"
DAY = "spine_day"
COUNT = "pickup_count"

PREDICTION = "prediction"
PUBLISHED_PREDICTION = "predicted_pickup_count"
SPLIT = "split_name"

# The seasonal naive baseline (same hour last week) and the 7-day rolling mean are also features.
NAIVE_FORECAST = "lag_168h"
WEEKLY_MEAN = "roll_mean_7d"

# Map each feature name to its lookback in hours.
LAGS = {"lag_1h": 1, "lag_24h": 24, "lag_168h": 168}
ROLLING_MEANS = {"roll_mean_24h": 24, "roll_mean_7d": 168}

HISTORY_FEATURES = (*LAGS, *ROLLING_MEANS)
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "month_of_year")
HOLIDAY_FEATURES = ("is_holiday", "is_holiday_adjacent")
FEATURES = (*HISTORY_FEATURES, *CALENDAR_FEATURES, *HOLIDAY_FEATURES)

# Placeholder zone or period on rollup rows that aggregate over all zones or periods.
ALL = "all"
