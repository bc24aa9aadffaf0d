"""Clean daily weather readings and join them to zone-hours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import HOUR
from curbcast.functions.wallclock import date_overlaps_span
from curbcast.timeline import Span

DEFAULT_STATION = "WX0001"
OBS_DATE = "obs_date"

# Sentinel values that the weather feed uses for missing readings.
MISSING_VALUE_CODES = {"temp": 9999.9, "prcp": 99.99}
WEATHER_FEATURES = tuple(MISSING_VALUE_CODES)

HEAVY_RAIN_INCHES = 0.3


def aggregate_daily_weather(
    weather_df: DataFrame,
    station: str = DEFAULT_STATION,
    combine: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Aggregate a station's readings to one row per date using ``combine``, ignoring missing values."""
    reading_aggs = [
        combine(F.when(~F.isnan(name) & (F.col(name) != sentinel), F.col(name))).alias(
            name
        )
        for name, sentinel in MISSING_VALUE_CODES.items()
    ]
    return (
        weather_df.filter(F.col("stn") == station).groupBy(OBS_DATE).agg(*reading_aggs)
    )


def join_daily_covariates(
    df: DataFrame,
    daily_df: DataFrame,
    span: Span,
    time_col: str = HOUR,
    days_back: int = 0,
    suffix: str = "",
) -> DataFrame:
    """Left join the readings from ``days_back`` days earlier onto every row whose date is in the span.

    ``daily_df`` must have one row per ``obs_date``, as returned by ``aggregate_daily_weather``.
    Unmatched dates get nulls.
    """
    covariates = [
        F.col(name).alias(name + suffix)
        for name in daily_df.columns
        if name != OBS_DATE
    ]
    shifted_df = daily_df.select(
        F.date_add(OBS_DATE, days_back).alias("applies_on"), *covariates
    )
    # Safe to broadcast: at most one row per date in the span.
    lookup_df = F.broadcast(shifted_df.filter(date_overlaps_span("applies_on", span)))
    return df.join(lookup_df, F.to_date(time_col) == F.col("applies_on"), "left").drop(
        "applies_on"
    )


def add_weather_features(
    df: DataFrame, daily_df: DataFrame, span: Span, reference_period: Span
) -> DataFrame:
    """Add same-day ``temp`` and ``prcp``, imputing nulls for models that cannot handle them.

    A missing reading is filled with the mean of its calendar month over ``reference_period``, or 0
    if that month has no readings.
    """
    # Safe to broadcast: at most twelve rows.
    monthly_means_df = F.broadcast(
        daily_df.filter(date_overlaps_span(OBS_DATE, reference_period))
        .groupBy(F.month(OBS_DATE).alias("norm_month"))
        .agg(
            *[
                F.avg(F.col(name).cast("decimal(18,6)")).alias(f"norm_{name}")
                for name in WEATHER_FEATURES
            ]
        )
    )
    joined_df = join_daily_covariates(df, daily_df, span).join(
        monthly_means_df, F.month(HOUR) == F.col("norm_month"), "left"
    )
    imputed_cols = [
        F.coalesce(name, f"norm_{name}", F.lit(0.0)).alias(name)
        for name in WEATHER_FEATURES
    ]
    return joined_df.select(*df.columns, *imputed_cols)


def categorize_rainfall(rain_inches: Column) -> Column:
    return (
        F.when(rain_inches.isNull(), "unknown")
        .when(rain_inches >= HEAVY_RAIN_INCHES, "heavy")
        .when(rain_inches > 0, "light")
        .otherwise("dry")
    )
