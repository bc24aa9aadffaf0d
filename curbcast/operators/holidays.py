"""Holiday calendars with one row of flags per region and date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import HOLIDAY_FEATURES, HOUR
from curbcast.functions.numeric import or_zero
from curbcast.functions.wallclock import date_lit
from curbcast.timeline import Span

CALENDAR_DATE = "calendar_date"


def get_holiday_dates(
    holidays: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Return the region and date of each holiday in the inclusive date range, without deduplicating."""
    in_range_df = holidays.filter(
        F.col("primary_date").between(date_lit(start_date), date_lit(end_date))
    )
    return in_range_df.select("region", F.col("primary_date").alias(CALENDAR_DATE))


def expand_holiday_windows(
    holidays: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Explode each holiday window into region and date rows within the inclusive date range, without deduplicating.

    A window runs from ``preholiday_days`` before the holiday to ``postholiday_days`` after it. A null
    offset or a reversed range produces no rows. Windows are clipped to the date range before they are
    exploded, so very large offsets add no cost.
    """
    epoch_day = F.unix_date("primary_date").cast("long")
    bounds_df = holidays.dropna(
        subset=["primary_date", "preholiday_days", "postholiday_days"]
    ).select(
        "region",
        F.greatest(
            epoch_day - F.col("preholiday_days"), F.unix_date(date_lit(start_date))
        ).alias("opens"),
        F.least(
            epoch_day + F.col("postholiday_days"), F.unix_date(date_lit(end_date))
        ).alias("closes"),
    )
    window_days = F.when(
        F.col("opens") <= F.col("closes"), F.sequence("opens", "closes")
    )
    exploded_df = bounds_df.select("region", F.explode(window_days).alias("day"))
    return exploded_df.select(
        "region", F.date_from_unix_date(F.col("day").cast("int")).alias(CALENDAR_DATE)
    )


def build_holiday_calendar(
    holidays: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Return one row per region and date that is a holiday or adjacent to one. The holiday flag takes precedence."""
    regional_df = holidays.filter(F.col("region").isNotNull())
    flags_df = (
        get_holiday_dates(regional_df, start_date, end_date)
        .withColumn("is_holiday", F.lit(1))
        .unionByName(
            expand_holiday_windows(regional_df, start_date, end_date).withColumn(
                "is_holiday", F.lit(0)
            )
        )
    )
    calendar_df = flags_df.groupBy("region", CALENDAR_DATE).agg(
        F.max("is_holiday").cast("long").alias("is_holiday")
    )
    return calendar_df.withColumn("is_holiday_adjacent", 1 - F.col("is_holiday"))


def add_holiday_flags(
    df: DataFrame, holidays: DataFrame, span: Span, region: str, time_col: str = HOUR
) -> DataFrame:
    """Add 0/1 ``is_holiday`` and ``is_holiday_adjacent`` columns. Timestamps are expected to fall within ``span``."""
    calendar_df = build_holiday_calendar(
        holidays.filter(F.col("region") == region), span.first_date, span.last_date
    )
    # Safe to broadcast: at most one row per date in the span, regardless of the holiday table's size.
    lookup_df = F.broadcast(calendar_df.drop("region"))
    flagged_df = df.join(lookup_df, F.to_date(time_col) == F.col(CALENDAR_DATE), "left")
    return flagged_df.select(
        *df.columns, *[or_zero(flag).alias(flag) for flag in HOLIDAY_FEATURES]
    )
