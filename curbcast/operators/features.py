"""Leakage-safe features on the dense panel.

The panel has no gaps, so row offsets equal hour offsets. Every window is partitioned by zone and ends
before the current hour. History from before the span is null and is never imputed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import (
    COUNT,
    FEATURES,
    FILE_MONTH,
    HOUR,
    LAGS,
    ROLLING_MEANS,
    ZONE,
)
from curbcast.functions.numeric import or_zero
from curbcast.functions.wallclock import (
    hours_between,
    timestamp_lit,
    month_start,
    add_hours,
    in_span,
)
from curbcast.operators.holidays import add_holiday_flags
from curbcast.operators.panel import (
    bucket_counts,
    fill_time_gaps,
    build_hourly_panel,
    zone_time_window,
)
from curbcast.timeline import Span, offset_month_start

# Longest lookback of any feature, in hours.
LOOKBACK_HOURS = max(*LAGS.values(), *ROLLING_MEANS.values())


def add_lag_features(
    panel: DataFrame, lags: Mapping[str, int] = LAGS, value_col: str = COUNT
) -> DataFrame:
    """Add per-zone lags of ``value_col``. ``lags`` maps each output column to its offset in hours."""
    window = zone_time_window()
    return panel.withColumns(
        {name: F.lag(value_col, hours).over(window) for name, hours in lags.items()}
    )


def add_rolling_sums(
    panel: DataFrame, window_sizes: Mapping[str, int], value_col: str = COUNT
) -> DataFrame:
    """Add per-zone rolling sums over the preceding hours, allowing partial windows.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    for any window size, is exact for integers, and takes one pass over the series.
    """

    def cumulative_sum(lag_hours: int) -> Column:
        return or_zero(
            F.sum(value_col).over(
                zone_time_window().rowsBetween(Window.unboundedPreceding, -lag_hours)
            )
        )

    return panel.withColumns(
        {
            name: cumulative_sum(1) - cumulative_sum(hours + 1)
            for name, hours in window_sizes.items()
        }
    )


def add_rolling_means(
    panel: DataFrame, window_sizes: Mapping[str, int] = ROLLING_MEANS
) -> DataFrame:
    """Add per-zone rolling means of the count over the preceding hours, allowing partial windows."""
    numbered_df = panel.withColumn(
        "hour_number", F.row_number().over(zone_time_window())
    )
    history_hours = F.col("hour_number") - 1
    means = {
        name: F.try_divide(name, F.least(history_hours, F.lit(hours)))
        for name, hours in window_sizes.items()
    }
    return (
        add_rolling_sums(numbered_df, window_sizes)
        .withColumns(means)
        .drop("hour_number")
    )


def add_history_features(panel: DataFrame) -> DataFrame:
    """Add the three lags and the two rolling means."""
    return add_rolling_means(add_lag_features(panel))


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add the hour of day (0 to 23), the day of week (1 is Sunday) and the month (1 to 12)."""
    calendar_cols = {
        "hour_of_day": F.hour(HOUR),
        "day_of_week": F.dayofweek(HOUR),
        "month_of_year": F.month(HOUR),
    }
    return df.withColumns(
        {name: col.cast("long") for name, col in calendar_cols.items()}
    )


def add_date_features(
    df: DataFrame, holidays: DataFrame, span: Span, region: str
) -> DataFrame:
    """Add calendar features and holiday flags, which are known in advance for any hour."""
    return add_holiday_flags(add_calendar_features(df), holidays, span, region)


def build_panel_features(
    panel: DataFrame, holidays: DataFrame, period: Span, region: str
) -> DataFrame:
    """Return the zone, hour, count and ten features for ``period``, given a panel with a week of prior history."""
    # Date features are identical across zones, so compute them once for each hour that overlaps the period.
    first_hour = timestamp_lit(period.start.replace(minute=0, second=0, microsecond=0))
    hours_df = panel.sparkSession.range(0, period.hours + 2, 1, 1).select(
        add_hours(first_hour, F.col("id")).alias(HOUR)
    )
    date_features_df = F.broadcast(
        add_date_features(hours_df, holidays, period, region)
    )
    features = (
        add_history_features(panel)
        .filter(in_span(HOUR, period))
        .join(date_features_df, HOUR, "left")
    )
    return features.select(ZONE, HOUR, COUNT, *FEATURES)


def build_features(
    trips: DataFrame,
    holidays: DataFrame,
    span: Span,
    region: str = "US",
    period: Span | None = None,
) -> DataFrame:
    """Build the feature table for ``span``, or only ``period`` if given, computing just the panel range required."""
    period = period or span
    panel = build_hourly_panel(
        trips, span, period.widened(before=LOOKBACK_HOURS).clipped(span)
    )
    return build_panel_features(panel, holidays, period, region)


def build_day_ahead_features(panel: DataFrame) -> DataFrame:
    """Build features for a full-day forecast issued at midnight at the start of that day.

    Lags of a day or more are available at issue time. The other history features are frozen at their
    midnight values. Hours with less than a full week of history at issue time are dropped.
    """
    running_window = zone_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_issue_time = (F.hour(HOUR) == 0) & F.col("lag_168h").isNotNull()
    snapshot_cols = {
        "last_count": "lag_1h",
        "prior_day_mean": "roll_mean_24h",
        "prior_week_mean": "roll_mean_7d",
    }
    features = add_history_features(panel).select(
        ZONE,
        HOUR,
        F.to_date(HOUR).cast("timestamp_ntz").alias("issued_at"),
        (F.hour(HOUR) + 1).cast("long").alias("step"),
        COUNT,
        "lag_24h",
        "lag_168h",
        *[
            F.last(F.when(is_issue_time, F.col(source_col)), ignorenulls=True)
            .over(running_window)
            .alias(name)
            for name, source_col in snapshot_cols.items()
        ],
    )
    return features.filter(F.col("last_count").isNotNull())


def build_month_start_features(trips: DataFrame, span: Span) -> DataFrame:
    """Build final and point-in-time values of the 1-hour lag and rolling means for each month's first hour.

    A trip becomes available once its file month has ended. These features depend only on a month's last
    week, so the sparse counts are aggregated directly by zone and month without building an hourly panel.
    """
    origin_span = Span(offset_month_start(span.start), span.end)
    window_sizes = {"lag_1h": 1, **ROLLING_MEANS}
    origin = F.add_months(month_start(HOUR), 1).cast("timestamp_ntz")
    # The last month has no following forecast origin. Keep its rows with a null age so their zones still appear.
    counts_df = bucket_counts(trips, span, also_by=[FILE_MONTH]).select(
        ZONE,
        COUNT,
        F.when(origin < timestamp_lit(origin_span.end), origin)
        .otherwise(timestamp_lit(origin_span.start))
        .alias(HOUR),
        F.when(
            origin < timestamp_lit(origin_span.end), hours_between(F.col(HOUR), origin)
        ).alias("age"),
        (F.col(FILE_MONTH) < F.to_date(origin)).alias("is_known"),
    )
    sums_df = counts_df.groupBy(ZONE, HOUR).agg(
        *[
            F.sum(
                F.when(is_included & (F.col("age") <= hours), F.col(COUNT)).otherwise(0)
            ).alias(prefix + name)
            for prefix, is_included in (
                ("", F.lit(True)),
                ("known_", F.col("is_known")),
            )
            for name, hours in window_sizes.items()
        ]
    )
    means = {
        prefix + name: F.col(prefix + name) / hours
        for prefix in ("", "known_")
        for name, hours in ROLLING_MEANS.items()
    }
    return fill_time_gaps(sums_df, origin_span, "month").withColumns(means)
