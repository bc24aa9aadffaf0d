"""Rule-based baseline forecasts, which need no training and serve as benchmarks for the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import COUNT, HOUR, NAIVE_FORECAST, PREDICTION, ZONE
from curbcast.functions.numeric import added, or_zero
from curbcast.functions.wallclock import (
    hours_between,
    timestamp_lit,
    month_start,
    add_hours,
    in_span,
)
from curbcast.operators.features import add_lag_features
from curbcast.operators.panel import zone_time_window
from curbcast.timeline import HOURS_PER_WEEK, Span

MEAN_WEEKS = 4


def seasonal_naive(
    panel: DataFrame, period: int = HOURS_PER_WEEK, name: str = NAIVE_FORECAST
) -> DataFrame:
    """Add the seasonal naive forecast: the value at the same hour one period earlier."""
    return add_lag_features(panel, {name: period})


def seasonal_mean_forecast(panel: DataFrame, weeks: int = MEAN_WEEKS) -> DataFrame:
    """Add the weekly naive forecast and, as ``prediction``, the mean of the same hour over the last ``weeks`` weeks."""
    weekly_lags = (
        F.lag(COUNT, week * HOURS_PER_WEEK).over(zone_time_window())
        for week in range(1, weeks + 1)
    )
    return seasonal_naive(panel).withColumn(PREDICTION, added(weekly_lags) / weeks)


def repeat_last_week(panel: DataFrame, issued_at: datetime, weeks: int) -> DataFrame:
    """Build the forecast issued at ``issued_at`` by repeating the preceding week ``weeks`` times."""
    last_week = panel.filter(in_span(HOUR, Span.ending(issued_at, HOURS_PER_WEEK)))
    return last_week.withColumn(
        "week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    ).select(
        ZONE,
        add_hours(F.col(HOUR), F.col("week") * HOURS_PER_WEEK).alias(HOUR),
        timestamp_lit(issued_at).alias("issued_at"),
        F.col(COUNT).alias(PREDICTION),
    )


def month_ahead_forecast(panel: DataFrame) -> DataFrame:
    """Forecast each hour as the mean of the same weekday and hour before ``origin``, the start of its month.

    Within a weekday-and-hour partition the previous row is one week earlier, so the weekly naive
    forecast reuses the same sort.
    """
    hour_of_week_window = Window.partitionBy(ZONE, "slot")
    prior_months_window = hour_of_week_window.orderBy("month").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        panel.withColumns(
            {"slot": F.dayofweek(HOUR) * 24 + F.hour(HOUR), "origin": month_start(HOUR)}
        )
        .withColumn("month", F.unix_date("origin"))
        .withColumn(
            NAIVE_FORECAST,
            F.lag(COUNT).over(hour_of_week_window.orderBy("month", HOUR)),
        )
        .withColumn(PREDICTION, F.avg(COUNT).over(prior_months_window))
        .drop("slot", "month")
    )


def estimate_croston_rates(
    panel: DataFrame, history: Span, smoothing: float = 0.1
) -> DataFrame:
    """Estimate Croston's (1972) demand rate for each zone that has zero demand in most hours of ``history``.

    Non-zero demand sizes and the intervals between them are exponentially smoothed. The recursion
    unrolls to a weighted sum, so it is computed as an aggregate rather than a loop.
    """
    hour_number = hours_between(timestamp_lit(history.start), F.col(HOUR)) + 1
    # Keep the first hour even if its count is zero, so that zones without any trips still get a row.
    active = panel.filter(
        in_span(HOUR, history)
        & ((F.col(COUNT) > 0) | (F.col(HOUR) == timestamp_lit(history.start)))
    )
    recency_window = Window.partitionBy(ZONE).orderBy(F.desc(HOUR))
    demand_events = active.withColumn(
        "number", F.when(F.col(COUNT) > 0, hour_number)
    ).withColumns(
        {
            "previous": F.lead("number").over(recency_window),
            "later": F.row_number().over(recency_window) - 1,
        }
    )

    def smooth_exponentially(value: Column) -> Column:
        base_weight = F.when(F.col("previous").isNull(), 1.0).otherwise(smoothing)
        return F.sum(
            F.when(
                F.col(COUNT) > 0,
                value * base_weight * F.pow(F.lit(1 - smoothing), "later"),
            )
        )

    zone_stats = demand_events.groupBy(ZONE).agg(
        F.count("number").alias("active_hours"),
        smooth_exponentially(F.col(COUNT)).alias("smoothed_size"),
        smooth_exponentially(F.col("number") - or_zero("previous")).alias(
            "smoothed_gap"
        ),
    )
    intermittent_zones = zone_stats.filter(
        2 * F.col("active_hours") < history.hours
    ).drop("active_hours")
    return intermittent_zones.withColumn(
        "hourly_rate", or_zero(F.col("smoothed_size") / F.col("smoothed_gap"))
    )
