"""Detect and correct spikes, dips and level shifts, which would otherwise distort an ARIMA fit.

Level shifts and outages are detected on daily totals, where they stand out even in low-volume zones, and
spikes and dips on hourly counts. Every step is a window function within a zone, so no further shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import COUNT, DAY, HOUR, ZONE
from curbcast.functions.numeric import or_zero
from curbcast.operators.panel import zone_time_window

CLEANED = "cleaned_count"

# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_SD_PER_MEAN_DEVIATION = 1.2533


@dataclass(frozen=True)
class CleaningSettings:
    """Detection thresholds. An outlier is at least ``outlier_score`` standard deviations from the expected count.
    A level shift requires the means of the ``window_days`` before and after it to differ by ``shift_score``
    standard errors and by a factor of ``shift_ratio``.
    """

    outlier_score: float = 4.0
    shift_score: float = 6.0
    shift_ratio: float = 1.5
    window_days: int = 28


def clean_series(
    panel_df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Add ``expected_count``, ``anomaly``, ``is_level_shift`` and ``cleaned_count`` to every hourly row.

    A ``spike`` or ``dip`` is replaced with the expected count, and segments before a level shift
    are adjusted to the zone's latest level. All other counts are unchanged.
    """
    daily_df = panel_df.groupBy(ZONE, F.to_date(HOUR).alias(DAY)).agg(
        F.sum(COUNT).alias("total"),
        F.collect_list(F.struct(HOUR, COUNT)).alias("hours"),
    )
    daily_df = _with_expected_totals(_with_level_segments(daily_df, settings), settings)
    daily_cols = [
        "weekday",
        "starts_level",
        "level",
        "latest_level",
        "weekday_factor",
        "usual_total",
        "day_score",
    ]
    hourly_df = daily_df.withColumn(
        "day_score", _anscombe_score("total", "usual_total")
    ).select(ZONE, *daily_cols, F.inline("hours"))

    weekday_hour_total = F.sum(COUNT).over(Window.partitionBy(ZONE, "weekday", "hour"))
    weekday_total = F.sum(COUNT).over(Window.partitionBy(ZONE, "weekday"))
    scored_df = (
        hourly_df.withColumn("hour", F.hour(HOUR))
        .withColumn("share", or_zero(F.try_divide(weekday_hour_total, weekday_total)))
        .withColumn("expected_count", F.col("usual_total") * F.col("share"))
        .withColumn("hour_score", _anscombe_score(COUNT, "expected_count"))
    )

    count = F.col(COUNT)
    expected = F.col("expected_count")
    threshold = settings.outlier_score
    anomaly = (
        F.when(F.col("hour_score") >= threshold, "spike")
        .when(
            (F.least("hour_score", "day_score") <= -threshold) & (count < expected),
            "dip",
        )
        .otherwise("none")
    )
    imputed = F.when(anomaly == "none", count).otherwise(expected)
    level = F.col("level")
    latest_level = F.col("latest_level")
    # Scale downward shifts so counts stay non-negative; add upward shifts so segments with no trips are raised too.
    level_adjusted = F.when(
        latest_level < level, imputed * latest_level / level
    ).otherwise(
        imputed + (latest_level - level) * F.col("weekday_factor") * F.col("share")
    )
    return scored_df.select(
        ZONE,
        HOUR,
        COUNT,
        "expected_count",
        anomaly.alias("anomaly"),
        (F.col("starts_level") & (F.col("hour") == 0)).alias("is_level_shift"),
        level_adjusted.alias(CLEANED),
    )


def _with_level_segments(daily_df: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Segment each zone's days at change points, where the difference between adjacent window means peaks."""
    zone_window = zone_time_window(DAY)
    window_days = settings.window_days
    before = zone_window.rowsBetween(-window_days, -1)
    after = zone_window.rowsBetween(0, window_days - 1)
    means = [F.avg("total").over(frame) for frame in (before, after)]
    # Floor the variance at the mean, since counts vary at least as much as a Poisson variable.
    variances = [
        F.greatest(F.var_pop("total").over(frame), F.avg("total").over(frame))
        for frame in (before, after)
    ]
    mean_diff = F.abs(means[1] - means[0])
    is_significant = (
        F.lag(DAY, window_days).over(zone_window).isNotNull()
        & F.lead(DAY, window_days - 1).over(zone_window).isNotNull()
        & (
            mean_diff
            > settings.shift_score * F.sqrt((variances[0] + variances[1]) / window_days)
        )
        & (F.greatest(*means) >= settings.shift_ratio * F.least(*means))
    )
    is_peak = F.col("peak") == F.max("peak").over(
        zone_window.rowsBetween(1 - window_days, window_days - 1)
    )
    return (
        daily_df.withColumn(
            "peak", F.when(is_significant, F.struct(mean_diff.alias("step"), DAY))
        )
        .withColumn("starts_level", F.coalesce(is_peak, F.lit(False)))
        .withColumn("stretch", F.count_if("starts_level").over(zone_window))
        .withColumn("level", F.avg("total").over(Window.partitionBy(ZONE, "stretch")))
        .withColumn(
            "latest_level", F.max_by("level", DAY).over(Window.partitionBy(ZONE))
        )
    )


def _with_expected_totals(daily_df: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Add each day's expected total: the weekday-adjusted mean of the neighbouring days in the same segment."""
    half_window = settings.window_days // 2
    centered_window = (
        Window.partitionBy(ZONE, "stretch")
        .orderBy(DAY)
        .rowsBetween(-half_window, half_window)
    )

    def sum_neighbours(col_name: str) -> Column:
        return F.sum(col_name).over(centered_window) - F.col(col_name)

    weekday_mean = F.avg("total").over(Window.partitionBy(ZONE, "weekday"))
    weekday_factor = F.try_divide(
        weekday_mean, F.avg("total").over(Window.partitionBy(ZONE))
    )
    expected_total = F.col("weekday_factor") * F.try_divide(
        sum_neighbours("total"), sum_neighbours("weekday_factor")
    )
    return (
        daily_df.withColumn("weekday", F.dayofweek(DAY))
        .withColumn("weekday_factor", F.coalesce(weekday_factor, F.lit(1.0)))
        .withColumn("usual_total", F.coalesce(expected_total, "total"))
    )


def _anscombe_score(observed_col: str, expected_col: str) -> Column:
    """Return the z-score of a count after the Anscombe transform, which gives Poisson noise unit variance."""
    residual = 2 * (
        F.sqrt(F.col(observed_col) + 3 / 8) - F.sqrt(F.col(expected_col) + 3 / 8)
    )
    # Exclude periods without demand, which would understate the zone's variability.
    mean_abs_residual = F.avg(F.when(F.col(expected_col) >= 1, F.abs(residual))).over(
        Window.partitionBy(ZONE)
    )
    return residual / F.greatest(_SD_PER_MEAN_DEVIATION * mean_abs_residual, F.lit(1.0))
