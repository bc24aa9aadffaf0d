"""Descriptive statistics of the demand series, used to guide feature and model selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import ALL, COUNT, DAY, HOUR, ZONE
from curbcast.functions.numeric import added, or_zero, quantile_position, snap_to_zero
from curbcast.functions.wallclock import (
    hours_between,
    timestamp_lit,
    month_start,
    add_hours,
)
from curbcast.operators.panel import zone_time_window
from curbcast.timeline import HOURS_PER_WEEK, Span


def monthly_profile(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute monthly row and null counts, min, max, mean and standard deviation per column, across all zones."""

    def column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(value)).alias("n_null"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("stddev_value"),
        )

    by_month = features.groupBy(month_start(HOUR).alias("month_start"))
    return by_month.agg(F.array(*map(column_stats, columns)).alias("profiles")).select(
        "month_start", F.inline("profiles")
    )


def sparsity_profile(counts: DataFrame, span: Span) -> DataFrame:
    """Compute each zone's share of zero-demand hours, active period and gap statistics from sparse hourly counts."""

    def gap_struct(start: Column, end: Column) -> Column:
        # The struct sorts by gap length, then by hours from gap start to span end, so max picks the earliest on ties.
        length = hours_between(start, end)
        hours_to_end = hours_between(start, timestamp_lit(span.end))
        return F.when(
            start < end, F.struct(length.alias("hours"), hours_to_end.alias("lead"))
        )

    window, hour = zone_time_window(), F.col(HOUR)
    gaps_df = counts.withColumns(
        {
            "is_first": F.lag(HOUR).over(window).isNull(),
            "next": F.lead(HOUR).over(window),
        }
    ).withColumns(
        {
            "before": F.when(
                F.col("is_first"), gap_struct(timestamp_lit(span.start), hour)
            ),
            "after": gap_struct(
                add_hours(hour, 1), F.coalesce("next", timestamp_lit(span.end))
            ),
        }
    )
    longest_gap = F.max(F.greatest("before", "after"))
    return gaps_df.groupBy(ZONE).agg(
        F.sum(COUNT).alias("trips"),
        F.count("*").alias("active_hours"),
        F.min(HOUR).alias("first_active_hour"),
        F.max(HOUR).alias("last_active_hour"),
        ((span.hours - F.count("*")) / span.hours).alias("zero_share"),
        (F.count("before") + F.count("after")).alias("n_silences"),
        or_zero(longest_gap["hours"]).alias("longest_silence_hours"),
        add_hours(timestamp_lit(span.end), -longest_gap["lead"]).alias(
            "longest_silence_start"
        ),
    )


def holiday_effect(
    daily_panel: DataFrame, offsets: Sequence[int] = (-14, -7, 7, 14)
) -> DataFrame:
    """Compare each holiday's total with the mean of the non-holiday dates ``offsets`` days away.

    ``daily_panel`` must have an ``is_holiday`` column.
    """
    masked_df = daily_panel.withColumn(
        "ordinary", F.when(F.col("is_holiday") == 0, F.col(COUNT))
    )
    comparison_cols = {
        f"nearby_{i}": F.lead("ordinary", days).over(zone_time_window(DAY))
        for i, days in enumerate(offsets)
    }
    n_days = added(F.col(name).isNotNull().cast("long") for name in comparison_cols)
    baseline = F.try_divide(added(map(or_zero, comparison_cols)), n_days)
    return (
        masked_df.withColumns(comparison_cols)
        .filter(F.col("is_holiday") == 1)
        .select(
            ZONE,
            F.col(DAY).alias("holiday_date"),
            F.col(COUNT).alias("trips"),
            n_days.alias("n_comparison_days"),
            baseline.alias("usual_trips"),
            F.try_divide(COUNT, baseline).alias("demand_ratio"),
        )
    )


def compare_demand_to_norm(daily_panel: DataFrame, condition_col: str) -> DataFrame:
    """Compare demand per zone and ``condition_col`` value with the zone's mean for the same month and weekday."""
    baseline = F.avg(COUNT).over(
        Window.partitionBy(ZONE, F.month(DAY), F.dayofweek(DAY))
    )
    return (
        daily_panel.withColumn("norm", baseline)
        .groupBy(ZONE, condition_col)
        .agg(
            F.count("*").alias("n_days"),
            F.sum(COUNT).alias("trips"),
            F.sum("norm").alias("expected_trips"),
        )
        .withColumn("demand_ratio", F.try_divide("trips", "expected_trips"))
    )


def autocorrelation(panel: DataFrame, max_lag: int = HOURS_PER_WEEK) -> DataFrame:
    """Compute the Pearson autocorrelation of each zone's counts at lags 1 to ``max_lag``.

    Adding a column per lag would grow the panel by a factor of ``max_lag``. Instead, the sums for each
    correlation are computed from the zone's series as an array, which has one value per hour of the span.
    """

    def compute_lagged_sums(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = table[COUNT].to_numpy()[table[HOUR].to_numpy().argsort(kind="stable")]
        # Shifting by an integer keeps the sums exact and makes them all 0 for a constant segment.
        x = (counts - counts[len(counts) // 2]).astype(float)
        lags = np.arange(1, min(max_lag, len(x) - 1) + 1)
        sums = {"products": np.array([x[lag:] @ x[:-lag] for lag in lags])}
        for name, cumulative in (("sum", x.cumsum()), ("squares", (x * x).cumsum())):
            sums |= {
                f"later_{name}": cumulative[-1] - cumulative[lags - 1],
                f"earlier_{name}": cumulative[-1 - lags],
            }
        return pa.table(
            {
                ZONE: pa.repeat(key[0], len(lags)),
                "lag_hours": lags,
                "n_pairs": len(x) - lags,
                **sums,
            }
        )

    sums_df = (
        panel.select(ZONE, HOUR, COUNT)
        .groupBy(ZONE)
        .applyInArrow(
            compute_lagged_sums,
            f"{ZONE} string, lag_hours bigint, n_pairs bigint, products double, "
            "later_sum double, earlier_sum double, later_squares double, earlier_squares double",
        )
    )

    def scaled_variance(prefix: str) -> Column:
        return F.col("n_pairs") * F.col(f"{prefix}_squares") - F.col(
            f"{prefix}_sum"
        ) * F.col(f"{prefix}_sum")

    scaled_covariance = F.col("n_pairs") * F.col("products") - F.col(
        "later_sum"
    ) * F.col("earlier_sum")
    correlation = F.try_divide(
        scaled_covariance, F.sqrt(scaled_variance("later") * scaled_variance("earlier"))
    )
    clipped = (
        F.when(correlation > 1, 1.0).when(correlation < -1, -1.0).otherwise(correlation)
    )
    return sums_df.select(ZONE, "lag_hours", "n_pairs", clipped.alias("correlation"))


def decompose(panel: DataFrame) -> DataFrame:
    """Decompose counts into a centred one-week trend, daily and weekly seasonality, and a remainder.

    The weekly component includes the daily one. Intermediate values are scaled by twice the number of
    hours in a week, which keeps the trend and detrended counts as exact integers.
    """
    window = zone_time_window()
    half_width = HOURS_PER_WEEK // 2
    scale = 2 * HOURS_PER_WEEK
    # Twice the cumulative sum at each hour's midpoint. Differencing it gives both endpoints half weight.
    midpoint_cumsum = 2 * F.sum(COUNT).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(COUNT)
    scaled_df = (
        panel.withColumn("midway", midpoint_cumsum)
        .withColumn(
            "trend",
            F.lead("midway", half_width).over(window)
            - F.lag("midway", half_width).over(window),
        )
        .withColumns(
            {
                "detrended": scale * F.col(COUNT) - F.col("trend"),
                "hour": F.hour(HOUR),
                "day": F.dayofweek(HOUR),
            }
        )
        .withColumn(
            "weekly_pattern",
            F.avg("detrended").over(Window.partitionBy(ZONE, "hour", "day")),
        )
        .withColumn(
            "daily_pattern", F.avg("detrended").over(Window.partitionBy(ZONE, "hour"))
        )
        .withColumn("remainder", F.col("detrended") - F.col("weekly_pattern"))
    )
    components = ("trend", "daily_pattern", "weekly_pattern", "remainder")
    return scaled_df.select(
        ZONE,
        HOUR,
        COUNT,
        *[snap_to_zero(F.col(name) / scale).alias(name) for name in components],
    )


def yearly_quantiles(panel: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute quantiles of the hourly counts per zone and year, plus a yearly ``all`` rollup across zones.

    Counts are small integers, so a compact histogram gives exact quantiles: ``n`` trips produce
    at most about ``sqrt(2n)`` distinct counts.
    """
    zone_histogram_df = panel.groupBy(
        ZONE, F.year(HOUR).cast("long").alias("yr"), COUNT
    ).agg(F.count("*").alias("hours"))
    histogram_df = (
        zone_histogram_df.withColumn(ZONE, F.explode(F.array(ZONE, F.lit(ALL))))
        .groupBy(ZONE, "yr", COUNT)
        .agg(F.sum("hours").alias("hours"))
    )
    running_window = Window.partitionBy(ZONE, "yr").orderBy(COUNT)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("hours").over(running_window),
            "size": F.sum("hours").over(full_window),
        }
    )
    return cumulative_df.groupBy(ZONE, "yr").agg(
        F.sum("hours").alias("n_hours"),
        (F.sum(F.col("hours") * F.col(COUNT)) / F.sum("hours")).alias("mean_count"),
        F.max(COUNT).alias("max_count"),
        *[
            F.min(
                F.when(
                    F.col("reached") >= quantile_position(F.col("size"), q),
                    F.col(COUNT),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ],
    )
