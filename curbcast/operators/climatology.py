"""Demand climatology: typical demand per zone by month, weekday and hour of day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import COUNT, HOUR, ZONE
from curbcast.functions.numeric import discrete_quantile
from curbcast.functions.wallclock import date_lit, add_hours, weekday_name
from curbcast.operators.panel import sort_merge_join
from curbcast.session import get_task_count

DAY_PROFILE_KEYS = [ZONE, "month_num", "weekday"]
PROFILE_KEYS = [*DAY_PROFILE_KEYS, "hour_of_day"]
MEASURES = ["avg_pickups", "median_pickups", "n_obs"]


def build_climatology(panel: DataFrame) -> DataFrame:
    """Compute the mean, median and observation count per zone, month, weekday and hour of day.

    Each group has at most five observations per year of the span. The median is exact and not interpolated.
    """
    time_keys = [
        F.month(HOUR).alias("month"),
        F.dayofweek(HOUR).alias("day"),
        F.hour(HOUR).alias("hour"),
    ]
    # Spark sorts the input when collecting lists, so pre-aggregate equal counts first, which needs no sort.
    histogram_df = panel.groupBy(ZONE, *time_keys, COUNT).agg(
        F.count("*").alias("n_obs"), F.count(COUNT).alias("n_known")
    )
    stats_df = histogram_df.groupBy(ZONE, "month", "day", "hour").agg(
        F.try_divide(F.sum(F.col(COUNT) * F.col("n_known")), F.sum("n_known")).alias(
            "avg_pickups"
        ),
        F.sum("n_obs").alias("n_obs"),
        F.sort_array(
            F.flatten(
                F.collect_list(F.array_repeat(COUNT, F.col("n_known").cast("int")))
            )
        ).alias("counts"),
    )
    return stats_df.select(
        ZONE,
        F.col("month").cast("long").alias("month_num"),
        weekday_name(F.col("day")).alias("weekday"),
        F.col("hour").cast("long").alias("hour_of_day"),
        "avg_pickups",
        "n_obs",
        discrete_quantile(F.col("counts"), 0.5).alias("median_pickups"),
    )


def _request_day_keys() -> list[Column]:
    return [
        F.col("zone_id").cast("string").alias(ZONE),
        F.month("target_date").cast("long").alias("month_num"),
        weekday_name(F.dayofweek("target_date")).alias("weekday"),
    ]


def lookup_climatology(
    profile: DataFrame, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each distinct request to its profile row. Use ``how="left"`` to keep unmatched requests.

    Requests are skewed toward a few keys, so the join is salted by request ID. Each profile row is
    replicated only for the salt values that occur in its requests, rather than for every salt.
    Neither join is broadcast, because a stored profile takes many times its file size in memory.
    """
    salt = F.pmod(
        F.xxhash64("request_id"), F.lit(get_task_count(requests.sparkSession))
    )
    salted_requests_df = requests.distinct().select(
        "*",
        *_request_day_keys(),
        F.col("target_hour").alias("hour_of_day"),
        salt.alias("salt"),
    )
    salted_profile_df = sort_merge_join(
        salted_requests_df.select(*PROFILE_KEYS, "salt").distinct(),
        profile,
        PROFILE_KEYS,
    )
    return sort_merge_join(
        salted_requests_df, salted_profile_df, [*PROFILE_KEYS, "salt"], how
    ).drop("salt")


def lookup_day_profile(profile: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the typical 24-hour demand curve for each distinct requested zone and date, each ordered by hour."""
    curves_df = profile.groupBy(*DAY_PROFILE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("hour_of_day", "avg_pickups"))).alias(
            "curve"
        )
    )
    requested_days_df = (
        requests.select("zone_id", "target_date")
        .distinct()
        .select("target_date", *_request_day_keys())
    )
    return sort_merge_join(requested_days_df, curves_df, DAY_PROFILE_KEYS).select(
        ZONE, "target_date", F.inline("curve")
    )


def get_profile_for_date(profile: DataFrame, day: date) -> DataFrame:
    """Return the profile rows matching the month and weekday of ``day``, with hourly timestamps on that date."""
    matches_day = (F.col("month_num") == day.month) & (
        F.col("weekday") == weekday_name(F.dayofweek(date_lit(day)))
    )
    hour = add_hours(date_lit(day).cast("timestamp_ntz"), F.col("hour_of_day"))
    return profile.filter(matches_day).select(ZONE, hour.alias(HOUR), *MEASURES)


def filter_requested_zones(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep only the rows whose zone appears in ``requests``."""
    zones_df = (
        requests.select("zone_id")
        .distinct()
        .select(F.col("zone_id").cast("string").alias(ZONE))
    )
    return df.join(zones_df, ZONE, "left_semi")
