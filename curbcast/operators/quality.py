"""Data quality checks on the raw feed. Run them before gap-filling, which masks missing trips as plausible zeros."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import (
    COUNT,
    DAY,
    FILE_MONTH,
    FILE_YEAR,
    HOUR,
    PICKUP,
    PICKUP_DATE,
    ZONE,
)
from curbcast.functions.numeric import or_zero
from curbcast.functions.wallclock import (
    bucket_start,
    timestamp_lit,
    month_label,
    month_start,
    calendar_months_between,
)
from curbcast.operators.features import add_lag_features, add_rolling_sums
from curbcast.operators.panel import (
    build_hourly_panel,
    zone_time_window,
    build_time_spine,
)
from curbcast.operators.trips import union_all
from curbcast.timeline import HOURS_PER_WEEK, Span, offset_month_start

# A complete monthly file is tens of megabytes; a failed download is a few kilobytes.
MIN_FILE_BYTES = 1_000_000


def audit_landing_files(
    listings_df: DataFrame,
    span: Span,
    file_name_template: str,
    min_bytes: int = MIN_FILE_BYTES,
) -> DataFrame:
    """Classify the file for each month of the span as ``ok``, ``partial`` or ``missing`` in each listing.

    ``file_name_template`` uses ``%s`` as the placeholder for the month.
    """
    months = build_time_spine(
        timestamp_lit(offset_month_start(span.start, 0)),
        timestamp_lit(span.end),
        "month",
    )
    expected_df = (
        listings_df.select("listed_at")
        .distinct()
        .withColumn("expected_month", F.explode(F.transform(months, month_label)))
        .withColumn("file_name", F.format_string(file_name_template, "expected_month"))
    )
    size = F.col("size_bytes")
    status = (
        F.when(size.isNull() | (size == 0), "missing")
        .when(size < min_bytes, "partial")
        .otherwise("ok")
    )
    joined_df = expected_df.join(listings_df, ["listed_at", "file_name"], "left")
    return joined_df.select(
        "listed_at", "expected_month", "size_bytes", status.alias("status")
    )


def months_to_fetch(audit_df: DataFrame) -> DataFrame:
    """Return the months whose file is missing or partial in the latest listing."""
    latest_df = audit_df.groupBy("expected_month").agg(
        F.max_by("status", "listed_at").alias("status")
    )
    return latest_df.filter(F.col("status") != "ok")


def monthly_coverage(trips_df: DataFrame, span: Span) -> DataFrame:
    """Count trips per calendar month in time order. No upper bound is applied, so invalid future dates stay visible."""
    return (
        trips_df.filter(F.col(PICKUP) >= timestamp_lit(span.start))
        .groupBy(
            F.year(PICKUP).cast("long").alias("yr"),
            F.month(PICKUP).cast("long").alias("mo"),
        )
        .agg(F.count("*").alias("trips"))
        .orderBy("yr", "mo")
    )


def detect_schema_drift(dfs_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Report each column's type, presence and null count per year, and whether its type changed."""
    dtypes_by_year = {
        year: {name.lower(): dtype for name, dtype in df.dtypes}
        for year, df in dfs_by_year.items()
    }
    column_names = sorted(set().union(*dtypes_by_year.values()))
    years = sorted(dfs_by_year)

    def profile_year(year: int, previous_year: int) -> DataFrame:
        df = dfs_by_year[year].toDF(*dtypes_by_year[year])
        column_stats = [
            F.struct(
                F.lit(year).cast("long").alias(FILE_YEAR),
                F.lit(name).alias("column_name"),
                F.lit(dtypes_by_year[year].get(name, "absent")).alias("data_type"),
                F.count("*").alias("n_rows"),
                (
                    F.count("*")
                    - (F.count(df[name]) if name in dtypes_by_year[year] else 0)
                ).alias("n_null"),
                F.lit(
                    dtypes_by_year[year].get(name)
                    != dtypes_by_year[previous_year].get(name)
                ).alias("changed"),
            )
            for name in column_names
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(map(profile_year, years, [years[0], *years]))


def count_late_rows(trips_df: DataFrame) -> DataFrame:
    """Count trips and affected zone-hours per monthly file, grouped by how many months late they arrived."""
    zone_hours_df = (
        trips_df.withColumn(HOUR, bucket_start(PICKUP))
        .groupBy(FILE_MONTH, ZONE, HOUR)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(PICKUP).alias("first"),
            F.max(PICKUP).alias("last"),
        )
    )
    return zone_hours_df.groupBy(
        FILE_MONTH, calendar_months_between(HOUR, FILE_MONTH).alias("months_late")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(ZONE).alias("zone_hours"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
    )


def count_duplicate_rows(dfs_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Count exact duplicate rows in each monthly file."""
    row_counts_df = union_all(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .select(F.lit(year).cast("long").alias(FILE_YEAR), FILE_MONTH, "copies")
        for year, df in dfs_by_year.items()
    )
    return row_counts_df.groupBy(FILE_YEAR, FILE_MONTH).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("distinct_rows"),
        (F.sum("copies") - F.count("*")).alias("surplus_rows"),
        F.max("copies").alias("max_copies"),
    )


def find_low_volume_runs(daily_df: DataFrame, factor: int = 10) -> DataFrame:
    """Find each series' maximal runs of days with a count below its daily median divided by ``factor``."""
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {COUNT})").over(
        Window.partitionBy(ZONE)
    )
    low_volume_df = daily_df.withColumn("median", median.cast("long")).filter(
        F.col(COUNT) * factor < F.col("median")
    )
    return _group_consecutive_days(
        low_volume_df, F.max("median").alias("median_daily_trips")
    )


def find_anomalous_low_volume_runs(
    daily_df: DataFrame, factor: int = 10, weeks: int = 8, max_p_value: float = 1e-5
) -> DataFrame:
    """Find each series' statistically significant runs of days below the reference rate divided by ``factor``.

    The reference rate comes from the same weekdays in the ``weeks`` before and after the run. ``surprise`` is
    the Poisson log-likelihood ratio of a lower rate in the run, so ``exp(-surprise)`` bounds the probability
    of so few trips. A run is an ``opening`` if volume was always that low before it, a ``closure`` if volume
    stays that low after it, and an ``outage`` otherwise.
    """
    count = F.col(COUNT)
    zone_window = Window.partitionBy(ZONE)
    time_window = zone_time_window(DAY)
    weekday_window = Window.partitionBy(ZONE, F.dayofweek(DAY)).orderBy(DAY)
    prior_trips = (
        F.sum(count).over(
            time_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - count
    )
    prior_days = F.row_number().over(time_window) - 1
    window_stats = {
        # Trip-weighted mean daily count, which is unaffected by zero-count periods of any length.
        "level": F.try_divide(
            F.sum(count.cast("double") * count).over(zone_window),
            F.sum(count).over(zone_window),
        ),
        "before": F.avg(count).over(weekday_window.rowsBetween(-weeks, -1)),
        "after": F.avg(count).over(weekday_window.rowsBetween(1, weeks)),
        "trips_before": prior_trips,
        "trips_after": F.sum(count).over(zone_window) - prior_trips - count,
        "days_before": prior_days,
        "days_after": F.count("*").over(zone_window) - prior_days - 1,
    }
    low_volume_df = daily_df.withColumns(window_stats).filter(
        count * factor < F.col("level")
    )

    def build_reference_stats(side: str, use_first_week: bool) -> Column:
        rates = F.array_compact(
            F.slice(
                F.sort_array(F.collect_list(F.struct(DAY, side)), use_first_week), 1, 7
            )[side]
        )
        rate = F.try_divide(
            F.aggregate(rates, F.lit(0.0), lambda acc, x: acc + x), F.size(rates)
        )
        days = F.least(weeks * F.size(rates), F.min(f"days_{side}"))
        overall_rate = F.try_divide(F.min(f"trips_{side}"), F.min(f"days_{side}"))
        return F.struct(
            or_zero(rate).alias("rate"),
            days.alias("days"),
            or_zero(overall_rate).alias("overall"),
        ).alias(side)

    runs_df = _group_consecutive_days(
        low_volume_df,
        build_reference_stats("before", True),
        build_reference_stats("after", False),
    )
    before, after, n_trips, n_days = map(F.col, ("before", "after", "trips", "n_days"))
    is_opening = factor * F.greatest(before["overall"], before["rate"]) < after["rate"]
    is_closure = factor * F.greatest(after["overall"], after["rate"]) < before["rate"]
    days_before = F.when(is_opening, 0).otherwise(before["days"])
    days_after = F.when(is_closure, 0).otherwise(after["days"])
    classified_df = runs_df.withColumns(
        {
            "kind": F.when(is_opening, "opening")
            .when(is_closure, "closure")
            .otherwise("outage"),
            "near_days": days_before + days_after,
            "near_trips": before["rate"] * days_before + after["rate"] * days_after,
        }
    )

    reference_trips = F.col("near_trips")
    reference_days = F.col("near_days")
    log_likelihood_ratio = _poisson_log_likelihood(
        n_trips, n_days
    ) + _poisson_log_likelihood(reference_trips, reference_days)
    log_likelihood_ratio -= _poisson_log_likelihood(
        n_trips + reference_trips, n_days + reference_days
    )
    expected_trips = n_days * F.try_divide(reference_trips, reference_days)
    anomalies_df = classified_df.filter(
        (factor * n_trips < expected_trips)
        & (log_likelihood_ratio >= -math.log(max_p_value))
    )
    result_df = anomalies_df.withColumns(
        {"expected_trips": expected_trips, "surprise": log_likelihood_ratio}
    )
    return result_df.drop("before", "after", "near_days", "near_trips")


def _poisson_log_likelihood(n_trips: Column, n_days: Column) -> Column:
    """Compute the Poisson log-likelihood at the observed rate, omitting terms that cancel in a likelihood ratio."""
    return F.when(
        n_trips > 0, n_trips * F.log(F.try_divide(n_trips, n_days))
    ).otherwise(0)


def _group_consecutive_days(daily_df: DataFrame, *measures: Column) -> DataFrame:
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    grouped_runs = daily_df.withColumn(
        "run", F.date_sub(DAY, F.row_number().over(zone_time_window(DAY)))
    ).groupBy(ZONE, "run")
    date_range_aggs = (
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
        F.count("*").alias("n_days"),
    )
    return grouped_runs.agg(
        *date_range_aggs, F.sum(COUNT).alias("trips"), *measures
    ).drop("run")


def audit_load(
    source_df: DataFrame,
    trips_df: DataFrame,
    features_df: DataFrame,
    start: datetime,
    min_zone_trips: int,
) -> DataFrame:
    """Reconcile stored trip and feature counts against the source for each month from ``start``."""

    def select_measures(df: DataFrame, time_col: str, **measures: Column) -> DataFrame:
        group_keys = month_start(time_col).alias("month_start"), F.col(ZONE).cast(
            "string"
        )
        return (
            df.filter(F.col(time_col) >= timestamp_lit(start))
            .withColumns(measures)
            .select(*group_keys, *measures)
        )

    one = F.lit(1)
    combined_df = (
        select_measures(
            source_df.withColumn(ZONE, F.lit(None)), PICKUP, source_trips=one
        )
        .unionByName(
            select_measures(trips_df, PICKUP, stored_trips=one),
            allowMissingColumns=True,
        )
        .unionByName(
            select_measures(
                features_df, HOUR, feature_rows=one, feature_trips=F.col(COUNT)
            ),
            allowMissingColumns=True,
        )
    )
    sum_aggs = {
        name: or_zero(F.sum(name)).alias(name)
        for name in combined_df.drop("month_start", ZONE).columns
    }
    stored_trips = F.col("stored_trips")
    has_zone = F.col(ZONE).isNotNull()
    monthly_df = (
        combined_df.groupBy("month_start", ZONE)
        .agg(*sum_aggs.values())
        .groupBy("month_start")
        .agg(
            sum_aggs["source_trips"],
            sum_aggs["stored_trips"],
            F.count_if(has_zone & (stored_trips > 0)).alias("stored_zones"),
            F.count_if(has_zone & (stored_trips >= max(min_zone_trips, 1))).alias(
                "busy_zones"
            ),
            sum_aggs["feature_rows"],
            F.count_if(F.col("feature_rows") > 0).alias("feature_zones"),
            sum_aggs["feature_trips"],
        )
    )
    status = F.when(stored_trips < F.col("source_trips"), "short").when(
        stored_trips > F.col("source_trips"), "excess"
    )
    return monthly_df.withColumn("status", status.otherwise("ok")).orderBy(
        "month_start"
    )


def union_with_sign(
    source_df: DataFrame, mirror_df: DataFrame, *columns: str
) -> DataFrame:
    """Union both feeds with a ``sign`` column that sums to source rows minus mirror rows in any group."""
    return source_df.select(*columns, F.lit(1).alias("sign")).unionByName(
        mirror_df.select(*columns, F.lit(-1).alias("sign"))
    )


def reconcile_mirror(source_df: DataFrame, mirror_df: DataFrame) -> DataFrame:
    """Count the mirror's missing and extra trips per date, including duplicates.

    The feeds are unioned and grouped because a join would fan out on duplicate trips.
    """
    signed_df = union_with_sign(source_df, mirror_df, PICKUP, ZONE).filter(
        F.col(PICKUP).isNotNull()
    )
    key_counts_df = signed_df.groupBy(PICKUP, ZONE).agg(
        F.count_if(F.col("sign") > 0).alias("in_source"),
        F.count_if(F.col("sign") < 0).alias("in_mirror"),
    )
    n_matched = F.least("in_source", "in_mirror")
    return key_counts_df.groupBy(F.to_date(PICKUP).alias(PICKUP_DATE)).agg(
        F.sum("in_source").alias("source_rows"),
        F.sum("in_mirror").alias("mirror_rows"),
        F.sum(F.col("in_source") - n_matched).alias("missing_rows"),
        F.sum(F.col("in_mirror") - n_matched).alias("extra_rows"),
    )


def measure_mirror_lag_errors(
    source_df: DataFrame, mirror_df: DataFrame, span: Span
) -> DataFrame:
    """Count the hours per zone and month where the mirror's label, weekly lag or weekly mean differs from the source.

    Lags and sums are linear, so a single panel of differences replaces a separate panel for each feed.
    """
    diff_df = build_hourly_panel(
        union_with_sign(source_df, mirror_df, PICKUP, ZONE), span, gap=F.sum("sign")
    )
    feature_diff_df = add_rolling_sums(
        add_lag_features(diff_df, {"lag_gap": HOURS_PER_WEEK}, "gap"),
        {"sum_gap": HOURS_PER_WEEK},
        "gap",
    )
    return feature_diff_df.groupBy(
        ZONE, F.month(HOUR).cast("long").alias("month_num")
    ).agg(
        F.count("*").alias("n_hours"),
        F.count_if(F.col("gap") != 0).alias("wrong_labels"),
        F.count_if(F.col("lag_gap") != 0).alias("wrong_lags"),
        F.count_if(F.col("sum_gap") != 0).alias("wrong_means"),
    )
