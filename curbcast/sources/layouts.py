"""Schemas and partitioning of the tables that the library maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import (
    COUNT,
    FEATURES,
    FILE_MONTH,
    HOUR,
    NAIVE_FORECAST,
    PICKUP,
    PICKUP_DATE,
    PREDICTION,
    PUBLISHED_PREDICTION,
    ROLLING_MEANS,
    WEEKLY_MEAN,
    ZONE,
)
from curbcast.functions.wallclock import month_start, date_overlaps_span, in_span
from curbcast.sources.tables import PartitionedTable
from curbcast.timeline import Span, offset_month_start

MONTH = "spine_month"
WEEK = "spine_week"

_TRIP_SCHEMA = f"{PICKUP} timestamp_ntz, {ZONE} string"
_ZONE_HOUR_SCHEMA = f"{ZONE} string, {HOUR} timestamp_ntz"
_FEATURES_SCHEMA = ", ".join(
    f"{name} {'double' if name in ROLLING_MEANS else 'bigint'}" for name in FEATURES
)

PROFILE_SCHEMA = (
    f"{ZONE} string, month_num bigint, weekday string, hour_of_day bigint, "
    "avg_pickups double, n_obs bigint, median_pickups bigint"
)


def _date_partitioned_table(
    spark: SparkSession, path: str, schema: str
) -> PartitionedTable:
    return PartitionedTable(spark, path, f"{schema}, {PICKUP_DATE} date", PICKUP_DATE)


def _month_partitioned_table(
    spark: SparkSession, path: str, schema: str, sorted_by: tuple[str, ...] = ()
) -> PartitionedTable:
    return PartitionedTable(spark, path, f"{schema}, {MONTH} date", MONTH, sorted_by)


def trip_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table with one row per trip."""
    return _date_partitioned_table(spark, path, _TRIP_SCHEMA)


def trip_table_with_file_month(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table with one row per trip, including the month of its source file."""
    return _date_partitioned_table(spark, path, f"{_TRIP_SCHEMA}, {FILE_MONTH} date")


def trip_table_with_source(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table with one row per trip, including the name of its source feed."""
    return _date_partitioned_table(spark, path, f"{_TRIP_SCHEMA}, origin string")


def counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table with one row per zone-hour that has trips."""
    return _month_partitioned_table(spark, path, f"{_ZONE_HOUR_SCHEMA}, {COUNT} bigint")


def feature_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table of the trip count and ten features per zone-hour, sorted for data skipping by zone."""
    return _month_partitioned_table(
        spark,
        path,
        f"{_ZONE_HOUR_SCHEMA}, {COUNT} bigint, {_FEATURES_SCHEMA}",
        sorted_by=(ZONE, HOUR),
    )


def forecast_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table of the forecast and baselines per scored zone-hour, sorted for data skipping by zone."""
    measures = f"{COUNT} bigint, {NAIVE_FORECAST} bigint, {WEEKLY_MEAN} double, {PUBLISHED_PREDICTION} double"
    return _month_partitioned_table(
        spark, path, f"{_ZONE_HOUR_SCHEMA}, {measures}", sorted_by=(ZONE, HOUR)
    )


def latest_forecast_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table of the latest forecast per zone-hour, partitioned by week because runs cover whole weeks."""
    schema = f"{_ZONE_HOUR_SCHEMA}, issued_at timestamp_ntz, {PREDICTION} bigint, {WEEK} date"
    return PartitionedTable(spark, path, schema, WEEK, sorted_by=(ZONE, HOUR))


def daily_error_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table of the baseline's error per zone and date."""
    measures = "trips bigint, abs_error bigint, wape_naive double"
    return _month_partitioned_table(
        spark, path, f"{ZONE} string, {PICKUP_DATE} date, {measures}"
    )


def response_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table with one response per typical-demand request, partitioned by request date."""
    schema = "request_id bigint, status string, avg_pickups double, n_obs bigint, request_date date"
    return PartitionedTable(spark, path, schema, "request_date")


def with_month_partition(df: DataFrame, time_col: str = HOUR) -> DataFrame:
    """Add the month partition column."""
    return df.withColumn(MONTH, month_start(time_col))


def with_week_partition(df: DataFrame) -> DataFrame:
    """Add the week partition column: the start date (Sunday) of the week containing the hour."""
    return df.withColumn(WEEK, F.date_sub(F.to_date(HOUR), F.dayofweek(HOUR) - 1))


def scan_time_range(trips: DataFrame, span: Span) -> DataFrame:
    """Filter a trip table to ``span``, with partition pruning on the pickup date."""
    return trips.filter(date_overlaps_span(PICKUP_DATE, span) & in_span(PICKUP, span))


def scan_hours(table: PartitionedTable, span: Span) -> DataFrame:
    """Read the zone-hours within ``span``, with partition pruning on the month."""
    partition_span = Span(offset_month_start(span.start, 0), span.end)
    return (
        table.read()
        .filter(date_overlaps_span(MONTH, partition_span) & in_span(HOUR, span))
        .drop(MONTH)
    )
