"""Aggregate trips into counts and build the dense panel: one row per zone and hour, without gaps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcast.columns import COUNT, DAY, HOUR, PICKUP, ZONE
from curbcast.functions.wallclock import (
    bucket_start,
    timestamp_lit,
    unit_interval,
    in_span,
)
from curbcast.operators.trips import filter_valid_events
from curbcast.session import get_task_count
from curbcast.timeline import Span


def zone_time_window(time_col: str = HOUR) -> WindowSpec:
    """Return a window partitioned by zone and ordered by ascending time."""
    return Window.partitionBy(ZONE).orderBy(time_col)


def cast_zone_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn(ZONE, F.col(ZONE).cast("string"))


def repartition_by_zone(df: DataFrame) -> DataFrame:
    """Repartition by zone so that downstream per-zone windows and aggregations need no shuffle.

    The partition count is explicit because a small input can be expensive to process downstream,
    and adaptive query execution would coalesce the partitions based on their size in bytes.
    """
    return df.repartition(get_task_count(df.sparkSession), ZONE)


def sort_merge_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (ZONE, HOUR),
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two exploded time series so that neither side is broadcast.

    Spark estimates their size from the rows before the explode, which can be thousands of times too low.
    """
    return left.join(right.hint("merge"), list(on), how)


def bucket_counts(
    trips_df: DataFrame,
    span: Span,
    grain: str = "hour",
    time_col: str = HOUR,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Count trips by zone, time bucket and the ``also_by`` columns. Empty buckets are omitted."""
    buckets_df = filter_valid_events(trips_df, span).select(
        ZONE, bucket_start(PICKUP, grain).alias(time_col), *also_by
    )
    return cast_zone_to_string(
        buckets_df.groupBy(*buckets_df.columns).agg(F.count("*").alias(COUNT))
    )


def build_time_spine(start: Column, end: Column, grain: str = "hour") -> Column:
    """Build an array of bucket start times from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.sequence(start, end - unit_interval("microsecond"), unit_interval(grain))


def fill_time_gaps(
    counts_df: DataFrame, span: Span, grain: str = "hour", time_col: str = HOUR
) -> DataFrame:
    """Fill each zone's missing hours, days or months in the span with 0 for all measures.

    ``counts_df`` must have at most one row per zone and bucket, all inside the span. Each row is
    exploded into its own bucket and the empty ones up to the zone's next row; a zone's first row also
    fills the leading gap. Only the sparse rows are shuffled, and no zone-by-time grid is built or joined.
    """
    _require_aligned(span, grain)
    measure_cols = [name for name in counts_df.columns if name not in (ZONE, time_col)]
    window = zone_time_window(time_col)
    runs_df = repartition_by_zone(counts_df).select(
        ZONE,
        *measure_cols,
        F.col(time_col).alias("observed"),
        F.when(F.lag(time_col).over(window).isNull(), timestamp_lit(span.start))
        .otherwise(F.col(time_col))
        .alias("run_start"),
        F.coalesce(F.lead(time_col).over(window), timestamp_lit(span.end)).alias(
            "run_end"
        ),
    )
    dense_df = runs_df.withColumn(
        time_col,
        F.explode(build_time_spine(F.col("run_start"), F.col("run_end"), grain)),
    )
    is_observed = F.col(time_col) == F.col("observed")
    return dense_df.select(
        ZONE,
        time_col,
        *[
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ],
    )


def build_hourly_panel(
    trips_df: DataFrame, span: Span, period: Span | None = None, **measures: Column
) -> DataFrame:
    """Build dense hourly counts over ``period`` for every zone that has a trip in ``span``.

    ``period`` defaults to the whole span. If it is shorter, trips outside it are mapped to its first
    hour before the shuffle, which keeps their zone in the panel without adding to the count. Any
    additional ``measures`` are aggregates over the trips and do include those out-of-period trips.
    """
    period = period or span
    in_period = F.lit(True) if period == span else in_span(PICKUP, period)
    hour = F.when(in_period, bucket_start(PICKUP)).otherwise(
        timestamp_lit(period.start)
    )
    counts_df = (
        filter_valid_events(trips_df, span)
        .withColumn(HOUR, hour)
        .groupBy(ZONE, HOUR)
        .agg(
            F.count_if(in_period).alias(COUNT),
            *[expr.alias(name) for name, expr in measures.items()],
        )
    )
    return fill_time_gaps(cast_zone_to_string(counts_df), period)


def build_panel_from_counts(counts_df: DataFrame, period: Span) -> DataFrame:
    """Build the same panel as ``build_hourly_panel`` from the span's sparse hourly counts."""
    in_period = in_span(HOUR, period)
    hour = (
        F.when(in_period, F.col(HOUR))
        .otherwise(timestamp_lit(period.start))
        .alias(HOUR)
    )
    count = F.sum(F.when(in_period, F.col(COUNT)).otherwise(0)).alias(COUNT)
    return fill_time_gaps(counts_df.groupBy(ZONE, hour).agg(count), period)


def build_daily_panel(trips_df: DataFrame, span: Span) -> DataFrame:
    """Build dense daily counts over the span for every zone that has a trip in it."""
    daily_df = fill_time_gaps(
        bucket_counts(trips_df, span, "day", DAY), span, "day", DAY
    )
    return daily_df.withColumn(DAY, F.to_date(DAY))


def filter_by_zones(df: DataFrame, zones: Iterable[int | str]) -> DataFrame:
    """Keep only the rows for the given zones."""
    zone_type = df.schema[ZONE].dataType
    return df.filter(
        F.col(ZONE).isin([F.lit(str(zone)).try_cast(zone_type) for zone in zones])
    )


def _require_aligned(span: Span, grain: str) -> None:
    hour = span.start.replace(minute=0, second=0, microsecond=0)
    bucket_starts = {
        "hour": hour,
        "day": hour.replace(hour=0),
        "month": hour.replace(day=1, hour=0),
    }
    if span.start != bucket_starts[grain]:
        raise ValueError(
            f"a panel by {grain} must start on a whole {grain}, got {span.start}"
        )
