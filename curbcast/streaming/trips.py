"""Streaming queries over trips. Each is returned as a writer that the caller can start with any trigger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import COUNT, HOUR, PICKUP_DATE, ZONE
from curbcast.functions.wallclock import date_overlaps_span, add_hours
from curbcast.operators.maintenance import increment_counts
from curbcast.operators.panel import bucket_counts
from curbcast.operators.trips import (
    filter_valid_events,
    normalize_events,
    filter_rejected_events,
)
from curbcast.session import cached
from curbcast.sources.layouts import with_month_partition
from curbcast.sources.tables import PartitionedTable
from curbcast.streaming.runner import append_to_path, append_to_table, for_each_batch
from curbcast.timeline import HOURS_PER_WEEK, Span


def ingest_trips(
    trips: DataFrame, span: Span, table: PartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Append valid trips to the trip table."""
    return append_to_table(
        normalize_events(filter_valid_events(trips, span)), table, checkpoint
    )


def quarantine_trips(
    trips: DataFrame, span: Span, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append invalid rows to the quarantine path with their rejection reason."""
    return append_to_path(filter_rejected_events(trips, span), path, checkpoint)


def update_hourly_counts(
    trips: DataFrame, span: Span, counts: PartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Add each batch to the stored hourly counts, rewriting only the affected month partitions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increment_counts(counts, bucket_counts(batch_df, span), f"batch-{batch_id}")

    return for_each_batch(trips, process_batch, checkpoint)


def monitor_errors(
    trips: DataFrame,
    span: Span,
    counts: PartitionedTable,
    errors: PartitionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Update hourly counts and recompute the weekly baseline's error for the zone-days each batch affects."""
    scored_span = span.widened(before=-HOURS_PER_WEEK)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(bucket_counts(batch_df, span)) as batch_counts:
            increment_counts(counts, batch_counts, f"batch-{batch_id}")
            # A trip affects the actual value on its own date and the baseline forecast a week later.
            dates = F.explode(
                F.array(F.to_date(HOUR), F.date_add(F.to_date(HOUR), 7))
            ).alias(PICKUP_DATE)
            zone_days = (
                batch_counts.select(ZONE, dates)
                .filter(date_overlaps_span(PICKUP_DATE, scored_span))
                .distinct()
            )
            months = counts.partitions_of(with_month_partition(zone_days, PICKUP_DATE))
            months |= {(month - timedelta(days=1)).replace(day=1) for month in months}
            daily_errors = compute_daily_baseline_errors(counts.read(months), zone_days)
            errors.upsert(
                with_month_partition(daily_errors, PICKUP_DATE),
                [ZONE, PICKUP_DATE],
                f"batch-{batch_id}",
            )

    return for_each_batch(trips, process_batch, checkpoint)


def compute_daily_baseline_errors(counts: DataFrame, zone_days: DataFrame) -> DataFrame:
    """Compute trip totals and the weekly seasonal naive baseline's absolute error and WAPE for ``zone_days``.

    Each count is the actual value for its own hour and the forecast for the same hour a week later.
    An hour with neither has zero error, so the sparse counts need no gap filling.
    """
    count, hour = F.col(COUNT), F.col(HOUR)
    contributions = F.array(
        F.struct(hour.alias(HOUR), count.alias("actual"), count.alias("miss")),
        F.struct(
            add_hours(hour, HOURS_PER_WEEK).alias(HOUR),
            F.lit(0).alias("actual"),
            (-count).alias("miss"),
        ),
    )
    hourly_errors = (
        counts.select(ZONE, F.inline(contributions))
        .withColumn(PICKUP_DATE, F.to_date(HOUR))
        .join(zone_days, [ZONE, PICKUP_DATE], "left_semi")
        .groupBy(ZONE, PICKUP_DATE, HOUR)
        .agg(F.sum("actual").alias("actual"), F.abs(F.sum("miss")).alias("miss"))
    )
    daily_errors = hourly_errors.groupBy(ZONE, PICKUP_DATE).agg(
        F.sum("actual").alias("trips"), F.sum("miss").alias("abs_error")
    )
    return daily_errors.withColumn("wape_naive", F.try_divide("abs_error", "trips"))
