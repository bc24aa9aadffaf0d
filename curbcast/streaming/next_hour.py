"""Per-zone lag and rolling-mean features for the next hour, updated from the trip stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbcast.columns import COUNT, HOUR, LAGS, PICKUP, ROLLING_MEANS, ZONE
from curbcast.functions.wallclock import bucket_start, timestamp_lit, add_hours, in_span
from curbcast.operators.features import LOOKBACK_HOURS
from curbcast.operators.panel import cast_zone_to_string
from curbcast.operators.trips import filter_valid_events
from curbcast.sources.tables import materialize, read_table
from curbcast.streaming.runner import for_each_batch
from curbcast.timeline import ONE_HOUR, Span

NEXT_HOUR_SCHEMA = ", ".join(
    [
        f"{ZONE} string, next_hour timestamp_ntz",
        *[f"{name} bigint" for name in LAGS],
        *[f"{name} double" for name in ROLLING_MEANS],
        "last_pickup timestamp_ntz",
    ]
)


def track_next_hour(
    trips: DataFrame, span: Span, history_path: str, features_path: str, checkpoint: str
) -> DataStreamWriter:
    """After each batch, publish one feature row per zone for the hour after the latest pickup across all zones.

    The history is double-buffered: each batch reads one directory and overwrites the other, so a
    replayed batch starts from the same history as its first attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_zone_hour = filter_valid_events(batch_df, span).groupBy(
            ZONE, bucket_start(PICKUP).alias(HOUR)
        )
        counts = cast_zone_to_string(
            by_zone_hour.agg(
                F.count("*").alias(COUNT), F.max(PICKUP).alias("last_pickup")
            )
        )
        if batch_id > 0:
            previous_path = f"{history_path}/{(batch_id - 1) % 2}"
            counts = counts.unionByName(
                read_table(batch_df.sparkSession, previous_path, counts.schema)
            )
        history = materialize(
            aggregate_latest_week(counts), f"{history_path}/{batch_id % 2}"
        )
        latest_hour = history.agg(F.max(HOUR)).first()[0]
        if latest_hour is not None:
            materialize(
                compute_features_for_hour(history, latest_hour + ONE_HOUR, span),
                features_path,
            )

    return for_each_batch(trips, process_batch, checkpoint)


def aggregate_latest_week(counts: DataFrame) -> DataFrame:
    """Sum counts by zone and hour, keeping the 168 hours up to each zone's latest hour.

    The forecast hour only moves forward, so older hours are never needed again.
    """
    retention_cutoff = add_hours(
        F.max(HOUR).over(Window.partitionBy(ZONE)), -LOOKBACK_HOURS
    )
    recent_counts = counts.withColumn("horizon", retention_cutoff).filter(
        F.col(HOUR) > F.col("horizon")
    )
    return recent_counts.groupBy(ZONE, HOUR).agg(
        F.sum(COUNT).alias(COUNT), F.max("last_pickup").alias("last_pickup")
    )


def compute_features_for_hour(
    history: DataFrame, next_hour: datetime, span: Span
) -> DataFrame:
    """Compute per-zone lags and rolling means for one hour from sparse counts, excluding hours before the span."""

    def sum_trips(period: Span) -> Column:
        return F.sum(F.when(in_span(HOUR, period), F.col(COUNT)).otherwise(0))

    lag_spans = {
        name: Span.starting(next_hour - hours * ONE_HOUR, 1)
        for name, hours in LAGS.items()
    }
    rolling_spans = {
        name: Span.ending(next_hour, hours).clipped(span)
        for name, hours in ROLLING_MEANS.items()
    }
    return history.groupBy(ZONE).agg(
        timestamp_lit(next_hour).alias("next_hour"),
        *[
            F.when(F.lit(period.start >= span.start), sum_trips(period)).alias(name)
            for name, period in lag_spans.items()
        ],
        *[
            (sum_trips(period) / period.hours).alias(name)
            for name, period in rolling_spans.items()
        ],
        F.max("last_pickup").alias("last_pickup"),
    )
