"""Streaming queries that respond to typical-demand requests and score feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from curbcast.columns import HOUR, ZONE
from curbcast.functions.numeric import or_zero
from curbcast.models.joint import JointModel, forecast_rows
from curbcast.operators.climatology import lookup_climatology
from curbcast.session import cached
from curbcast.sources.tables import PartitionedTable, read_table
from curbcast.streaming.runner import for_each_batch

# Zero-based version of a zone-hour in the change feed. Late trips revise rows that were already written.
REVISION = "revision"


def serve_requests(
    requests: DataFrame,
    profile: DataFrame,
    responses: PartitionedTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Append exactly one response per request, even with late or duplicate deliveries.

    A redelivered request keeps its timestamp, so deduplication only needs to read the response partitions
    for the batch's dates. The same check ensures that a replayed batch appends only the missing responses.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn(
                responses.partition, F.to_date("requested_at")
            ).distinct()
        ) as unique_requests:
            existing_responses = responses.read(
                responses.partitions_of(unique_requests)
            )
            results = lookup_climatology(
                profile,
                unique_requests.join(existing_responses, "request_id", "left_anti"),
                "left",
            )
            responses.append(
                results.select(
                    "request_id",
                    F.when(F.col("n_obs").isNull(), "no_match")
                    .otherwise("ok")
                    .alias("status"),
                    "avg_pickups",
                    or_zero("n_obs").alias("n_obs"),
                    responses.partition,
                )
            )

    return for_each_batch(requests, process_batch, checkpoint)


def append_to_change_feed(features: DataFrame, feed_path: str) -> StructType:
    """Append rows that are new or differ from their zone-hour's latest revision, and return the feed's schema."""
    schema = features.withColumn(REVISION, F.lit(0)).schema
    feed = read_table(features.sparkSession, feed_path, schema)
    latest = _get_latest_revisions(feed).select(
        ZONE, HOUR, REVISION, F.struct(*features.columns).alias("last")
    )
    changed = features.join(latest, [ZONE, HOUR], "left").filter(
        ~F.struct(*features.columns).eqNullSafe(F.col("last"))
    )
    new_revisions = changed.select(
        *features.columns, or_zero(F.col(REVISION) + 1).alias(REVISION)
    )
    new_revisions.hint("rebalance").write.mode("append").parquet(feed_path)
    return schema


def score_features(
    features: DataFrame, model: JointModel, forecasts: PartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Score incoming feature rows and upsert the predictions into the forecast table by zone and hour."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only a correction can supersede a row, and Parquet statistics let this check skip files with no corrections.
        latest = (
            batch_df
            if batch_df.filter(F.col(REVISION) > 0).isEmpty()
            else _get_latest_revisions(batch_df)
        )
        forecasts.upsert(
            forecast_rows(model, latest), [ZONE, HOUR], f"batch-{batch_id}"
        )

    return for_each_batch(features, process_batch, checkpoint)


def _get_latest_revisions(feed: DataFrame) -> DataFrame:
    max_revision = F.max(REVISION).over(Window.partitionBy(ZONE, HOUR))
    return (
        feed.withColumn("newest", max_revision)
        .filter(F.col(REVISION) == F.col("newest"))
        .drop("newest")
    )
