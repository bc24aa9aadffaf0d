"""Helpers for reading file streams and running streaming queries over all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from curbcast.session import tuned
from curbcast.sources.tables import (
    SMALL_WRITE_PARALLELISM_CONFIG,
    PartitionedTable,
    materialize,
    read_table,
)

# Split a large backlog into batches of this size to limit reprocessing after a restart.
MAX_BATCH_BYTES = 256 * 2**30

# By default, Spark skips files a week older than the newest it has seen, which can affect files moved from staging.
UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files matching ``pattern`` with the given schema, regardless of file age."""
    parent_dir, name = pattern.rsplit("/", 1)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The braces turn any name into a glob, which unlike a plain path can also refer to a single file.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=UNLIMITED_FILE_AGE, **rate_limit)
        .parquet(f"{parent_dir}/{{{name}}}")
    )


def append_to_table(
    stream_df: DataFrame, table: PartitionedTable, checkpoint: str
) -> DataStreamWriter:
    """Append each row exactly once: readers see only the files committed to the sink's metadata log."""
    rebalanced = stream_df.hint("rebalance", table.partition)
    return append_to_path(rebalanced, table.path, checkpoint).partitionBy(
        table.partition
    )


def append_to_path(
    stream_df: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return stream_df.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", checkpoint
    )


def record_batch_row_counts(stream_df: DataFrame, metrics_dir: str) -> DataStreamWriter:
    """Record each batch's row count, which is available from the Parquet footers."""

    def write_row_count(batch_df: DataFrame, batch_id: int) -> None:
        materialize(batch_df.groupBy().count(), f"{metrics_dir}/rows/batch={batch_id}")

    return for_each_batch(
        stream_df.select(), write_row_count, f"{metrics_dir}/progress"
    )


def read_total_row_count(spark: SparkSession, metrics_dir: str) -> int:
    return (
        read_table(spark, f"{metrics_dir}/rows", "count bigint")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )


def catch_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Process all files that have landed since the last run, then stop."""
    queries = []
    try:
        with tuned(spark, SMALL_WRITE_PARALLELISM_CONFIG):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
