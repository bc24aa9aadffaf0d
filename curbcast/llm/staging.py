"""Staging tables, size-based join hints and global running totals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.corpus import array_lit, unique_column_name
from curbcast.session import new_scratch_path, get_task_count, tuned

# About 50 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000

# Shuffle files are never read again once a step's result is materialized, so they can be cleaned up.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# By default Parquet buffers 100 rows before its first page size check, and some rows are several megabytes.
WRITE_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "2"}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, where it survives executor loss, and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with tuned(spark, RELEASE_SHUFFLES):
        df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_join_hint(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, otherwise a sort-merge join. Assumes narrow rows."""
    can_broadcast = (df.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
    return df.hint("broadcast" if can_broadcast else "merge")


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive cumulative sum of ``value_col`` over a global ordering.

    Rows are range-partitioned and summed within each partition, so no task holds the whole dataset, and only
    one total per partition is collected. Partitions are materialized because their sampled bounds could change on recomputation.
    """
    partition_col = unique_column_name(df, "range")
    n_partitions = get_task_count(df.sparkSession)
    partitioned = stored(
        df.repartitionByRange(n_partitions, *order).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    partition_totals = dict(
        partitioned.groupBy(partition_col).agg(F.sum(value_col)).collect()
    )
    offsets = array_lit(
        list(
            accumulate(
                (partition_totals.get(i, 0) for i in range(n_partitions)), initial=0
            )
        ),
        "bigint",
    )
    cumulative_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = offsets[F.col(partition_col)] + F.sum(value_col).over(
        cumulative_window
    )
    return (
        partitioned.repartitionById(n_partitions, partition_col)
        .withColumn(name, running_total)
        .drop(partition_col)
    )
