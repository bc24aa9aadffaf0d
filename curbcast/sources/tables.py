"""Parquet tables that support full overwrites and partition-level updates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbcast.session import cached, tuned
from curbcast.sources import files

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitioned write cost scales with file count, not bytes, so stop AQE from coalescing small writes into one task.
SMALL_WRITE_PARALLELISM_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

Partitions = Collection[date | None]


class IntegrityError(RuntimeError):
    """Raised when a stored table is inconsistent with its source."""


def require_equal(description: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise IntegrityError(f"{description}: found {actual}, expected {expected}")


def is_in_dates(date_col: Column, dates: Partitions) -> Column:
    """Return whether ``date_col`` is in ``dates``, where None matches a null date. The result is never null."""
    is_match = date_col.isin([value for value in dates if value is not None])
    return (
        is_match | date_col.isNull()
        if None in dates
        else is_match & date_col.isNotNull()
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with its columns in schema order. Return an empty DataFrame if the path does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return spark.range(0).select(
            *[
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in struct_type
            ]
        )
    # By default, Spark launches one listing task per partition directory.
    listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
    with tuned(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def materialize(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table at ``path`` without a shuffle, then read it back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by)
    )
    return read_table(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by one date column.

    Spark swaps partitions one at a time, so a failure mid-commit can lose a partition. Changes
    derived from the table itself are therefore fully staged first, and the next writer completes
    any pending change before doing anything else. A change with an ID is applied at most once.
    Batch writes sort the rows in each file by ``sorted_by``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    sorted_by: tuple[str, ...] = ()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        rows = read_table(self.spark, self.path, self.schema)
        return (
            rows if partitions is None else rows.filter(self.in_partitions(partitions))
        )

    def in_partitions(self, partitions: Partitions) -> Column:
        return is_in_dates(F.col(self.partition), partitions)

    def partitions_of(self, rows: DataFrame) -> set[date | None]:
        """Collect the distinct partition values in ``rows`` (at most one per calendar date)."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table, clearing its change log, then read it back."""
        self._write(rows, "overwrite", "static")
        return self.read()

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append", "static")

    def replace_partitions(self, rows: DataFrame, emptied: Partitions = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate those in ``emptied``."""
        self._write(rows, "overwrite", "dynamic")
        for value in emptied:
            partition_dir = f"{self.path}/{self.partition}={value or NULL_PARTITION}"
            rows.drop(self.partition).filter(F.lit(False)).write.mode(
                "overwrite"
            ).parquet(partition_dir)

    def has_applied(self, change_id: str) -> bool:
        self.recover()
        return files.exists(self.spark, self._record(change_id))

    def rewrite(
        self, rows: DataFrame, emptied: Partitions = (), change_id: str | None = None
    ) -> None:
        """Overwrite partitions with rows that may be derived from them. Call ``recover`` before reading.

        ``emptied`` lists the partitions to truncate if ``rows`` has no data for them.
        """
        staged = materialize(rows, self._staged_rows)
        empty_partitions = set(emptied) - self.partitions_of(staged) if emptied else ()
        change = {
            "id": change_id or uuid.uuid4().hex,
            "emptied": [day and str(day) for day in empty_partitions],
        }
        files.write_json_atomic(self.spark, self._pending, change)
        self.recover()

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> bool:
        """Rewrite the partitions present in ``changes`` with ``merge_fn(existing, changes)``.

        Return False and skip the merge if ``change_id`` has already been applied.
        """
        change_id = change_id or uuid.uuid4().hex
        if self.has_applied(change_id):
            return False
        with cached(changes):
            self.rewrite(
                merge_fn(self.read(self.partitions_of(changes)), changes),
                change_id=change_id,
            )
        return True

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], change_id: str | None = None
    ) -> bool:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        return self.merge(
            rows,
            lambda existing, updates: existing.join(
                updates, list(keys), "left_anti"
            ).unionByName(updates),
            change_id,
        )

    def recover(self) -> None:
        """Commit the pending staged change, if there is one."""
        if not files.exists(self.spark, self._pending):
            return
        change = files.read_json(self.spark, self._pending)
        empty_partitions = [
            day and date.fromisoformat(day) for day in change["emptied"]
        ]
        self.replace_partitions(
            read_table(self.spark, self._staged_rows, self.schema), empty_partitions
        )
        files.rename(self.spark, self._pending, self._record(change["id"]))

    def _write(self, rows: DataFrame, mode: str, overwrite_mode: str) -> None:
        # Rebalancing compacts each date into a few files and splits skewed dates across tasks.
        rebalanced = rows.hint("rebalance", self.partition).sortWithinPartitions(
            self.partition, *self.sorted_by
        )
        writer = rebalanced.write.partitionBy(self.partition)
        # With the default attempt ID, the commit would also publish files left behind by a killed write.
        writer.option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
        with tuned(rows.sparkSession, SMALL_WRITE_PARALLELISM_CONFIG):
            writer.mode(mode).option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path
            )

    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_changes/staged"

    @property
    def _pending(self) -> str:
        return f"{self.path}/_changes/pending.json"

    def _record(self, change_id: str) -> str:
        return f"{self.path}/_changes/applied-{change_id}.json"
