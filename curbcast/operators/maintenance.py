"""Table maintenance operations that rewrite only the affected partitions and are safe to rerun."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import COUNT, FILE_MONTH, HOUR, PICKUP_DATE, PREDICTION, ZONE
from curbcast.functions.wallclock import month_start
from curbcast.operators.quality import union_with_sign
from curbcast.sources.layouts import (
    MONTH,
    WEEK,
    with_month_partition,
    with_week_partition,
)
from curbcast.sources.tables import PartitionedTable, Partitions, is_in_dates


def backfill_dates(table: PartitionedTable, source_df: DataFrame) -> set[date | None]:
    """Overwrite each date partition whose row count differs from the source, and return those dates.

    Replacement rows come only from the source, so no staging is needed: a partition left incomplete
    by an interrupted backfill still has a mismatched count and is overwritten by the next run.
    """
    mismatches = (
        union_with_sign(source_df, table.read(), PICKUP_DATE)
        .groupBy(PICKUP_DATE)
        .agg(
            F.sum("sign").alias("surplus"),
            F.bool_or(F.col("sign") > 0).alias("in_source"),
        )
        .filter(F.col("surplus") != 0)
        .collect()
    )
    dates = {row[PICKUP_DATE] for row in mismatches}
    if dates:
        dates_to_drop = [row[PICKUP_DATE] for row in mismatches if not row["in_source"]]
        table.replace_partitions(
            source_df.filter(table.in_partitions(dates)), dates_to_drop
        )
    return dates


def reload_files(
    table: PartitionedTable,
    file_months: Partitions,
    new_df: DataFrame,
    pickup_months: Partitions | None = None,
) -> set[date | None]:
    """Replace the rows loaded from the given monthly files with ``new_df``, and return the rewritten dates.

    If the ``pickup_months`` of the existing rows are given, only those months are scanned to find them.
    """
    table.recover()
    existing_df = table.read()
    in_file_months = is_in_dates(F.col(FILE_MONTH), file_months)
    pruned_df = (
        existing_df
        if pickup_months is None
        else existing_df.filter(is_in_dates(month_start(PICKUP_DATE), pickup_months))
    )
    new_dates = table.partitions_of(new_df)
    old_dates = table.partitions_of(pruned_df.filter(in_file_months))
    dates = new_dates | old_dates
    retained_df = existing_df.filter(table.in_partitions(dates) & ~in_file_months)
    table.rewrite(retained_df.unionByName(new_df), emptied=old_dates - new_dates)
    return dates


def increment_counts(
    table: PartitionedTable, counts: DataFrame, change_id: str | None = None
) -> bool:
    """Add hourly counts to the stored totals, unless ``change_id`` has already been applied."""

    def sum_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(ZONE, HOUR, MONTH)
            .agg(F.sum(COUNT).alias(COUNT))
        )

    return table.merge(with_month_partition(counts), sum_counts, change_id)


def upsert_forecast_run(table: PartitionedTable, run_df: DataFrame) -> None:
    """Upsert a run's forecasts, keeping the most recently issued prediction for each zone and hour."""

    def keep_latest_forecast(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(ZONE, HOUR, WEEK)
            .agg(
                F.max("issued_at").alias("issued_at"),
                F.max_by(PREDICTION, "issued_at").alias(PREDICTION),
            )
        )

    table.merge(with_week_partition(run_df), keep_latest_forecast)
