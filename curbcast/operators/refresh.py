"""Incrementally refresh the stored feature table without rebuilding its history."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import COUNT, DAY, FEATURES, HISTORY_FEATURES, HOUR, ZONE
from curbcast.functions.numeric import or_zero
from curbcast.functions.wallclock import date_overlaps_span, add_hours, in_span
from curbcast.operators.features import (
    LOOKBACK_HOURS,
    add_date_features,
    add_history_features,
)
from curbcast.operators.panel import repartition_by_zone, build_time_spine
from curbcast.session import cached, checkpoint_to_shared_dir
from curbcast.sources import files
from curbcast.sources.layouts import scan_hours, with_month_partition
from curbcast.sources.tables import PartitionedTable, materialize, read_table
from curbcast.timeline import HOURS_PER_DAY, Span

PREVIOUS_COUNT = "previous_count"

LOOKBACK_DAYS = LOOKBACK_HOURS // HOURS_PER_DAY

# Commit marker, written to a refresh's directory once its changed rows are fully staged.
_REFRESH_METADATA_FILE = "_record.json"


@dataclass(frozen=True)
class Refresh:
    """A batch of zone-hour count deltas, after which the table must cover ``span`` instead of ``stored_span``."""

    name: str
    added: DataFrame
    stored_span: Span
    span: Span

    def __post_init__(self) -> None:
        if (
            self.span.start != self.stored_span.start
            or self.span.end < self.stored_span.end
        ):
            raise ValueError("a refresh can only move the end of the span forward")


def compute_count_deltas(
    expected_counts_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the expected count minus the stored count for each zone-hour where they differ."""
    negated_df = stored_df.filter(F.col(COUNT) > 0).select(
        ZONE, HOUR, (-F.col(COUNT)).alias(COUNT)
    )
    deltas_df = (
        expected_counts_df.unionByName(negated_df)
        .groupBy(ZONE, HOUR)
        .agg(F.sum(COUNT).alias(COUNT))
    )
    return deltas_df.filter(F.col(COUNT) != 0)


def refresh_features(
    table: PartitionedTable, refresh: Refresh, holidays_df: DataFrame, region: str
) -> DataFrame:
    """Upsert the rows that a refresh adds or changes, and return them as ``read_refreshed_rows`` does.

    The changed rows are staged with their final values before the table is modified. A resumed or
    repeated refresh reuses them, so no trip is double-counted. A no-op refresh is not recorded.
    """
    if refresh.name not in load_refresh_history(table):
        refresh_path = _get_refresh_path(table, refresh.name)
        with cached(refresh.added) as deltas_df, cached(
            _get_days_to_load(table, refresh, deltas_df)
        ) as days_df:
            if refresh.span == refresh.stored_span and deltas_df.isEmpty():
                return read_refreshed_rows(table, refresh.name).limit(0)
            changes_df = add_date_features(
                _compute_changed_rows(table, days_df, deltas_df, refresh.span),
                holidays_df,
                refresh.span,
                region,
            )
            staged_df = materialize(
                with_month_partition(
                    changes_df.select(ZONE, HOUR, COUNT, *FEATURES, PREVIOUS_COUNT)
                ),
                refresh_path,
            )
        files.write_json_atomic(
            table.spark,
            f"{refresh_path}/{_REFRESH_METADATA_FILE}",
            {"name": refresh.name, "span": refresh.span.bounds},
        )

        # Append to insert-only month partitions to avoid rewriting their files; a new zone inserts into every month.
        in_updated_partition = table.in_partitions(
            table.partitions_of(staged_df.filter(F.col(PREVIOUS_COUNT).isNotNull()))
        )
        table.append(staged_df.filter(~in_updated_partition).drop(PREVIOUS_COUNT))
        _apply_refresh(table, staged_df.filter(in_updated_partition), refresh.name)
    return read_refreshed_rows(table, refresh.name)


def load_refresh_history(table: PartitionedTable) -> dict[str, Span]:
    """Complete any interrupted refresh, then return the span after each refresh, ordered by name."""
    paths = files.glob_paths(
        table.spark, f"{_get_refresh_path(table, '*')}/{_REFRESH_METADATA_FILE}"
    )
    records = [files.read_json(table.spark, path) for path in paths]
    for refresh_name in (record["name"] for record in records):
        if not table.has_applied(refresh_name):
            _apply_refresh(
                table,
                with_month_partition(read_refreshed_rows(table, refresh_name)),
                refresh_name,
            )
    return {record["name"]: Span.of(*record["span"]) for record in records}


def read_refreshed_rows(table: PartitionedTable, refresh_name: str) -> DataFrame:
    """Read the rows that a refresh changed, with their ``previous_count`` (null for inserts)."""
    staged_df = read_table(
        table.spark,
        _get_refresh_path(table, refresh_name),
        f"{table.schema}, {PREVIOUS_COUNT} bigint",
    )
    return staged_df.select(ZONE, HOUR, PREVIOUS_COUNT, COUNT, *FEATURES)


def is_count_decreased() -> Column:
    """Return whether a refreshed row's count decreased, which can happen when a file is replaced."""
    return F.col(COUNT) < F.col(PREVIOUS_COUNT)


def _apply_refresh(
    table: PartitionedTable, updates_df: DataFrame, refresh_name: str
) -> None:
    """Upsert rows of the named refresh. Zones left without any trips are deleted, matching a full rebuild."""
    staged_df = read_refreshed_rows(table, refresh_name)
    updates_df = updates_df.drop(PREVIOUS_COUNT)
    decreased_zones_df = staged_df.filter(is_count_decreased()).select(ZONE).distinct()
    if not decreased_zones_df.isEmpty():
        merged_df = (
            table.read()
            .join(updates_df, [ZONE, HOUR], "left_anti")
            .unionByName(updates_df)
        )
        empty_zones_df = checkpoint_to_shared_dir(
            decreased_zones_df.join(
                merged_df.filter(F.col(COUNT) > 0), ZONE, "left_anti"
            )
        )
        if not empty_zones_df.isEmpty():
            table.rewrite(
                merged_df.join(empty_zones_df, ZONE, "left_anti"),
                table.partitions_of(table.read()),
                refresh_name,
            )
            return
    table.upsert(updates_df, [ZONE, HOUR], refresh_name)


def _get_refresh_path(table: PartitionedTable, refresh_name: str) -> str:
    return f"{table.path}/_refreshes/{refresh_name}"


def _get_days_to_load(
    table: PartitionedTable, refresh: Refresh, deltas_df: DataFrame
) -> DataFrame:
    """Return the zone-days that may change (``is_affected``), plus the one-week lookback their features need."""
    span = refresh.span
    existing_zones_df = scan_hours(
        table, Span.ending(refresh.stored_span.end, 1)
    ).select(ZONE)
    new_zones_df = (
        deltas_df.select(ZONE).distinct().join(existing_zones_df, ZONE, "left_anti")
    )
    delta_days_df = deltas_df.select(ZONE, F.to_date(HOUR).alias("first")).distinct()
    date_ranges_df = (
        delta_days_df.withColumns(
            {"last": F.date_add("first", LOOKBACK_DAYS), "is_new_zone": F.lit(False)}
        )
        .union(
            existing_zones_df.select(
                ZONE,
                F.lit(refresh.stored_span.end.date()),
                F.lit(span.last_date),
                F.lit(False),
            )
        )
        .union(
            new_zones_df.select(
                ZONE, F.lit(span.first_date), F.lit(span.last_date), F.lit(True)
            )
        )
    )
    return (
        repartition_by_zone(date_ranges_df)
        .withColumn(
            DAY, F.explode(F.sequence(F.date_sub("first", LOOKBACK_DAYS), "last"))
        )
        .filter(date_overlaps_span(DAY, span))
        .groupBy(ZONE, DAY)
        .agg(
            F.bool_or(F.col(DAY) >= F.col("first")).alias("is_affected"),
            F.bool_or("is_new_zone").alias("is_new_zone"),
        )
    )


def _compute_changed_rows(
    table: PartitionedTable, days_df: DataFrame, deltas_df: DataFrame, span: Span
) -> DataFrame:
    """Recompute the history features of the affected days and keep the rows that differ."""
    compare_cols = (COUNT, *HISTORY_FEATURES)
    day_start = F.col(DAY).cast("timestamp_ntz")
    hours_df = days_df.select(
        ZONE,
        "is_affected",
        F.explode(
            build_time_spine(day_start, add_hours(day_start, HOURS_PER_DAY))
        ).alias(HOUR),
    ).filter(in_span(HOUR, span))
    stored_df = table.read(
        table.partitions_of(
            with_month_partition(days_df.filter(~F.col("is_new_zone")), DAY)
        )
    )
    updated_counts_df = (
        hours_df.join(
            stored_df.select(ZONE, HOUR, F.struct(*compare_cols).alias("stored")),
            [ZONE, HOUR],
            "left",
        )
        .join(deltas_df, [ZONE, HOUR], "left")
        .withColumn(COUNT, or_zero(COUNT) + or_zero(F.col("stored")[COUNT]))
    )
    has_changed = reduce(
        or_, [~F.col(name).eqNullSafe(F.col("stored")[name]) for name in compare_cols]
    )
    return (
        add_history_features(repartition_by_zone(updated_counts_df))
        .filter(F.col("is_affected") & has_changed)
        .withColumn(PREVIOUS_COUNT, F.col("stored")[COUNT])
    )
