"""Zones: their volumes, the volume floor, and their names and boroughs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import PICKUP, ZONE
from curbcast.functions.numeric import or_zero
from curbcast.functions.wallclock import in_span
from curbcast.operators.panel import cast_zone_to_string
from curbcast.operators.ranking import POSITION, rank_rows
from curbcast.operators.trips import filter_valid_events
from curbcast.timeline import Span

UNKNOWN_BOROUGH = "unknown"

# The trips in a month that make a zone busy: about ten an hour.
BUSY_ZONE_MIN_TRIPS = 7400


def get_distinct_zones(trips: DataFrame, span: Span) -> DataFrame:
    """The zones that have a trip in the span."""
    return cast_zone_to_string(filter_valid_events(trips, span).select(ZONE).distinct())


def compute_zone_volumes(trips: DataFrame, span: Span, **periods: Span) -> DataFrame:
    """Each zone's trips in each named period of the span; by default ``trips`` over all of it."""
    volumes = [
        F.count_if(in_span(PICKUP, period)).alias(name)
        for name, period in periods.items()
    ]
    per_zone = filter_valid_events(trips, span).groupBy(ZONE)
    return cast_zone_to_string(
        per_zone.agg(*(volumes or [F.count("*").alias("trips")]))
    )


def filter_zones_by_min_volume(volumes: DataFrame, floors: Sequence[int]) -> DataFrame:
    """For each floor, the zones with at least that many trips, numbered busiest first.

    A floor keeps the head of one and the same ranking, so zones are ranked only once.
    """
    ranked = rank_rows(
        volumes.filter(F.col("trips") >= min(floors)), F.desc("trips"), ZONE
    ).rows
    each_floor = F.explode(
        F.lit(sorted(set(floors), reverse=True)).cast("array<bigint>")
    )
    return ranked.select(each_floor.alias("min_trips"), ZONE, "trips", POSITION).filter(
        "trips >= min_trips"
    )


def audit_volume_thresholds(volumes: DataFrame, floors: Sequence[int]) -> DataFrame:
    """For each floor, how many zones and trips it keeps and drops."""

    def both_sides(floor: int):
        kept = F.col("trips") >= floor
        return F.struct(
            F.lit(floor).cast("long").alias("min_trips"),
            F.count_if(kept).alias("zones_kept"),
            F.count_if(~kept).alias("zones_dropped"),
            or_zero(F.sum(F.when(kept, F.col("trips")))).alias("trips_kept"),
            or_zero(F.sum(F.when(~kept, F.col("trips")))).alias("trips_dropped"),
        )

    return volumes.agg(F.array(*map(both_sides, floors)).alias("floors")).select(
        F.inline("floors")
    )


def join_zone_attributes(
    rows: DataFrame, lookup: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add ``attributes`` from one lookup row per zone, and ``in_lookup``. No row is added or lost.

    Among several rows of a zone, the first in the order of the attributes wins, nulls last. The
    lookup may be of any size, so the choice of join is left to its measured size.
    """
    nulls_last = [
        part
        for name in attributes
        for part in (F.col(name).isNull().alias(f"no_{name}"), name)
    ]
    chosen = (
        lookup.groupBy("zone_id")
        .agg(F.min(F.struct(*nulls_last)).alias("entry"))
        .select(F.col("zone_id").cast("string").alias(ZONE), "entry")
    )
    return rows.join(chosen, ZONE, "left").select(
        *rows.columns,
        *[F.col("entry")[name].alias(name) for name in attributes],
        F.col("entry").isNotNull().alias("in_lookup"),
    )


def with_borough(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add one lower-case ``borough`` per zone: the smallest spelling that is not blank, or ``unknown``."""
    boroughs = (
        lookup.groupBy("zone_id")
        .agg(F.min(F.nullif(F.lower(F.trim("borough")), F.lit(""))).alias("borough"))
        .select(F.col("zone_id").cast("string").alias(ZONE), "borough")
    )
    return rows.join(boroughs, ZONE, "left").fillna({"borough": UNKNOWN_BOROUGH})
