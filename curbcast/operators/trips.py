"""Normalize and validate raw events into trips, each with one pickup time and one zone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from curbcast.columns import FILE_YEAR, PICKUP, PICKUP_DATE, ZONE
from curbcast.functions.wallclock import timestamp_lit, in_span
from curbcast.timeline import Span

VALID = "valid"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def normalize_events(
    events_df: DataFrame,
    time_col: str = PICKUP,
    key_col: str = ZONE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert events to the trip schema: pickup time, zone as a string, the ``keep`` columns and pickup date."""
    key = F.col(key_col)
    if isinstance(events_df.select(key).schema[0].dataType, FractionalType):
        # A year that stores zones as floats would otherwise turn zone 237 into a second zone, "237.0".
        key = F.nanvl(key, F.lit(None)).cast("long")
    trips_df = events_df.select(
        F.col(time_col).cast("timestamp_ntz").alias(PICKUP),
        key.cast("string").alias(ZONE),
        *keep,
    )
    return trips_df.withColumn(PICKUP_DATE, F.to_date(PICKUP))


def union_sources(
    dfs: Iterable[DataFrame], time_col: str, key_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize sources with different schemas and union them into one trip table."""
    return union_all(normalize_events(df, time_col, key_col, keep) for df in dfs)


def union_with_type_widening(dfs_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Union all years, keeping every column and widening each to its narrowest common type."""
    labelled_dfs = (
        df.select(
            F.lit(year).cast("long").alias(FILE_YEAR),
            *[df[name].alias(name.lower()) for name in df.columns],
        )
        for year, df in dfs_by_year.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def filter_valid_events(trips_df: DataFrame, span: Span) -> DataFrame:
    """Keep the trips that are valid for forecasting: inside the span and with a non-null zone."""
    return trips_df.filter(in_span(PICKUP, span) & F.col(ZONE).isNotNull())


def get_validation_status(span: Span) -> Column:
    """Return the first rejection reason that applies to a trip, or ``valid``."""
    pickup = F.col(PICKUP)
    return (
        F.when(pickup.isNull(), "no_time")
        .when(pickup < timestamp_lit(span.start), "before_span")
        .when(pickup >= timestamp_lit(span.end), "after_span")
        .when(F.col(ZONE).isNull(), "no_zone")
        .otherwise(VALID)
    )


def filter_rejected_events(trips_df: DataFrame, span: Span) -> DataFrame:
    """Return the rows that ``filter_valid_events`` drops, with the rejection reason in ``verdict``."""
    return trips_df.withColumn("verdict", get_validation_status(span)).filter(
        F.col("verdict") != VALID
    )
