"""Jobs that ingest downloaded files into the trip table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import FILE_MONTH, FILE_YEAR, PICKUP, ZONE
from curbcast.operators.quality import audit_landing_files, months_to_fetch
from curbcast.operators.trips import (
    VALID,
    filter_valid_events,
    normalize_events,
    filter_rejected_events,
    union_all,
    union_with_type_widening,
)
from curbcast.plans import steps
from curbcast.session import run_concurrently
from curbcast.sources import files, inputs
from curbcast.sources.inputs import (
    RAW_PICKUP,
    RAW_ZONE,
    rename_trip_columns,
    read_yearly_trips,
)
from curbcast.sources.layouts import scan_time_range
from curbcast.sources.tables import materialize, require_equal
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import FULL_STUDY, TRIAL_STUDY, Span


def landing_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Check for missing or partial monthly files, and materialize the list of months to download again.

    Audits the current contents of ``landing_dir`` if provided, otherwise the recorded file listings.
    """
    listings = (
        inputs.list_downloads(spark, landing_dir)
        if landing_dir
        else inputs.LISTINGS.read(spark, data_dir)
    )
    audit = audit_landing_files(listings, span, inputs.MONTHLY_FILE_NAME)
    materialize(
        months_to_fetch(audit),
        open_workspace(spark, data_dir, output_dir).path("months_to_fetch"),
    )
    return audit


def raw_yearly_load(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Collection[int] | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each year unchanged into its own raw table, and return summary statistics for the stored tables.

    Reads the monthly downloads in ``landing_dir`` if provided, otherwise the yearly tables in
    ``data_dir``. Writes to the ``raw`` directory, which other jobs can use as their ``data_dir``.
    Pass ``years`` to reload only those years and leave the others untouched.
    """
    raw_dir = open_workspace(spark, data_dir, output_dir).path("raw")
    sources = (
        inputs.read_downloads(spark, landing_dir)
        if landing_dir
        else read_yearly_trips(spark, data_dir)
    )
    if not landing_dir and files.glob_paths(spark, raw_dir) == files.glob_paths(
        spark, str(data_dir)
    ):
        raise ValueError(
            f"the raw tables would overwrite their own source in {raw_dir}"
        )

    run_concurrently(
        spark,
        lambda year: materialize(sources[year], f"{raw_dir}/trips_{year}.parquet"),
        years or sources,
    )
    return union_all(
        raw_trips.groupBy(F.lit(year).cast("long").alias(FILE_YEAR), FILE_MONTH).agg(
            F.count("*").alias("n_rows"),
            F.count(RAW_PICKUP).alias("n_with_time"),
            F.count(RAW_ZONE).alias("n_with_zone"),
            F.count("passenger_count").alias("n_with_passengers"),
            F.lit(len(raw_trips.columns)).cast("long").alias("n_columns"),
            F.lit(raw_trips.select("passenger_count").dtypes[0][1]).alias(
                "passenger_type"
            ),
        )
        for year, raw_trips in read_yearly_trips(spark, raw_dir).items()
    )


def declared_schema_scan(
    spark: SparkSession, data_dir: str, *, table: str = "external_trips"
) -> DataFrame:
    """Read all years in place as one external table whose schema contains only pickup time and zone."""
    return inputs.define_external_table(
        spark, table, inputs.TRIPS.path(data_dir), inputs.TRIPS.schema
    )


def raw_union_widened(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union all years into one table, widening types and keeping added columns to handle schema drift."""
    path = open_workspace(spark, data_dir, output_dir).path("raw_widened")
    return materialize(
        union_with_type_widening(read_yearly_trips(spark, data_dir)), path, [FILE_YEAR]
    )


def trip_table_build(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the date-partitioned trip table from the yearly tables, and verify that no rows were lost."""
    return steps.materialize_trips(
        open_workspace(spark, data_dir, output_dir), reuse=False
    ).drop(FILE_MONTH)


def trip_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = TRIAL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Read a time range from the trip table, using partition pruning to scan only overlapping dates.

    The table is built first if it is missing or stale.
    """
    trips = steps.materialize_trips(open_workspace(spark, data_dir, output_dir))
    return filter_valid_events(scan_time_range(trips, span), span).select(PICKUP, ZONE)


def trip_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid trips, quarantine rejected rows with all columns, and count rows by file and validation status."""
    workspace = open_workspace(spark, data_dir, output_dir)
    raw_trips = rename_trip_columns(
        union_with_type_widening(read_yearly_trips(spark, data_dir))
    )
    normalized_trips = normalize_events(
        filter_valid_events(raw_trips, span), keep=[FILE_MONTH]
    )
    valid = materialize(normalized_trips, workspace.path("valid_trips"))
    rejected = materialize(
        filter_rejected_events(raw_trips, span), workspace.path("quarantine")
    )
    statuses = valid.select(FILE_MONTH, F.lit(VALID).alias("verdict")).union(
        rejected.select(FILE_MONTH, "verdict")
    )
    require_equal("valid plus quarantined rows", statuses.count(), raw_trips.count())

    status_counts = statuses.groupBy(FILE_MONTH, "verdict").agg(
        F.count("*").alias("n_rows")
    )
    return status_counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(FILE_MONTH))
    )
