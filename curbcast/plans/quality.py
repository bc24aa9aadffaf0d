"""Data quality reports for the raw feed and its mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import ALL, ZONE
from curbcast.operators import quality
from curbcast.operators.panel import build_daily_panel
from curbcast.operators.zones import BUSY_ZONE_MIN_TRIPS
from curbcast.plans import steps
from curbcast.sources.inputs import MIRROR, MIRRORED_YEAR, read_trips, read_yearly_trips
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import FULL_STUDY, Span


def monthly_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Count trips per month from the span's start onward, to detect gaps and out-of-range dates after a load."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return quality.monthly_coverage(steps.load_current_trips(workspace), span)


def stored_load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    span: Span = FULL_STUDY.span,
    floor: int = BUSY_ZONE_MIN_TRIPS,
) -> DataFrame:
    """Audit a load by month using the trip and feature tables in ``output_dir``, even if they are stale."""
    workspace = open_workspace(spark, data_dir, output_dir)
    if not workspace.state(steps.TRIP_TABLE):
        raise FileNotFoundError(f"no trip table to audit in {output_dir}")
    stored_dfs = (
        steps.get_trip_table(workspace).read(),
        steps.get_feature_table(workspace).read(),
    )
    return quality.audit_load(
        read_trips(spark, data_dir), *stored_dfs, span.start, floor
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each column's type, presence and null count change from year to year."""
    return quality.detect_schema_drift(read_yearly_trips(spark, data_dir))


def late_row_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report how many trips in each monthly file belong to other months, and how many zone-hours they affect."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return quality.count_late_rows(steps.load_current_trips(workspace))


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates per monthly file. Trips have no ID, so this is the only way to detect a double load."""
    return quality.count_duplicate_rows(read_yearly_trips(spark, data_dir))


def timeline_holes(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Find runs of days with almost no trips citywide, which gap-filling would turn into false zeros.

    All zones form a single time series. The aggregation runs in parallel and leaves only one row per date.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    citywide_trips = steps.load_current_trips(workspace).withColumn(ZONE, F.lit(ALL))
    return quality.find_low_volume_runs(build_daily_panel(citywide_trips, span)).drop(
        ZONE
    )


def zone_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect zone outages, openings and closures as low-volume runs that are improbably long for the zone's rate."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return quality.find_anomalous_low_volume_runs(
        build_daily_panel(steps.load_current_trips(workspace, span), span)
    )


def mirror_reconciliation(
    spark: SparkSession, data_dir: str, *, year: int = MIRRORED_YEAR
) -> DataFrame:
    """Reconcile the mirror against the source of record, counting missing and extra trips per date."""
    return quality.reconcile_mirror(
        read_trips(spark, data_dir, [year]), MIRROR.read(spark, data_dir)
    )


def mirror_lag_damage(
    spark: SparkSession, data_dir: str, *, year: int = MIRRORED_YEAR
) -> DataFrame:
    """Measure how errors in the mirror propagate to labels, weekly lags and rolling means."""
    span = Span.of(f"{year}-01-01", f"{year + 1}-01-01")
    return quality.measure_mirror_lag_errors(
        read_trips(spark, data_dir, [year]), MIRROR.read(spark, data_dir), span
    )
