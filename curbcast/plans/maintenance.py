"""Table maintenance jobs for backfills, late-arriving files and new forecast runs.

The mirror backfill and the weekly forecast runs write to dedicated tables. The other jobs update the shared
trip, count, feature and forecast tables, and run an initial load only if a table is missing. With the same
``output_dir``, jobs are idempotent and a rerun resumes an interrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import (
    COUNT,
    FEATURES,
    FILE_MONTH,
    HOUR,
    PICKUP,
    PICKUP_DATE,
    ZONE,
)
from curbcast.models.baselines import repeat_last_week
from curbcast.operators.maintenance import backfill_dates, upsert_forecast_run
from curbcast.operators.metrics import accuracy_to_date
from curbcast.operators.refresh import (
    PREVIOUS_COUNT,
    load_refresh_history,
    read_refreshed_rows,
)
from curbcast.operators.trips import normalize_events, union_all
from curbcast.plans import serving, steps, upkeep
from curbcast.plans.steps import COUNTS_TABLE, FEATURE_TABLE, TRIP_TABLE
from curbcast.plans.upkeep import TripBatch
from curbcast.session import cached, checkpoint_to_shared_dir, new_scratch_path
from curbcast.sources import layouts
from curbcast.sources.inputs import MIRROR, MIRRORED_YEAR, read_trips, get_yearly_paths
from curbcast.sources.layouts import scan_hours, with_month_partition
from curbcast.sources.tables import materialize, read_table
from curbcast.sources.workspace import Workspace, open_workspace
from curbcast.timeline import (
    FULL_STUDY,
    HOURS_PER_WEEK,
    Span,
    Study,
    as_datetime,
    offset_month_start,
)

# The initial load covers the years before this one. Files from this year onward are ingested incrementally.
FIRST_OPEN_YEAR = 2026


def mirror_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = MIRRORED_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a trip table loaded from the mirror, overwriting only dates whose row counts differ from the source."""

    def normalize_with_origin(trips: DataFrame, origin: str) -> DataFrame:
        timestamped_trips = trips.filter(F.col(PICKUP).isNotNull())
        return normalize_events(
            timestamped_trips.withColumn("origin", F.lit(origin)), keep=["origin"]
        )

    workspace = open_workspace(spark, data_dir, output_dir)
    table = layouts.trip_table_with_source(spark, workspace.path("mirrored_trips"))
    mirror_trips = normalize_with_origin(MIRROR.read(spark, data_dir), "mirror")
    workspace.build(
        "mirrored_trips",
        workspace.fingerprint([MIRROR]),
        lambda _: table.replace(mirror_trips),
    )
    backfill_dates(
        table, normalize_with_origin(read_trips(spark, data_dir, [year]), "source")
    )
    return table.read().drop(PICKUP_DATE)


def monthly_file_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    file_months: Sequence[str | date],
    first_load: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reload monthly files, replacing their stored rows, and return before/after row counts per file and date.

    A missing table is initialized from ``first_load``, which defaults to all available trips.
    """

    def count_by_file_and_date(count_col: str) -> DataFrame:
        dated_trips = upkeep.read_loaded_trips(workspace).trips.filter(
            F.col(PICKUP_DATE).isNotNull()
        )
        return dated_trips.groupBy(FILE_MONTH, PICKUP_DATE).agg(
            F.count("*").alias(count_col)
        )

    workspace = open_workspace(spark, data_dir, output_dir)
    landed_batch = _init_trip_table(workspace, first_load)
    counts_before = checkpoint_to_shared_dir(count_by_file_and_date("rows_before"))
    for month in (as_datetime(month).date() for month in file_months):
        upkeep.update_trips(workspace, landed_batch.only([month]), again=[month])
    return counts_before.join(
        count_by_file_and_date("rows_after"), [FILE_MONTH, PICKUP_DATE], "right"
    ).fillna(0)


def refetched_file_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    file_month: str | date,
    span: Span = FULL_STUDY.span,
    region: str = FULL_STUDY.region,
    first_load: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a re-fetched monthly file to the trip, count and feature tables, and return the changed feature rows.

    Existing tables keep their span and region. Missing tables use the given ones and are initialized
    from ``first_load``, which defaults to all available trips.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    month = as_datetime(file_month).date()
    refetched_batch = _init_trip_table(workspace, first_load).only([month])
    counts_state = workspace.state(COUNTS_TABLE)
    features_state = workspace.state(FEATURE_TABLE)
    if features_state:
        span = upkeep.get_feature_span(workspace)
        region = features_state["region"]
    counts_span = Span.of(*counts_state["span"]) if counts_state else span
    if not (counts_state and features_state):
        trips = upkeep.read_loaded_trips(workspace)
        upkeep.update_counts(workspace, trips, counts_span)
        if not features_state:
            upkeep.update_features(workspace, trips, span, region)

    upkeep.update_trips(workspace, refetched_batch)
    trips = upkeep.read_loaded_trips(workspace)
    label = f"repair-{workspace.fingerprint([], refetched_batch.ledger.to_json())}"
    upkeep.update_counts(workspace, trips, counts_span)
    upkeep.validate_counts(workspace, trips, counts_span)
    upkeep.update_features(workspace, trips, span, region, label)

    table = steps.get_feature_table(workspace)
    repair_names = [
        name for name in load_refresh_history(table) if name.endswith(label)
    ]
    changed_rows = read_refreshed_rows(table, max(repair_names, default="none"))
    stored_features = table.read(
        table.partitions_of(with_month_partition(changed_rows))
    )
    return changed_rows.select(ZONE, HOUR, PREVIOUS_COUNT).join(
        stored_features.drop(table.partition), [ZONE, HOUR]
    )


def hourly_counts_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    first_open_year: int = FIRST_OPEN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge newly landed monthly files into the hourly counts table, one at a time.

    Late-arriving trips increment the counts of earlier hours, and already merged files are skipped.
    Returns the cumulative change to each zone-hour, relative to a snapshot taken before the first merge.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    table = steps.get_counts_table(workspace)
    if not workspace.state(COUNTS_TABLE):
        upkeep.update_counts(
            workspace, _load_closed_years(workspace, first_open_year), span
        )
    workspace.build(
        "counts_at_start",
        workspace.state(COUNTS_TABLE)["build_id"],
        partial(materialize, table.read()),
    )
    upkeep.update_counts(workspace, _load_all_trips(workspace), span)

    snapshot = read_table(spark, workspace.path("counts_at_start"), table.schema)
    snapshot = snapshot.select(ZONE, HOUR, F.col(COUNT).alias(PREVIOUS_COUNT))
    previous = F.col(PREVIOUS_COUNT)
    action = (
        F.when(previous.isNull(), "inserted")
        .when(F.col(COUNT) > previous, "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(snapshot, [ZONE, HOUR], "left")
        .select(ZONE, HOUR, previous, COUNT, action.alias("action"))
    )


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    region: str = FULL_STUDY.region,
    first_open_year: int = FIRST_OPEN_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the feature table with newly landed files and an extended span.

    Returns the rows that the latest refresh inserted or updated.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    if not workspace.state(FEATURE_TABLE):
        initial_span = Span(span.start, datetime(first_open_year, 1, 1))
        upkeep.update_features(
            workspace,
            _load_closed_years(workspace, first_open_year),
            initial_span,
            region,
        )
    upkeep.update_features(workspace, _load_all_trips(workspace), span, region)

    table = steps.get_feature_table(workspace)
    action = (
        F.when(F.col(PREVIOUS_COUNT).isNull(), "inserted")
        .otherwise("updated")
        .alias("action")
    )
    changed_rows = read_refreshed_rows(
        table, max(load_refresh_history(table), default="none")
    )
    return changed_rows.select(ZONE, HOUR, action, COUNT, *FEATURES)


def monthly_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str = serving.JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Update trips, features and forecasts for each month from the cutoff onward, and report accuracy to date by zone.

    Missing tables and a missing model are built from the files before the cutoff. Cycles never retrain the model.
    Earlier cycles reuse their stored metrics, while the last one also ingests files that have since changed.
    """
    workspace = open_workspace(spark, data_dir, output_dir or new_scratch_path(spark))
    landed_batch = upkeep.read_landed_trips(workspace)
    feature_table = steps.get_feature_table(workspace)

    def update_tables_until(end: datetime) -> Span:
        current_end = (
            upkeep.get_feature_span(workspace).end
            if workspace.state(FEATURE_TABLE)
            else end
        )
        span = Span(study.span.start, max(end, current_end))
        months_to_load = [
            month
            for month in landed_batch.ledger.file_months
            if as_datetime(month) < span.end
        ]
        upkeep.update_trips(workspace, landed_batch.only(months_to_load))
        upkeep.update_features(
            workspace, upkeep.read_loaded_trips(workspace), span, study.region
        )
        return span

    if not (workspace.state(FEATURE_TABLE) and workspace.models.find(model_name)):
        update_tables_until(study.cutoff)
    model = serving.joint_model(
        workspace, study, model_name, scan_hours(feature_table, study.learning)
    )

    def run_cycle(end: datetime) -> DataFrame:
        table_name = f"cycle_scores/model_name={model_name}/span_end={end.date()}"
        fingerprint = workspace.fingerprint([], model.folder, study.cutoff)
        if end == study.span.end or not workspace.holds(table_name, fingerprint):
            serving.update_forecasts(
                workspace,
                replace(study, span=update_tables_until(end)),
                model,
                model_name,
            )
            forecasts = scan_hours(
                serving.get_forecast_table(workspace, model_name),
                Span(study.cutoff, end),
            )
            metrics = accuracy_to_date(
                scan_hours(feature_table, study.history), forecasts
            )
            workspace.build(
                table_name, fingerprint, partial(materialize, metrics), reuse=False
            )
        return spark.read.parquet(workspace.path(table_name)).select(
            F.lit(end.date()).alias("span_end"), "*"
        )

    return union_all(
        run_cycle(min(offset_month_start(as_datetime(month)), study.span.end))
        for month in study.holdout.months
    )


def forecast_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    weeks_ahead: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert an overlapping forecast run for each holdout week, keeping the latest forecast per zone-hour."""
    workspace = open_workspace(spark, data_dir, output_dir)
    table = layouts.latest_forecast_table(spark, workspace.path("current_forecasts"))
    recent_panel = steps.load_current_panel(
        workspace, study.span, study.holdout.widened(before=HOURS_PER_WEEK)
    )
    with cached(recent_panel) as panel:
        for hours in range(0, study.holdout.hours, HOURS_PER_WEEK):
            upsert_forecast_run(
                table,
                repeat_last_week(
                    panel, study.cutoff + timedelta(hours=hours), weeks_ahead
                ),
            )
    return table.read().drop(table.partition)


def _init_trip_table(workspace: Workspace, first_load: DataFrame | None) -> TripBatch:
    """Create the trip table if it is missing, and return the trips in the data directory."""
    landed_batch = upkeep.read_landed_trips(workspace)
    if not workspace.state(TRIP_TABLE):
        upkeep.update_trips(
            workspace, landed_batch if first_load is None else TripBatch.of(first_load)
        )
    return landed_batch


def _load_closed_years(workspace: Workspace, first_open_year: int) -> TripBatch:
    years = get_yearly_paths(workspace.spark, workspace.data_dir)
    return upkeep.read_landed_trips(
        workspace, [year for year in years if year < first_open_year]
    )


def _load_all_trips(workspace: Workspace) -> TripBatch:
    """Return all landed trips. If the trip table exists, update it first and read from it."""
    if not workspace.state(TRIP_TABLE):
        return upkeep.read_landed_trips(workspace)
    upkeep.update_trips(workspace, upkeep.read_landed_trips(workspace))
    return upkeep.read_loaded_trips(workspace)
