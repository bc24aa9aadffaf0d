"""Build and load the tables shared across jobs: trips, hourly counts, features and the demand profile.

A job that produces one of these tables always rebuilds it. A job that only consumes the data reads the
furthest downstream table that is up to date, falling back to the raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from curbcast.columns import COUNT, FILE_MONTH, HOUR, PICKUP, ZONE
from curbcast.functions.accuracy import total_trips
from curbcast.functions.wallclock import bucket_start
from curbcast.operators.climatology import build_climatology
from curbcast.operators.features import (
    LOOKBACK_HOURS,
    build_features,
    build_panel_features,
)
from curbcast.operators.panel import (
    bucket_counts,
    build_hourly_panel,
    build_panel_from_counts,
    repartition_by_zone,
)
from curbcast.operators.trips import filter_valid_events, union_sources
from curbcast.operators.zones import get_distinct_zones
from curbcast.session import WINDOW_BUFFER_CONFIG, new_scratch_path, tuned
from curbcast.sources import layouts
from curbcast.sources.inputs import (
    HOLIDAYS,
    RAW_PICKUP,
    RAW_ZONE,
    TRIPS,
    read_trips,
    read_yearly_trips,
)
from curbcast.sources.layouts import scan_hours, scan_time_range, with_month_partition
from curbcast.sources.ledger import landed_ledger
from curbcast.sources.tables import (
    PartitionedTable,
    materialize,
    read_table,
    require_equal,
)
from curbcast.sources.workspace import Metadata, Workspace
from curbcast.timeline import Span, Study

TRIP_TABLE = "trips"
COUNTS_TABLE = "hourly_counts"
FEATURE_TABLE = "hourly_features"
PROFILE_TABLE = "climatology"

# Streaming sinks must stay in sync with their stream's progress, so these two are read-only for other jobs.
STREAMED_TRIPS = "streams/ingest/trips"
STREAMED_COUNTS = "streams/hourly_counts/counts"


def get_trip_table(workspace: Workspace) -> PartitionedTable:
    return layouts.trip_table_with_file_month(
        workspace.spark, workspace.path(TRIP_TABLE)
    )


def get_counts_table(
    workspace: Workspace, name: str = COUNTS_TABLE
) -> PartitionedTable:
    return layouts.counts_table(workspace.spark, workspace.path(name))


def get_feature_table(workspace: Workspace) -> PartitionedTable:
    return layouts.feature_table(workspace.spark, workspace.path(FEATURE_TABLE))


def materialize_trips(workspace: Workspace, reuse: bool = True) -> DataFrame:
    """Materialize and return the date-partitioned trip table, validating its row count against the yearly tables."""
    written_dfs = []

    def write_trips(_: str) -> None:
        yearly_trips = read_yearly_trips(workspace.spark, workspace.data_dir).values()
        written_dfs.append(
            replace_trips(
                workspace,
                union_sources(yearly_trips, RAW_PICKUP, RAW_ZONE, [FILE_MONTH]),
            )
        )

    workspace.build(
        TRIP_TABLE,
        workspace.fingerprint([TRIPS]),
        write_trips,
        reuse,
        **_build_ledger_metadata(workspace),
    )
    return written_dfs[0] if written_dfs else get_trip_table(workspace).read()


def replace_trips(workspace: Workspace, trips: DataFrame) -> DataFrame:
    stored_trips = get_trip_table(workspace).replace(trips)
    require_equal("rows in the trip table", stored_trips.count(), trips.count())
    return stored_trips


def materialize_features(
    workspace: Workspace, span: Span, region: str, reuse: bool = True
) -> PartitionedTable:
    """Materialize the feature table from all trips and return it."""
    workspace.build(
        FEATURE_TABLE,
        compute_features_fingerprint(workspace, span, region),
        lambda _: overwrite_features(
            workspace, load_current_trips(workspace, span), span, region
        ),
        reuse,
        **build_feature_metadata(workspace, span, region),
        **_build_ledger_metadata(workspace),
    )
    return get_feature_table(workspace)


def overwrite_features(
    workspace: Workspace, trips: DataFrame, span: Span, region: str
) -> None:
    """Overwrite the feature table, and validate that it covers every zone-hour and accounts for every valid trip."""
    valid_trips = filter_valid_events(trips, span).select(PICKUP, ZONE)
    observation = Observation()
    holidays = HOLIDAYS.read(workspace.spark, workspace.data_dir)
    features = build_features(
        valid_trips.observe(observation, F.count("*").alias("trips")),
        holidays,
        span,
        region,
    )
    with tuned(workspace.spark, WINDOW_BUFFER_CONFIG):
        stored_features = get_feature_table(workspace).replace(
            with_month_partition(features)
        )
    n_rows, n_zones, n_trips = stored_features.agg(
        F.count("*"), F.count_distinct(ZONE), total_trips()
    ).first()
    require_equal("rows in the feature table", n_rows, n_zones * span.hours)
    # Observed metrics double-count retried stages and are missing for empty ones. Recount only in those cases.
    if not n_rows or observation.get["trips"] != n_trips:
        require_equal("trips in the feature table", n_trips, valid_trips.count())


def compute_features_fingerprint(workspace: Workspace, span: Span, region: str) -> str:
    return workspace.fingerprint([TRIPS, HOLIDAYS], span, region)


def build_feature_metadata(workspace: Workspace, span: Span, region: str) -> Metadata:
    """Return the feature table's span and region, plus a fingerprint of inputs that force a rebuild if changed."""
    return {
        "span": span.bounds,
        "region": region,
        "calendar": workspace.fingerprint([HOLIDAYS], span.start, region),
    }


def load_current_trips(workspace: Workspace, span: Span | None = None) -> DataFrame:
    """Load all trips or, given a ``span``, at least those in it that have a zone. Stored tables are pruned by date."""
    fingerprint = workspace.fingerprint([TRIPS])
    if workspace.holds(TRIP_TABLE, fingerprint):
        trips = get_trip_table(workspace).read()
        return scan_time_range(trips, span) if span else trips
    if span and workspace.holds(STREAMED_TRIPS, fingerprint):
        if Span.of(*workspace.state(STREAMED_TRIPS)["span"]).covers(span):
            return scan_time_range(
                layouts.trip_table(
                    workspace.spark, workspace.path(STREAMED_TRIPS)
                ).read(),
                span,
            )
    return read_trips(workspace.spark, workspace.data_dir)


def load_current_counts(workspace: Workspace, span: Span) -> DataFrame:
    """Load the trip count for each zone-hour in the span that has at least one trip."""
    stored_counts = _read_stored_counts(workspace, span)
    return (
        bucket_counts(load_current_trips(workspace, span), span)
        if stored_counts is None
        else stored_counts
    )


def load_current_demand(workspace: Workspace, span: Span) -> DataFrame:
    """Load (zone, hour, count) rows that sum to the panel's totals, without building it. Zone IDs may be numeric."""
    if _has_current_panel(workspace, span):
        return scan_hours(get_feature_table(workspace), span).select(ZONE, HOUR, COUNT)
    counts = _read_stored_counts(workspace, span)
    if counts is not None:
        return counts
    trips = filter_valid_events(load_current_trips(workspace, span), span)
    return trips.select(ZONE, bucket_start(PICKUP).alias(HOUR), F.lit(1).alias(COUNT))


def load_current_panel(
    workspace: Workspace, span: Span, period: Span | None = None
) -> DataFrame:
    """Load the dense hourly panel over ``period`` (default: ``span``) for every zone that has a trip in the span."""
    period = period or span
    if span.covers(period) and _has_current_panel(workspace, span):
        return repartition_by_zone(
            scan_hours(get_feature_table(workspace), period).select(ZONE, HOUR, COUNT)
        )
    counts = _read_stored_counts(workspace, span)
    if counts is not None:
        return build_panel_from_counts(counts, period)
    return build_hourly_panel(load_current_trips(workspace, span), span, period)


def load_current_zones(workspace: Workspace, span: Span) -> DataFrame:
    """Load the zones that have a trip in the span. The feature table is dense, so any one hour lists them all."""
    if _has_current_panel(workspace, span):
        return scan_hours(
            get_feature_table(workspace), Span.starting(span.start, 1)
        ).select(ZONE)
    return get_distinct_zones(load_current_trips(workspace, span), span)


def study_features(
    workspace: Workspace, study: Study, period: Span, reread: bool = False
) -> DataFrame:
    """Read a period's features from the feature table if it is up to date, otherwise compute them.

    With ``reread``, computed features are materialized for callers that read them multiple times.
    """
    if workspace.holds(
        FEATURE_TABLE, compute_features_fingerprint(workspace, study.span, study.region)
    ):
        return scan_hours(get_feature_table(workspace), period)
    panel = load_current_panel(
        workspace, study.span, period.widened(before=LOOKBACK_HOURS).clipped(study.span)
    )
    features = build_panel_features(
        panel, HOLIDAYS.read(workspace.spark, workspace.data_dir), period, study.region
    )
    if not reread:
        return features
    with tuned(workspace.spark, WINDOW_BUFFER_CONFIG):
        return materialize(features, new_scratch_path(workspace.spark))


def load_demand_profile(workspace: Workspace, span: Span) -> DataFrame:
    """Read the stored typical-demand profile if it is up to date, otherwise compute it."""
    if workspace.holds(PROFILE_TABLE, workspace.fingerprint([TRIPS], span)):
        return read_stored_profile(workspace)
    return build_climatology(load_current_panel(workspace, span))


def materialize_profile(
    workspace: Workspace, span: Span, reuse: bool = True
) -> DataFrame:
    """Materialize the typical-demand profile, sorted by zone to enable data skipping on single-zone reads."""

    def write_profile(path: str) -> None:
        materialize(
            build_climatology(load_current_panel(workspace, span)).sortWithinPartitions(
                ZONE
            ),
            path,
        )

    workspace.build(
        PROFILE_TABLE, workspace.fingerprint([TRIPS], span), write_profile, reuse
    )
    return read_stored_profile(workspace)


def read_stored_profile(workspace: Workspace) -> DataFrame:
    return read_table(
        workspace.spark, workspace.path(PROFILE_TABLE), layouts.PROFILE_SCHEMA
    )


def _has_current_panel(workspace: Workspace, span: Span) -> bool:
    region = workspace.state(FEATURE_TABLE).get("region")
    return region is not None and workspace.holds(
        FEATURE_TABLE, compute_features_fingerprint(workspace, span, region)
    )


def _read_stored_counts(workspace: Workspace, span: Span) -> DataFrame | None:
    for name in (COUNTS_TABLE, STREAMED_COUNTS):
        if workspace.state(name) and workspace.holds(
            name, workspace.fingerprint([TRIPS], span)
        ):
            return scan_hours(get_counts_table(workspace, name), span)
    return None


def _build_ledger_metadata(workspace: Workspace) -> Metadata:
    return (
        {"ledger": landed_ledger(workspace).to_json()} if workspace.is_lasting else {}
    )
