"""Incremental updates of the shared tables from new and re-downloaded files.

Each step compares its table's ledger with the source ledger, creates the table if it is missing, and otherwise
updates only the months that differ. It marks those as dirty before writing, so any step can run after an
interruption. Once a table's ledger matches the data directory's, the table is current again for all readers.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.columns import FILE_MONTH, PICKUP_DATE
from curbcast.functions.accuracy import total_trips
from curbcast.functions.wallclock import month_start
from curbcast.operators.maintenance import increment_counts, reload_files
from curbcast.operators.panel import bucket_counts
from curbcast.operators.refresh import (
    Refresh,
    compute_count_deltas,
    load_refresh_history,
    refresh_features,
)
from curbcast.operators.trips import filter_valid_events, normalize_events
from curbcast.plans import steps
from curbcast.plans.steps import COUNTS_TABLE, FEATURE_TABLE, TRIP_TABLE
from curbcast.sources.inputs import HOLIDAYS, TRIPS, read_trips
from curbcast.sources.layouts import with_month_partition
from curbcast.sources.ledger import Ledger, Month, landed_ledger, read_stored_ledger
from curbcast.sources.tables import Partitions, is_in_dates, require_equal
from curbcast.sources.workspace import Metadata, Workspace
from curbcast.timeline import Span


@dataclass(frozen=True)
class TripBatch:
    """Stored or raw trips in the trip table's schema, together with their ledger."""

    trips: DataFrame
    ledger: Ledger

    @classmethod
    def of(cls, trips: DataFrame) -> TripBatch:
        normalized = normalize_events(trips, keep=[FILE_MONTH])
        return cls(normalized, Ledger.of(normalized))

    def only(self, file_months: Partitions) -> TripBatch:
        return TripBatch(
            self.trips.filter(is_in_dates(F.col(FILE_MONTH), file_months)),
            self.ledger.only(file_months),
        )

    def picked_up_in(self, months: Partitions) -> DataFrame:
        return self.trips.filter(is_in_dates(month_start(PICKUP_DATE), months))


def read_landed_trips(
    workspace: Workspace, years: Collection[int] | None = None
) -> TripBatch:
    """Read trips from the data directory, optionally limited to the yearly tables in ``years``."""
    trips = read_trips(workspace.spark, workspace.data_dir, years)
    return TripBatch(
        normalize_events(trips, keep=[FILE_MONTH]), landed_ledger(workspace, years)
    )


def read_loaded_trips(workspace: Workspace) -> TripBatch:
    """Recover the trip table and return its rows and ledger."""
    table = steps.get_trip_table(workspace)
    table.recover()
    return TripBatch(table.read(), read_stored_ledger(workspace, TRIP_TABLE))


def update_trips(
    workspace: Workspace, source: TripBatch, again: Partitions = ()
) -> None:
    """Append new source files, and reload those that changed or are listed in ``again``. Others are left as is."""
    table = steps.get_trip_table(workspace)
    fingerprint = workspace.fingerprint([TRIPS])
    if not workspace.state(TRIP_TABLE):
        metadata = _build_source_metadata(workspace, source.ledger, fingerprint)
        workspace.build(
            TRIP_TABLE,
            replace=lambda _: steps.replace_trips(workspace, source.trips),
            **metadata,
        )
        return
    stored_ledger = read_stored_ledger(workspace, TRIP_TABLE)
    target_months = source.ledger.file_months | set(again)
    changed_months = source.ledger.differences(
        stored_ledger.only(target_months)
    ).file_months | set(again)
    dirty_ledger = Ledger({}).differences(
        stored_ledger.amended(source.ledger).only(changed_months)
    )
    _mark_dirty(workspace, TRIP_TABLE, dirty_ledger)

    table.recover()
    if reload_months := changed_months & stored_ledger.file_months:
        reload_files(
            table,
            reload_months,
            source.only(reload_months).trips,
            stored_ledger.only(reload_months).pickup_months,
        )
    if new_months := changed_months - stored_ledger.file_months:
        table.append(source.only(new_months).trips)
    updated_ledger = stored_ledger.only(
        stored_ledger.file_months - target_months
    ).amended(source.ledger)
    workspace.record(
        TRIP_TABLE, **_build_source_metadata(workspace, updated_ledger, fingerprint)
    )


def update_counts(workspace: Workspace, source: TripBatch, span: Span) -> None:
    """Sync the counts table with ``source``: add counts from new files and recount the months of changed files."""
    table = steps.get_counts_table(workspace)
    state = workspace.state(COUNTS_TABLE)
    metadata = {
        "span": span.bounds,
        **_build_source_metadata(
            workspace, source.ledger, workspace.fingerprint([TRIPS], span)
        ),
    }
    if not state:
        counts = with_month_partition(bucket_counts(source.trips, span))
        workspace.build(
            COUNTS_TABLE, replace=lambda _: table.replace(counts), **metadata
        )
        return
    stored_ledger = read_stored_ledger(workspace, COUNTS_TABLE)
    stored_span = Span.of(*state["span"])
    dirty_ledger = stored_ledger.differences(source.ledger)
    months = _get_months_to_recount(
        dirty_ledger.only(stored_ledger.file_months), stored_span, span
    )
    _mark_dirty(workspace, COUNTS_TABLE, dirty_ledger)

    table.recover()
    for new_file_month in sorted(
        dirty_ledger.file_months - stored_ledger.file_months, key=str
    ):
        increment_counts(
            table, bucket_counts(source.only([new_file_month]).trips, stored_span)
        )
    if months:
        table.rewrite(
            with_month_partition(bucket_counts(source.picked_up_in(months), span)),
            emptied=months,
        )
    workspace.record(COUNTS_TABLE, **metadata)


def validate_counts(workspace: Workspace, source: TripBatch, span: Span) -> None:
    """Check that the stored counts sum to the number of source trips that have a zone and fall within the span."""
    stored_total = (
        steps.get_counts_table(workspace).read().agg(total_trips()).first()[0]
    )
    require_equal(
        "trips in the counts table",
        stored_total,
        filter_valid_events(source.trips, span).count(),
    )


def update_features(
    workspace: Workspace,
    source: TripBatch,
    span: Span,
    region: str,
    label: str = "refresh",
) -> None:
    """Sync the feature table with ``source`` in at most one incremental refresh, whose name ends in ``label``.

    The table is fully rebuilt only if the holidays, the region or the start of the span change.
    """
    table = steps.get_feature_table(workspace)
    state = workspace.state(FEATURE_TABLE)
    fingerprint = steps.compute_features_fingerprint(workspace, span, region)
    metadata = steps.build_feature_metadata(
        workspace, span, region
    ) | _build_source_metadata(workspace, source.ledger, fingerprint)
    if state.get("calendar") != metadata["calendar"]:
        workspace.build(
            FEATURE_TABLE,
            replace=lambda _: steps.overwrite_features(
                workspace, source.trips, span, region
            ),
            **metadata,
        )
        return
    dirty_ledger = read_stored_ledger(workspace, FEATURE_TABLE).differences(
        source.ledger
    )
    stored_span = get_feature_span(workspace)
    if months := _get_months_to_recount(dirty_ledger, stored_span, span):
        workspace.record(FEATURE_TABLE, fingerprint=None)
        _mark_dirty(workspace, FEATURE_TABLE, dirty_ledger)
        count_deltas = compute_count_deltas(
            bucket_counts(source.picked_up_in(months), span), table.read(months)
        )
        refresh = Refresh(
            f"{len(load_refresh_history(table)):06d}-{label}",
            count_deltas,
            stored_span,
            span,
        )
        refresh_features(
            table, refresh, HOLIDAYS.read(workspace.spark, workspace.data_dir), region
        )
    workspace.record(FEATURE_TABLE, **metadata)


def get_feature_span(workspace: Workspace) -> Span:
    """Return the span that the feature table covers once any interrupted refresh has been completed."""
    recorded_span = Span.of(*workspace.state(FEATURE_TABLE)["span"])
    return [
        recorded_span,
        *load_refresh_history(steps.get_feature_table(workspace)).values(),
    ][-1]


def _build_source_metadata(
    workspace: Workspace, ledger: Ledger, fingerprint: str
) -> Metadata:
    return {
        "ledger": ledger.to_json(),
        "fingerprint": fingerprint if ledger == landed_ledger(workspace) else None,
    }


def _mark_dirty(workspace: Workspace, table_name: str, dirty_ledger: Ledger) -> None:
    if dirty_ledger.entries:
        workspace.record(
            table_name,
            fingerprint=None,
            ledger=read_stored_ledger(workspace, table_name)
            .amended(dirty_ledger)
            .to_json(),
        )


def _get_months_to_recount(
    dirty_ledger: Ledger, stored_span: Span, span: Span
) -> set[Month]:
    """Return the dirty months plus the months added to the span, where early-arriving trips are now in range."""
    if span.start != stored_span.start or span.end < stored_span.end:
        raise ValueError(
            f"the stored table covers {stored_span.bounds}, and upkeep can only move its end forward"
        )
    added_months = (
        Span(stored_span.end, span.end).months if span.end > stored_span.end else []
    )
    return dirty_ledger.pickup_months.intersection(span.months).union(added_months)
