"""Streaming jobs. Each processes the files that have landed since its last run and returns its output table.

Checkpoints are stored next to the table, so a job restarted with the same ``output_dir`` resumes where it stopped.
``files_per_batch`` controls the micro-batch size and does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans import serving, steps
from curbcast.sources import layouts
from curbcast.sources.inputs import REQUESTS, TRIPS, rename_trip_columns
from curbcast.sources.layouts import MONTH
from curbcast.sources.tables import read_table
from curbcast.sources.workspace import Workspace, open_workspace
from curbcast.streaming.next_hour import NEXT_HOUR_SCHEMA, track_next_hour
from curbcast.streaming.runner import (
    catch_up,
    read_file_stream,
    read_total_row_count,
    record_batch_row_counts,
)
from curbcast.streaming.serving import (
    serve_requests,
    append_to_change_feed,
    score_features,
)
from curbcast.streaming.trips import (
    update_hourly_counts,
    ingest_trips,
    monitor_errors,
    quarantine_trips,
)
from curbcast.timeline import FULL_STUDY, Span, Study


def stream_trip_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append trip files to the date-partitioned trip table exactly once, and quarantine invalid rows."""
    workspace = open_workspace(spark, data_dir, output_dir)
    stream_dir = workspace.path("streams/ingest")
    fingerprint = workspace.fingerprint([TRIPS])
    trips = _read_trip_stream(spark, data_dir, files_per_batch)
    table = layouts.trip_table(spark, workspace.path(steps.STREAMED_TRIPS))
    catch_up(
        spark,
        ingest_trips(trips, span, table, f"{stream_dir}/progress"),
        quarantine_trips(
            trips, span, f"{stream_dir}/quarantine", f"{stream_dir}/quarantine_progress"
        ),
        record_batch_row_counts(trips, f"{stream_dir}/tally"),
    )
    _mark_table_current(
        workspace,
        steps.STREAMED_TRIPS,
        fingerprint,
        span,
        read_total_row_count(spark, f"{stream_dir}/tally"),
    )
    return table.read()


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the hourly counts per zone as trip files arrive, including arbitrarily late trips."""
    workspace = open_workspace(spark, data_dir, output_dir)
    stream_dir = workspace.path("streams/hourly_counts")
    fingerprint = workspace.fingerprint([TRIPS], span)
    trips = _read_trip_stream(spark, data_dir, files_per_batch)
    counts_table = steps.get_counts_table(workspace, steps.STREAMED_COUNTS)
    catch_up(
        spark,
        update_hourly_counts(trips, span, counts_table, f"{stream_dir}/progress"),
        record_batch_row_counts(trips, f"{stream_dir}/tally"),
    )
    _mark_table_current(
        workspace,
        steps.STREAMED_COUNTS,
        fingerprint,
        span,
        read_total_row_count(spark, f"{stream_dir}/tally"),
    )
    return counts_table.read().drop(MONTH)


def stream_next_hour_features(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each zone's lag and rolling-mean features for scoring the next hour."""
    stream_dir = open_workspace(spark, data_dir, output_dir).path("streams/next_hour")
    trips = _read_trip_stream(spark, data_dir, files_per_batch)
    catch_up(
        spark,
        track_next_hour(
            trips,
            span,
            f"{stream_dir}/history",
            f"{stream_dir}/features",
            f"{stream_dir}/progress",
        ),
    )
    return read_table(spark, f"{stream_dir}/features", NEXT_HOUR_SCHEMA)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the weekly baseline's daily error per zone, recomputing the days affected by late-arriving trips."""
    stream_dir = open_workspace(spark, data_dir, output_dir).path(
        "streams/error_monitor"
    )
    counts_table = layouts.counts_table(spark, f"{stream_dir}/counts")
    error_table = layouts.daily_error_table(spark, f"{stream_dir}/errors")
    trips = _read_trip_stream(spark, data_dir, files_per_batch)
    catch_up(
        spark,
        monitor_errors(
            trips, span, counts_table, error_table, f"{stream_dir}/progress"
        ),
    )
    return error_table.read().drop(MONTH)


def stream_demand_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize the typical-demand profile and serve requests from it, deduplicating redelivered requests."""
    workspace = open_workspace(spark, data_dir, output_dir)
    stream_dir = workspace.path("streams/demand_lookup")
    profile = steps.materialize_profile(workspace, span)
    requests = read_file_stream(
        spark, REQUESTS.path(data_dir), REQUESTS.schema, files_per_batch
    )
    response_table = layouts.response_table(spark, f"{stream_dir}/answers")
    catch_up(
        spark,
        serve_requests(requests, profile, response_table, f"{stream_dir}/progress"),
    )
    return response_table.read().drop(response_table.partition)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str = serving.JOINT_MODEL,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new or updated holdout features to a change feed, and score them into the model's forecast table.

    A new feed starts if the model version or cut-off changes, or if another job overwrote the forecasts.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    model = serving.joint_model(workspace, study, model_name)
    table_name = serving.get_forecast_table_name(model_name)
    forecast_table = serving.get_forecast_table(workspace, model_name)
    state = workspace.state(table_name)
    metadata = serving.build_forecast_metadata(workspace, model.folder, study)
    if state.get("model") != model.folder or not study.holdout.covers(
        Span.of(*state["period"])
    ):
        forecast_table.replace(forecast_table.read().limit(0))
    workspace.record(table_name, **{**metadata, "fingerprint": None})

    stream_dir = workspace.path(
        f"streams/scoring/{workspace.state(table_name)['build_id']}"
    )
    feed_schema = append_to_change_feed(
        serving.build_holdout_inputs(workspace, model, study), f"{stream_dir}/features"
    )
    features = read_file_stream(
        spark, f"{stream_dir}/features/*.parquet", feed_schema, files_per_batch
    )
    catch_up(
        spark, score_features(features, model, forecast_table, f"{stream_dir}/progress")
    )
    workspace.record(table_name, **metadata)
    return forecast_table.read().drop(MONTH)


def _mark_table_current(
    workspace: Workspace, name: str, fingerprint: str, span: Span, n_streamed: int
) -> None:
    """Mark a stream's table as current, unless its span changed or a source file changed after it was read."""
    if workspace.is_lasting:
        same_span = workspace.state(name).get("span", span.bounds) == span.bounds
        is_complete = (
            same_span
            and n_streamed == TRIPS.read(workspace.spark, workspace.data_dir).count()
        )
        workspace.record(
            name,
            fingerprint=fingerprint if is_complete else None,
            span=span.bounds if same_span else None,
        )


def _read_trip_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return rename_trip_columns(
        read_file_stream(spark, TRIPS.path(data_dir), TRIPS.schema, files_per_batch)
    )
