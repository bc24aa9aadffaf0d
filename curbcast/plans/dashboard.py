"""Demand dashboard queries for a single selection or a batch of requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import COUNT, HOUR, PUBLISHED_PREDICTION, ZONE
from curbcast.functions.accuracy import abs_error
from curbcast.operators.climatology import (
    PROFILE_KEYS,
    MEASURES,
    lookup_climatology,
    lookup_day_profile,
    filter_requested_zones,
    get_profile_for_date,
)
from curbcast.operators.metrics import floored_wape
from curbcast.operators.panel import filter_by_zones
from curbcast.operators.ranking import rank_rows
from curbcast.plans import serving, steps
from curbcast.plans.serving import JOINT_MODEL
from curbcast.plans.trees import TRIAL_ZONE
from curbcast.sources.inputs import REQUESTS
from curbcast.sources.workspace import Workspace, open_workspace
from curbcast.timeline import FULL_STUDY, Span, Study, as_datetime

# Evening peak hour.
DEFAULT_HOUR = 17


def zone_list(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """List the selectable zones, numbered in lexicographic order."""
    return rank_rows(
        steps.load_current_zones(open_workspace(spark, data_dir, output_dir), span),
        ZONE,
    ).rows


def dashboard_zone_view(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = TRIAL_ZONE,
    day: str | date = FULL_STUDY.span.end.date(),
    hour: int = DEFAULT_HOUR,
    study: Study = FULL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rows for the forecast and typical-demand tabs for the selected zone, date and hour.

    Reads only the materialized forecast and profile tables. A missing table is built first, but
    existing tables are not refreshed, even if newer trips have landed.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    if not workspace.state(serving.get_forecast_table_name(model_name)):
        serving.publish_forecasts(workspace, study, model_name)
    if not workspace.state(steps.PROFILE_TABLE):
        steps.materialize_profile(workspace, study.span)

    forecast = _compare_with_actuals(
        filter_by_zones(
            serving.get_forecast_table(workspace, model_name).read(), [zone]
        )
    )
    day_profile = get_profile_for_date(
        filter_by_zones(steps.read_stored_profile(workspace), [zone]),
        as_datetime(day).date(),
    )
    tabs = forecast.withColumns(
        {"tab": F.lit("forecast"), "is_picked": F.lit(False)}
    ).unionByName(
        day_profile.withColumns(
            {"tab": F.lit("typical"), "is_picked": F.hour(HOUR) == hour}
        ),
        allowMissingColumns=True,
    )
    metric_columns = ("actual", "predicted", "zone_total", "zone_wape", *MEASURES)
    # A single zone has few rows, so sort in one partition to avoid the sampling pass of a global sort.
    return (
        tabs.select("tab", ZONE, HOUR, *metric_columns, "is_picked")
        .repartition(1)
        .sortWithinPartitions("tab", HOUR)
    )


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: Sequence[int | str] | None = None,
    study: Study = FULL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each zone's predicted and actual holdout series in time order, with its WAPE and total trips.

    ``zones`` defaults to the zones in the requests table. Published forecasts are reused if up to date.
    """
    forecasts = serving.current_forecasts(
        open_workspace(spark, data_dir, output_dir), study, model_name
    )
    if zones is None:
        return _compare_with_actuals(
            filter_requested_zones(forecasts, REQUESTS.read(spark, data_dir))
        )
    return _compare_with_actuals(filter_by_zones(forecasts, zones))


def climatology_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize typical demand (a historical average, not a forecast) by zone, month, weekday and hour."""
    return steps.materialize_profile(
        open_workspace(spark, data_dir, output_dir), span, reuse=False
    )


def typical_demand_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    request: tuple[int | str, str | date, int] | None = None,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up typical demand for each requested zone, date and hour. Unmatched requests are dropped.

    Pass ``request`` as a (zone, date, hour) tuple to use it instead of the requests table.
    """
    profile, requests = _build_profile_and_requests(
        open_workspace(spark, data_dir, output_dir), span, request
    )
    return lookup_climatology(profile, requests).select(
        "request_id", *PROFILE_KEYS, *MEASURES
    )


def typical_day_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    request: tuple[int | str, str | date] | None = None,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the typical 24-hour demand curve for each requested zone and date, ordered by hour.

    Pass ``request`` as a (zone, date) tuple to use it instead of the requests table.
    """
    return lookup_day_profile(
        *_build_profile_and_requests(
            open_workspace(spark, data_dir, output_dir), span, request
        )
    )


def _compare_with_actuals(forecasts: DataFrame) -> DataFrame:
    zone_window = Window.partitionBy(ZONE)
    return forecasts.select(
        ZONE,
        HOUR,
        F.col(COUNT).alias("actual"),
        F.sum(COUNT).over(zone_window).alias("zone_total"),
        F.col(PUBLISHED_PREDICTION).alias("predicted"),
        floored_wape(
            abs_error(PUBLISHED_PREDICTION).over(zone_window),
            F.sum(COUNT).over(zone_window),
        ).alias("zone_wape"),
    ).sortWithinPartitions(ZONE, HOUR)


def _build_profile_and_requests(
    workspace: Workspace, span: Span, request: tuple | None
) -> tuple[DataFrame, DataFrame]:
    profile = steps.load_demand_profile(workspace, span)
    if request is None:
        return profile, REQUESTS.read(workspace.spark, workspace.data_dir).drop(
            "requested_at"
        )
    zone, day, hour = (*request, None)[:3]
    return filter_by_zones(profile, [zone]), workspace.spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(str(zone)).alias("zone_id"),
        F.lit(as_datetime(day).date()).alias("target_date"),
        F.lit(hour).cast("long").alias("target_hour"),
    )
