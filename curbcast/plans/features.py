"""Jobs that build trip counts, hourly panels and feature tables for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import COUNT, FEATURES, HOUR, NAIVE_FORECAST, SPLIT, ZONE
from curbcast.functions.numeric import added
from curbcast.models.encoding import CODE, ZoneEncoding, encode_categoricals
from curbcast.operators import zones
from curbcast.operators.features import (
    build_day_ahead_features,
    build_month_start_features,
)
from curbcast.operators.holidays import build_holiday_calendar
from curbcast.operators.splits import build_training_frame
from curbcast.operators.weather import (
    DEFAULT_STATION,
    aggregate_daily_weather,
    join_daily_covariates,
)
from curbcast.plans import steps
from curbcast.sources.inputs import HOLIDAYS, WEATHER, ZONES
from curbcast.sources.tables import materialize, require_equal
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import FULL_STUDY, TRIAL_STUDY, Span, Study

# Minimum trips in the trial month for a zone to count as busy: the default threshold, then three lower ones.
VOLUME_FLOORS = (zones.BUSY_ZONE_MIN_TRIPS, 1000, 200, 20)


def bucket_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Count pickups per zone at hourly and daily grain. Empty buckets are omitted."""
    workspace = open_workspace(spark, data_dir, output_dir)
    hourly = steps.load_current_counts(workspace, span).withColumnRenamed(
        HOUR, "bucket_start"
    )
    day_start = F.to_date("bucket_start").cast("timestamp_ntz")
    daily = hourly.groupBy(ZONE, day_start.alias("bucket_start")).agg(
        F.sum(COUNT).alias(COUNT)
    )
    return hourly.select(F.lit("hour").alias("grain"), "*").union(
        daily.select(F.lit("day"), "*")
    )


def dense_hourly_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize a gap-filled hourly demand series for each zone."""
    workspace = open_workspace(spark, data_dir, output_dir)
    demand = steps.load_current_panel(workspace, span)
    return materialize(demand, workspace.path("hourly_demand"))


def busy_zone_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = TRIAL_STUDY.span,
    floors: Sequence[int] = VOLUME_FLOORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize the zones that meet each volume threshold in the trial month, ranked by descending volume."""
    workspace = open_workspace(spark, data_dir, output_dir)
    busy_zones = zones.filter_zones_by_min_volume(
        zones.compute_zone_volumes(steps.load_current_trips(workspace, span), span),
        floors,
    )
    path = workspace.path("busy_zones")
    return materialize(busy_zones.withColumnRenamed("trips", "jan_trips"), path)


def volume_floor_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = TRIAL_STUDY.span,
    floors: Sequence[int] = VOLUME_FLOORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the zones and trips kept and dropped at each volume threshold."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return zones.audit_volume_thresholds(
        zones.compute_zone_volumes(steps.load_current_trips(workspace, span), span),
        floors,
    )


def zone_attribute_join(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Join zone name and borough onto the hourly counts, handling duplicate and missing lookup keys."""
    workspace = open_workspace(spark, data_dir, output_dir)
    counts = steps.load_current_counts(workspace, span)
    return zones.join_zone_attributes(
        counts, ZONES.read(spark, data_dir), ["zone_name", "borough"]
    )


def holiday_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand holidays and their windows into one row of flags per region and date."""
    return build_holiday_calendar(HOLIDAYS.read(spark, data_dir))


def hourly_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    region: str = FULL_STUDY.region,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize and validate the zone-hour table of lags, rolling means, calendar features and holiday flags."""
    table = steps.materialize_features(
        open_workspace(spark, data_dir, output_dir), span, region, reuse=False
    )
    return table.read().drop(table.partition)


def weather_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    station: str = DEFAULT_STATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Join one station's same-day weather and leakage-free previous-day weather onto each zone-hour."""
    workspace = open_workspace(spark, data_dir, output_dir)
    daily_weather = aggregate_daily_weather(WEATHER.read(spark, data_dir), station)
    panel_with_weather = join_daily_covariates(
        steps.load_current_panel(workspace, span), daily_weather, span
    )
    return join_daily_covariates(
        panel_with_weather, daily_weather, span, days_back=1, suffix="_prev_day"
    )


def day_ahead_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize features for day-ahead forecasts issued at midnight, using only data from earlier days."""
    workspace = open_workspace(spark, data_dir, output_dir)
    features = build_day_ahead_features(steps.load_current_panel(workspace, span))
    return materialize(features, workspace.path("day_ahead_features"))


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare features as of each month start with their final values to expose leakage from late-arriving files."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return build_month_start_features(steps.load_current_trips(workspace), span)


def training_frame_export(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the training, validation and holdout sets partitioned by split, and summarize each by zone."""
    workspace = open_workspace(spark, data_dir, output_dir)
    splits = build_training_frame(
        steps.study_features(workspace, study, study.span), study
    )
    stored_splits = materialize(splits, workspace.path("training_frames"), [SPLIT])
    require_equal(
        "stored rows with a null feature",
        stored_splits.filter(added(map(F.col, FEATURES)).isNull()).count(),
        0,
    )
    return stored_splits.groupBy(ZONE, SPLIT).agg(
        F.count("*").alias("n_rows"),
        F.min(HOUR).alias("first_hour"),
        F.max(HOUR).alias("last_hour"),
        F.sum(COUNT).alias("label_sum"),
        F.sum(NAIVE_FORECAST).alias("lag_168h_sum"),
        F.sum("is_holiday").alias("holiday_hours"),
    )


def zone_category_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a categorical zone encoding on trips before the cutoff, save it, and apply it to every zone."""
    workspace = open_workspace(spark, data_dir, output_dir)
    zone_volumes = zones.compute_zone_volumes(
        steps.load_current_trips(workspace, study.span),
        study.span,
        train_trips=study.history,
        holdout_trips=study.holdout,
    )
    stored_volumes = materialize(zone_volumes, workspace.path("zone_volumes"))
    workspace.models.save(
        "zone_codes", encode_categoricals(stored_volumes, "train_trips").write, {}
    )
    encoding = ZoneEncoding.read(spark, workspace.models.current("zone_codes").folder)
    is_unseen = F.col(CODE) == encoding.unseen_code
    return encoding.apply(stored_volumes).select(
        ZONE, CODE, is_unseen.alias("is_unseen"), "train_trips", "holdout_trips"
    )
