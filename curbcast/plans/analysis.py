"""Exploratory demand reports that guide feature and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import COUNT, DAY, HISTORY_FEATURES
from curbcast.operators import diagnostics
from curbcast.operators.features import add_history_features
from curbcast.operators.holidays import add_holiday_flags
from curbcast.operators.panel import build_daily_panel
from curbcast.operators.weather import (
    DEFAULT_STATION,
    aggregate_daily_weather,
    join_daily_covariates,
    categorize_rainfall,
)
from curbcast.plans import steps
from curbcast.sources.inputs import HOLIDAYS, WEATHER
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import FULL_STUDY, HOURS_PER_WEEK, Span, Study


def feature_drift_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile the label and history features by month to detect drift before training."""
    workspace = open_workspace(spark, data_dir, output_dir)
    features = add_history_features(steps.load_current_panel(workspace, span))
    return diagnostics.monthly_profile(features, [COUNT, *HISTORY_FEATURES])


def zone_sparsity_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile each zone's sparsity: share of zero-demand hours, active period and longest run of zeros."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return diagnostics.sparsity_profile(
        steps.load_current_counts(workspace, span), span
    )


def holiday_demand_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    region: str = FULL_STUDY.region,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each zone's demand on each holiday with the same weekday in the surrounding weeks."""
    workspace = open_workspace(spark, data_dir, output_dir)
    daily_panel = build_daily_panel(steps.load_current_trips(workspace, span), span)
    return diagnostics.holiday_effect(
        add_holiday_flags(
            daily_panel, HOLIDAYS.read(spark, data_dir), span, region, DAY
        )
    )


def rain_demand_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    station: str = DEFAULT_STATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare actual and expected demand by zone and rainfall category to assess weather as a feature."""
    workspace = open_workspace(spark, data_dir, output_dir)
    daily_max_weather = aggregate_daily_weather(
        WEATHER.read(spark, data_dir), station, combine=F.max
    )
    daily_panel = join_daily_covariates(
        build_daily_panel(steps.load_current_trips(workspace, span), span),
        daily_max_weather,
        span,
        DAY,
    )
    return diagnostics.compare_demand_to_norm(
        daily_panel.withColumn("rain_band", categorize_rainfall(F.col("prcp"))),
        "rain_band",
    )


def lag_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    max_lag: int = HOURS_PER_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each zone's demand autocorrelation before the cutoff to select lags and seasonal periods."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return diagnostics.autocorrelation(
        steps.load_current_panel(workspace, study.span, study.history), max_lag
    )


def seasonal_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Decompose each zone's series into trend, daily and weekly seasonality, and remainder."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return diagnostics.decompose(steps.load_current_panel(workspace, span))


def demand_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute p50, p90 and p99 hourly demand by year, per zone and across all zones."""
    workspace = open_workspace(spark, data_dir, output_dir)
    panel = steps.load_current_panel(workspace, span)
    return diagnostics.yearly_quantiles(panel, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
