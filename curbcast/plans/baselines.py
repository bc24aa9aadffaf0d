"""Rule-based forecasts and their accuracy reports.

Unless noted otherwise, the evaluated forecast is the seasonal mean (the same hour averaged over the
last four weeks), and the baseline is the seasonal naive forecast (the same hour last week).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import COUNT, HOUR, NAIVE_FORECAST, PICKUP, PREDICTION, ZONE
from curbcast.functions.accuracy import mae, rmse, total_trips, wape
from curbcast.functions.wallclock import in_span
from curbcast.models.baselines import (
    MEAN_WEEKS,
    estimate_croston_rates,
    seasonal_mean_forecast,
    month_ahead_forecast,
    seasonal_naive,
)
from curbcast.operators import metrics
from curbcast.operators.features import add_date_features, add_lag_features
from curbcast.operators.panel import build_hourly_panel
from curbcast.operators.ranking import rank_rows
from curbcast.operators.zones import with_borough
from curbcast.plans import steps
from curbcast.sources.inputs import HOLIDAYS, ZONES
from curbcast.sources.workspace import Workspace, open_workspace
from curbcast.timeline import FULL_STUDY, TRIAL_STUDY, HOURS_PER_WEEK, Span, Study


def naive_baseline_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = TRIAL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute per-zone seasonal naive errors on the trial week as the benchmark for all models."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return (
        _score_baseline_holdout(workspace, study)
        .groupBy(ZONE)
        .agg(*metrics.baseline_error_aggs())
    )


def seasonal_naive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the holdout and the following week using the count from the same hour one week earlier."""
    workspace = open_workspace(spark, data_dir, output_dir)
    period = study.holdout.widened(after=HOURS_PER_WEEK)
    panel = steps.load_current_panel(
        workspace, study.span, period.widened(before=HOURS_PER_WEEK)
    )
    forecast = seasonal_naive(panel, name=PREDICTION).filter(in_span(HOUR, period))
    return forecast.withColumn(COUNT, F.when(in_span(HOUR, study.span), F.col(COUNT)))


def wape_by_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute forecast and baseline WAPE per zone, ranked by descending holdout volume."""
    workspace = open_workspace(spark, data_dir, output_dir)
    zone_wape = metrics.wape_by_key(_score_baseline_holdout(workspace, study))
    zone_metrics = zone_wape.select(ZONE, "wape_model", "wape_naive", "holdout_trips")
    return rank_rows(zone_metrics, F.desc("holdout_trips"), ZONE).rows


def wape_overall(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute citywide forecast and baseline WAPE, and the forecast's relative improvement."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return metrics.wape_overall(_score_baseline_holdout(workspace, study))


def wape_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the zones where the forecast beats the baseline, and compute quantiles of per-zone WAPE."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return metrics.wape_summary(
        metrics.wape_by_key(_score_baseline_holdout(workspace, study))
    )


def zone_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute per-zone dashboard accuracy metrics, which are defined even for zones with zero demand."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return metrics.key_scorecard(_score_baseline_holdout(workspace, study))


def mase_by_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute per-zone MASE: holdout MAE divided by the baseline's MAE before the cutoff."""
    workspace = open_workspace(spark, data_dir, output_dir)
    scored = seasonal_mean_forecast(steps.load_current_panel(workspace, study.span))
    return metrics.mase(scored, study.learning, study.holdout)


def forecaster_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare four rule-based forecasters per zone, rating each against the seasonal naive baseline."""
    workspace = open_workspace(spark, data_dir, output_dir)
    forecast_cols = {
        "last_hour": "lag_1h",
        "last_day": "lag_24h",
        "last_week": NAIVE_FORECAST,
        "four_week_mean": PREDICTION,
    }
    scored = add_lag_features(_compute_baseline_forecasts(workspace, study)).filter(
        in_span(HOUR, study.holdout)
    )
    return metrics.compare_models(scored, forecast_cols, "last_week").select(
        ZONE, "model", "mae", "rmse", "verdict"
    )


def error_by_calendar_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Break down holdout error by hour of day, weekday and holiday to show when forecasts are least accurate."""
    workspace = open_workspace(spark, data_dir, output_dir)
    scored = _score_baseline_holdout(workspace, study)
    scored_with_calendar = add_date_features(
        scored, HOLIDAYS.read(spark, data_dir), study.holdout, study.region
    )
    return metrics.errors_by_segment(
        scored_with_calendar, ["hour_of_day", "day_of_week", "is_holiday"]
    )


def error_by_volume_tier(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    n_tiers: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare MAE and WAPE by volume tier, since small absolute errors give a high WAPE in low-volume zones."""
    workspace = open_workspace(spark, data_dir, output_dir)
    trips = steps.load_current_trips(workspace, study.span)
    history_trip_count = F.count_if(in_span(PICKUP, study.history))
    scored = seasonal_mean_forecast(
        build_hourly_panel(
            trips,
            study.span,
            _get_holdout_lookback_span(study),
            earlier_trips=history_trip_count,
        )
    )
    return metrics.errors_by_volume_tier(
        scored, "earlier_trips", study.holdout, n_tiers
    )


def borough_error_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate zone forecasts by borough, and measure how much zone-level error cancels out."""
    workspace = open_workspace(spark, data_dir, output_dir)
    scored = with_borough(
        _score_baseline_holdout(workspace, study), ZONES.read(spark, data_dir)
    )
    return metrics.error_rollup(scored, "borough")


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    lower: float = 0.05,
    upper: float = 0.95,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate prediction intervals per zone and hour of day from past residuals, and report holdout coverage."""
    workspace = open_workspace(spark, data_dir, output_dir)
    scored = seasonal_mean_forecast(steps.load_current_panel(workspace, study.span))
    return metrics.error_bands(scored, study.holdout, lower, upper)


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the month-ahead demand profile forecast against the baseline, using a monthly rolling origin."""
    workspace = open_workspace(spark, data_dir, output_dir)
    scored = month_ahead_forecast(steps.load_current_panel(workspace, span))
    return (
        scored.filter(F.col("origin") > span.first_date)
        .groupBy(ZONE, "origin")
        .agg(
            total_trips().alias("trips"),
            mae(PREDICTION).alias("mae_profile"),
            mae(NAIVE_FORECAST).alias("mae_naive"),
            wape(PREDICTION).alias("wape_profile"),
            wape(NAIVE_FORECAST).alias("wape_naive"),
        )
    )


def sparse_zone_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast intermittent-demand zones with Croston's method, and evaluate against the baseline."""
    workspace = open_workspace(spark, data_dir, output_dir)
    panel = steps.load_current_panel(workspace, study.span)
    rates = estimate_croston_rates(panel, study.history)
    recent_panel = panel.filter(
        in_span(HOUR, study.holdout.widened(before=HOURS_PER_WEEK))
    )
    scored = (
        seasonal_naive(recent_panel)
        .filter(in_span(HOUR, study.holdout))
        .join(rates, ZONE)
    )
    return scored.groupBy(*rates.columns).agg(
        rmse("hourly_rate").alias("rmse"), rmse(NAIVE_FORECAST).alias("rmse_naive")
    )


def _get_holdout_lookback_span(study: Study) -> Span:
    """Return the holdout span extended by the lookback window that its forecasts require."""
    return study.holdout.widened(before=MEAN_WEEKS * HOURS_PER_WEEK).clipped(study.span)


def _compute_baseline_forecasts(workspace: Workspace, study: Study) -> DataFrame:
    return seasonal_mean_forecast(
        steps.load_current_panel(
            workspace, study.span, _get_holdout_lookback_span(study)
        )
    )


def _score_baseline_holdout(workspace: Workspace, study: Study) -> DataFrame:
    return _compute_baseline_forecasts(workspace, study).filter(
        in_span(HOUR, study.holdout)
    )
