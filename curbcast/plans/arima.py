"""Jobs that fit, save and evaluate one ARIMA model per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import COUNT, DAY, HOUR, NAIVE_FORECAST, PREDICTION, ZONE
from curbcast.functions.accuracy import mae, rmse
from curbcast.functions.wallclock import date_overlaps_span, in_span
from curbcast.models import arima
from curbcast.models.baselines import seasonal_naive
from curbcast.models.cleaning import CLEANED, clean_series
from curbcast.operators.holidays import add_holiday_flags
from curbcast.operators.metrics import baseline_error_aggs
from curbcast.operators.panel import (
    build_daily_panel,
    sort_merge_join,
    repartition_by_zone,
)
from curbcast.plans import steps
from curbcast.session import checkpoint_to_shared_dir
from curbcast.sources.inputs import HOLIDAYS, TRIPS
from curbcast.sources.tables import materialize
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import (
    HOURS_PER_DAY,
    FULL_STUDY,
    TRIAL_STUDY,
    HOURS_PER_WEEK,
    Span,
    Study,
    as_datetime,
)

HOURLY_MODELS = "arima_hourly"
TRIAL_MODELS = "arima_trial"
DAILY_MODELS = "arima_daily"


def arima_trial(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = TRIAL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a seasonal auto-ARIMA per zone on the trial month, and evaluate on the held-out last week."""
    workspace = open_workspace(spark, data_dir, output_dir)
    model_store = workspace.models
    panel = repartition_by_zone(
        checkpoint_to_shared_dir(steps.load_current_panel(workspace, study.span))
    )
    model_store.save_table(TRIAL_MODELS, arima.fit_arima(panel, study.history))

    order_cols = ["p", "d", "q"]
    scored = arima.evaluate_forecast(
        model_store.load_table(TRIAL_MODELS),
        seasonal_naive(panel),
        study.holdout.hours,
        order_cols,
    )
    zone_metrics = scored.groupBy(ZONE, *order_cols).agg(
        *baseline_error_aggs(),
        mae(PREDICTION).alias("mae"),
        rmse(PREDICTION).alias("rmse"),
    )
    return zone_metrics.select(
        ZONE, "holdout_trips", "mae_naive", "rmse_naive", *order_cols, "mae", "rmse"
    )


def arima_zone_models(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a seasonal auto-ARIMA on each zone's full history, and summarize the selected models."""
    workspace = open_workspace(spark, data_dir, output_dir)
    models = arima.fit_arima(
        steps.load_current_panel(workspace, study.span, study.history), study.history
    )
    workspace.models.save_table(
        HOURLY_MODELS, models, workspace.fingerprint([TRIPS], study), study.cutoff
    )
    return arima.describe_arima(workspace.models.load_table(HOURLY_MODELS))


def arima_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    horizon: int = HOURS_PER_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast past the cutoff with each zone's saved ARIMA, returning predictions and actuals per step.

    Models are fitted only if no saved models are available. Saved models forecast from their own cutoff.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    if not workspace.has_model(
        HOURLY_MODELS, workspace.fingerprint([TRIPS], study), study.cutoff
    ):
        arima_zone_models(spark, data_dir, study=study, output_dir=output_dir)
    cutoff = as_datetime(workspace.models.current(HOURLY_MODELS).manifest["cutoff"])
    period = (
        Span.starting(cutoff, horizon)
        .widened(before=HOURS_PER_WEEK)
        .clipped(study.span)
    )
    actuals = seasonal_naive(steps.load_current_panel(workspace, study.span, period))
    scored = arima.evaluate_forecast(
        workspace.models.load_table(HOURLY_MODELS), actuals, horizon
    )
    return scored.select(
        ZONE, "step", HOUR, COUNT, NAIVE_FORECAST, PREDICTION, "abs_error"
    )


def coming_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    span: Span = FULL_STUDY.span,
    horizon: int = HOURS_PER_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each zone's ARIMA forecast for the hours after the span, which have no actuals yet.

    There is no holdout. ARIMA is used because it tracks a zone's current demand level better than
    recursive tree-based forecasts over a one-week horizon.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    models = arima.fit_arima(steps.load_current_panel(workspace, span), span)
    path = workspace.path("coming_week")
    return materialize(arima.forecast_arima(models, horizon), path)


def arima_fixed_order_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    horizon: int = HOURS_PER_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit ARIMA(2,1,0) to every zone by least squares, and forecast past the cutoff."""
    workspace = open_workspace(spark, data_dir, output_dir)
    models = arima.fit_arima_210(
        steps.load_current_panel(workspace, study.span, study.history), study.history
    )
    models_with_coefs = models.withColumns(
        {"phi1": F.col("ar")[0], "phi2": F.col("ar")[1]}
    )
    return arima.forecast_arima(models_with_coefs, horizon, ["phi1", "phi2"]).select(
        ZONE, "step", HOUR, "phi1", "phi2", PREDICTION
    )


def daily_arima_with_holidays(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a daily ARIMA with a holiday effect per zone, and forecast every holdout date.

    The ``naive`` baseline repeats the last week before the cutoff, so its horizon matches the model's.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    model_store = workspace.models
    daily_counts = build_daily_panel(
        steps.load_current_trips(workspace, study.span), study.span
    )
    daily_panel = checkpoint_to_shared_dir(
        add_holiday_flags(
            daily_counts, HOLIDAYS.read(spark, data_dir), study.span, study.region, DAY
        )
    )
    model_store.save_table(
        DAILY_MODELS,
        arima.fit_daily_arima(repartition_by_zone(daily_panel), study.history),
    )

    in_last_week = date_overlaps_span(DAY, Span.ending(study.cutoff, HOURS_PER_WEEK))
    naive_forecast = F.max(F.when(in_last_week, F.col(COUNT))).over(
        Window.partitionBy(ZONE, F.dayofweek(DAY))
    )
    actuals = daily_panel.filter(
        in_last_week | date_overlaps_span(DAY, study.holdout)
    ).withColumn("naive", naive_forecast)
    forecast = arima.forecast_arima(
        model_store.load_table(DAILY_MODELS),
        study.holdout.hours // HOURS_PER_DAY,
        ["holiday_shift"],
    )
    scored = sort_merge_join(
        forecast.withColumn(DAY, F.to_date(HOUR)), actuals, [ZONE, DAY]
    )
    return arima.add_holiday_effect(scored).select(
        ZONE,
        F.col(DAY).alias("forecast_date"),
        F.col(COUNT).alias("trips"),
        "is_holiday",
        "naive",
        PREDICTION,
        "holiday_effect",
    )


def arima_series_cleaning(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag and correct spikes, dips and level shifts in each zone's hourly series before the cutoff."""
    workspace = open_workspace(spark, data_dir, output_dir)
    return clean_series(steps.load_current_panel(workspace, study.span, study.history))


def arima_cleaning_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    horizon: int = HOURS_PER_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the per-zone forecast error of ARIMA models fitted on the raw and cleaned series."""
    workspace = open_workspace(spark, data_dir, output_dir)
    panel = steps.load_current_panel(workspace, study.span)
    cleaned = repartition_by_zone(
        checkpoint_to_shared_dir(
            clean_series(panel.filter(in_span(HOUR, study.history)))
        )
    )
    anomaly_counts = cleaned.groupBy(ZONE).agg(
        F.count_if(F.col("anomaly") == "spike").alias("spikes"),
        F.count_if(F.col("anomaly") == "dip").alias("dips"),
        F.count_if("is_level_shift").alias("level_shifts"),
    )

    def fit_and_forecast(value_col: str, output_col: str) -> DataFrame:
        forecast = arima.forecast_arima(
            arima.fit_arima(cleaned, study.history, value=value_col), horizon
        )
        return forecast.select(ZONE, HOUR, F.col(PREDICTION).alias(output_col))

    recent_panel = panel.filter(
        in_span(
            HOUR, Span.starting(study.cutoff, horizon).widened(before=HOURS_PER_WEEK)
        )
    )
    forecasts = sort_merge_join(
        fit_and_forecast(COUNT, "raw"), fit_and_forecast(CLEANED, "cleaned")
    )
    scored = sort_merge_join(forecasts, seasonal_naive(recent_panel))
    zone_metrics = scored.groupBy(ZONE).agg(
        *baseline_error_aggs(),
        rmse("raw").alias("rmse_raw"),
        rmse("cleaned").alias("rmse_cleaned"),
    )
    return anomaly_counts.join(zone_metrics, ZONE)
