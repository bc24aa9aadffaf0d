"""Model comparison experiments. Models are always evaluated on identical rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import HOUR, NAIVE_FORECAST, PREDICTION, ZONE
from curbcast.functions.accuracy import mae, rmse, total_trips
from curbcast.functions.wallclock import in_span
from curbcast.models.arima import fit_arima, forecast_arima
from curbcast.models.joint import fit_boosted_joint, load_model, pack_study_features
from curbcast.models.specialists import fit_zone_models, predict_zone_models
from curbcast.operators.metrics import compare_models
from curbcast.operators.panel import sort_merge_join, repartition_by_zone
from curbcast.operators.splits import split_holdout
from curbcast.operators.trips import union_all
from curbcast.operators.weather import DEFAULT_STATION
from curbcast.plans import serving, steps
from curbcast.session import (
    NARROW_ROW_ARROW_CONFIG,
    WINDOW_BUFFER_CONFIG,
    checkpoint_to_shared_dir,
    run_concurrently,
    tuned,
)
from curbcast.sources.tables import materialize
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import (
    FULL_STUDY,
    TRIAL_STUDY,
    HOURS_PER_WEEK,
    Span,
    Study,
    offset_month_start,
)

# Concurrent folds keep the cores busy while one selects tree splits. Each fold caches its own copy of the data.
FOLDS_AT_ONCE = 3


def model_bakeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = TRIAL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the baseline, ARIMA, per-zone and joint tree models for each zone on the trial week.

    Forecast horizons differ, as reported in ``horizon_hours``: one hour for the trees, one week for the others.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    features = steps.study_features(workspace, study, study.span, reread=True)
    history, holdout = split_holdout(repartition_by_zone(features), study.cutoff)
    arima_forecasts = forecast_arima(
        fit_arima(history, study.history), study.holdout.hours
    )
    zone_models = fit_zone_models(history, study.learning)

    scored = predict_zone_models(zone_models, holdout, "single_tree")
    scored = sort_merge_join(
        fit_boosted_joint(features, study).predict(scored, "joint_tree"),
        arima_forecasts,
    )
    forecast_columns = {
        "seasonal_naive": NAIVE_FORECAST,
        "arima": PREDICTION,
        "single_tree": "single_tree",
        "joint_tree": "joint_tree",
    }
    model = F.col("model")
    horizon = (
        F.when(model == "seasonal_naive", HOURS_PER_WEEK)
        .when(model == "arima", study.holdout.hours)
        .otherwise(1)
    )
    comparison = compare_models(scored, forecast_columns, "seasonal_naive").withColumn(
        "horizon_hours", horizon.cast("long")
    )
    columns = [
        ZONE,
        "model",
        "holdout_trips",
        "horizon_hours",
        "mae_naive",
        "rmse_naive",
        "mae",
        "rmse",
        "verdict",
    ]
    return materialize(comparison.select(*columns), workspace.path("model_bakeoff"))


def specialist_vs_joint(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save one boosted tree model per zone, and compare each with the joint model on the holdout."""
    workspace = open_workspace(spark, data_dir, output_dir)
    history = steps.study_features(workspace, study, study.learning)
    with tuned(spark, NARROW_ROW_ARROW_CONFIG | WINDOW_BUFFER_CONFIG):
        workspace.models.save_table(
            "zone_specialists", fit_zone_models(history, study.learning)
        )

    holdout = serving.score_holdout(workspace, study)
    zone_metrics = (
        predict_zone_models(
            workspace.models.load_table("zone_specialists"), holdout, "specialist"
        )
        .groupBy(ZONE)
        .agg(
            total_trips().alias("holdout_trips"),
            rmse(NAIVE_FORECAST).alias("rmse_naive"),
            rmse("specialist").alias("rmse_specialist"),
            rmse(PREDICTION).alias("rmse_joint"),
        )
    )
    joint_rmse = F.col("rmse_joint")
    specialist_rmse = F.col("rmse_specialist")
    winner = (
        F.when(joint_rmse < specialist_rmse, "joint")
        .when(specialist_rmse < joint_rmse, "specialist")
        .otherwise("tie")
    )
    return zone_metrics.withColumn("winner", winner)


def weather_model_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    station: str = DEFAULT_STATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a joint model with same-day temperature and precipitation, and compare it with the base model.

    Both use the serving model's hyperparameters. If the serving model was trained on different data,
    it is left in place and the comparison uses an unsaved refit instead.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    features = steps.study_features(workspace, study, study.warmed_up, reread=True)
    base_model = serving.joint_model(workspace, study, features=features)
    if not workspace.has_current_model(
        serving.JOINT_MODEL, serving.compute_model_fingerprint(workspace, study)
    ):
        base_model = fit_boosted_joint(features, study, base_model.settings)
    serving.train_weather_model(workspace, study, features, station)

    variants = {
        "base": base_model,
        "weather": load_model(workspace.models, serving.WEATHER_MODEL),
    }
    holdout = features.filter(in_span(HOUR, study.holdout))
    scored = serving.build_model_inputs(
        workspace, variants["weather"], holdout, study.holdout
    )
    for name, model in variants.items():
        scored = model.predict(scored, name)
    variant_structs = [
        F.struct(
            F.lit(name).alias("variant"),
            F.lit(model.trees.numFeatures).cast("long").alias("n_features"),
            F.count("*").alias("n_rows"),
            total_trips().alias("holdout_trips"),
            rmse(NAIVE_FORECAST).alias("rmse_naive"),
            mae(name).alias("mae"),
            rmse(name).alias("rmse"),
        )
        for name, model in variants.items()
    ]
    return scored.agg(F.array(*variant_structs).alias("variants")).select(
        F.inline("variants")
    )


def tree_tuning_search(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    depths: Sequence[int] = serving.TUNING_DEPTHS,
    learning_rates: Sequence[float] = serving.TUNING_RATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Grid search tree depth and learning rate on the validation set and save the best model.

    Only the best model is evaluated on the holdout.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    grid, validation_rmses, naive_rmse, n_rows, best_index = serving.train_tuned_model(
        workspace, study, depths=depths, learning_rates=learning_rates
    )
    candidate_structs = [
        F.struct(
            F.lit(index + 1).cast("long").alias("candidate"),
            F.lit(settings.max_depth).cast("long").alias("max_depth"),
            F.lit(float(settings.learning_rate)).alias("learning_rate"),
            F.lit(n_rows).cast("long").alias("validation_rows"),
            F.lit(naive_rmse).cast("double").alias("validation_rmse_naive"),
            F.lit(validation_rmses[index]).cast("double").alias("validation_rmse"),
            F.lit(index == best_index).alias("chosen"),
            F.when(F.lit(index == best_index), rmse(PREDICTION)).alias("holdout_rmse"),
        )
        for index, settings in enumerate(grid)
    ]
    best_model = load_model(workspace.models, serving.TUNED_MODEL)
    holdout = best_model.predict(steps.study_features(workspace, study, study.holdout))
    return holdout.agg(F.array(*candidate_structs).alias("candidates")).select(
        F.inline("candidates")
    )


def joint_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    n_folds: int = 3,
    fold_months: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the joint model against the baseline, retraining on expanding windows up to the study cutoff."""
    workspace = open_workspace(spark, data_dir, output_dir)
    folds = []
    for fold_offset in reversed(range(n_folds)):
        cutoff = offset_month_start(study.cutoff, -fold_offset * fold_months)
        span = Span(study.span.start, offset_month_start(cutoff, fold_months)).clipped(
            study.span
        )
        folds.append(replace(study, span=span, cutoff=cutoff))

    history = steps.study_features(workspace, study, study.learning)
    demand = steps.load_current_demand(workspace, study.span)
    packed_features = pack_study_features(history, demand, folds)
    if packed_features is None:
        history = demand = checkpoint_to_shared_dir(history)
    test_features = steps.study_features(
        workspace, study, Span(folds[0].cutoff, study.span.end), reread=True
    )

    def evaluate_fold(fold: Study) -> DataFrame:
        model = fit_boosted_joint(history, fold, demand=demand, packed=packed_features)
        scored = model.predict(test_features.filter(in_span(HOUR, fold.holdout)))
        n_zones = (F.count("*") / fold.holdout.hours).cast("long")
        return scored.agg(
            F.lit(fold.cutoff.date()).alias("cutoff"),
            (n_zones * fold.learning.hours).alias("history_rows"),
            F.count("*").alias("test_rows"),
            total_trips().alias("test_trips"),
            mae(NAIVE_FORECAST).alias("mae_naive"),
            rmse(NAIVE_FORECAST).alias("rmse_naive"),
            mae(PREDICTION).alias("mae_model"),
            rmse(PREDICTION).alias("rmse_model"),
        )

    return union_all(run_concurrently(spark, evaluate_fold, folds, FOLDS_AT_ONCE))
