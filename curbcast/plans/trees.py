"""Jobs that train, save, evaluate and publish the boosted-tree models.

Jobs that load a joint model look it up by name, train a standard model only if it is missing, and never overwrite it.
Except in the recursive forecast, the models use each hour's observed features, so forecasts are one hour ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.columns import (
    ALL,
    COUNT,
    HOUR,
    NAIVE_FORECAST,
    PREDICTION,
    PUBLISHED_PREDICTION,
    SPLIT,
    WEEKLY_MEAN,
    ZONE,
)
from curbcast.functions.accuracy import mae, mse, rmse, total_trips
from curbcast.functions.wallclock import month_label, in_span
from curbcast.models.forest import TreeSettings
from curbcast.models.joint import JOINT_TREES, load_model
from curbcast.models.recursive import forecast_recursively
from curbcast.models.specialists import (
    fit_zone_models,
    predict_zone_models,
    zone_feature_importance,
)
from curbcast.operators.features import (
    LOOKBACK_HOURS,
    build_features,
    build_panel_features,
)
from curbcast.operators.metrics import wape_by_key, wape_summary, wape_with_total
from curbcast.operators.panel import sort_merge_join, filter_by_zones
from curbcast.operators.ranking import POSITION
from curbcast.operators.splits import HOLDOUT, TRAIN, assign_sequential_split
from curbcast.operators.trips import union_all
from curbcast.plans import serving, steps
from curbcast.plans.serving import JOINT_MODEL
from curbcast.session import (
    checkpoint_to_shared_dir,
    run_concurrently,
    get_small_split_config,
    tuned,
)
from curbcast.sources.inputs import HOLIDAYS
from curbcast.sources.tables import require_equal
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import FULL_STUDY, TRIAL_STUDY, HOURS_PER_WEEK, Span, Study

# A high-volume zone with regular demand, used for the initial comparison of model families.
TRIAL_ZONE = "237"


def single_zone_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = TRIAL_ZONE,
    study: Study = TRIAL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a boosted-tree model for one zone, and score its training and holdout hours."""
    workspace = open_workspace(spark, data_dir, output_dir)
    trips = filter_by_zones(steps.load_current_trips(workspace, study.span), [zone])
    holidays = HOLIDAYS.read(spark, data_dir)
    features = checkpoint_to_shared_dir(
        build_features(trips, holidays, study.span, study.region, study.warmed_up)
    )
    model = fit_zone_models(features, study.learning)
    workspace.models.save_table(
        _get_single_zone_model_name(zone),
        model,
        serving.compute_model_fingerprint(workspace, study),
        study.cutoff,
    )

    scored = predict_zone_models(
        workspace.models.load_table(_get_single_zone_model_name(zone)),
        features,
        PUBLISHED_PREDICTION,
    )
    split = F.when(in_span(HOUR, study.holdout), HOLDOUT).otherwise(TRAIN)
    return scored.select(
        HOUR, split.alias(SPLIT), COUNT, NAIVE_FORECAST, PUBLISHED_PREDICTION
    )


def joint_model_train(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    settings: TreeSettings = JOINT_TREES,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the joint model, and report the reloaded model's training and validation error."""
    workspace = open_workspace(spark, data_dir, output_dir)
    features = steps.study_features(workspace, study, study.learning, reread=True)
    trained_model = serving.train_joint_model(
        workspace, study, features, settings, model_name
    )

    scored = load_model(workspace.models, model_name).predict(features)
    by_split = trained_model.predict(scored, "as_trained").groupBy(
        assign_sequential_split(study).alias(SPLIT)
    )
    with tuned(spark, get_small_split_config(spark)):
        report = checkpoint_to_shared_dir(
            by_split.agg(
                F.min(HOUR).alias("first_hour"),
                F.max(HOUR).alias("last_hour"),
                *_build_baseline_aggregates(),
                rmse(PREDICTION).alias("rmse_model"),
                F.count_if(F.col(PREDICTION) != F.col("as_trained")).alias(
                    "n_differing"
                ),
            )
        )
    n_differing = sum(row.n_differing for row in report.collect())
    require_equal("rows that the reloaded model predicts differently", n_differing, 0)
    return report.drop("n_differing")


def holdout_wape_report(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare joint model and weekly baseline holdout WAPE, citywide and per zone, by descending trip count."""
    scored = serving.score_holdout(
        open_workspace(spark, data_dir, output_dir), study, model_name
    )
    return wape_with_total(wape_by_key(scored)).orderBy(F.desc("holdout_trips"), ZONE)


def holdout_wape_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the zones where the joint model outperforms the baseline, and compute quantiles of per-zone WAPE."""
    scored = serving.score_holdout(
        open_workspace(spark, data_dir, output_dir), study, model_name
    )
    return wape_summary(wape_by_key(scored))


def tree_holdout_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the joint model's MAE, MSE and RMSE on the holdout, per month and overall."""
    scored = serving.score_holdout(
        open_workspace(spark, data_dir, output_dir), study, model_name
    )
    return (
        scored.withColumn("period", month_label(F.col(HOUR)))
        .rollup("period")
        .agg(
            *_build_baseline_aggregates(),
            mae(PREDICTION).alias("mae"),
            mse(PREDICTION).alias("mse"),
            rmse(PREDICTION).alias("rmse"),
        )
        .fillna({"period": ALL})
    )


def forecast_table_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the holdout with the joint model and publish the forecasts to the serving table."""
    return serving.publish_forecasts(
        open_workspace(spark, data_dir, output_dir), study, model_name, reuse=False
    )


def named_model_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    model_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a model's holdout forecasts under its name. Defaults to all three standard models."""
    workspace = open_workspace(spark, data_dir, output_dir)
    if model_name is None:
        serving.train_missing_models(workspace, study)
    return union_all(
        serving.publish_forecasts(workspace, study, name, reuse=False).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name in (serving.TRAINERS if model_name is None else [model_name])
    ).drop(WEEKLY_MEAN)


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = TRIAL_ZONE,
    study: Study = FULL_STUDY,
    trial: Study = TRIAL_STUDY,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the features of the single-zone and joint models by importance (share of total split gain)."""
    workspace = open_workspace(spark, data_dir, output_dir)

    def get_single_zone_importance() -> DataFrame:
        if not workspace.has_model(
            _get_single_zone_model_name(zone),
            serving.compute_model_fingerprint(workspace, trial),
        ):
            single_zone_tree(
                spark, data_dir, zone=zone, study=trial, output_dir=output_dir
            )
        return zone_feature_importance(
            workspace.models.load_table(_get_single_zone_model_name(zone))
        )

    def get_joint_importance() -> DataFrame:
        return serving.joint_model(workspace, study, model_name).feature_importance()

    # Training one zone leaves most cores idle, so a missing joint model is trained concurrently.
    single_zone_importance, joint_importance = run_concurrently(
        spark, lambda func: func(), [get_single_zone_importance, get_joint_importance]
    )
    importances = single_zone_importance.select(
        F.lit("single_tree").alias("model"), "feature", "importance"
    ).union(joint_importance.select(F.lit("joint_tree"), "feature", "importance"))
    rank_window = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return importances.withColumn(
        POSITION, F.row_number().over(rank_window).cast("long")
    )


def recursive_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    horizon: int = HOURS_PER_WEEK,
    model_name: str = JOINT_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Recursively forecast a full week from the cut-off with the joint model, for a fair comparison with ARIMA.

    ``one_step_prediction`` is the same model's prediction from observed features. The recursive
    forecast tends to underpredict, because the trees treat a predicted fraction of a trip as zero.
    """
    workspace = open_workspace(spark, data_dir, output_dir)
    model = serving.joint_model(workspace, study, model_name)
    holidays = HOLIDAYS.read(spark, data_dir)
    forecast_span = Span.starting(study.cutoff, horizon)
    panel = steps.load_current_panel(
        workspace,
        study.span,
        forecast_span.widened(before=LOOKBACK_HOURS).clipped(study.span),
    )
    recursive_forecast = forecast_recursively(
        model, panel, holidays, study.region, study.cutoff, horizon
    )
    observed_features = build_panel_features(
        panel, holidays, forecast_span, study.region
    )
    joined = sort_merge_join(
        recursive_forecast,
        model.predict(observed_features, "one_step_prediction"),
        how="left",
    )
    return joined.select(
        ZONE, "step", HOUR, COUNT, NAIVE_FORECAST, PREDICTION, "one_step_prediction"
    )


def _get_single_zone_model_name(zone: str) -> str:
    return f"single_tree_{zone}"


def _build_baseline_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        total_trips().alias("trips"),
        rmse(NAIVE_FORECAST).alias("rmse_naive"),
        rmse(WEEKLY_MEAN).alias("rmse_weekly_mean"),
    ]
