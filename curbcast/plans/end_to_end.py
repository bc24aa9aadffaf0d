"""Restartable end-to-end pipeline from raw yearly files to summary accuracy metrics."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import PREDICTION, PUBLISHED_PREDICTION
from curbcast.operators.metrics import citywide_summary, wape_by_key
from curbcast.operators.quality import monthly_coverage
from curbcast.operators.ranking import compute_exact_quantiles
from curbcast.plans import serving, steps
from curbcast.plans.serving import JOINT_MODEL
from curbcast.session import new_scratch_path
from curbcast.sources.inputs import TRIPS
from curbcast.sources.layouts import scan_hours
from curbcast.sources.tables import materialize
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import FULL_STUDY, Study

ZONE_SCORES = "zone_scores"


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    study: Study = FULL_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build trips, coverage, features, model, forecasts and zone scores, and return the summary metrics.

    A rerun with the same ``output_dir`` skips stages already completed for the same inputs and study,
    resuming at the first incomplete stage. Without ``output_dir``, every stage runs.
    """
    workspace = open_workspace(spark, data_dir, output_dir or new_scratch_path(spark))
    # A scratch workspace never gets incremental updates, so skip the full trip scan needed for its ledgers.
    workspace = replace(workspace, is_lasting=bool(output_dir))

    trips = steps.materialize_trips(workspace)
    coverage = monthly_coverage(trips, study.span)
    workspace.build(
        "monthly_coverage",
        workspace.fingerprint([TRIPS], study.span),
        partial(materialize, coverage),
    )

    features = steps.materialize_features(workspace, study.span, study.region)
    if not workspace.has_current_model(
        JOINT_MODEL, serving.compute_model_fingerprint(workspace, study)
    ):
        serving.train_joint_model(
            workspace, study, scan_hours(features, study.learning)
        )
    forecasts = serving.publish_forecasts(workspace, study)

    # Each training run writes a new model directory, so its path acts as a fingerprint of all upstream stages.
    scores = wape_by_key(forecasts.withColumnRenamed(PUBLISHED_PREDICTION, PREDICTION))
    workspace.build(
        ZONE_SCORES,
        workspace.models.current(JOINT_MODEL).folder,
        partial(materialize, scores),
    )
    return _build_summary_metrics(
        trips.count(),
        features.read().count(),
        spark.read.parquet(workspace.path(ZONE_SCORES)),
    )


def _build_summary_metrics(
    trip_rows: int, feature_rows: int, scores: DataFrame
) -> DataFrame:
    (median_naive,) = compute_exact_quantiles(scores, "wape_naive", [0.5])
    median_model, p90_model = compute_exact_quantiles(scores, "wape_model", [0.5, 0.9])
    return citywide_summary(scores).select(
        F.lit(trip_rows).cast("long").alias("trip_rows"),
        F.lit(feature_rows).cast("long").alias("feature_rows"),
        "zones_total",
        "holdout_trips",
        "wape_naive",
        F.lit(median_naive).cast("double").alias("median_wape_naive"),
        "wape_model",
        "improvement",
        "zones_beat",
        F.lit(median_model).cast("double").alias("median_wape_model"),
        F.lit(p90_model).cast("double").alias("p90_wape_model"),
    )
