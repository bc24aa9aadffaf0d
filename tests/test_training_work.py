"""Tests for the intermediate results that joint model training jobs compute and materialize."""

from threading import Barrier
from unittest.mock import patch

import pytest

from curbcast.columns import HOUR, NAIVE_FORECAST, PREDICTION, ZONE
from curbcast.plans import experiments, serving, steps, trees
from curbcast.session import WINDOW_BUFFER_CONFIG
from curbcast.sources.tables import PartitionedTable
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import TRIAL_STUDY
from tests.support import frames_computed, to_pandas


def test_feature_table_build_applies_window_buffer_config_when_unset(
    spark, awkward_dir
):
    ((key, value),) = WINDOW_BUFFER_CONFIG.items()

    def raise_with_config_value(*_):
        raise InterruptedError(spark.conf.get(key))

    spark.conf.unset(key)
    try:
        with patch.object(
            PartitionedTable, "replace", raise_with_config_value
        ), pytest.raises(InterruptedError, match=value):
            steps.materialize_features(
                open_workspace(spark, awkward_dir), TRIAL_STUDY.span, TRIAL_STUDY.region
            )
    finally:
        spark.conf.set(key, value)


def test_on_demand_training_skips_feature_materialization_and_gives_same_predictions(
    spark, awkward_dir, tmp_path
):
    workspace = open_workspace(spark, awkward_dir, str(tmp_path))
    with frames_computed() as computed_dfs:
        on_demand_model = serving.joint_model(workspace, TRIAL_STUDY)
    assert not any(NAIVE_FORECAST in df.columns for df in computed_dfs)

    features_df = steps.study_features(
        workspace, TRIAL_STUDY, TRIAL_STUDY.warmed_up, reread=True
    )
    reference_model = serving.train_joint_model(workspace, TRIAL_STUDY, features_df)
    scored_pdf = to_pandas(
        reference_model.predict(on_demand_model.predict(features_df), "from_stored"),
        ZONE,
        HOUR,
    )
    assert (scored_pdf[PREDICTION] == scored_pdf["from_stored"]).all()


def test_tuning_search_uses_all_validation_hours_without_materializing_features(
    spark, awkward_dir, tmp_path
):
    with frames_computed() as computed_dfs:
        (result,) = experiments.tree_tuning_search(
            spark,
            awkward_dir,
            study=TRIAL_STUDY,
            depths=[2],
            learning_rates=[0.3],
            output_dir=str(tmp_path),
        ).collect()
    assert not any(NAIVE_FORECAST in df.columns for df in computed_dfs)
    n_zones = steps.load_current_zones(
        open_workspace(spark, awkward_dir), TRIAL_STUDY.span
    ).count()
    assert result.validation_rows == n_zones * TRIAL_STUDY.validation.hours


def test_feature_importance_job_trains_both_models_concurrently(
    spark, awkward_dir, tmp_path
):
    barrier = Barrier(2, timeout=20)

    def wait_and_raise(*_, **__):
        barrier.wait()
        raise InterruptedError

    with patch.object(trees, "single_zone_tree", wait_and_raise), patch.object(
        serving, "joint_model", wait_and_raise
    ):
        with pytest.raises(InterruptedError):
            trees.tree_feature_importance(spark, awkward_dir, output_dir=str(tmp_path))
