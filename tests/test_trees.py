import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pytest import approx

from curbcast.columns import COUNT, FEATURES, HOUR, NAIVE_FORECAST, PREDICTION, ZONE
from curbcast.functions.wallclock import in_span
from curbcast.models import encoding
from curbcast.models.encoding import CODE
from curbcast.models.forest import TreeSettings, fit_forest
from curbcast.models.joint import (
    JOINT_TREES,
    fit_boosted_joint,
    fit_candidates,
    max_concurrent_fits,
    load_model,
    save_model,
)
from curbcast.models.recursive import forecast_recursively, read_forest
from curbcast.models.specialists import (
    fit_zone_models,
    predict_zone_models,
    zone_feature_importance,
)
from curbcast.operators.features import add_date_features, add_history_features
from curbcast.session import tuned
from curbcast.sources.model_store import ModelStore
from curbcast.timeline import Span, Study
from tests.support import (
    assert_same_rows,
    parse_ts,
    get_executed_plan,
    make_holidays_df,
    make_panel_df,
    rmse,
    to_pandas,
    collect_sorted_tuples,
)

STUDY = Study(Span.of("2024-01-01", "2024-03-18"), cutoff=parse_ts("2024-03-09"))
SMALL_TREE_SETTINGS = TreeSettings(
    max_depth=6, n_trees=4, learning_rate=0.3, min_leaf_rows=10
)


@pytest.fixture(scope="module")
def holidays(spark):
    return make_holidays_df(spark, ("US", "2024-03-11", 1, 1))


@pytest.fixture(scope="module")
def panel(spark):
    """Build eight zones of varying volume with daily and weekly seasonality, plus one active only in the holdout."""
    hour = np.arange(STUDY.span.hours)
    rng = np.random.default_rng(9)
    seasonality = (1 + 0.6 * np.sin(2 * np.pi * hour / 24)) * np.where(
        hour % 168 >= 120, 0.7, 1
    )
    zone_counts = {
        str(scale): rng.poisson(2 * scale * seasonality) for scale in range(1, 9)
    }
    return make_panel_df(
        spark,
        STUDY.span.start,
        zone_counts | {"new": hour >= STUDY.history.hours + 100},
    )


@pytest.fixture(scope="module")
def features(panel, holidays):
    return add_date_features(
        add_history_features(panel), holidays, STUDY.span, "US"
    ).checkpoint()


@pytest.fixture(scope="module")
def holdout(features):
    return features.where(in_span(HOUR, STUDY.holdout))


@pytest.fixture(scope="module")
def trained(features):
    return fit_boosted_joint(features, STUDY, SMALL_TREE_SETTINGS)


@pytest.fixture(scope="module")
def model(spark, trained, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    save_model(trained, store, "joint")
    return load_model(store, "joint")


def test_joint_model_beats_baseline_on_holdout(model, holdout):
    scored_pdf = to_pandas(model.predict(holdout))
    assert rmse(scored_pdf[COUNT], scored_pdf[PREDICTION]) < 0.85 * rmse(
        scored_pdf[COUNT], scored_pdf[NAIVE_FORECAST]
    )


def test_joint_model_captures_variation_in_high_volume_outlier_zone(spark, holidays):
    study = Study(Span.of("2024-01-01", "2024-02-05"), cutoff=parse_ts("2024-02-01"))
    hour = np.arange(study.span.hours)
    rng = np.random.default_rng(12)
    zone_counts = {str(zone): rng.poisson(1, len(hour)) for zone in range(200)}
    zone_counts["huge"] = rng.poisson(1000 + 600 * np.sin(hour / 17))
    features_df = add_date_features(
        add_history_features(make_panel_df(spark, study.span.start, zone_counts)),
        holidays,
        study.span,
        "US",
    )

    model = fit_boosted_joint(features_df, study, SMALL_TREE_SETTINGS)
    scored_pdf = to_pandas(
        model.predict(
            features_df.where(in_span(HOUR, study.holdout) & (F.col(ZONE) == "huge"))
        )
    )
    assert (
        rmse(scored_pdf[COUNT], scored_pdf[PREDICTION]) < 0.2 * scored_pdf[COUNT].std()
    )


def test_default_model_beats_baseline_in_busiest_zone_with_skewed_volumes(
    spark, holidays
):
    study = Study(Span.of("2024-01-01", "2024-01-29"), cutoff=parse_ts("2024-01-24"))
    hour = np.arange(study.span.hours)
    rng = np.random.default_rng(13)
    seasonality = 1 + 0.6 * np.sin(2 * np.pi * hour / 24)
    zone_counts = {
        str(rank): rng.poisson(420 / rank * seasonality) for rank in range(1, 301)
    }
    features_df = add_date_features(
        add_history_features(make_panel_df(spark, study.span.start, zone_counts)),
        holidays,
        study.span,
        "US",
    )

    model = fit_boosted_joint(features_df, study)
    scored_pdf = to_pandas(
        model.predict(
            features_df.where(in_span(HOUR, study.holdout) & (F.col(ZONE) == "1"))
        )
    )
    assert rmse(scored_pdf[COUNT], scored_pdf[PREDICTION]) < rmse(
        scored_pdf[COUNT], scored_pdf[NAIVE_FORECAST]
    )


def test_low_learning_rate_does_not_trigger_premature_early_stopping(features):
    grid = [
        JOINT_TREES._replace(max_depth=3, learning_rate=rate) for rate in (0.1, 0.3)
    ]
    n_trees_low_rate, n_trees_high_rate = (
        model.trees.getNumTrees for model in fit_candidates(features, STUDY, grid)
    )
    assert n_trees_low_rate >= n_trees_high_rate > 2


def test_save_and_load_preserves_predictions(trained, model, holdout):
    assert collect_sorted_tuples(trained.predict(holdout)) == collect_sorted_tuples(
        model.predict(holdout)
    )


def test_training_is_independent_of_holdout_counts_and_input_partitioning(
    trained, features, holdout
):
    altered_df = features.withColumn(
        COUNT, F.when(in_span(HOUR, STUDY.holdout), 999).otherwise(F.col(COUNT))
    )
    retrained_model = fit_boosted_joint(
        altered_df.repartition(3), STUDY, SMALL_TREE_SETTINGS
    )
    assert_same_rows(retrained_model.predict(holdout), trained.predict(holdout))


def test_unseen_zone_is_scored_like_zone_without_history(model, holdout):
    new_zone_df = holdout.where(F.col(ZONE) == "new")
    unseen_zone_df = new_zone_df.withColumn(ZONE, F.lit("never seen"))
    assert_same_rows(
        model.predict(unseen_zone_df).drop(ZONE), model.predict(new_zone_df).drop(ZONE)
    )


def test_model_trained_on_empty_input_predicts_zero(features, holdout):
    empty_model = fit_boosted_joint(features.where("false"), STUDY, SMALL_TREE_SETTINGS)
    assert collect_sorted_tuples(
        empty_model.predict(holdout).select(PREDICTION).distinct()
    ) == [(0.0,)]
    assert {row.importance for row in empty_model.feature_importance().collect()} == {
        0.0
    }


def test_predict_rejects_rows_with_null_history_features(model, features):
    with pytest.raises(PySparkException, match="NULL value"):
        model.predict(features.where(F.col(NAIVE_FORECAST).isNull())).collect()


def test_only_small_fits_run_concurrently(spark):
    assert max_concurrent_fits(spark, 10**12) == 1 < max_concurrent_fits(spark, 10**5)


def test_feature_importance_sums_to_one_and_is_zero_for_constant_features(model):
    importances = dict(collect_sorted_tuples(model.feature_importance()))
    assert importances.keys() == {*FEATURES, ZONE}
    assert (sum(importances.values()), importances["is_holiday"]) == (approx(1), 0)


def test_numpy_forest_matches_mllib_predictions(spark, model, holdout):
    forest = read_forest(spark, model)
    scored_pdf = to_pandas(model.encoding.apply(model.predict(holdout)))
    assert np.isnan(forest.threshold).any()
    assert forest.predict(scored_pdf[[*FEATURES, CODE]].to_numpy(float)) == approx(
        scored_pdf[PREDICTION].to_numpy()
    )


def test_recursive_forecast_matches_one_step_predictions_from_prior_steps(
    model, panel, holidays
):
    horizon = Span.starting(STUDY.cutoff, 200)
    forecast_df = (
        forecast_recursively(model, panel, holidays, "US", horizon.start, horizon.hours)
        .drop("step")
        .checkpoint()
    )

    extended_panel_df = panel.where(in_span(HOUR, STUDY.history)).union(forecast_df)
    features_df = add_date_features(
        add_history_features(extended_panel_df), holidays, horizon, "US"
    ).where(in_span(HOUR, horizon))
    assert_same_rows(
        forecast_df, model.predict(features_df).select(ZONE, HOUR, PREDICTION)
    )


def test_equal_volume_zones_get_distinct_categories_at_high_cardinality(
    spark, holidays
):
    study = Study(Span.of("2024-01-01", "2024-01-10"), cutoff=parse_ts("2024-01-09"))
    zone_counts = {str(zone): np.full(study.span.hours, 3) for zone in range(1100)}
    features_df = add_date_features(
        add_history_features(make_panel_df(spark, study.span.start, zone_counts)),
        holidays,
        study.span,
        "US",
    )
    # Volume and features are identical, so only the zone category distinguishes early-peak from late-peak zones.
    count_offset = F.when(F.hour(HOUR) < 11, 2).otherwise(-2) * F.when(
        F.crc32(ZONE) % 4 == 0, 1
    ).otherwise(-1)
    features_df = features_df.withColumn(COUNT, F.col(COUNT) + count_offset)

    model = fit_boosted_joint(
        features_df, study, SMALL_TREE_SETTINGS._replace(max_depth=2, n_trees=1)
    )
    scored_pdf = to_pandas(
        model.encoding.apply(
            model.predict(features_df.where(in_span(HOUR, study.holdout)))
        )
    )
    assert scored_pdf[CODE].nunique() == model.encoding.unseen_code == 1100
    assert scored_pdf[PREDICTION].to_numpy() == approx(scored_pdf[COUNT].to_numpy())


def test_zone_codes_are_broadcast_only_below_size_threshold(
    spark, model, holdout, monkeypatch
):
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = model.encoding.apply(holdout)
        monkeypatch.setattr(encoding, "MAX_BROADCAST_ZONES", 3)
        non_broadcast_df = model.encoding.apply(holdout)
        assert "Broadcast" in get_executed_plan(broadcast_df)
        assert "Broadcast" not in get_executed_plan(non_broadcast_df)
        assert_same_rows(broadcast_df, non_broadcast_df)


def test_zone_models_beat_baseline_and_predict_zero_without_training_demand(
    features, holdout
):
    zone_models = fit_zone_models(features, STUDY.learning)
    scored_pdf = to_pandas(predict_zone_models(zone_models, holdout))
    importance_totals = (
        to_pandas(zone_feature_importance(zone_models)).groupby(ZONE).importance.sum()
    )

    assert rmse(scored_pdf[COUNT], scored_pdf[PREDICTION]) < 0.85 * rmse(
        scored_pdf[COUNT], scored_pdf[NAIVE_FORECAST]
    )
    assert set(scored_pdf[scored_pdf[ZONE] == "new"][PREDICTION]) == {0}
    assert importance_totals.tolist() == approx([1] * 8 + [0])


def test_predict_zone_models_handles_unmatched_zones(features, holdout):
    zone_models = fit_zone_models(
        features.where(F.col(ZONE).isin("1", "2")), STUDY.learning
    )
    scored_df = predict_zone_models(
        zone_models, holdout.where(F.col(ZONE).isin("2", "3"))
    )
    assert collect_sorted_tuples(
        scored_df.groupBy(ZONE).agg(F.count("*"), F.count(PREDICTION))
    ) == [("2", 216, 216), ("3", 216, 0)]


def predict_with_brute_force_tree(
    inputs: np.ndarray, residual: np.ndarray, depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Return each row's leaf mean from a tree fitted by trying every feature and threshold at each node."""
    masks = [column <= value for column in inputs.T for value in np.unique(column)]
    valid_splits = [
        mask for mask in masks if min(mask.sum(), (~mask).sum()) >= min_leaf_rows
    ]
    fitted = np.full(len(residual), residual.mean())
    if depth and valid_splits:
        best_split = min(
            valid_splits,
            key=lambda mask: sum(
                residual[side].var() * side.sum() for side in (mask, ~mask)
            ),
        )
        for side in (best_split, ~best_split):
            fitted[side] = predict_with_brute_force_tree(
                inputs[side], residual[side], depth - 1, min_leaf_rows
            )
    return fitted


def test_boosting_matches_brute_force_reference():
    rng = np.random.default_rng(11)
    inputs = np.c_[rng.integers(0, 6, (400, 3)), np.ones(400)]
    labels = inputs[:, 0] * inputs[:, 1] + rng.normal(size=400)
    settings = TreeSettings(max_depth=3, n_trees=5, learning_rate=0.4, min_leaf_rows=15)

    expected = np.full(400, labels.mean())
    for _ in range(settings.n_trees):
        expected += 0.4 * predict_with_brute_force_tree(
            inputs, labels - expected, settings.max_depth, settings.min_leaf_rows
        )
    forest, gains = fit_forest(inputs, labels, settings)
    assert forest.predict(inputs) == approx(expected)
    assert gains[3] == 0
