"""Test jobs that use a fitted model: compare exact outputs with reference SQL and check holdout accuracy."""

import functools

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from curbcast.columns import (
    COUNT,
    FEATURES,
    HOUR,
    NAIVE_FORECAST,
    PUBLISHED_PREDICTION,
    WEEKLY_MEAN,
    ZONE,
)
from curbcast.plans.baselines_sql import NAIVE_BASELINE_ERRORS
from curbcast.plans.catalog import JOBS
from curbcast.plans.features_sql import HOURLY_FEATURE_TABLE
from curbcast.timeline import FULL_STUDY, TRIAL_STUDY, Span
from tests.support import rmse, run_sql, sound_plans, to_pandas


@pytest.fixture(scope="module")
def data_dir(awkward_dir):
    return awkward_dir


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Return a function that runs a job by name, checks its physical plans and caches the result."""

    @functools.cache
    def run_job(name: str) -> pd.DataFrame:
        with sound_plans():
            return to_pandas(JOBS[name](spark, data_dir))

    return run_job


@pytest.fixture(scope="module")
def truth(data_dir):
    """Return a function that filters the reference SQL feature table to a given period."""
    features_df = run_sql(HOURLY_FEATURE_TABLE, data_dir).to_pandas()
    return lambda period: features_df[
        (features_df[HOUR] >= period.start) & (features_df[HOUR] < period.end)
    ]


@pytest.fixture(scope="module")
def published(result):
    return result("forecast_table_publish").rename(
        columns={PUBLISHED_PREDICTION: "predicted"}
    )


def assert_columns_match(
    left: pd.DataFrame, right: pd.DataFrame, keys: list[str], columns: list[str]
) -> None:
    sorted_dfs = [
        df.sort_values(keys, ignore_index=True)[keys + columns] for df in (left, right)
    ]
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False, rtol=1e-9)


def pooled_rmse(errors: pd.Series) -> float:
    return rmse(errors, 0)


def quantile(values: pd.Series, q: float) -> float:
    return np.quantile(values.dropna(), q, method="inverted_cdf")


def test_joint_model_train(result, truth):
    report_df = result("joint_model_train").set_index("split_name")
    for split, period in {
        "train": FULL_STUDY.training,
        "validation": FULL_STUDY.validation,
    }.items():
        row = report_df.loc[split]
        split_df = truth(period)
        assert (row.first_hour, row.last_hour) == (
            split_df[HOUR].min(),
            split_df[HOUR].max(),
        )
        assert (row.n_rows, row.trips) == (len(split_df), split_df[COUNT].sum())
        assert row.rmse_naive == approx(rmse(split_df[COUNT], split_df[NAIVE_FORECAST]))
        assert row.rmse_weekly_mean == approx(
            rmse(split_df[COUNT], split_df[WEEKLY_MEAN])
        )
        assert row.rmse_model < min(row.rmse_naive, row.rmse_weekly_mean)


def test_forecast_table_publish(published, truth):
    assert_columns_match(
        published,
        truth(FULL_STUDY.holdout),
        [ZONE, HOUR],
        [COUNT, NAIVE_FORECAST, WEEKLY_MEAN],
    )
    model_rmse, naive_rmse, weekly_rmse = (
        rmse(published[COUNT], published[name])
        for name in ("predicted", NAIVE_FORECAST, WEEKLY_MEAN)
    )
    assert model_rmse < min(naive_rmse, weekly_rmse)


def test_streaming_predictions_match_published_predictions(spark, data_dir, result):
    streamed_df = to_pandas(
        JOBS["stream_model_scoring"](spark, data_dir, files_per_batch=1)
    )
    assert_columns_match(
        streamed_df,
        result("forecast_table_publish"),
        [ZONE, HOUR],
        [COUNT, PUBLISHED_PREDICTION],
    )


def test_holdout_wape_report_and_summary(result, published):
    report_df = result("holdout_wape_report")
    total_row = report_df[report_df[ZONE] == "all"].iloc[0]
    zones_df = report_df[report_df[ZONE] != "all"]
    errors_df = published.assign(
        holdout_trips=published[COUNT],
        abs_error_naive=(published[COUNT] - published[NAIVE_FORECAST]).abs(),
        abs_error_model=(published[COUNT] - published.predicted).abs(),
    )
    sum_columns = ["holdout_trips", "abs_error_naive", "abs_error_model"]

    assert_columns_match(
        zones_df,
        errors_df.groupby(ZONE, as_index=False)[sum_columns].sum(),
        [ZONE],
        sum_columns,
    )
    assert report_df.holdout_trips.is_monotonic_decreasing
    assert total_row[sum_columns].tolist() == approx(
        zones_df[sum_columns].sum().tolist()
    )
    assert total_row.wape_model == approx(
        total_row.abs_error_model / total_row.holdout_trips
    )
    assert total_row.wape_model < total_row.wape_naive
    beats_baseline = zones_df.wape_model < zones_df.wape_naive
    assert result("holdout_wape_summary").iloc[0].to_dict() == approx(
        {
            "zones_total": len(zones_df),
            "zones_beat": beats_baseline.sum(),
            "share_beat": beats_baseline.mean(),
            "median_wape": quantile(zones_df.wape_model, 0.5),
            "p90_wape": quantile(zones_df.wape_model, 0.9),
            "median_wape_naive": quantile(zones_df.wape_naive, 0.5),
        }
    )


def test_tree_holdout_errors(result, published):
    report_df = result("tree_holdout_errors").set_index("period")
    forecasts_by_period = {
        "all": published,
        **dict(list(published.groupby(published[HOUR].dt.strftime("%Y-%m")))),
    }
    assert set(report_df.index) == set(forecasts_by_period)
    for period, period_df in forecasts_by_period.items():
        residuals = period_df[COUNT] - period_df.predicted
        expected = [
            len(period_df),
            residuals.abs().mean(),
            (residuals**2).mean(),
            pooled_rmse(residuals),
        ]
        assert report_df.loc[
            period, ["n_rows", "mae", "mse", "rmse"]
        ].tolist() == approx(expected)


def test_forecast_vs_actual(result, published, data_dir):
    series_df = result("forecast_vs_actual")
    requested_zones = run_sql(
        "SELECT DISTINCT zone_id::VARCHAR AS zone FROM demand_requests", data_dir
    )["zone"].to_pylist()
    expected_df = published[published[ZONE].isin(requested_zones)].rename(
        columns={COUNT: "actual"}
    )
    expected_df["zone_total"] = expected_df.groupby(ZONE).actual.transform("sum")
    zone_abs_error = (
        (expected_df.actual - expected_df.predicted)
        .abs()
        .groupby(expected_df[ZONE])
        .transform("sum")
    )
    expected_df["zone_wape"] = zone_abs_error / expected_df.zone_total.clip(lower=1)

    assert_columns_match(
        series_df,
        expected_df,
        [ZONE, HOUR],
        ["actual", "predicted", "zone_total", "zone_wape"],
    )
    assert series_df.groupby(ZONE)[HOUR].is_monotonic_increasing.all()


def test_recursive_week_forecast(result, published):
    forecast_df = result("recursive_week_forecast").rename(
        columns={"one_step_prediction": "predicted"}
    )
    assert_columns_match(
        forecast_df,
        published[published[HOUR] < "2026-03-08"],
        [ZONE, HOUR],
        [COUNT, NAIVE_FORECAST, "predicted"],
    )
    first_step_df = forecast_df[forecast_df.step == 1]
    assert first_step_df.prediction.tolist() == approx(first_step_df.predicted.tolist())
    assert rmse(forecast_df[COUNT], forecast_df.prediction) < rmse(
        forecast_df[COUNT], forecast_df[NAIVE_FORECAST]
    )


def test_coming_week_forecast_against_actuals(spark, data_dir, truth):
    span = Span.of("2025-01-01", "2026-04-13")
    forecast_df = to_pandas(JOBS["coming_week_forecast"](spark, data_dir, span=span))
    scored_df = forecast_df.merge(truth(Span.starting(span.end, 168)), on=[ZONE, HOUR])
    best_constant_forecast = scored_df.groupby(ZONE)[COUNT].transform("mean")

    assert (
        len(scored_df)
        == len(forecast_df)
        == 168 * truth(span).query(f"{COUNT} > 0")[ZONE].nunique()
    )
    assert rmse(scored_df[COUNT], scored_df.prediction) < rmse(
        scored_df[COUNT], best_constant_forecast
    )
    assert rmse(scored_df[COUNT], scored_df.prediction) < rmse(
        scored_df[COUNT], scored_df[NAIVE_FORECAST]
    )


def test_single_zone_tree(spark, data_dir, result, truth):
    scored_df = result("single_zone_tree")
    train_df, holdout_df = (
        scored_df[scored_df.split_name == name] for name in ("train", "holdout")
    )

    assert_columns_match(
        scored_df,
        truth(TRIAL_STUDY.warmed_up).query(f"{ZONE} == '237'"),
        [HOUR],
        [COUNT, NAIVE_FORECAST],
    )
    assert rmse(train_df[COUNT], train_df[PUBLISHED_PREDICTION]) < train_df[COUNT].std(
        ddof=0
    )
    assert rmse(holdout_df[COUNT], holdout_df[PUBLISHED_PREDICTION]) < rmse(
        holdout_df[COUNT], holdout_df[NAIVE_FORECAST]
    )
    assert JOBS["single_zone_tree"](spark, data_dir, zone="99999").count() == 0


def test_tree_feature_importance(result):
    importances_by_model = dict(
        list(result("tree_feature_importance").groupby("model"))
    )
    assert (
        set(importances_by_model["single_tree"].feature)
        == set(importances_by_model["joint_tree"].feature) - {ZONE}
        == set(FEATURES)
    )
    assert (
        importances_by_model["single_tree"]
        .set_index("feature")
        .importance["month_of_year"]
        == 0
    )
    for model_df in importances_by_model.values():
        assert model_df.importance.sum() == approx(1)
        sorted_df = model_df.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert sorted_df.position.tolist() == list(range(1, len(model_df) + 1))


def test_arima_trial(result, data_dir):
    trial_df = result("arima_trial")
    baseline_df = run_sql(NAIVE_BASELINE_ERRORS, data_dir).to_pandas()
    assert_columns_match(
        trial_df, baseline_df, [ZONE], ["holdout_trips", "mae_naive", "rmse_naive"]
    )
    assert (trial_df.mae <= trial_df.rmse + 1e-12).all()
    assert pooled_rmse(trial_df.rmse) < pooled_rmse(trial_df.rmse_naive)


def test_arima_zone_models(result, truth):
    models_df = result("arima_zone_models")
    counts_by_zone = truth(FULL_STUDY.history).groupby(ZONE)[COUNT]
    expected_df = counts_by_zone.agg(
        n_hours="size", train_trips="sum", count_stddev=lambda c: c.std(ddof=0)
    ).reset_index()
    assert_columns_match(
        models_df, expected_df, [ZONE], ["n_hours", "train_trips", "count_stddev"]
    )
    assert (models_df.fit_rmse <= models_df.count_stddev + 1e-12).all()
    assert (models_df.aic.isna() == (models_df.count_stddev == 0)).all()


def test_arima_week_forecast(result, truth):
    forecast_df = result("arima_week_forecast")
    assert_columns_match(
        forecast_df,
        truth(Span.starting(FULL_STUDY.cutoff, 168)),
        [ZONE, HOUR],
        [COUNT, NAIVE_FORECAST],
    )
    assert np.allclose(
        forecast_df.abs_error, (forecast_df[COUNT] - forecast_df.prediction).abs()
    )
    assert pooled_rmse(forecast_df.abs_error) < rmse(
        forecast_df[COUNT], forecast_df[NAIVE_FORECAST]
    )


def test_daily_arima_with_holidays(result, truth):
    daily_df = result("daily_arima_with_holidays")
    hourly_df = truth(FULL_STUDY.holdout.widened(before=168))
    totals_df = hourly_df.groupby(
        [ZONE, hourly_df[HOUR].dt.date.rename("forecast_date")]
    ).agg(
        trips=(COUNT, "sum"),
        is_holiday=("is_holiday", "max"),
        weekday=("day_of_week", "max"),
    )
    totals_df["naive"] = totals_df.groupby([ZONE, "weekday"]).trips.transform("first")
    expected_df = totals_df.reset_index().loc[
        lambda df: df.forecast_date >= FULL_STUDY.cutoff.date()
    ]

    assert_columns_match(
        daily_df, expected_df, [ZONE, "forecast_date"], ["trips", "is_holiday", "naive"]
    )
    assert (daily_df[daily_df.is_holiday == 0].holiday_effect == 0).all()
    assert rmse(daily_df.trips, daily_df.prediction) < rmse(
        daily_df.trips, daily_df.prediction - daily_df.holiday_effect
    )
    assert rmse(daily_df.trips, daily_df.prediction) < rmse(
        daily_df.trips, daily_df.naive
    )


def test_arima_series_cleaning_and_ablation(result, truth):
    cleaned_df = result("arima_series_cleaning")
    ablation_df = result("arima_cleaning_ablation")
    assert_columns_match(cleaned_df, truth(FULL_STUDY.history), [ZONE, HOUR], [COUNT])
    assert (cleaned_df.cleaned_count >= 0).all()
    assert (
        0
        < (cleaned_df.anomaly != "none").sum()
        == ablation_df.spikes.sum() + ablation_df.dips.sum()
        < len(cleaned_df) / 100
    )
    assert pooled_rmse(ablation_df.rmse_raw) == approx(
        pooled_rmse(result("arima_week_forecast").abs_error)
    )
    assert pooled_rmse(ablation_df.rmse_cleaned) < pooled_rmse(ablation_df.rmse_naive)


def test_model_bakeoff(result):
    scores_df = result("model_bakeoff")
    scores_by_model = dict(list(scores_df.groupby("model")))
    single_zone_df = result("single_zone_tree").query("split_name == 'holdout'")
    min_mae = scores_df.groupby(ZONE).mae.transform("min")
    conditions = [
        scores_df.model == "seasonal_naive",
        scores_df.mae >= scores_df.mae_naive,
        scores_df.mae == min_mae,
    ]

    assert {
        name: set(model_df.horizon_hours) for name, model_df in scores_by_model.items()
    } == {
        "arima": {168},
        "joint_tree": {1},
        "seasonal_naive": {168},
        "single_tree": {1},
    }
    assert_columns_match(
        scores_by_model["arima"],
        result("arima_trial"),
        [ZONE],
        ["holdout_trips", "mae_naive", "mae", "rmse"],
    )
    assert scores_by_model["single_tree"].set_index(ZONE).rmse["237"] == approx(
        rmse(single_zone_df[COUNT], single_zone_df[PUBLISHED_PREDICTION])
    )
    assert pooled_rmse(scores_by_model["joint_tree"].rmse) < pooled_rmse(
        scores_by_model["seasonal_naive"].rmse
    )
    assert (
        scores_df.verdict.tolist()
        == np.select(conditions, ["baseline", "lost", "best"], "beat").tolist()
    )


def test_specialist_vs_joint(result, published):
    zones_df = result("specialist_vs_joint")
    assert pooled_rmse(zones_df.rmse_joint) == approx(
        rmse(published[COUNT], published.predicted)
    )
    assert pooled_rmse(zones_df.rmse_specialist) < pooled_rmse(zones_df.rmse_naive)
    expected_winners = np.sign(zones_df.rmse_joint - zones_df.rmse_specialist).map(
        {-1: "joint", 0: "tie", 1: "specialist"}
    )
    assert zones_df.winner.tolist() == expected_winners.tolist()


def test_weather_model_ablation(result, published):
    variants_df = result("weather_model_ablation").set_index("variant")
    assert variants_df.n_features.to_dict() == {"base": 11, "weather": 13}
    assert set(variants_df.n_rows) == {len(published)}
    assert variants_df.rmse["base"] == approx(
        rmse(published[COUNT], published.predicted)
    )
    assert (variants_df.rmse < variants_df.rmse_naive).all()


def test_tree_tuning_search(result, truth):
    grid_df = result("tree_tuning_search").set_index("candidate")
    validation_df = truth(FULL_STUDY.validation)
    assert grid_df.sort_index()[["max_depth", "learning_rate"]].values.tolist() == [
        [3, 0.1],
        [3, 0.3],
        [6, 0.1],
        [6, 0.3],
    ]
    assert set(grid_df.validation_rows) == {len(validation_df)}
    assert grid_df.index[grid_df.chosen].tolist() == [grid_df.validation_rmse.idxmin()]
    assert (grid_df.holdout_rmse.notna() == grid_df.chosen).all()
    assert grid_df.validation_rmse_naive[1] == approx(
        rmse(validation_df[COUNT], validation_df[NAIVE_FORECAST])
    )
    assert grid_df.validation_rmse.min() < grid_df.validation_rmse_naive[1]


def test_named_model_publish(result, published):
    expected_rmse = {
        "joint_tree": rmse(published[COUNT], published.predicted),
        "joint_tree_tuned": result("tree_tuning_search").holdout_rmse.max(),
        "joint_tree_weather": result("weather_model_ablation")
        .set_index("variant")
        .rmse["weather"],
    }
    forecasts_by_model = dict(list(result("named_model_publish").groupby("model_name")))
    assert {
        name: rmse(df[COUNT], df[PUBLISHED_PREDICTION])
        for name, df in forecasts_by_model.items()
    } == approx(expected_rmse)
    assert max(expected_rmse.values()) < rmse(
        published[COUNT], published[NAIVE_FORECAST]
    )
    for df in forecasts_by_model.values():
        assert_columns_match(df, published, [ZONE, HOUR], [COUNT, NAIVE_FORECAST])


def test_joint_model_backtest(result, truth, published):
    folds_df = result("joint_model_backtest").sort_values("cutoff")
    assert [str(cutoff) for cutoff in folds_df.cutoff] == [
        "2025-11-01",
        "2026-01-01",
        "2026-03-01",
    ]
    for fold, end in zip(
        folds_df.itertuples(), ["2026-01-01", "2026-03-01", "2026-05-01"]
    ):
        test_df = truth(Span.of(fold.cutoff, end))
        assert fold.history_rows == len(truth(Span.of("2022-01-08", fold.cutoff)))
        assert (fold.test_rows, fold.test_trips) == (len(test_df), test_df[COUNT].sum())
        assert (
            fold.rmse_model
            < fold.rmse_naive
            == approx(rmse(test_df[COUNT], test_df[NAIVE_FORECAST]))
        )
    assert folds_df.rmse_model.iloc[-1] == approx(
        rmse(published[COUNT], published.predicted)
    )


def test_forecast_end_to_end(result, truth, data_dir):
    summary_row = result("forecast_end_to_end").iloc[0]
    report_df = result("holdout_wape_report")
    total_row = report_df[report_df[ZONE] == "all"].iloc[0]
    zones_df = report_df[report_df[ZONE] != "all"]
    trip_count_sql = " + ".join(
        f"(SELECT count(*) FROM trips_{year})" for year in range(2022, 2027)
    )

    assert summary_row.to_dict() == approx(
        {
            "trip_rows": run_sql(f"SELECT {trip_count_sql}", data_dir)[0][0].as_py(),
            "feature_rows": len(truth(FULL_STUDY.span)),
            "zones_total": len(zones_df),
            "holdout_trips": total_row.holdout_trips,
            "wape_naive": total_row.wape_naive,
            "median_wape_naive": quantile(zones_df.wape_naive, 0.5),
            "wape_model": total_row.wape_model,
            "improvement": 1 - total_row.wape_model / total_row.wape_naive,
            "zones_beat": (zones_df.wape_model < zones_df.wape_naive).sum(),
            "median_wape_model": quantile(zones_df.wape_model, 0.5),
            "p90_wape_model": quantile(zones_df.wape_model, 0.9),
        }
    )


def test_joint_model_beats_baseline_on_sample_data(spark, sample_dir):
    total_row = JOBS["holdout_wape_report"](spark, sample_dir).first()
    assert total_row.wape_model < total_row.wape_naive
