import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pytest import approx

from curbcast.columns import COUNT, NAIVE_FORECAST, PREDICTION, ZONE
from curbcast.functions.accuracy import mae, mse, rmse
from curbcast.operators import metrics
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def scored(spark):
    """Return scored rows: zone a beats the baseline, b has no demand, c ties, and d is worse with a negative prediction."""
    rows = [
        ("a", 10, 8.0, 5),
        ("a", 20, 23.0, 30),
        ("b", 0, 1.0, 0),
        ("b", 0, 0.5, 2),
        ("c", 4, 2.0, 6),
        ("c", 0, 0.0, 0),
        ("d", 1, 3.0, 1),
        ("d", 1, -1.0, 2),
    ]
    return spark.createDataFrame(
        rows,
        f"{ZONE} string, {COUNT} bigint, {PREDICTION} double, {NAIVE_FORECAST} bigint",
    )


def test_zero_demand_gives_null_wape_except_in_scorecard(scored):
    zone_wape_df = metrics.wape_by_key(scored).select(ZONE, "wape_model", "wape_naive")
    assert collect_sorted_tuples(zone_wape_df) == [
        ("a", 1 / 6, 0.5),
        ("b", None, None),
        ("c", 0.5, 0.5),
        ("d", 2.0, 0.5),
    ]
    assert collect_sorted_tuples(metrics.key_scorecard(scored))[1] == ("b", 1.5, 0, 1.5)


def test_overall_wape_is_a_ratio_of_sums(scored):
    assert tuple(metrics.wape_overall(scored).first()) == approx(
        (8, 36, 12.5 / 36, 20 / 36, 0.375)
    )
    total_row = (
        metrics.wape_with_total(metrics.wape_by_key(scored))
        .filter(f"{ZONE} = 'all'")
        .first()
    )
    assert tuple(total_row)[1:] == approx((36, 20, 20 / 36, 12.5, 12.5 / 36))


def test_ties_and_zones_without_demand_do_not_beat_the_baseline(scored):
    assert tuple(metrics.wape_summary(metrics.wape_by_key(scored)).first()) == (
        4,
        1,
        0.25,
        0.5,
        2.0,
        0.5,
    )


def test_empty_input_gives_zero_counts_and_null_ratios(scored):
    empty_df = scored.filter("false")
    assert tuple(metrics.wape_overall(empty_df).first()) == (0, 0, None, None, None)
    assert tuple(metrics.wape_summary(metrics.wape_by_key(empty_df)).first()) == (
        0,
        0,
        None,
        None,
        None,
        None,
    )


def test_tied_models_share_best_verdict(scored):
    forecast_columns = {
        "naive": NAIVE_FORECAST,
        "model": PREDICTION,
        "exact": COUNT,
        "also_exact": COUNT,
    }
    verdicts = (
        metrics.compare_models(scored, forecast_columns, "naive")
        .groupBy(ZONE)
        .pivot("model", list(forecast_columns))
    )
    assert collect_sorted_tuples(verdicts.agg({"verdict": "max"})) == [
        ("a", "baseline", "beat", "best", "best"),
        ("b", "baseline", "beat", "best", "best"),
        ("c", "baseline", "lost", "best", "best"),
        ("d", "baseline", "lost", "best", "best"),
    ]


@pytest.mark.parametrize("metric", [mae, mse, rmse])
def test_error_metrics_match_mllib(scored, metric):
    expected = RegressionEvaluator(labelCol=COUNT, metricName=metric.__name__).evaluate(
        scored
    )
    assert scored.agg(metric(PREDICTION)).first()[0] == approx(expected)
