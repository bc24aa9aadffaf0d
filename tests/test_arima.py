import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from curbcast.columns import COUNT, DAY, HOUR, PREDICTION, ZONE
from curbcast.models import arima, arma
from curbcast.models.cleaning import CLEANED, clean_series
from curbcast.timeline import Span
from tests.support import assert_same_rows, parse_ts, make_panel_df, rmse, to_pandas

START = parse_ts("2024-01-01")
N_HOURS = 2016
HISTORY = Span.starting(START, N_HOURS)


def simulate_arma(ar, ma, n, seed) -> np.ndarray:
    """Simulate ``n`` steps of an ARMA process with standard normal innovations."""
    shocks = np.r_[np.zeros(3), np.random.default_rng(seed).normal(size=n)]
    values = np.zeros(n + 3)
    for t in range(3, n + 3):
        values[t] = (
            shocks[t]
            + np.dot(ar, values[t - len(ar) : t][::-1])
            + np.dot(ma, shocks[t - len(ma) : t][::-1])
        )
    return values[3:]


def make_daily_sine_wave(n) -> np.ndarray:
    return np.sin(2 * np.pi * np.arange(n) / 24)


@pytest.fixture(scope="module")
def series():
    n, rng = N_HOURS + 168, np.random.default_rng(5)
    is_weekend = np.arange(n) % 168 >= 120
    return {
        "walk": np.rint(10_000 + 10 * simulate_arma([0.5, -0.3], [], n, 42).cumsum()),
        "daily": rng.poisson(30 + 20 * make_daily_sine_wave(n)),
        "weekly": rng.poisson(
            (30 + 20 * make_daily_sine_wave(n)) * np.where(is_weekend, 0.5, 1)
        ),
        "clockwork": np.arange(n) % 24,
        "constant": np.full(n, 7),
        "silent": np.r_[np.zeros(N_HOURS), np.full(168, 9)],
    }


@pytest.fixture(scope="module")
def models(spark, series):
    return arima.fit_arima(make_panel_df(spark, START, series), HISTORY).checkpoint()


@pytest.mark.parametrize(
    "ar, ma", [([0.5, -0.3], []), ([0.7], [0.4]), ([], [-0.5, 0.4])]
)
def test_known_coefficients_are_recovered(ar, ma):
    fit = arma.fit_best_order(simulate_arma(ar, ma, 5000, 1), (len(ar), 0, len(ma)))
    assert [*fit.ar, *fit.ma] == approx([*ar, *ma], abs=0.05)
    assert fit.mse == approx(1, abs=0.05)


def test_mixed_order_mse_matches_noise_variance():
    assert arma.fit_best_order(
        simulate_arma([0.6, -0.2], [0.5, 0.3], 2000, 8).cumsum(), (2, 1, 2)
    ).mse == approx(1, abs=0.1)


def test_explosive_series_yields_stationary_fit():
    fit = arma.fit_best_order(simulate_arma([0.7, 0.2, 0.15], [], 200, 3), (3, 0, 0))
    assert np.abs(np.roots([1, *-fit.ar])).max() < 1


def test_only_nonstationary_series_is_differenced():
    increments = simulate_arma([0.3], [], 2000, 2)
    assert (
        arma.fit_best_order(increments).d,
        arma.fit_best_order(increments.cumsum()).d,
    ) == (0, 1)


def test_seasonality_is_detected_only_when_present(models):
    summary = to_pandas(arima.describe_arima(models)).set_index(ZONE)
    assert set(summary.query("has_daily").index) == {"daily", "weekly", "clockwork"}
    assert set(summary.query("has_weekly").index) == {"weekly"}
    assert (summary.fit_rmse <= summary.count_stddev).all()
    assert set(summary.index[~np.isfinite(summary.aic)]) == {"constant", "silent"}
    assert summary.loc["constant", ["p", "d", "q", "fit_rmse", "n_hours"]].tolist() == [
        0,
        0,
        0,
        0,
        N_HOURS,
    ]


def test_forecasts_extend_deterministic_series_and_beat_seasonal_naive_on_noisy_series(
    models, series
):
    forecast = (
        to_pandas(arima.forecast_arima(models), "step")
        .groupby(ZONE)[PREDICTION]
        .apply(list)
    )
    assert (forecast["constant"], forecast["silent"]) == ([7] * 168, [0] * 168)
    assert forecast["clockwork"] == approx(series["clockwork"][N_HOURS:])
    for zone in ("daily", "weekly"):
        actual = series[zone][N_HOURS:]
        last_week = series[zone][N_HOURS - 168 : N_HOURS]
        assert rmse(actual, forecast[zone]) < rmse(actual, last_week)


@pytest.mark.parametrize("late_level", [0.0, 2.0])
def test_seasonal_profile_adapts_to_level_shift(spark, late_level):
    hour = np.arange(N_HOURS + 168)
    rate = (300 + 250 * make_daily_sine_wave(len(hour))) * np.where(
        hour >= N_HOURS - 400, late_level, 1
    )
    model_df = arima.fit_arima(
        make_panel_df(spark, START, {"a": np.random.default_rng(3).poisson(rate)}),
        HISTORY,
    )
    assert (
        rmse(
            rate[N_HOURS:],
            to_pandas(arima.forecast_arima(model_df), "step")[PREDICTION],
        )
        < 30
    )


def test_model_is_independent_of_future_counts_and_other_zones(spark, models, series):
    model_df = arima.fit_arima(
        make_panel_df(spark, START, {"weekly": series["weekly"][:N_HOURS]}), HISTORY
    )
    assert_same_rows(
        arima.forecast_arima(model_df),
        arima.forecast_arima(models).where(F.col(ZONE) == "weekly"),
    )


def test_forecast_matches_reference_recursion(spark):
    counts = np.rint(
        5000 + 20 * simulate_arma([0.6, -0.2], [0.5, 0.3], N_HOURS, 8).cumsum()
    )
    model_df = arima.fit_arima(
        make_panel_df(spark, START, {"a": counts}), HISTORY, periods=(), order=(2, 1, 2)
    )
    model = model_df.first()

    diffs, residuals = [0.0, 0.0], [0.0, 0.0]
    for observed in [*np.diff(counts), *[None] * 30]:
        expected = np.dot(model.ar, diffs[:-3:-1]) + np.dot(model.ma, residuals[:-3:-1])
        diffs.append(expected if observed is None else observed)
        residuals.append(diffs[-1] - expected)
    forecast = to_pandas(arima.forecast_arima(model_df, 30), "step")
    assert forecast[PREDICTION].tolist() == approx(counts[-1] + np.cumsum(diffs[-30:]))
    assert forecast[HOUR][0] == HISTORY.end


def test_short_series_falls_back_to_mean(spark):
    models_df = arima.fit_arima(
        make_panel_df(spark, START, {"a": [1, 9, 2, 8, 5], "b": [3]}), HISTORY
    )
    assert to_pandas(arima.forecast_arima(models_df, 2), ZONE)[PREDICTION].tolist() == [
        5,
        5,
        3,
        3,
    ]


def test_fixed_order_coefficients_match_least_squares_and_are_zero_when_singular(
    spark, series
):
    cases = {
        "walk": series["walk"],
        "ramp": np.arange(N_HOURS),
        "zigzag": np.arange(N_HOURS) % 2,
    }
    ar_coefs = (
        to_pandas(arima.fit_arima_210(make_panel_df(spark, START, cases), HISTORY))
        .set_index(ZONE)
        .ar
    )
    x = np.diff(series["walk"][:N_HOURS])
    assert ar_coefs["walk"] == approx(
        np.linalg.lstsq(np.c_[x[1:-1], x[:-2]], x[2:], rcond=None)[0]
    )
    assert [*ar_coefs["ramp"], *ar_coefs["zigzag"]] == [0, 0, 0, 0]


def test_holiday_effect_is_separated_from_weekday_effect(spark):
    day = np.arange(700)
    is_holiday = day % 35 == 0
    totals = np.random.default_rng(4).poisson(
        np.where(day % 7 == 0, 300, 100) - 60 * is_holiday
    )
    rows = [
        ("a", int(i), int(total), int(flag))
        for i, total, flag in zip(day, totals, is_holiday)
    ]
    totals_df = spark.createDataFrame(
        rows, f"{ZONE} string, i int, {COUNT} bigint, is_holiday bigint"
    )
    daily_df = totals_df.withColumn(DAY, F.date_add(F.lit(START.date()), "i"))

    model = arima.fit_daily_arima(daily_df, Span.starting(START, 700 * 24)).first()
    assert model.holiday_shift == approx(-60, abs=10)
    assert (model.periods, model.profile[0]) == ([7], approx(300, abs=5))


class TestCleaning:
    spike, outage, shift = 1000, range(24 * 70, 24 * 71), 24 * 100

    @pytest.fixture(scope="class")
    @classmethod
    def cleaned(cls, spark):
        n, rng = 24 * 200, np.random.default_rng(6)
        rate = 12 + 8 * make_daily_sine_wave(n)
        is_after_shift = np.arange(n) >= cls.shift
        anomalous_counts = rng.poisson(rate)
        anomalous_counts[cls.spike] += 80
        anomalous_counts[cls.outage] = 0
        counts_by_zone = {
            "calm": rng.poisson(rate),
            "disturbed": anomalous_counts,
            "opens": rng.poisson(rate * is_after_shift),
            "halves": rng.poisson(rate * np.where(is_after_shift, 0.5, 1)),
            "empty": np.zeros(n),
        }
        cleaned_pdf = to_pandas(
            clean_series(make_panel_df(spark, START, counts_by_zone)), HOUR
        )
        return {
            zone: zone_pdf.reset_index(drop=True)
            for zone, zone_pdf in cleaned_pdf.groupby(ZONE)
        }

    @pytest.mark.parametrize("zone", ["calm", "empty"])
    def test_series_without_anomalies_is_preserved(self, cleaned, zone):
        assert not cleaned[zone].is_level_shift.any()
        assert (cleaned[zone][CLEANED] != cleaned[zone][COUNT]).mean() < 0.001

    def test_spike_and_outage_are_imputed_with_expected_counts(self, cleaned):
        zone_pdf = cleaned["disturbed"]
        assert zone_pdf.index[zone_pdf.anomaly == "spike"].tolist() == [self.spike]
        assert zone_pdf[CLEANED][self.spike] < 20
        assert set(zone_pdf.anomaly[self.outage]) == {"dip"}
        assert zone_pdf[CLEANED][self.outage].mean() == approx(12, abs=1)

    @pytest.mark.parametrize("zone, level", [("opens", 12), ("halves", 6)])
    def test_history_is_adjusted_to_post_shift_level(self, cleaned, zone, level):
        zone_pdf = cleaned[zone]
        assert zone_pdf.index[zone_pdf.is_level_shift].tolist() == [self.shift]
        assert zone_pdf[CLEANED][: self.shift].mean() == approx(level, abs=0.3)
        assert zone_pdf[CLEANED].min() >= 0
