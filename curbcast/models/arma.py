"""Seasonal adjustment and order selection for a single series; ``curbcast.models.arima`` runs it once per zone.

Differencing is chosen by the KPSS test and the orders by AIC (Hyndman and Khandakar, 2008).
Coefficients minimise the conditional sum of squares (Box and Jenkins, 1970).
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

MAX_P = 3
MAX_Q = 2
MIN_LENGTH = 16
MIN_VARIANCE = 1e-12
# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL = 0.463
# Fits with an inverse root above this magnitude are treated as explosive or non-invertible.
MAX_ROOT = 0.9999
# Pseudo-count that shrinks the recent level towards the average, so noise barely affects a low-volume zone's profile.
PRIOR_TRIPS = 25


class ArimaFit(NamedTuple):
    d: int
    ar: np.ndarray
    ma: np.ndarray
    residuals: np.ndarray

    @property
    def mse(self) -> float:
        return float(self.residuals @ self.residuals) / len(self.residuals)

    @property
    def aic(self) -> float:
        deviance = len(self.residuals) * (
            np.log(2 * np.pi * max(self.mse, MIN_VARIANCE)) + 1
        )
        return float(deviance + 2 * (len(self.ar) + len(self.ma) + 1))

    def recurrence(self, series: np.ndarray) -> dict[str, np.ndarray]:
        """Express the forecast as ``x[t] = weights . (x[t-1], x[t-2], ...) + carry[step]``, seeded with ``recent``."""
        polynomial = _lag_polynomial(-self.ar)
        for _ in range(self.d):
            polynomial = np.convolve(polynomial, [1.0, -1.0])
        innovations = self.residuals[::-1]
        q = len(self.ma)
        return {
            "weights": -polynomial[1:],
            "recent": series[::-1][: len(polynomial) - 1],
            "carry": np.array(
                [self.ma[step:] @ innovations[: q - step] for step in range(q)]
            ),
        }


def remove_seasonality(
    values: np.ndarray, profile: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seasonally adjusted series and the seasonal profile as of the last observation.

    Rush-hour peaks scale with a zone's demand. If it improves the fit, the profile is therefore
    scaled by the total of the previous ``window`` values relative to their expected total.
    """
    seasonal = np.resize(profile, len(values))
    additive = values - seasonal
    cum_residuals = np.r_[np.zeros(window + 1), additive.cumsum()]
    scale = 1 + (cum_residuals[window:] - cum_residuals[:-window]) / (
        window * abs(profile.mean()) + PRIOR_TRIPS
    )
    scaled = values - scale[:-1] * seasonal
    return (
        (scaled, scale[-1] * profile)
        if len(profile) > 1 and scaled @ scaled < additive @ additive
        else (additive, profile)
    )


def fit_white_noise(series: np.ndarray) -> ArimaFit:
    return ArimaFit(0, np.zeros(0), np.zeros(0), series)


def fit_best_order(
    series: np.ndarray, order: tuple[int, int, int] | None = None
) -> ArimaFit:
    """Fit the given (p, d, q), or the best order if none is given, to a demeaned series."""
    if len(series) < MIN_LENGTH or not np.isfinite(series).all():
        raise ValueError("the series is too short or not finite")
    if series.var() <= MIN_VARIANCE:
        return fit_white_noise(series)
    max_p, d, max_q = order or (
        MAX_P,
        int(_kpss_statistic(series) > KPSS_CRITICAL),
        MAX_Q,
    )
    # Use the early mean as the presample value, clipped to the first value +/- one standard deviation of the differences.
    diff_std = np.diff(series).std()
    presample = np.clip(
        series[:MIN_LENGTH].mean(), series[0] - diff_std, series[0] + diff_std
    )
    differenced = np.diff(series, d, prepend=np.full(d, presample))

    # Warm-start each order from the best lower-order fit. When initialized at zero, AR and MA terms tend to cancel.
    fits = {}
    for p, q in product(range(max_p + 1), range(max_q + 1)):
        lower_order_fits = [
            fits[key] for key in ((p - 1, q), (p, q - 1)) if key in fits
        ]
        initial_fit = min(
            lower_order_fits, key=lambda fit: fit.mse, default=fit_white_noise(series)
        )
        ar = np.pad(initial_fit.ar, (0, p - len(initial_fit.ar)))
        ma = np.pad(initial_fit.ma, (0, q - len(initial_fit.ma)))
        fits[p, q] = _refine_coefficients(differenced, d, ar, ma)
    return (
        fits[max_p, max_q]
        if order
        else min(fit_white_noise(series), *fits.values(), key=lambda fit: fit.aic)
    )


def _kpss_statistic(series: np.ndarray) -> float:
    centred, n = series - series.mean(), len(series)
    max_lag = int(12 * (n / 100) ** 0.25)
    covariances = [
        (1 - lag / (max_lag + 1)) * (centred[lag:] @ centred[:-lag])
        for lag in range(1, max_lag + 1)
    ]
    return np.square(centred.cumsum()).sum() / (
        n * (centred @ centred + 2 * sum(covariances))
    )


def _refine_coefficients(
    series: np.ndarray, d: int, ar: np.ndarray, ma: np.ndarray
) -> ArimaFit:
    """Refine the coefficients by Gauss-Newton, halving each step until the fit is stable and has a lower MSE."""
    p, q = len(ar), len(ma)
    fit = _evaluate_coefficients(series, d, ar, ma)
    for _ in range(30 if p + q else 0):
        jacobian = np.array(
            _lags(_invert_ma_filter(series, fit.ma), p)
            + _lags(_invert_ma_filter(fit.residuals, fit.ma), q)
        )
        step = np.linalg.lstsq(
            jacobian @ jacobian.T, jacobian @ fit.residuals, rcond=None
        )[0]
        proposals = (
            (fit.ar + step_size * step[:p], fit.ma + step_size * step[p:])
            for step_size in 0.5 ** np.arange(8)
        )
        trials = (
            _evaluate_coefficients(series, d, ar, ma)
            for ar, ma in proposals
            if _is_stable(-ar) and _is_stable(ma)
        )
        previous, fit = fit, next(
            (trial for trial in trials if trial.mse < fit.mse), fit
        )
        if previous.aic - fit.aic < 0.1:
            break
    return fit


def _evaluate_coefficients(
    series: np.ndarray, d: int, ar: np.ndarray, ma: np.ndarray
) -> ArimaFit:
    return ArimaFit(
        d,
        ar,
        ma,
        _invert_ma_filter(np.convolve(series, _lag_polynomial(-ar))[: len(series)], ma),
    )


def _invert_ma_filter(series: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``e[t] + ma . (e[t-1], e[t-2], ...) = series[t]`` one root at a time, using recursive doubling."""
    roots = np.roots(_lag_polynomial(ma))
    innovations = series.astype(np.result_type(roots, float))
    for root in roots:
        shift = 1
        while shift < len(innovations) and abs(root) > 1e-16:
            innovations[shift:] += root * innovations[:-shift]
            root, shift = root * root, 2 * shift
    return np.ascontiguousarray(innovations.real)


def _lags(series: np.ndarray, n_lags: int) -> list[np.ndarray]:
    padded = np.concatenate([np.zeros(n_lags), series])
    return [padded[n_lags - lag : -lag] for lag in range(1, n_lags + 1)]


def _lag_polynomial(coefficients: np.ndarray) -> np.ndarray:
    return np.concatenate([[1.0], coefficients])


def _is_stable(coefficients: np.ndarray) -> bool:
    """Check that every inverse root of ``1 + c1 B + c2 B^2 + ...`` is below ``MAX_ROOT`` in magnitude (Schur-Cohn test)."""
    terms = [
        term / MAX_ROOT**power for power, term in enumerate(coefficients.tolist(), 1)
    ]
    while terms and abs(terms[-1]) < 1:
        reflection = terms.pop()
        terms = [
            (term - reflection * mirrored) / (1 - reflection * reflection)
            for term, mirrored in zip(terms, reversed(terms))
        ]
    return not terms
