"""Aggregate metrics that evaluate a forecast column against the actual counts.

MAPE is deliberately omitted: it divides by each hour's count, which is often
zero. WAPE divides the total absolute error by the total count instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.columns import COUNT


def error(forecast: str) -> Column:
    """Return the per-row residual, actual minus forecast."""
    return F.col(COUNT) - F.col(forecast)


def total_trips() -> Column:
    """Return the sum of the counts, or 0 for empty input."""
    return F.coalesce(F.sum(COUNT), F.lit(0))


def abs_error(forecast: str) -> Column:
    return F.sum(F.abs(error(forecast)))


def mae(forecast: str) -> Column:
    return F.avg(F.abs(error(forecast)))


def mse(forecast: str) -> Column:
    residual = error(forecast).cast("double")
    return F.avg(residual * residual)


def rmse(forecast: str) -> Column:
    return F.sqrt(mse(forecast))


def forecast_bias(forecast: str) -> Column:
    """Return the mean of forecast minus actual. Positive values indicate over-forecasting."""
    return F.avg(F.col(forecast) - F.col(COUNT))


def wape(forecast: str) -> Column:
    """Return the total absolute error divided by the total count, or null if there is no demand."""
    return F.try_divide(abs_error(forecast), F.sum(COUNT))


def relative_improvement(model_error: str, baseline_error: str) -> Column:
    """Return the model's fractional error reduction over the baseline, or null if the baseline error is zero."""
    return 1 - F.try_divide(model_error, baseline_error)
