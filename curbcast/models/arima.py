"""Per-zone seasonal ARIMA models, fitted for all zones in parallel.

Each model is one row: a seasonal profile plus a linear recurrence for the seasonally adjusted series.
Spark estimates the profiles, selects the seasonal periods and computes the forecasts. Only the fit itself
uses NumPy, on one zone's series at a time, which has at most one value per hour of the span.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.columns import COUNT, DAY, HOUR, PREDICTION, ZONE
from curbcast.functions.accuracy import error
from curbcast.functions.numeric import or_zero, snap_to_zero
from curbcast.functions.wallclock import (
    hours_between,
    timestamp_lit,
    add_hours,
    in_span,
)
from curbcast.models import arma
from curbcast.operators.panel import zone_time_window, sort_merge_join
from curbcast.timeline import HOURS_PER_DAY, ONE_HOUR, HOURS_PER_WEEK, Span

_FIT_SCHEMA = f"""
    {ZONE} string, n_obs bigint, total double, stddev double, periods array<int>, profile array<double>,
    p bigint, d bigint, q bigint, ar array<double>, ma array<double>, aic double, fit_rmse double,
    weights array<double>, recent array<double>, carry array<double>
"""


def fit_seasonal_profiles(series: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute each zone's mean ``value`` per phase of ``t``, for the seasonal period with the lowest AIC.

    Every period must divide the longest and needs two full cycles of data. If no period is selected, the
    profile is just the mean. The ``periods`` column lists those with a lower AIC than all shorter candidates.
    """
    candidate_periods = [1, *sorted(periods)]
    phase_stats = series.groupBy(
        ZONE, (F.col("t") % candidate_periods[-1]).alias("phase")
    ).agg(
        F.count("*").alias("n"),
        F.sum("value").alias("total"),
        F.var_pop("value").alias("variance"),
    )
    for period in candidate_periods:
        phase_window = Window.partitionBy(ZONE, F.col("phase") % period)
        phase_stats = phase_stats.withColumn(
            f"mean_{period}",
            F.sum("total").over(phase_window) / F.sum("n").over(phase_window),
        )

    def residual_variance(period: int) -> Column:
        offset = F.col("total") / F.col("n") - F.col(f"mean_{period}")
        return F.sum(F.col("n") * (F.col("variance") + offset * offset)) / F.sum("n")

    def build_candidate(period: int) -> Column:
        aic = (
            F.sum("n")
            * F.log(F.greatest(residual_variance(period), F.lit(arma.MIN_VARIANCE)))
            + 2 * period
        )
        means = F.collect_list(
            F.when(F.col("phase") < period, F.struct("phase", f"mean_{period}"))
        )
        return F.struct(
            F.when(F.sum("n") >= 2 * period, aic).otherwise(float("inf")).alias("aic"),
            F.lit(period).alias("length"),
            F.sort_array(means)[f"mean_{period}"].alias("profile"),
        )

    zone_stats = phase_stats.groupBy(ZONE).agg(
        F.sum("n").alias("n_obs"),
        F.sum("total").alias("total"),
        F.sqrt(residual_variance(1)).alias("stddev"),
        F.array(*map(build_candidate, candidate_periods)).alias("candidates"),
    )
    improving = F.filter(
        "candidates",
        lambda candidate, i: candidate.aic
        < F.array_min(F.slice("candidates.aic", 1, i)),
    )
    profile_columns = {
        "periods": improving["length"],
        "profile": F.array_min("candidates").profile,
    }
    return zone_stats.withColumns(profile_columns).drop("candidates")


def fit_arima(
    panel: DataFrame,
    history: Span,
    periods: Sequence[int] = (HOURS_PER_DAY, HOURS_PER_WEEK),
    order: tuple[int, int, int] | None = None,
    value: str = COUNT,
    step_hours: int = 1,
    level_steps: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Fit one model per zone on its rows in ``history``, which are spaced ``step_hours`` apart.

    If ``order`` is omitted, each zone's (p, d, q) is selected automatically. Seasonal profiles scale with the
    level of the last ``level_steps`` rows, which should cover the horizon. A zone that cannot be fitted falls
    back to its mean.
    """
    series = panel.where(in_span(HOUR, history)).select(
        ZONE,
        F.floor(
            hours_between(timestamp_lit(history.start), F.col(HOUR)) / step_hours
        ).alias("t"),
        F.col(value).cast("double").alias("value"),
    )
    schema = StructType.fromDDL(_FIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_zone(zone_series: pa.Table, zone_profile: pa.Table) -> pa.Table:
        values = zone_series.sort_by("t")["value"].to_numpy()
        model = zone_profile.to_pylist()[0]
        adjusted, model["profile"] = arma.remove_seasonality(
            values, np.array(model["profile"]), level_steps
        )
        try:
            fit = arma.fit_best_order(adjusted, order)
        except (ValueError, np.linalg.LinAlgError):
            model |= {"periods": [], "profile": [values.mean()]}
            fit = arma.fit_white_noise(values - values.mean())
        model |= {
            "p": len(fit.ar),
            "d": fit.d,
            "q": len(fit.ma),
            "ar": fit.ar,
            "ma": fit.ma,
        }
        model |= {
            "aic": fit.aic + 2 * len(model["profile"]) if np.ptp(values) else None,
            "fit_rmse": fit.mse**0.5,
        }
        return pa.Table.from_pylist([model | fit.recurrence(adjusted)], arrow_schema)

    profiles = fit_seasonal_profiles(series, periods)
    models = (
        series.groupBy(ZONE)
        .cogroup(profiles.groupBy(ZONE))
        .applyInArrow(fit_zone, schema)
    )
    return models.withColumns(
        {"forecast_start": timestamp_lit(history.end), "step_hours": F.lit(step_hours)}
    )


def fit_arima_210(panel: DataFrame, history: Span) -> DataFrame:
    """Fit a non-seasonal ARIMA(2,1,0) without a constant for each zone by solving its 2x2 normal equations.

    If the equations have no unique solution, both coefficients are 0.
    """
    levels = [
        F.col(COUNT),
        *[F.lag(COUNT, hours).over(zone_time_window()) for hours in (1, 2, 3)],
    ]
    differenced = panel.where(in_span(HOUR, history)).select(
        ZONE,
        HOUR,
        COUNT,
        *[
            (levels[lag] - levels[lag + 1]).cast("double").alias(f"x{lag}")
            for lag in range(3)
        ],
    )

    def sum_product(i: int, j: int) -> Column:
        return F.sum(F.when(F.col("x2").isNotNull(), F.col(f"x{i}") * F.col(f"x{j}")))

    def at_last_hour(value: Column) -> Column:
        return F.max(
            F.when(F.col(HOUR) == timestamp_lit(history.end - ONE_HOUR), value)
        )

    determinant = sum_product(1, 1) * sum_product(2, 2) - sum_product(
        1, 2
    ) * sum_product(1, 2)
    phi1 = or_zero(
        F.try_divide(
            sum_product(0, 1) * sum_product(2, 2)
            - sum_product(0, 2) * sum_product(1, 2),
            determinant,
        )
    )
    phi2 = or_zero(
        F.try_divide(
            sum_product(0, 2) * sum_product(1, 1)
            - sum_product(0, 1) * sum_product(1, 2),
            determinant,
        )
    )
    count = F.col(COUNT).cast("double")
    x0 = F.col("x0")
    x1 = F.col("x1")
    models = differenced.groupBy(ZONE).agg(
        F.array(snap_to_zero(phi1), snap_to_zero(phi2)).alias("ar"),
        F.array(
            at_last_hour(count),
            or_zero(at_last_hour(count - x0)),
            or_zero(at_last_hour(count - x0 - x1)),
        ).alias("recent"),
        F.count("*").alias("n_obs"),
    )
    ar1, ar2 = F.col("ar")[0], F.col("ar")[1]
    return models.withColumns(
        {
            "weights": F.array(1 + ar1, ar2 - ar1, -ar2),
            "carry": F.array().cast("array<double>"),
            "profile": F.array(F.lit(0.0)),
            "forecast_start": timestamp_lit(history.end),
            "step_hours": F.lit(1),
        }
    )


def forecast_arima(
    models: DataFrame, horizon: int = HOURS_PER_WEEK, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Forecast ``horizon`` steps per model, returning zone, ``step``, hour, ``prediction`` and ``extra_cols``."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one step")

    def prepend_next_value(lagged_values: Column, step: Column) -> Column:
        terms = F.transform("weights", lambda weight, lag: weight * lagged_values[lag])
        return F.array_prepend(
            lagged_values,
            F.aggregate(terms, or_zero(F.get("carry", step)), lambda acc, x: acc + x),
        )

    path = F.aggregate(
        F.sequence(F.lit(0), F.lit(horizon - 1)),
        F.col("recent").cast("array<double>"),
        prepend_next_value,
    )
    steps = models.select(
        "*",
        F.posexplode(F.reverse(F.slice(path, 1, horizon))).alias("ahead", "deviation"),
    )
    seasonal = F.col("profile")[(F.col("n_obs") + F.col("ahead")) % F.size("profile")]
    return steps.select(
        ZONE,
        (F.col("ahead") + 1).cast("long").alias("step"),
        add_hours(F.col("forecast_start"), F.col("ahead") * F.col("step_hours")).alias(
            HOUR
        ),
        snap_to_zero(seasonal + F.col("deviation")).alias(PREDICTION),
        *extra_cols,
    )


def evaluate_forecast(
    models: DataFrame,
    actuals: DataFrame,
    horizon: int = HOURS_PER_WEEK,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Left-join the forecast to ``actuals`` and add ``abs_error``, which is null for steps without an actual."""
    joined = sort_merge_join(
        forecast_arima(models, horizon, extra_cols), actuals, how="left"
    )
    return joined.withColumn("abs_error", F.abs(error(PREDICTION)))


def describe_arima(models: DataFrame) -> DataFrame:
    """Summarize each zone's hourly model: training data, selected order and seasonality, and goodness of fit."""
    return models.select(
        ZONE,
        F.col("n_obs").alias("n_hours"),
        F.col("total").cast("long").alias("train_trips"),
        F.col("stddev").alias("count_stddev"),
        "p",
        "d",
        "q",
        F.array_contains("periods", HOURS_PER_DAY).alias("has_daily"),
        F.array_contains("periods", HOURS_PER_WEEK).alias("has_weekly"),
        "aic",
        "fit_rmse",
    )


def fit_daily_arima(
    daily_panel: DataFrame, history: Span, level_days: int = 91
) -> DataFrame:
    """Fit one daily model per zone, with weekly seasonality and a ``holiday_shift``, from a panel with ``is_holiday``.

    The shift is the least-squares holiday effect, controlling for day of week. It is subtracted
    from the series before the ARIMA is fitted.
    """
    weekday_window = Window.partitionBy(ZONE, F.dayofweek(DAY))
    zone_window = Window.partitionBy(ZONE)
    contrast = F.col("contrast")
    shift = F.try_divide(
        F.sum(contrast * F.col(COUNT)).over(zone_window),
        F.sum(contrast * contrast).over(zone_window),
    )
    adjusted = (
        daily_panel.withColumn(HOUR, F.col(DAY).cast("timestamp_ntz"))
        .where(in_span(HOUR, history))
        .withColumn(
            "contrast", F.col("is_holiday") - F.avg("is_holiday").over(weekday_window)
        )
        .withColumn("holiday_shift", or_zero(shift))
        .withColumn(
            "ordinary", F.col(COUNT) - F.col("holiday_shift") * F.col("is_holiday")
        )
    )
    shifts = adjusted.groupBy(ZONE).agg(F.max("holiday_shift").alias("holiday_shift"))
    models = fit_arima(
        adjusted,
        history,
        periods=(7,),
        value="ordinary",
        step_hours=HOURS_PER_DAY,
        level_steps=level_days,
    )
    return models.join(shifts, ZONE)


def add_holiday_effect(forecast: DataFrame) -> DataFrame:
    """Add the holiday effect to a daily forecast, which must have ``holiday_shift`` and ``is_holiday`` columns."""
    effect = F.when(F.col("is_holiday") == 1, F.col("holiday_shift")).otherwise(0.0)
    return forecast.withColumns(
        {"holiday_effect": effect, PREDICTION: F.col(PREDICTION) + effect}
    )
