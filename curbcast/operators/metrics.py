"""Forecast accuracy metrics.

``scored_df`` is any zone-hour DataFrame with the actual ``pickup_count``, a model's ``prediction``
and the baseline ``lag_168h``, so that model and baseline are always evaluated on the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import (
    ALL,
    COUNT,
    HOUR,
    NAIVE_FORECAST,
    PREDICTION,
    PUBLISHED_PREDICTION,
    ZONE,
)
from curbcast.functions.accuracy import (
    abs_error,
    forecast_bias,
    error,
    mae,
    relative_improvement,
    rmse,
    total_trips,
    wape,
)
from curbcast.functions.numeric import discrete_quantile
from curbcast.functions.wallclock import in_span
from curbcast.operators.ranking import POSITION, rank_rows
from curbcast.timeline import Span


def _wape_aggs() -> list[Column]:
    return [
        wape(PREDICTION).alias("wape_model"),
        wape(NAIVE_FORECAST).alias("wape_naive"),
    ]


def _error_sum_aggs() -> list[Column]:
    return [
        total_trips().alias("holdout_trips"),
        abs_error(NAIVE_FORECAST).alias("abs_error_naive"),
        abs_error(PREDICTION).alias("abs_error_model"),
    ]


def _pooled_wape(forecaster: str) -> Column:
    """Compute pooled WAPE from the ``_error_sum_aggs`` columns as a ratio of sums, not a mean of ratios."""
    return F.try_divide(F.sum(f"abs_error_{forecaster}"), F.sum("holdout_trips")).alias(
        f"wape_{forecaster}"
    )


def baseline_error_aggs() -> list[Column]:
    """Return aggregates for the trip total and baseline MAE and RMSE of a group of holdout rows."""
    return [
        total_trips().alias("holdout_trips"),
        mae(NAIVE_FORECAST).alias("mae_naive"),
        rmse(NAIVE_FORECAST).alias("rmse_naive"),
    ]


def wape_by_key(scored_df: DataFrame) -> DataFrame:
    """Compute model and baseline WAPE per zone, along with the underlying sums."""
    return scored_df.groupBy(ZONE).agg(*_wape_aggs(), *_error_sum_aggs())


def wape_overall(scored_df: DataFrame) -> DataFrame:
    """Return one row with WAPE across all zones and the model's improvement over the baseline."""
    totals_df = scored_df.agg(
        F.count("*").alias("n_rows"),
        total_trips().alias("holdout_trips"),
        *_wape_aggs(),
    )
    return totals_df.withColumn(
        "improvement", relative_improvement("wape_model", "wape_naive")
    )


def wape_with_total(zone_metrics_df: DataFrame) -> DataFrame:
    """Add a pooled total row, with zone ``all``, to the output of ``wape_by_key``."""
    return (
        zone_metrics_df.rollup(ZONE)
        .agg(
            F.sum("holdout_trips").alias("holdout_trips"),
            F.sum("abs_error_naive").alias("abs_error_naive"),
            _pooled_wape("naive"),
            F.sum("abs_error_model").alias("abs_error_model"),
            _pooled_wape("model"),
        )
        .fillna({ZONE: ALL})
    )


def wape_summary(zone_metrics_df: DataFrame) -> DataFrame:
    """Return one row with the number of zones that beat the baseline and approximate zone WAPE quantiles."""
    n_improved_zones = F.count_if(F.col("wape_model") < F.col("wape_naive"))
    return zone_metrics_df.agg(
        F.count("*").alias("zones_total"),
        n_improved_zones.alias("zones_beat"),
        F.try_divide(n_improved_zones, F.count("*")).alias("share_beat"),
        F.percentile_approx("wape_model", 0.5).alias("median_wape"),
        F.percentile_approx("wape_model", 0.9).alias("p90_wape"),
        F.percentile_approx("wape_naive", 0.5).alias("median_wape_naive"),
    )


def citywide_summary(zone_metrics_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``wape_by_key`` into one row of citywide metrics."""
    totals_df = zone_metrics_df.agg(
        F.count("*").alias("zones_total"),
        F.coalesce(F.sum("holdout_trips"), F.lit(0)).alias("holdout_trips"),
        _pooled_wape("naive"),
        _pooled_wape("model"),
        F.count_if(F.col("wape_model") < F.col("wape_naive")).alias("zones_beat"),
    )
    return totals_df.withColumn(
        "improvement", relative_improvement("wape_model", "wape_naive")
    )


def accuracy_to_date(history_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Return each zone's historical trip total and the errors to date of its published and baseline forecasts."""
    errors_df = forecasts_df.groupBy(ZONE).agg(
        F.count("*").alias("forecast_hours"),
        total_trips().alias("holdout_trips"),
        rmse(NAIVE_FORECAST).alias("rmse_naive"),
        wape(NAIVE_FORECAST).alias("wape_naive"),
        rmse(PUBLISHED_PREDICTION).alias("rmse_model"),
        wape(PUBLISHED_PREDICTION).alias("wape_model"),
    )
    return (
        history_df.groupBy(ZONE)
        .agg(total_trips().alias("history_trips"))
        .join(errors_df, ZONE)
    )


def floored_wape(total_error: Column, total_count: Column) -> Column:
    """Compute the dashboard WAPE, flooring the denominator at 1 so it is defined for zones with no demand."""
    return total_error / F.greatest(total_count, F.lit(1))


def key_scorecard(scored_df: DataFrame) -> DataFrame:
    """Compute the dashboard metrics for each zone."""
    return scored_df.groupBy(ZONE).agg(
        floored_wape(abs_error(PREDICTION), total_trips()).alias("wape"),
        total_trips().alias("total_actual"),
        F.sum(PREDICTION).alias("total_predicted"),
    )


def mase(scored_df: DataFrame, train_span: Span, holdout_span: Span) -> DataFrame:
    """Compute MASE per zone: the holdout MAE divided by the baseline's MAE over the training period."""

    def period_mae(period: Span, forecast_col: str) -> Column:
        return F.avg(F.when(in_span(HOUR, period), F.abs(error(forecast_col))))

    scale = period_mae(train_span, NAIVE_FORECAST)
    return scored_df.groupBy(ZONE).agg(
        scale.alias("train_mae_naive"),
        period_mae(holdout_span, PREDICTION).alias("holdout_mae"),
        F.try_divide(period_mae(holdout_span, PREDICTION), scale).alias("mase"),
        F.try_divide(period_mae(holdout_span, NAIVE_FORECAST), scale).alias(
            "mase_naive"
        ),
    )


def compare_models(
    scored_df: DataFrame, forecast_cols: Mapping[str, str], baseline: str
) -> DataFrame:
    """Return one row per zone and model, with error metrics and a ``verdict`` based on MAE.

    ``forecast_cols`` maps model names to columns, and ``baseline`` is one of those names. Every other
    model is labelled ``lost`` or ``beat`` against the baseline, or ``best`` if it beats the baseline
    with the zone's lowest MAE, ties included.
    """
    score_structs = [
        F.struct(
            F.lit(name).alias("model"),
            mae(column).alias("mae"),
            rmse(column).alias("rmse"),
        )
        for name, column in forecast_cols.items()
    ]
    zone_metrics_df = scored_df.groupBy(ZONE).agg(
        total_trips().alias("holdout_trips"),
        mae(forecast_cols[baseline]).alias("mae_naive"),
        rmse(forecast_cols[baseline]).alias("rmse_naive"),
        F.array(*score_structs).alias("scores"),
    )
    verdict = (
        F.when(F.col("model") == baseline, "baseline")
        .when(F.col("mae") >= F.col("mae_naive"), "lost")
        .when(F.col("mae") == F.array_min("scores.mae"), "best")
        .otherwise("beat")
    )
    return (
        zone_metrics_df.select("*", F.inline("scores"))
        .withColumn("verdict", verdict)
        .drop("scores")
    )


def errors_by_segment(scored_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute errors across all zones for each value of each dimension. Dimensions must be non-null integers."""
    segments_df = scored_df.groupingSets(
        [[name] for name in dimensions], *dimensions
    ).agg(
        F.count("*").alias("n_rows"),
        total_trips().alias("trips"),
        *_wape_aggs(),
        forecast_bias(PREDICTION).alias("bias"),
    )
    return segments_df.select(
        F.coalesce(
            *[F.when(F.col(name).isNotNull(), name) for name in dimensions]
        ).alias("dimension"),
        F.coalesce(*dimensions).alias("segment"),
        *segments_df.columns[len(dimensions) :],
    )


def errors_by_volume_tier(
    scored_df: DataFrame, volume_col: str, holdout_span: Span, n_tiers: int
) -> DataFrame:
    """Compute holdout errors for equal-sized tiers of zones. Tier 1 has the highest total ``volume_col``."""
    masked_df = scored_df.withColumn(
        COUNT, F.when(in_span(HOUR, holdout_span), F.col(COUNT))
    )
    zone_metrics_df = masked_df.groupBy(ZONE).agg(
        F.sum(volume_col).alias(volume_col),
        F.count(COUNT).alias("hours"),
        *_error_sum_aggs(),
    )
    ranking = rank_rows(zone_metrics_df, F.desc(volume_col), ZONE)
    tier = 1 + F.floor((F.col(POSITION) - 1) * n_tiers / max(ranking.size, 1))
    return ranking.rows.groupBy(tier.alias("tier")).agg(
        F.count("*").alias("n_zones"),
        F.sum("holdout_trips").alias("holdout_trips"),
        (F.sum("abs_error_model") / F.sum("hours")).alias("mae_model"),
        _pooled_wape("model"),
        _pooled_wape("naive"),
    )


def error_rollup(scored_df: DataFrame, level_col: str) -> DataFrame:
    """Compute WAPE for each group of zones, both at zone level and on the group's hourly totals."""
    hourly_df = scored_df.groupBy(level_col, HOUR).agg(
        F.count("*").alias("n_zones"),
        abs_error(PREDICTION).alias("zone_errors"),
        F.sum(COUNT).alias(COUNT),
        F.sum(PREDICTION).alias(PREDICTION),
    )
    return hourly_df.groupBy(level_col).agg(
        F.max("n_zones").alias("n_zones"),
        total_trips().alias("holdout_trips"),
        F.try_divide(F.sum("zone_errors"), F.sum(COUNT)).alias("wape_zones"),
        wape(PREDICTION).alias(f"wape_{level_col}"),
    )


def error_bands(
    scored_df: DataFrame,
    holdout_span: Span,
    lower_quantile: float,
    upper_quantile: float,
) -> DataFrame:
    """Compute pre-holdout residual quantiles and their holdout coverage per zone and hour of day.

    Each group has at most one residual per day of the span, so the residuals are sorted in an array
    and the quantiles are exact.
    """
    residual = error(PREDICTION)
    is_holdout = in_span(HOUR, holdout_span)
    residuals_df = scored_df.groupBy(
        ZONE, F.hour(HOUR).cast("long").alias("hour_of_day")
    ).agg(
        F.sort_array(F.collect_list(F.when(~is_holdout, residual))).alias("past"),
        F.avg(F.when(~is_holdout, F.abs(residual))).alias("train_mae"),
        F.collect_list(F.when(is_holdout, residual)).alias("held_out"),
    )
    offset_quantiles = {"lower_offset": lower_quantile, "upper_offset": upper_quantile}
    bands_df = residuals_df.withColumns(
        {
            name: discrete_quantile(F.col("past"), q)
            for name, q in offset_quantiles.items()
        }
    )
    covered_residuals = F.filter(
        "held_out",
        lambda value: value.between(F.col("lower_offset"), F.col("upper_offset")),
    )
    return bands_df.select(
        ZONE,
        "hour_of_day",
        F.size("past").cast("long").alias("n_errors"),
        "train_mae",
        F.size("held_out").cast("long").alias("holdout_hours"),
        *offset_quantiles,
        F.size(covered_residuals).cast("long").alias("covered_hours"),
    )
