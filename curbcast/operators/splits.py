"""Time-based splits of the feature table. Splits are never random and always fall on hour boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import COUNT, FEATURES, HOUR, NAIVE_FORECAST, SPLIT, ZONE
from curbcast.functions.wallclock import timestamp_lit
from curbcast.timeline import Study

TRAIN = "train"
VALIDATION = "validation"
HOLDOUT = "holdout"


def drop_warmup(features_df: DataFrame) -> DataFrame:
    """Drop each zone's first week, in which the weekly lag does not exist yet."""
    return features_df.filter(F.col(NAIVE_FORECAST).isNotNull())


def split_holdout(
    features_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows at or after it. Compute features first so lags cross the boundary."""
    return features_df.filter(F.col(HOUR) < timestamp_lit(cutoff)), features_df.filter(
        F.col(HOUR) >= timestamp_lit(cutoff)
    )


def assign_sequential_split(study: Study) -> Column:
    """Label each hour after the warm-up period as train, validation or holdout."""
    return (
        F.when(F.col(HOUR) >= timestamp_lit(study.cutoff), HOLDOUT)
        .when(F.col(HOUR) >= timestamp_lit(study.validation.start), VALIDATION)
        .otherwise(TRAIN)
    )


def build_training_frame(
    features_df: DataFrame, study: Study, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop warm-up rows and select only the columns a model may use: label, zone, features, hour and split."""
    return drop_warmup(features_df).select(
        COUNT, ZONE, *feature_cols, HOUR, assign_sequential_split(study).alias(SPLIT)
    )
