"""Recursive multi-step forecasting: the one-step joint model's predictions are fed back as history.

Scoring each step with MLlib would require one Spark job per hour of the horizon. Zones are
independent, so each task instead forecasts the full horizon for its own zones in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import (
    CALENDAR_FEATURES,
    COUNT,
    FEATURES,
    HOLIDAY_FEATURES,
    HOUR,
    LAGS,
    PREDICTION,
    ROLLING_MEANS,
    ZONE,
)
from curbcast.functions.wallclock import timestamp_lit, add_hours, in_span
from curbcast.models.encoding import CODE
from curbcast.models.forest import LEAF, Forest
from curbcast.models.joint import JointModel, to_raw_threshold
from curbcast.operators.features import LOOKBACK_HOURS, add_date_features
from curbcast.timeline import Span


def forecast_recursively(
    model: JointModel,
    panel: DataFrame,
    holidays: DataFrame,
    region: str,
    start: datetime,
    horizon: int,
) -> DataFrame:
    """Forecast ``horizon`` hours from ``start`` for each zone, using only counts from before ``start``."""
    if model.folder is None or not set(model.inputs) <= set(FEATURES):
        raise ValueError(
            "a recursive forecast needs a stored model that uses only the standard features"
        )
    spark, inputs = panel.sparkSession, model.inputs
    forest = read_forest(spark, model)

    # One row per forecast step, shared by all zones.
    steps_df = spark.range(horizon).select(
        add_hours(timestamp_lit(start), F.col("id")).alias(HOUR)
    )
    step_rows = sorted(
        add_date_features(
            steps_df, holidays, Span.starting(start, horizon), region
        ).collect()
    )
    date_features = [
        {name: row[name] for name in (*CALENDAR_FEATURES, *HOLIDAY_FEATURES)}
        for row in step_rows
    ]

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, LOOKBACK_HOURS + horizon))
            counts[:, :LOOKBACK_HOURS] = (
                batch["history"].flatten().to_numpy().reshape(-1, LOOKBACK_HOURS)
            )
            codes = batch[CODE].to_numpy()
            for t, step_features in enumerate(date_features, LOOKBACK_HOURS):
                features = step_features | {
                    name: counts[:, t - hours] for name, hours in LAGS.items()
                }
                features |= {
                    name: counts[:, t - hours : t].mean(1)
                    for name, hours in ROLLING_MEANS.items()
                }
                columns = np.broadcast_arrays(
                    *[features[name] for name in inputs], codes
                )
                counts[:, t] = forest.predict(np.column_stack(columns))
            predictions = pa.array(
                list(counts[:, LOOKBACK_HOURS:]), pa.list_(pa.float64())
            )
            yield pa.record_batch({ZONE: batch[ZONE], "path": predictions})

    history_df = (
        panel.filter(in_span(HOUR, Span.ending(start, LOOKBACK_HOURS)))
        .groupBy(ZONE)
        .agg(
            F.sort_array(F.collect_list(F.struct(HOUR, COUNT)))[COUNT].alias("history")
        )
    )
    forecasts_df = model.encoding.apply(history_df).mapInArrow(
        forecast_batches, f"{ZONE} string, path array<double>"
    )
    return forecasts_df.select(
        ZONE, F.posexplode("path").alias("ahead", PREDICTION)
    ).select(
        ZONE,
        (F.col("ahead") + 1).cast("long").alias("step"),
        add_hours(timestamp_lit(start), F.col("ahead")).alias(HOUR),
        PREDICTION,
    )


def read_forest(spark: SparkSession, model: JointModel) -> Forest:
    """Load a saved model's trees into NumPy arrays.

    The node count is bounded by the tree settings, and each split on the zone stores one flag per zone.
    """
    node_rows = (
        spark.read.parquet(f"{model.folder}/trees/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = sorted(node_rows, key=lambda node: (node.treeID, node.id))
    node_index = {(node.treeID, node.id): index for index, node in enumerate(nodes)}
    weights = model.trees.treeWeights

    threshold = np.zeros(len(nodes))
    codes = np.arange(model.encoding.unseen_code + 1)
    left_categories = []
    for index, node in enumerate(nodes):
        split_values = node.split.leftCategoriesOrThreshold
        if node.split.numCategories > 0:
            threshold[index] = np.nan
            left_categories.append(np.isin(codes, split_values))
        elif split_values:
            threshold[index] = to_raw_threshold(
                model.inputs[node.split.featureIndex], split_values[0]
            )
    return Forest(
        roots=np.array([node_index[tree_id, 0] for tree_id in range(len(weights))]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=threshold,
        left=np.array(
            [node_index.get((node.treeID, node.leftChild), LEAF) for node in nodes]
        ),
        right=np.array(
            [node_index.get((node.treeID, node.rightChild), LEAF) for node in nodes]
        ),
        value=np.array([node.prediction * weights[node.treeID] for node in nodes]),
        left_categories=np.array(left_categories),
    )
