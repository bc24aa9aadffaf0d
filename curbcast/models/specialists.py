"""Per-zone boosted-tree models, all trained in a single Spark stage.

A zone has at most one training row per hour of the span, so its model can be trained within a
single task. The fitted models are represented as a DataFrame with one row per zone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from curbcast.columns import COUNT, FEATURES, HOUR, PREDICTION, ZONE
from curbcast.functions.numeric import or_zero
from curbcast.functions.wallclock import in_span
from curbcast.models.forest import Forest, TreeSettings, fit_forest
from curbcast.timeline import Span

ZONE_TREE_SETTINGS = TreeSettings(max_depth=4, n_trees=25, learning_rate=0.15)

_NODE_TYPES = {
    "roots": "bigint",
    "feature": "bigint",
    "threshold": "double",
    "left": "bigint",
    "right": "bigint",
    "value": "double",
}


def fit_zone_models(
    features: DataFrame, train_span: Span, settings: TreeSettings = ZONE_TREE_SETTINGS
) -> DataFrame:
    """Fit one model per zone on ``train_span``, predicting the count from the ten standard features."""

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(HOUR)
        inputs = np.column_stack([table[name].to_numpy() for name in FEATURES]).astype(
            float
        )
        forest, gains = fit_forest(
            inputs, table[COUNT].to_numpy().astype(float), settings
        )
        return pa.table(
            {
                ZONE: [key[0]],
                "gains": [gains],
                **{field: [getattr(forest, field)] for field in _NODE_TYPES},
            }
        )

    node_schema = ", ".join(
        f"`{field}` array<{dtype}>" for field, dtype in _NODE_TYPES.items()
    )
    train_df = features.filter(in_span(HOUR, train_span)).select(
        ZONE, HOUR, COUNT, *FEATURES
    )
    return train_df.groupBy(ZONE).applyInArrow(
        fit, f"{ZONE} string, gains array<double>, {node_schema}"
    )


def predict_zone_models(
    models: DataFrame, features: DataFrame, name: str = PREDICTION
) -> DataFrame:
    """Score each row with its zone's model. The prediction is null for zones without a model."""

    def predict(table: pa.Table, model: pa.Table) -> pa.Table:
        if not model.num_rows or not table.num_rows:
            return table.append_column(name, pa.nulls(table.num_rows, pa.float64()))
        forest = Forest(*[model[field][0].values.to_numpy() for field in _NODE_TYPES])
        inputs = np.column_stack(
            [table[feature].to_numpy() for feature in FEATURES]
        ).astype(float)
        return table.append_column(name, pa.array(forest.predict(inputs)))

    schema = StructType([*features.schema, StructField(name, DoubleType())])
    return (
        features.groupBy(ZONE)
        .cogroup(models.groupBy(ZONE))
        .applyInArrow(predict, schema)
    )


def zone_feature_importance(models: DataFrame) -> DataFrame:
    """Return each feature's share of the squared-error reduction per zone, or all zeros if the model has no splits."""
    total_gain = F.aggregate("gains", F.lit(0.0), lambda acc, gain: acc + gain)
    importances = F.transform(
        "gains", lambda gain: or_zero(F.try_divide(gain, total_gain))
    )
    importance_map = F.map_from_arrays(F.lit(list(FEATURES)), importances)
    return models.select(ZONE, F.explode(importance_map).alias("feature", "importance"))
