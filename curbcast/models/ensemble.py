"""Convert trees from ``boosting`` to an MLlib model, so that all joint models are scored and saved the same way."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrameWriter, SparkSession

from curbcast.models.boosting import ROOT, BinnedRows, Tree, step_size
from curbcast.models.forest import LEAF, TreeSettings
from curbcast.session import run_concurrently, new_scratch_path

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    dataset: BinnedRows,
    settings: TreeSettings,
    features_col: str,
) -> GBTRegressionModel:
    """Build a model that scores ``features_col``. MLlib accepts pretrained trees only in its saved model format."""
    model_dir = new_scratch_path(spark)
    weights = [1.0, *[float(settings.learning_rate)] * (len(trees) - 1)]

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {
                "featuresCol": features_col,
                "impurity": "variance",
                "maxDepth": settings.max_depth,
            },
            "defaultParamMap": {},
        }
        return json.dumps(header | extra_fields)

    def create_writer(records: list[dict], schema: str) -> DataFrameWriter:
        return (
            spark.createDataFrame(pa.Table.from_pylist(records), schema)
            .coalesce(1)
            .write
        )

    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=len(dataset.widths), numTrees=len(trees)
    )
    tree_metadata = [
        {"_1": i, "_2": build_metadata("DecisionTreeRegressionModel"), "_3": weight}
        for i, weight in enumerate(weights)
    ]
    node_records = [
        {"treeID": index, "nodeData": node}
        for index, tree in enumerate(trees)
        for node in _iter_node_records(
            tree, dataset, step_size(index, settings) / weights[index]
        )
    ]
    writers = {
        "metadata": create_writer([{"value": model_metadata}], "value string").text,
        "treesMetadata": create_writer(
            tree_metadata, "_1 int, _2 string, _3 double"
        ).parquet,
        "data": create_writer(node_records, _NODE_SCHEMA).parquet,
    }
    run_concurrently(spark, lambda name: writers[name](f"{model_dir}/{name}"), writers)
    return GBTRegressionModel.load(model_dir)


def _iter_node_records(tree: Tree, dataset: BinnedRows, scale: float) -> Iterator[dict]:
    """Yield MLlib node records, parents first. Impurity is NaN: it is not computed, and prediction does not need it."""
    mllib_ids = {node_id: index for index, node_id in enumerate(sorted(tree))}
    for node_id, (n_rows, mean, split) in sorted(tree.items()):
        split_values, n_categories = [], -1
        if split and split.feature < len(dataset.thresholds):
            split_values = [
                dataset.thresholds[split.feature][split.goes_left.sum() - 1]
            ]
        elif split:
            split_values = np.flatnonzero(split.goes_left)
            n_categories = len(split.goes_left)
        yield {
            "id": mllib_ids[node_id],
            "prediction": scale * mean,
            "impurity": math.nan,
            "impurityStats": [float(n_rows), scale * mean * n_rows, math.nan],
            "rawCount": n_rows,
            "gain": scale**2 * split.gain / n_rows if split else -1.0,
            "leftChild": mllib_ids.get(2 * node_id, LEAF),
            "rightChild": mllib_ids.get(2 * node_id + 1, LEAF),
            "split": {
                "featureIndex": split.feature if split else -1,
                "leftCategoriesOrThreshold": np.array(split_values, float),
                "numCategories": n_categories,
            },
        }
