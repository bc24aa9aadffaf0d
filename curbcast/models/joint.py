"""The primary model: a single gradient-boosted regressor for all zones, with the zone as a categorical feature."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import (
    COUNT,
    FEATURES,
    HISTORY_FEATURES,
    HOUR,
    NAIVE_FORECAST,
    PREDICTION,
    PUBLISHED_PREDICTION,
    WEEKLY_MEAN,
    ZONE,
)
from curbcast.functions.numeric import added
from curbcast.functions.wallclock import timestamp_lit, in_span
from curbcast.models.boosting import (
    IS_VALIDATION,
    PART,
    BinnedRows,
    Fold,
    binned_fold,
    cache_binned_rows,
    fit_boosted_trees,
    pack_rows,
)
from curbcast.models.encoding import CODE, ZoneEncoding, encode_categoricals
from curbcast.models.ensemble import to_mllib_model
from curbcast.models.forest import TreeSettings
from curbcast.operators.panel import cast_zone_to_string
from curbcast.session import cached, run_concurrently
from curbcast.sources.layouts import with_month_partition
from curbcast.sources.model_store import ModelStore
from curbcast.timeline import Span, Study, as_datetime

# Each tree level requires one pass over the data. For the same validation error, a few deep trees
# need about half as many passes as many shallow ones.
JOINT_TREES = TreeSettings(
    max_depth=8, n_trees=12, learning_rate=0.3, max_bins=256, min_leaf_rows=50
)

# Short studies reduce the minimum leaf size so that a single high-volume zone can still fill this many leaves.
LEAVES_PER_ZONE = 32

# Lags and rolling means are bucketed as floor(LOG_STEPS * ln(1 + x)), in steps of about 6%. With raw counts,
# MLlib's quantile binning would put all rows of the busiest zones, which account for most of the error, in one bin.
LOG_STEPS = 16

# MLlib caches a few hundred bytes per training row.
CACHED_ROWS_PER_CORE = 1_000_000

# Above this row count, training switches to block-based boosting, which uses about a tenth of the memory per row.
MAX_MLLIB_ROWS = 2_000_000
BINNED_ROWS_PER_CORE = 10 * CACHED_ROWS_PER_CORE

_VECTOR = "input_vector"


@dataclass(frozen=True)
class JointModel:
    """A fitted tree ensemble with the study and settings used to train it.

    The feature vector is ``inputs`` followed by the encoded zone. ``station`` is the source of any weather
    features. ``folder`` is set when the model is loaded from storage.
    """

    trees: GBTRegressionModel
    encoding: ZoneEncoding
    inputs: tuple[str, ...]
    study: Study
    settings: TreeSettings
    station: str | None = None
    folder: str | None = None

    def predict(self, features: DataFrame, name: str = PREDICTION) -> DataFrame:
        """Add an unclipped prediction column to a batch or streaming DataFrame of features past the warm-up period."""
        assembled_df = _assemble_features(
            self.encoding.apply(features), self.inputs, self.encoding
        )
        return self.trees.transform(
            assembled_df, {self.trees.predictionCol: name}
        ).select(*features.columns, name)

    def feature_importance(self) -> DataFrame:
        """Return each feature's share of the total variance reduction. The zone counts as a single feature."""
        importances = {
            "feature": [*self.inputs, ZONE],
            "importance": self.trees.featureImportances.toArray(),
        }
        return self.encoding.codes.sparkSession.createDataFrame(pa.table(importances))


@dataclass(frozen=True)
class PackedFeatures:
    """Training and validation rows shared by several studies. Part n covers ``[bounds[n], bounds[n + 1])``."""

    entries: RDD
    bounds: list[datetime]
    encoding: ZoneEncoding

    def fold(self, study: Study, encoding: ZoneEncoding) -> Fold:
        """Return the study's training and validation parts, with a mapping from packed zone codes to its own."""
        code_pairs = (
            encoding.apply(self.encoding.codes.withColumnRenamed(CODE, "packed"))
            .drop(ZONE)
            .toArrow()
        )
        code_map = np.full(self.encoding.unseen_code + 1, encoding.unseen_code)
        code_map[code_pairs["packed"].to_numpy()] = code_pairs[CODE].to_numpy()
        train_start, validation_start, validation_end = map(
            self.bounds.index, _learning_bounds(study)
        )
        return Fold(
            slice(train_start, validation_start),
            slice(validation_start, validation_end),
            code_map,
        )


def fit_boosted_joint(
    features: DataFrame,
    study: Study,
    settings: TreeSettings = JOINT_TREES,
    inputs: Sequence[str] = FEATURES,
    demand: DataFrame | None = None,
    packed: PackedFeatures | None = None,
) -> JointModel:
    """Fit a model on the study's training period. The validation period is used only for early stopping."""
    return fit_candidates(features, study, [settings], inputs, demand, packed)[0]


def fit_candidates(
    features: DataFrame,
    study: Study,
    candidates: Sequence[TreeSettings],
    inputs: Sequence[str] = FEATURES,
    demand: DataFrame | None = None,
    packed: PackedFeatures | None = None,
) -> list[JointModel]:
    """Fit one model per hyperparameter candidate, preparing the training data only once.

    ``demand`` is any DataFrame of zones, hours and counts whose totals match those of ``features``. If it is given,
    the features are scanned only once and need not be persisted. ``packed`` is the output of ``pack_study_features``
    for the same features and inputs.
    """
    spark = features.sparkSession
    encoding = _encode_zones(features if demand is None else demand, study.training)
    if encoding.n_zones * study.learning.hours > MAX_MLLIB_ROWS:
        return _fit_on_blocks(features, study, candidates, inputs, encoding, packed)
    train_df = _prepare_training_rows(features, study, inputs, encoding)

    def fit(settings: TreeSettings) -> JointModel:
        regressor = GBTRegressor(
            featuresCol=_VECTOR,
            labelCol=COUNT,
            validationIndicatorCol="is_validation" if encoding.n_zones else "",
            validationTol=settings.min_progress * settings.learning_rate,
            maxDepth=settings.max_depth,
            maxIter=settings.n_trees,
            stepSize=settings.learning_rate,
            maxBins=_max_bins(settings, encoding),
            minInstancesPerNode=_min_leaf_rows(settings, study),
            seed=settings.seed,
        )
        return JointModel(
            regressor.fit(_assemble_features(train_df, inputs, encoding)),
            encoding,
            tuple(inputs),
            study,
            settings,
        )

    with cached(train_df):
        return run_concurrently(
            spark,
            fit,
            candidates,
            max_concurrent_fits(spark, encoding.n_zones * study.learning.hours),
        )


def pack_study_features(
    features: DataFrame,
    demand: DataFrame,
    studies: Sequence[Study],
    inputs: Sequence[str] = FEATURES,
) -> PackedFeatures | None:
    """Pack the features in one scan for reuse across studies. Return None if the data is small enough for MLlib."""
    bounds = sorted({bound for study in studies for bound in _learning_bounds(study)})
    period = Span(bounds[0], bounds[-1])
    encoding = _encode_zones(demand, period)
    n_rows = encoding.n_zones * period.hours
    if n_rows <= MAX_MLLIB_ROWS:
        return None
    part_index = added(
        (F.col(HOUR) >= timestamp_lit(bound)).cast("short") for bound in bounds[1:-1]
    )
    train_df = _select_block_rows(
        features, period, inputs, encoding, part_index.alias(PART)
    )
    return PackedFeatures(pack_rows(train_df, inputs, n_rows), bounds, encoding)


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits to run concurrently. Small fits leave cores idle, but each caches its own copy of the data."""
    rows_per_core = (
        BINNED_ROWS_PER_CORE if n_rows > MAX_MLLIB_ROWS else CACHED_ROWS_PER_CORE
    )
    return max(
        1, spark.sparkContext.defaultParallelism * rows_per_core // max(n_rows, 1)
    )


def forecast_rows(model: JointModel, features: DataFrame) -> DataFrame:
    """Score the features and return rows in the forecast table's schema."""
    scored_df = model.predict(features, PUBLISHED_PREDICTION)
    return with_month_partition(
        scored_df.select(
            ZONE, HOUR, COUNT, NAIVE_FORECAST, WEEKLY_MEAN, PUBLISHED_PREDICTION
        )
    )


def save_model(
    model: JointModel, store: ModelStore, name: str, fingerprint: str | None = None
) -> None:
    """Save the trees and zone encoding, replacing any existing model with the same name."""

    def write_artifacts(folder: str) -> None:
        writers = [
            partial(model.trees.save, f"{folder}/trees"),
            partial(model.encoding.write, folder),
        ]
        run_concurrently(store.spark, lambda writer: writer(), writers)

    study = model.study
    manifest = {
        "fingerprint": fingerprint,
        "inputs": model.inputs,
        "settings": model.settings._asdict(),
        "station": model.station,
        "span": study.span.bounds,
        "cutoff": str(study.cutoff),
        "region": study.region,
        "validation_fraction": study.validation_fraction,
    }
    store.save(name, write_artifacts, manifest)


def load_model(store: ModelStore, name: str) -> JointModel:
    version = store.current(name)
    trees = GBTRegressionModel.load(f"{version.folder}/trees")
    encoding = ZoneEncoding.read(store.spark, version.folder)
    manifest = version.manifest
    study = Study(
        Span.of(*manifest["span"]),
        as_datetime(manifest["cutoff"]),
        manifest["region"],
        manifest["validation_fraction"],
    )
    settings = TreeSettings(**manifest["settings"])
    return JointModel(
        trees,
        encoding,
        tuple(manifest["inputs"]),
        study,
        settings,
        manifest["station"],
        version.folder,
    )


def to_raw_threshold(name: str, threshold: float) -> float:
    """Convert a split threshold back to the feature's original scale, undoing any log bucketing."""
    return (
        math.expm1((math.floor(threshold) + 1) / LOG_STEPS)
        if name in HISTORY_FEATURES
        else threshold
    )


def _fit_on_blocks(
    features: DataFrame,
    study: Study,
    candidates: Sequence[TreeSettings],
    inputs: Sequence[str],
    encoding: ZoneEncoding,
    packed: PackedFeatures | None,
) -> list[JointModel]:
    """Fit with block-based boosting, using the same rows and settings as the MLlib path.

    Candidates with the same number of bins share their binned blocks.
    """
    spark = features.sparkSession
    n_categories = encoding.unseen_code + 1

    def fit(binned: BinnedRows, settings: TreeSettings) -> JointModel:
        trees = fit_boosted_trees(
            binned, settings._replace(min_leaf_rows=_min_leaf_rows(settings, study))
        )
        ensemble = to_mllib_model(spark, trees, binned, settings, _VECTOR)
        return JointModel(ensemble, encoding, tuple(inputs), study, settings)

    models = {}
    n_rows = encoding.n_zones * study.learning.hours
    for max_bins in {_max_bins(settings, encoding) for settings in candidates}:
        candidate_group = [
            settings
            for settings in candidates
            if _max_bins(settings, encoding) == max_bins
        ]
        if packed is None:
            is_validation = in_span(HOUR, study.validation).alias(IS_VALIDATION)
            train_df = _select_block_rows(
                features, study.learning, inputs, encoding, is_validation
            )
            blocks = cache_binned_rows(train_df, inputs, n_categories, max_bins, n_rows)
        else:
            fold = packed.fold(study, encoding)
            blocks = binned_fold(
                spark, packed.entries, fold, len(inputs), n_categories, max_bins
            )
        with blocks as binned:
            max_workers = max_concurrent_fits(spark, binned.n_entries)
            models.update(
                zip(
                    candidate_group,
                    run_concurrently(
                        spark, partial(fit, binned), candidate_group, max_workers
                    ),
                )
            )
    return [models[settings] for settings in candidates]


def _select_block_rows(
    features: DataFrame,
    period: Span,
    inputs: Sequence[str],
    encoding: ZoneEncoding,
    split_col: Column,
) -> DataFrame:
    return encoding.apply(features.filter(in_span(HOUR, period))).select(
        COUNT, split_col, *map(_block_input, inputs), CODE
    )


def _encode_zones(demand: DataFrame, period: Span) -> ZoneEncoding:
    zone_totals_df = (
        demand.filter(in_span(HOUR, period))
        .groupBy(ZONE)
        .agg(F.sum(COUNT).alias("trips"))
    )
    return encode_categoricals(cast_zone_to_string(zone_totals_df), "trips")


def _learning_bounds(study: Study) -> tuple[datetime, datetime, datetime]:
    return study.training.start, study.validation.start, study.cutoff


def _max_bins(settings: TreeSettings, encoding: ZoneEncoding) -> int:
    return max(settings.max_bins, encoding.unseen_code + 1)


def _min_leaf_rows(settings: TreeSettings, study: Study) -> int:
    return min(settings.min_leaf_rows, max(study.training.hours // LEAVES_PER_ZONE, 1))


def _prepare_training_rows(
    features: DataFrame, study: Study, inputs: Sequence[str], encoding: ZoneEncoding
) -> DataFrame:
    """Select the label, inputs, zone code and validation flag for the training and validation periods."""
    if not encoding.n_zones:
        # MLlib rejects an empty DataFrame. With no demand the model must predict 0, so train on one all-zero row.
        return features.sparkSession.range(1).select(
            *[F.lit(0).alias(name) for name in (COUNT, *inputs, CODE)]
        )
    # MLlib samples each partition to choose split thresholds, so the partitioning must depend only on the
    # data for the model to be reproducible across clusters. Co-locating similar rows speeds up every pass.
    return (
        encoding.apply(
            features.filter(in_span(HOUR, study.learning)).select(
                ZONE, HOUR, COUNT, *inputs
            )
        )
        .withColumn("hour", F.hour(HOUR))
        .repartition(
            _num_training_tasks(encoding.n_zones * study.learning.hours), ZONE, "hour"
        )
        .sortWithinPartitions(ZONE, "hour", HOUR)
        .select(
            COUNT, *inputs, CODE, in_span(HOUR, study.validation).alias("is_validation")
        )
    )


def _assemble_features(
    encoded_df: DataFrame, inputs: Sequence[str], encoding: ZoneEncoding
) -> DataFrame:
    """Add the feature vector, with MLlib metadata marking its last element as a nominal attribute."""
    attrs = {
        "numeric": [{"idx": index, "name": name} for index, name in enumerate(inputs)],
        "nominal": [
            {"idx": len(inputs), "name": ZONE, "num_vals": encoding.unseen_code + 1}
        ],
    }
    vector = array_to_vector(F.array(*map(_tree_input, (*inputs, CODE))))
    metadata = {"ml_attr": {"num_attrs": len(inputs) + 1, "attrs": attrs}}
    return encoded_df.select("*", vector.alias(_VECTOR, metadata=metadata))


def _tree_input(name: str) -> Column:
    return (_log_bucket(F.col(name)) if name in HISTORY_FEATURES else F.col(name)).cast(
        "double"
    )


def _block_input(name: str) -> Column:
    """Cast standard features, which are small integers, to short so they transfer to Python at a quarter of the size."""
    if name not in FEATURES:
        return _tree_input(name).alias(name)
    return (
        (_log_bucket(F.col(name)) if name in HISTORY_FEATURES else F.col(name))
        .cast("short")
        .alias(name)
    )


def _log_bucket(count: Column) -> Column:
    return F.when(count <= 0, 0).otherwise(F.floor(LOG_STEPS * F.log1p(count)))


def _num_training_tasks(n_rows: int) -> int:
    """Return a task count that is a multiple of eight, with at most about 500,000 rows per task."""
    return 8 * math.ceil(n_rows / (8 * 500_000))
