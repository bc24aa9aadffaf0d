"""Tests for block-based gradient boosting, which replaces MLlib on large training sets."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD, TaskContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pytest import approx

from curbcast.columns import COUNT, FEATURES, HOUR, PREDICTION, ZONE
from curbcast.functions.wallclock import in_span
from curbcast.models import boosting, joint
from curbcast.models.encoding import CODE
from curbcast.models.forest import TreeSettings
from curbcast.models.recursive import read_forest
from curbcast.operators.features import add_date_features, add_history_features
from curbcast.session import NARROW_ROW_ARROW_CONFIG
from curbcast.sources.model_store import ModelStore
from curbcast.timeline import Span, Study
from tests.support import (
    parse_ts,
    make_holidays_df,
    make_panel_df,
    to_pandas,
    collect_sorted_tuples,
)

STUDY = Study(Span.of("2024-01-01", "2024-02-19"), cutoff=parse_ts("2024-02-15"))
TREE_LIMIT_SETTINGS = TreeSettings(
    max_depth=2, n_trees=3, learning_rate=0.1, max_bins=256
)
EARLY_STOPPING_SETTINGS = TreeSettings(
    max_depth=5, n_trees=12, learning_rate=0.3, max_bins=256, min_progress=0.1
)


def fit_on_blocks(features, *candidates):
    with patch.object(joint, "MAX_MLLIB_ROWS", 0), patch.object(
        GBTRegressor, "fit", side_effect=AssertionError
    ):
        return joint.fit_candidates(features, STUDY, candidates)


def collect_predictions(model, features, period=STUDY.warmed_up) -> np.ndarray:
    return to_pandas(model.predict(features.where(in_span(HOUR, period))), ZONE, HOUR)[
        PREDICTION
    ].to_numpy()


@pytest.fixture(scope="module")
def features(spark):
    """Build features for six zones with the same seasonality and one cold-start zone.

    The shared seasonality prevents ties between splits on history features and splits on the zone.
    """
    hour = np.arange(STUDY.span.hours)
    rng = np.random.default_rng(21)
    counts_by_zone = {
        str(k): rng.poisson(6 * (1 + 0.8 * np.sin(np.pi * hour / 12))) for k in range(6)
    }
    panel_df = make_panel_df(
        spark, STUDY.span.start, counts_by_zone | {"new": hour >= STUDY.history.hours}
    )
    holidays_df = make_holidays_df(spark, ("US", "2024-01-15", 1, 1))
    df = add_date_features(
        add_history_features(panel_df), holidays_df, STUDY.span, "US"
    )
    # Only the categorical zone feature explains the first effect, and fitting both on top of the
    # base signal takes several trees.
    effects = F.when(F.col(ZONE).isin("1", "4"), 12).otherwise(0) + 3 * F.col(
        "day_of_week"
    )
    return df.withColumn(
        COUNT, F.col(COUNT) + F.when(F.col(ZONE) != "new", effects).otherwise(0)
    ).checkpoint()


@pytest.fixture(scope="module")
def models(features):
    return fit_on_blocks(features, TREE_LIMIT_SETTINGS, EARLY_STOPPING_SETTINGS)


def test_predictions_match_after_save_load_and_array_conversion(
    spark, models, features, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    joint.save_model(models[1], store, "joint")
    reloaded = joint.load_model(store, "joint")
    scored_df = reloaded.encoding.apply(
        reloaded.predict(features.where(in_span(HOUR, STUDY.warmed_up)))
    )
    scored_pdf = to_pandas(scored_df, ZONE, HOUR)
    forest = read_forest(spark, reloaded)

    assert (scored_pdf[PREDICTION] == collect_predictions(models[1], features)).all()
    assert np.isnan(forest.threshold).any()
    assert forest.predict(scored_pdf[[*FEATURES, CODE]].to_numpy(float)) == approx(
        scored_pdf[PREDICTION].to_numpy()
    )


def test_training_is_invariant_to_holdout_counts_partitioning_and_block_loss(
    spark, models, features, monkeypatch
):
    original_tally = boosting._tally
    cached_before = set(spark._jsc.getPersistentRDDs())

    def tally_after_executor_loss(*args):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_tally(*args)

    monkeypatch.setattr(boosting, "_tally", tally_after_executor_loss)
    modified_df = features.withColumn(
        COUNT, F.when(in_span(HOUR, STUDY.holdout), 999).otherwise(F.col(COUNT))
    )
    (retrained,) = fit_on_blocks(modified_df.repartition(3), TREE_LIMIT_SETTINGS)
    assert (
        collect_predictions(retrained, features)
        == collect_predictions(models[0], features)
    ).all()
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_thresholds_separate_rare_values_unless_cardinality_exceeds_max_bins(spark):
    unique = F.col("id")
    rare = (F.col("id") == 7).cast("long")
    constant = F.lit(3)
    values_df = spark.range(1000).select(
        F.posexplode(F.array(unique, rare, constant)).alias("input", "value")
    )
    thresholds = boosting.compute_bin_thresholds(
        values_df.withColumn("n_rows", F.lit(1)), 3, 4
    )
    assert [list(bounds) for bounds in thresholds] == [[249.5, 499.5, 749.5], [0.5], []]


def make_binned_rows(spark, n_rows, n_categories, **inputs):
    columns = {
        COUNT: F.col("id") % 11,
        boosting.IS_VALIDATION: F.lit(False),
        CODE: F.col("id") % n_categories,
    }
    df = spark.range(0, n_rows, 1, 2).withColumns(columns | inputs)
    return boosting.cache_binned_rows(df, list(inputs), n_categories, 512, n_rows)


def test_arrow_batch_config_propagates_to_packing_tasks(spark):
    (config_key,) = NARROW_ROW_ARROW_CONFIG
    id_if_set = F.udf(
        lambda row_id: row_id * bool(TaskContext.get().getLocalProperty(config_key)),
        "long",
    )
    with make_binned_rows(spark, 2, 1, probe=id_if_set("id")) as binned:
        assert list(binned.thresholds[0]) == [0.5]


def test_small_histograms_aggregate_all_features_without_shuffle(spark):
    widths = [127, 129, 300, 7, 2, 5]
    ids = np.arange(20_000)
    inputs = {f"modulo_{width}": F.col("id") % width for width in widths[:-1]}
    with make_binned_rows(spark, len(ids), widths[-1], **inputs) as binned:
        with patch.object(RDD, "partitionBy", side_effect=AssertionError):
            histogram = boosting._tally(
                binned.blocks, binned.widths, {}, [boosting.ROOT]
            )[boosting.ROOT]
    assert histogram.imag.tolist() == [
        n for width in widths for n in np.bincount(ids % width)
    ]
    assert histogram.real.tolist() == [
        total for width in widths for total in np.bincount(ids % width, ids % 11)
    ]


def test_merging_rows_with_identical_features_preserves_count_and_squared_error(spark):
    ids = np.arange(20_000)
    with make_binned_rows(
        spark, len(ids), 5, third=(F.col("id") % 3 - 1).cast("short")
    ) as binned:
        blocks = binned.blocks.map(boosting._decompress).collect()
    assert [len(block.residual) for block in blocks] == [15, 15]
    assert list(binned.thresholds[0]) == [-0.5, 0.5]
    assert sum(map(boosting._squared_error, blocks)) == approx(
        [np.square(ids % 11).sum(), len(ids)], rel=1e-12
    )


def test_row_keys_do_not_collide_when_feature_combinations_exceed_int64():
    wide_columns = [np.array([65535, 65535, 0, 65535])] * 6
    keys = boosting._row_keys([np.array([0, 1, 1, 0]), *wide_columns])
    assert keys[0] == keys[3] < keys[2] < keys[1]


def test_sharing_packed_rows_with_later_study_yields_same_model(features):
    earlier_study = replace(STUDY, cutoff=parse_ts("2024-02-05"))
    is_closed = (F.col(ZONE) == "2") & in_span(HOUR, earlier_study.history)
    df = features.withColumn(COUNT, F.when(is_closed, 0).otherwise(F.col(COUNT)))
    with patch.object(joint, "MAX_MLLIB_ROWS", 0):
        standalone_model = joint.fit_boosted_joint(
            df, earlier_study, TREE_LIMIT_SETTINGS
        )
        packed = joint.pack_study_features(df, df, [earlier_study, STUDY])
        shared_model = joint.fit_boosted_joint(
            df.limit(0), earlier_study, TREE_LIMIT_SETTINGS, demand=df, packed=packed
        )
    assert (packed.encoding.n_zones, shared_model.encoding.n_zones) == (6, 5)
    assert (
        collect_predictions(shared_model, df)
        == collect_predictions(standalone_model, df)
    ).all()


def test_short_columns_are_packed_losslessly_four_per_field(spark):
    extremes = F.when(F.col("id") % 2 == 0, -(2**15)).otherwise(2**15 - 1)
    inputs = {
        f"short_{k}": (extremes if k == 2 else F.col("id") % 2 * -k).cast("short")
        for k in range(1, 8)
    }
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_in_arrow_spy:
        with make_binned_rows(spark, 4, 1, **inputs) as binned:
            assert np.concatenate(binned.thresholds).tolist() == [
                -0.5,
                -0.5,
                -1.5,
                -2.0,
                -2.5,
                -3.0,
                -3.5,
            ]
    assert len(map_in_arrow_spy.call_args.args[0].columns) == 4


def test_unpack_shorts_rejects_nulls(spark):
    shorts_df = spark.range(1).select(
        F.lit(1).cast("short").alias("a"), F.lit(None).cast("short").alias("b")
    )
    (batch,) = (
        shorts_df.select(boosting._pack_shorts(["a", "b"]).alias("word"))
        .toArrow()
        .to_batches()
    )
    with pytest.raises(ValueError, match="NULL"):
        boosting._unpack_shorts(batch, {"word": ["a", "b"]})


def test_packed_rows_are_read_once_for_thresholds_and_once_for_caching(spark):
    columns = {COUNT: F.col("id"), boosting.PART: F.lit(0), CODE: F.lit(0)}
    read_count = spark.sparkContext.accumulator(0)
    packed_rdd = boosting.pack_rows(
        spark.range(0, 4, 1, 1).withColumns(columns), ["id"], 4
    )
    instrumented_rdd = packed_rdd.map(lambda entries: read_count.add(1) or entries)
    with boosting.binned_fold(
        spark, instrumented_rdd, boosting.Fold(slice(0, 1), slice(1, 2)), 1, 1, 8
    ) as binned:
        assert (binned.blocks.count(), binned.n_entries) == (1, 4)
    assert read_count.value == 2
