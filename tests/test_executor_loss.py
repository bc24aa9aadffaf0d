"""Tests that jobs recover from executor loss and never depend on data stored only on an executor."""

import pytest
from pyspark.ml.regression import GBTRegressor

from curbcast.plans import (
    baselines,
    baselines_sql,
    experiments,
    maintenance,
    maintenance_sql,
)
from curbcast.sources.tables import PartitionedTable
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def lose_executor(spark):
    """Provide a function that simulates losing the only executor by dropping all shuffle outputs and cached blocks."""

    def simulate_executor_loss() -> None:
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


def test_ranking_survives_executor_loss(spark, awkward_dir, lose_executor):
    ranked_df = baselines.wape_by_zone(spark, awkward_dir)
    lose_executor()
    assert_same_rows(ranked_df, run_sql(baselines_sql.WAPE_BY_ZONE, awkward_dir))


def test_refresh_survives_executor_loss_between_steps(
    spark, awkward_dir, lose_executor, monkeypatch
):
    original_partitions_of = PartitionedTable.partitions_of

    def get_partitions_then_lose_executor(table, df):
        partitions = original_partitions_of(table, df)
        lose_executor()
        return partitions

    monkeypatch.setattr(
        PartitionedTable, "partitions_of", get_partitions_then_lose_executor
    )
    refreshed_df = maintenance.feature_table_refresh(spark, awkward_dir)
    assert_same_rows(
        refreshed_df, run_sql(maintenance_sql.FEATURE_TABLE_REFRESH, awkward_dir)
    )


def test_training_yields_same_model_after_executor_loss(
    spark, awkward_dir, lose_executor, monkeypatch
):
    expected_df = experiments.model_bakeoff(spark, awkward_dir)
    original_fit = GBTRegressor.fit

    def fit_after_executor_loss(regressor, train_df):
        train_df.count()
        lose_executor()
        return original_fit(regressor, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_after_executor_loss)
    assert_same_rows(experiments.model_bakeoff(spark, awkward_dir), expected_df)
