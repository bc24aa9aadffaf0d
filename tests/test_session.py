from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from curbcast.session import CHECKPOINT_DIR_KEY, run_concurrently, get_shared_dir, tuned
from curbcast.sources.workspace import open_workspace


def make_mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_configured_shared_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_cluster_session({}))


def test_configured_shared_dir_is_used_as_checkpoint_dir():
    session = make_mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_default_workspaces_share_models_per_data_dir_and_isolate_tables(spark):
    first, second, other = (
        open_workspace(spark, data_dir) for data_dir in ("a", "a/", "b")
    )
    assert first.root.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert first.root != second.root
    assert first.models.root == second.models.root != other.models.root


def test_tuned_restores_config_and_preserves_explicit_session_settings(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    preset_key = "spark.sql.shuffle.partitions"
    with tuned(spark, {unset_key: "1", preset_key: "1"}):
        assert (spark.conf.get(unset_key), spark.conf.get(preset_key)) == ("1", "8")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
