"""Tests for saving joint model artifacts."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from curbcast.columns import FEATURES
from curbcast.models.joint import JOINT_TREES, JointModel, save_model
from curbcast.sources.model_store import ModelStore
from curbcast.timeline import TRIAL_STUDY


def make_model_with_mock_writers(save_trees, write_codes) -> JointModel:
    return JointModel(
        Mock(save=save_trees),
        Mock(write=write_codes),
        FEATURES,
        TRIAL_STUDY,
        JOINT_TREES,
    )


def test_trees_and_codes_are_written_concurrently(spark, tmp_path):
    barrier = Barrier(2, timeout=20)
    store = ModelStore(spark, str(tmp_path))
    save_model(
        make_model_with_mock_writers(
            lambda _: barrier.wait(), lambda _: barrier.wait()
        ),
        store,
        "joint",
    )
    assert store.current("joint").manifest["version"] == 1


def test_model_is_not_published_when_artifact_write_fails(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        save_model(
            make_model_with_mock_writers(Mock(), Mock(side_effect=InterruptedError)),
            store,
            "joint",
        )
    assert store.find("joint") is None
