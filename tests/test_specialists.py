from unittest.mock import patch

import pytest

from curbcast.plans import experiments
from curbcast.session import NARROW_ROW_ARROW_CONFIG
from curbcast.sources.model_store import ModelStore
from curbcast.timeline import TRIAL_STUDY


def test_zone_model_fitting_temporarily_applies_narrow_row_arrow_config(
    spark, awkward_dir
):
    captured_config = {}

    def capture_config_and_raise(*_):
        captured_config.update(
            {key: spark.conf.get(key, None) for key in NARROW_ROW_ARROW_CONFIG}
        )
        raise InterruptedError

    with patch.object(
        ModelStore, "save_table", capture_config_and_raise
    ), pytest.raises(InterruptedError):
        experiments.specialist_vs_joint(spark, awkward_dir, study=TRIAL_STUDY)
    assert captured_config == NARROW_ROW_ARROW_CONFIG
    assert not any(spark.conf.get(key, None) for key in NARROW_ROW_ARROW_CONFIG)
