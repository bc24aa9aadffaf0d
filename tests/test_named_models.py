from unittest.mock import patch

from curbcast.models import joint
from curbcast.plans import serving, steps, trees
from curbcast.timeline import TRIAL_STUDY


def test_training_features_are_computed_once_for_all_standard_models(
    spark, awkward_dir, tmp_path
):
    def publish_and_count_training_feature_builds() -> int:
        with patch.object(
            steps, "study_features", wraps=steps.study_features
        ) as features_spy:
            published_df = trees.named_model_publish(
                spark, awkward_dir, study=TRIAL_STUDY, output_dir=str(tmp_path)
            )
        assert {row.model_name for row in published_df.collect()} == set(
            serving.TRAINERS
        )
        return sum(
            call.args[2] == TRIAL_STUDY.learning for call in features_spy.call_args_list
        )

    assert publish_and_count_training_feature_builds() == 1
    with patch.object(joint, "fit_candidates", side_effect=AssertionError):
        assert publish_and_count_training_feature_builds() == 0
