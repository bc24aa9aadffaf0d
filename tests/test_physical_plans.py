"""Tests for physical plan properties that determine whether a job scales to large inputs.

Per-job plans are checked by ``sound_plans`` in the tests that verify each job's output.
"""

import re

import pytest

from curbcast.operators.features import build_features
from curbcast.sources.inputs import HOLIDAYS, read_trips
from curbcast.timeline import FULL_STUDY
from tests.support import get_executed_plan, sound_plans, find_trip_scans


def test_plan_check_covers_checkpoints_and_writes(spark, awkward_dir, tmp_path):
    trips_df = read_trips(spark, awkward_dir)
    with pytest.raises(AssertionError), sound_plans(max_trip_scans=1):
        trips_df.checkpoint()
        trips_df.write.parquet(str(tmp_path / "copy"))
    with pytest.raises(AssertionError), sound_plans():
        spark.range(2).crossJoin(spark.range(2)).checkpoint()


def test_features_use_one_column_pruned_scan_and_shuffle_only_sparse_counts(
    spark, awkward_dir
):
    features_df = build_features(
        read_trips(spark, awkward_dir),
        HOLIDAYS.read(spark, awkward_dir),
        FULL_STUDY.span,
    )
    plan = get_executed_plan(features_df)

    assert find_trip_scans(plan) == ["tpep_pickup_datetime,pulocationid"]
    assert (
        "PushedFilters: [IsNotNull(" in plan
        or "PushedFilters: [GreaterThanOrEqual(tpep" in plan
    )
    dense_plan, sparse_plan = plan[: plan.index("FileScan")].split(
        "Generate explode(sequence("
    )
    assert "Exchange" not in dense_plan
    assert len(re.findall(r"\bSort \[", dense_plan)) == 1
    assert sparse_plan.count("Exchange") == 2
    assert sparse_plan.rindex("partial_count") > sparse_plan.rindex("Exchange")


def test_date_features_are_computed_per_hour_not_per_zone_hour(spark, awkward_dir):
    features_df = build_features(
        read_trips(spark, awkward_dir),
        HOLIDAYS.read(spark, awkward_dir),
        FULL_STUDY.span,
    )
    per_zone_plan, per_hour_plan = get_executed_plan(features_df).split("FileScan", 1)
    assert "dayofweek(" in per_hour_plan and "dayofweek(" not in per_zone_plan
