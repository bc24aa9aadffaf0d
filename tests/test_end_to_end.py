import logging
import shutil
from unittest.mock import Mock

import pytest

from curbcast.plans import (
    dashboard,
    end_to_end,
    features,
    ingest,
    serving,
    steps,
    streams,
    trees,
)
from curbcast.sources.tables import IntegrityError
from curbcast.sources.workspace import STATE_DIR
from curbcast.timeline import Span, Study
from tests.awkward_data import write_trips
from tests.support import (
    assert_same_rows,
    parse_ts,
    list_data_files,
    delete_last_commits,
)

STUDY = Study(Span.of("2024-01-20", "2024-02-04"), cutoff=parse_ts("2024-01-31"))


@pytest.fixture
def data(tmp_path, awkward_dir):
    pickups = [
        STUDY.span.start + (STUDY.span.end - STUDY.span.start) * (i / 700) ** 0.8
        for i in range(700)
    ]
    trips = [
        (pickup, 1 + i % 7 // 3, pickup.date().replace(day=1))
        for i, pickup in enumerate(pickups)
    ]
    write_trips(tmp_path / "data", "trips_2024", trips)
    for name in ("holidays", "demand_requests"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path / "data")
    return tmp_path / "data"


@pytest.fixture
def run(spark, data, tmp_path, caplog):
    """Provide a function that runs the job and returns its result row and the names of the executed stages."""

    def run_job():
        caplog.clear()
        with caplog.at_level(logging.INFO, "curbcast"):
            row = end_to_end.forecast_end_to_end(
                spark, str(data), study=STUDY, output_dir=tmp_path / "out"
            ).first()
        stage_logs = [
            message
            for message in caplog.messages
            if message.startswith(("building", "training"))
        ]
        return row, [message.split()[-1].split("/")[0] for message in stage_logs]

    return run_job


def test_run_resumes_from_first_incomplete_stage(run, data, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(serving, "train_joint_model", lambda *args: 1 / 0)
        run()
    row, stages = run()
    assert stages == ["joint_tree", "forecasts", "zone_scores"]
    assert (row.trip_rows, row.feature_rows) == (700, 3 * STUDY.span.hours)
    assert run() == (row, [])

    # An interrupted write leaves a partial table with no completion marker.
    forecasts_dir = (
        tmp_path / "out" / serving.get_forecast_table_name(serving.JOINT_MODEL)
    )
    shutil.rmtree(forecasts_dir / STATE_DIR)
    (forecasts_dir / min(list_data_files(forecasts_dir))).unlink()
    assert run() == (row, ["forecasts"])

    write_trips(data, "trips_2025", [(None, 1, parse_ts("2025-01-01").date())])
    updated_row, stages = run()
    assert stages == [
        "trips",
        "monthly_coverage",
        "hourly_features",
        "joint_tree",
        "forecasts",
        "zone_scores",
    ]
    assert updated_row == (701, *row[1:])


def test_table_failing_integrity_check_is_not_marked_complete(run, monkeypatch):
    original_build = steps.build_features
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="rows in the feature table"
    ):
        patch.setattr(
            steps,
            "build_features",
            lambda *args: original_build(*args).filter("hour_of_day > 0"),
        )
        run()
    row, stages = run()
    assert (stages[0], row.feature_rows) == ("hourly_features", 3 * STUDY.span.hours)


def test_jobs_reuse_upstream_tables_unless_stale(spark, data, tmp_path):
    def run_and_list_input_tables(job, **kwargs) -> set[str]:
        paths = job(
            spark, str(data), output_dir=tmp_path / "out", **kwargs
        ).inputFiles()
        return {
            path.split("/out/")[1].split("/")[0] for path in paths if "/out/" in path
        }

    run_and_list_input_tables(ingest.trip_table_build)
    run_and_list_input_tables(features.hourly_feature_table, span=STUDY.span)
    run_and_list_input_tables(dashboard.climatology_profile, span=STUDY.span)
    trip_files = list_data_files(tmp_path / "out" / "trips")

    assert run_and_list_input_tables(ingest.trip_range_scan, span=STUDY.holdout) == {
        "trips"
    }
    assert list_data_files(tmp_path / "out" / "trips") == trip_files
    assert run_and_list_input_tables(trees.holdout_wape_report, study=STUDY) == {
        "hourly_features",
        "models",
    }
    assert run_and_list_input_tables(dashboard.typical_day_curve, span=STUDY.span) == {
        "climatology"
    }

    assert run_and_list_input_tables(
        dashboard.typical_day_curve, span=STUDY.history
    ) == {"trips"}
    write_trips(data, "trips_2025", [(STUDY.cutoff, 1, parse_ts("2025-01-01").date())])
    assert run_and_list_input_tables(trees.holdout_wape_report, study=STUDY) == {
        "models"
    }


def test_stream_scoring_resumes_without_duplicates(spark, data, tmp_path):
    options = {"study": STUDY, "files_per_batch": 1, "output_dir": tmp_path / "out"}
    first_result = streams.stream_model_scoring(spark, str(data), **options).toArrow()
    delete_last_commits(tmp_path / "out")
    assert first_result.num_rows == 3 * STUDY.holdout.hours
    assert_same_rows(
        streams.stream_model_scoring(spark, str(data), **options), first_result
    )


def test_trip_ledger_is_built_only_when_output_dir_is_set(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "replace_trips", Mock(side_effect=InterruptedError))
    for output_dir, expected_calls in ((None, 0), (tmp_path / "out", 1)):
        monkeypatch.setattr(steps, "landed_ledger", Mock())
        with pytest.raises(InterruptedError):
            end_to_end.forecast_end_to_end(
                spark, str(data), study=STUDY, output_dir=output_dir
            )
        assert steps.landed_ledger.call_count == expected_calls
