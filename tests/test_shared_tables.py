"""Integration tests for jobs sharing an output directory: table maintenance, named models, streams and reports."""

import logging
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from curbcast.columns import COUNT, HOUR, NAIVE_FORECAST, PUBLISHED_PREDICTION, ZONE
from curbcast.models.forest import TreeSettings
from curbcast.models.joint import forecast_rows, load_model
from curbcast.operators.features import build_features
from curbcast.operators.panel import bucket_counts, build_hourly_panel
from curbcast.plans import serving, steps, upkeep
from curbcast.plans.catalog import JOBS
from curbcast.plans.serving import JOINT_MODEL, TUNED_MODEL, WEATHER_MODEL
from curbcast.sources.inputs import HOLIDAYS, read_trips
from curbcast.sources.layouts import MONTH
from curbcast.sources.workspace import open_workspace
from curbcast.timeline import ONE_HOUR, Span, Study
from tests.awkward_data import write_trips
from tests.support import (
    assert_same_rows,
    parse_ts,
    backdate_files,
    get_executed_plan,
    frames_computed,
    rmse,
    stopped_while_publishing,
    to_pandas,
    collect_sorted_tuples,
)

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
STUDY = Study(Span.of("2023-12-18", "2024-01-04"), cutoff=parse_ts("2024-01-01"))
EXTENDED_STUDY = replace(STUDY, span=Span.of("2023-12-18", "2024-02-03"))
SINGLE_TREE_SETTINGS = TreeSettings(max_depth=2, n_trees=1, learning_rate=0.3)


def make_hourly_trips(start: str, end: str, file_month: date) -> list[tuple]:
    span = Span.of(start, end)
    hours = np.random.default_rng(file_month.month).uniform(
        0, span.hours, 3 * span.hours
    )
    return [
        (span.start + hour * ONE_HOUR, 1 + i % 3 // 2, file_month)
        for i, hour in enumerate(hours)
    ]


TRIPS_BY_FILE_MONTH = {
    DECEMBER: [
        *make_hourly_trips("2023-12-18", "2024-01-01", DECEMBER),
        (parse_ts("2024-02-02 10:00"), 1, DECEMBER),
    ],
    JANUARY: [
        *make_hourly_trips("2024-01-01", "2024-01-06", JANUARY),
        (parse_ts("2023-12-30 10:00"), 2, JANUARY),
    ],
    # Includes a late-arriving trip and a previously unseen zone.
    FEBRUARY: [
        (parse_ts("2024-01-02 10:00"), 1, FEBRUARY),
        (parse_ts("2024-02-01 10:00"), 3, FEBRUARY),
        (None, 1, FEBRUARY),
    ],
}


class Workspace:
    """Test harness that runs jobs against one data directory and one output directory."""

    def __init__(self, spark, base_dir: Path, reference_data_dir: str):
        self.spark = spark
        self.data = base_dir / "data"
        self.out = base_dir / "out"
        write_trips(self.data, "trips_2023", TRIPS_BY_FILE_MONTH[DECEMBER])
        write_trips(self.data, "trips_2024", TRIPS_BY_FILE_MONTH[JANUARY])
        for name in ("holidays", "weather_daily"):
            shutil.copy(f"{reference_data_dir}/{name}.parquet", self.data)
        self.workspace = open_workspace(spark, str(self.data), str(self.out))

    def run(self, job: str, **options):
        return JOBS[job](
            self.spark, str(self.data), output_dir=str(self.out), **options
        )

    def land_february(self) -> None:
        write_trips(
            self.data,
            "trips_2024",
            TRIPS_BY_FILE_MONTH[JANUARY] + TRIPS_BY_FILE_MONTH[FEBRUARY],
        )

    def tables_read(self, job: str, **options) -> set[str]:
        """Run a job and return the input and stored tables read by its result and intermediate DataFrames."""
        with frames_computed() as computed_dfs:
            computed_dfs.append(self.run(job, **options))
        paths = [
            path.split(f"{self.data.parent}/")[-1].split("/")
            for df in computed_dfs
            for path in df.inputFiles()
        ]
        return {parts[1] for parts in paths if parts[0] in ("data", "out")}

    def version(self, name: str = JOINT_MODEL) -> int:
        return self.workspace.models.current(name).manifest["version"]

    def rebuilt_features(self, span: Span, period: Span | None = None):
        holidays_df = HOLIDAYS.read(self.spark, str(self.data))
        return build_features(
            read_trips(self.spark, str(self.data)), holidays_df, span, period=period
        )

    def assert_forecasts_equal_a_rebuild(self, study: Study) -> None:
        model = load_model(self.workspace.models, JOINT_MODEL)
        expected_df = forecast_rows(
            model, self.rebuilt_features(study.span, study.holdout)
        )
        assert_same_rows(
            serving.get_forecast_table(self.workspace, JOINT_MODEL).read(), expected_df
        )


@pytest.fixture
def site(spark, tmp_path, awkward_dir):
    return Workspace(spark, tmp_path, awkward_dir)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory, awkward_dir):
    """Build a workspace with all shared tables and a trained model. Tests must not modify its inputs."""
    site = Workspace(spark, tmp_path_factory.mktemp("built"), awkward_dir)
    site.run("trip_table_build")
    site.run("hourly_feature_table", span=STUDY.span)
    site.run("climatology_profile", span=STUDY.span)
    site.run("joint_model_train", study=STUDY, settings=SINGLE_TREE_SETTINGS)
    site.run("forecast_table_publish", study=STUDY)
    return site


def test_new_month_propagates_to_features_stream_and_dashboard_without_rebuild_or_retraining(
    site, caplog
):
    site.run("trip_table_build")
    site.run("hourly_feature_table", span=STUDY.span)
    site.run("joint_model_train", study=STUDY, settings=SINGLE_TREE_SETTINGS)
    site.run("stream_model_scoring", study=STUDY)
    site.land_february()

    with caplog.at_level(logging.INFO, "curbcast"):
        caplog.clear()
        site.run("feature_table_refresh", span=EXTENDED_STUDY.span)
        assert site.tables_read(
            "stream_model_scoring", study=EXTENDED_STUDY
        ).isdisjoint({"trips", "trips_2024.parquet"})
    assert [message.split()[0] for message in caplog.messages] == ["model"]
    assert site.version() == 1
    site.assert_forecasts_equal_a_rebuild(EXTENDED_STUDY)
    assert site.tables_read("forecast_vs_actual", study=EXTENDED_STUDY, zones=[3]) == {
        "forecasts"
    }
    assert site.tables_read("monthly_coverage") == {"trips"}
    assert site.tables_read("forecast_table_publish", study=EXTENDED_STUDY) == {
        "hourly_features",
        "models",
        "forecasts",
    }


def test_scoring_stream_processes_backdated_files_and_resets_for_new_model(
    site, monkeypatch
):
    site.run("joint_model_train", study=STUDY, settings=SINGLE_TREE_SETTINGS)
    site.run("stream_model_scoring", study=STUDY)
    processed_files = set(site.out.glob("streams/scoring/*/features/*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("curbcast.plans.streams.catch_up", lambda *args: 1 / 0)
        site.run("stream_model_scoring", study=EXTENDED_STUDY)
    backdate_files(
        *set(site.out.glob("streams/scoring/*/features/*.parquet")) - processed_files
    )
    site.run("stream_model_scoring", study=EXTENDED_STUDY)
    site.assert_forecasts_equal_a_rebuild(EXTENDED_STUDY)

    site.run(
        "joint_model_train",
        study=STUDY,
        settings=SINGLE_TREE_SETTINGS._replace(max_depth=1),
    )
    site.run("stream_model_scoring", study=STUDY)
    site.assert_forecasts_equal_a_rebuild(STUDY)


def test_interrupted_and_rerun_forecast_cycles_match_full_rebuild(site):
    site.land_february()
    with stopped_while_publishing(after=1):
        site.run("monthly_forecast_cycle", study=EXTENDED_STUDY)
    scores = site.run("monthly_forecast_cycle", study=EXTENDED_STUDY).toArrow()
    assert_same_rows(site.run("monthly_forecast_cycle", study=EXTENDED_STUDY), scores)

    assert site.version() == 1
    assert steps.get_trip_table(site.workspace).read().count() == sum(
        map(len, TRIPS_BY_FILE_MONTH.values())
    )
    assert_same_rows(
        steps.get_feature_table(site.workspace).read().drop(MONTH),
        site.rebuilt_features(EXTENDED_STUDY.span),
    )
    site.assert_forecasts_equal_a_rebuild(EXTENDED_STUDY)
    scores_by_key = {
        (str(row["span_end"]), row[ZONE]): row for row in scores.to_pylist()
    }
    assert {key: row["forecast_hours"] for key, row in scores_by_key.items()} == {
        **{("2024-02-01", zone): 31 * 24 for zone in "12"},
        **{("2024-02-03", zone): 33 * 24 for zone in "123"},
    }
    zone_pdf = to_pandas(
        serving.get_forecast_table(site.workspace, JOINT_MODEL).read()
    ).query(f"{ZONE} == '2'")
    history = [
        trip
        for trips in TRIPS_BY_FILE_MONTH.values()
        for trip in trips
        if trip[1] == 2 and trip[0] < STUDY.cutoff
    ]
    errors = [
        metric
        for name in (NAIVE_FORECAST, PUBLISHED_PREDICTION)
        for metric in (
            rmse(zone_pdf[COUNT], zone_pdf[name]),
            (zone_pdf[COUNT] - zone_pdf[name]).abs().sum() / zone_pdf[COUNT].sum(),
        )
    ]
    assert list(scores_by_key["2024-02-03", "2"].values())[2:] == approx(
        [len(history), len(zone_pdf), zone_pdf[COUNT].sum(), *errors]
    )


@pytest.mark.parametrize("steps_done", [0, 2])
def test_refetched_file_repair_corrects_counts_and_features_after_interruption(
    spark, site, steps_done
):
    # Simulate a truncated download that also has a row for a zone absent from the complete file.
    write_trips(
        site.data,
        "trips_2023",
        [
            *TRIPS_BY_FILE_MONTH[DECEMBER][:300],
            (parse_ts("2023-12-20 10:00"), 9, DECEMBER),
        ],
    )
    options = {"file_month": DECEMBER}
    assert site.run("refetched_file_repair", span=STUDY.span, **options).count() == 0
    before_df = site.rebuilt_features(STUDY.span).checkpoint()

    write_trips(site.data, "trips_2023", TRIPS_BY_FILE_MONTH[DECEMBER])
    assert collect_sorted_tuples(site.run("stored_load_audit").select("status")) == [
        ("ok",),
        ("short",),
        ("short",),
    ]
    with stopped_while_publishing(after=steps_done):
        site.run("refetched_file_repair", **options)
    changed_df = site.run("refetched_file_repair", **options)

    after_df = site.rebuilt_features(STUDY.span)
    trips_df = read_trips(spark, str(site.data))
    assert_same_rows(changed_df.drop("previous_count"), after_df.exceptAll(before_df))
    assert_same_rows(
        steps.get_feature_table(site.workspace).read().drop(MONTH), after_df
    )
    assert_same_rows(
        steps.get_counts_table(site.workspace).read().drop(MONTH),
        bucket_counts(trips_df, STUDY.span),
    )
    assert site.tables_read("bucket_counts", span=STUDY.span) == {"hourly_counts"}
    files_before = set(site.out.rglob("*"))
    assert site.run("refetched_file_repair", **options).count() == changed_df.count()
    assert set(site.out.rglob("*")) == files_before


def test_update_counts_is_idempotent_and_handles_out_of_order_files_and_extended_span(
    spark, site
):
    site.land_february()
    landed_trips = upkeep.read_landed_trips(site.workspace)
    for months, span in [
        ([DECEMBER], STUDY.span),
        *2 * [([DECEMBER, FEBRUARY], STUDY.span)],
        (TRIPS_BY_FILE_MONTH, EXTENDED_STUDY.span),
    ]:
        upkeep.update_counts(site.workspace, landed_trips.only(months), span)
    with pytest.raises(ValueError, match="only move its end forward"):
        upkeep.update_counts(site.workspace, landed_trips, STUDY.span)
    panel_df = steps.load_current_panel(
        site.workspace, EXTENDED_STUDY.span, EXTENDED_STUDY.holdout
    )
    assert all("hourly_counts" in path for path in panel_df.inputFiles())
    assert_same_rows(
        panel_df,
        build_hourly_panel(
            read_trips(spark, str(site.data)),
            EXTENDED_STUDY.span,
            EXTENDED_STUDY.holdout,
        ),
    )


@pytest.mark.parametrize("stream", ["stream_trip_ingest", "stream_hourly_counts"])
def test_reports_read_stream_output_unless_source_file_changed(site, stream):
    site.run(stream, span=STUDY.span)
    assert site.tables_read("wape_overall", study=STUDY) == {"streams"}
    site.land_february()
    site.run(stream, span=STUDY.span)
    assert "streams" not in site.tables_read("wape_overall", study=STUDY)


@pytest.mark.parametrize(
    ("job", "options", "tables"),
    [
        ("monthly_coverage", {}, {"trips"}),
        ("busy_zone_selection", {"span": STUDY.holdout}, {"trips", "busy_zones"}),
        ("zone_outages", {"span": STUDY.span}, {"trips"}),
        ("zone_list", {"span": STUDY.span}, {"hourly_features"}),
        ("naive_baseline_errors", {"study": STUDY}, {"hourly_features"}),
        ("seasonal_naive_forecast", {"study": STUDY}, {"trips"}),
        ("feature_drift_profile", {"span": STUDY.span}, {"hourly_features"}),
        ("arima_trial", {"study": STUDY}, {"hourly_features", "models"}),
    ],
)
def test_reports_from_stored_tables_match_reports_from_raw_inputs(
    spark, built, job, options, tables
):
    assert built.tables_read(job, **options) == tables
    assert_same_rows(
        built.run(job, **options), JOBS[job](spark, str(built.data), **options)
    )


def test_dashboard_selection_is_served_from_published_tables_without_writes(built):
    files_before = set(built.out.rglob("*"))
    selection = {"zone": "2", "day": "2031-12-23", "hour": 9}
    view_df = built.run("dashboard_zone_view", **selection)
    assert built.tables_read("dashboard_zone_view", **selection) == {
        "forecasts",
        "climatology",
    }
    assert get_executed_plan(view_df).count("PushedFilters: [IsNotNull(") == 2
    assert built.run("dashboard_zone_view", zone="02").count() == 0

    rows = view_df.collect()
    assert [(row.tab, row[HOUR]) for row in rows] == [
        *[
            ("forecast", STUDY.cutoff + i * ONE_HOUR)
            for i in range(STUDY.holdout.hours)
        ],
        *[("typical", parse_ts("2031-12-23") + i * ONE_HOUR) for i in range(24)],
    ]
    series_df = built.run("forecast_vs_actual", study=STUDY, zones=[2])
    assert f"EqualTo({ZONE},2)" in get_executed_plan(series_df)
    assert_same_rows(
        view_df.where("tab = 'forecast'").select(series_df.columns), series_df
    )
    (selected_row,) = [row for row in rows if row.is_picked]
    (lookup_row,) = built.run(
        "typical_demand_lookup", span=STUDY.span, request=tuple(selection.values())
    ).collect()
    assert (selected_row.avg_pickups, selected_row.n_obs, lookup_row.weekday) == (
        lookup_row.avg_pickups,
        2,
        "Tuesday",
    )
    curve = built.run(
        "typical_day_curve", span=STUDY.span, request=(2, "2031-12-23")
    ).collect()
    assert [row.avg_pickups for row in curve] == [row.avg_pickups for row in rows[-24:]]
    assert set(built.out.rglob("*")) == files_before


def test_published_tuned_and_weather_forecasts_match_reported_rmse(spark, built):
    grid_df = built.run(
        "tree_tuning_search", study=STUDY, depths=[1, 2], learning_rates=[0.5]
    )
    rmse_by_variant = dict(
        collect_sorted_tuples(
            built.run("weather_model_ablation", study=STUDY).select("variant", "rmse")
        )
    )
    reported_rmse = {
        JOINT_MODEL: rmse_by_variant["base"],
        WEATHER_MODEL: rmse_by_variant["weather"],
    }
    reported_rmse[TUNED_MODEL] = grid_df.where("chosen").first().holdout_rmse
    assert (
        load_model(built.workspace.models, WEATHER_MODEL).settings
        == SINGLE_TREE_SETTINGS
    )

    built.run("named_model_publish", study=STUDY, model_name=TUNED_MODEL)
    published_df = built.run("named_model_publish", study=STUDY)
    rmse_df = published_df.groupBy("model_name").agg(
        F.sqrt(F.avg((F.col(COUNT) - F.col(PUBLISHED_PREDICTION)) ** 2))
    )
    assert dict(collect_sorted_tuples(rmse_df)) == approx(reported_rmse)
    assert (
        spark.read.parquet(str(built.out / "forecasts")).count()
        == 3 * 2 * STUDY.holdout.hours
    )
    assert [built.version(name) for name in reported_rmse] == [1, 1, 1]


def test_rejects_unknown_models_and_models_trained_on_holdout(built):
    with pytest.raises(FileNotFoundError, match="no model named"):
        built.run("named_model_publish", study=STUDY, model_name="joint_forest")
    with pytest.raises(ValueError, match="learned until"):
        built.run(
            "holdout_wape_report", study=replace(STUDY, cutoff=parse_ts("2023-12-31"))
        )
    assert built.version() == 1


def test_reports_reuse_stored_models_after_new_trips_arrive(site):
    site.run("joint_model_train", study=STUDY, settings=SINGLE_TREE_SETTINGS)
    for _ in range(2):
        site.run("arima_week_forecast", study=STUDY, horizon=24)
        site.run("tree_feature_importance", study=STUDY, trial=STUDY, zone="1")
        site.land_february()
    assert [
        site.version(name) for name in (JOINT_MODEL, "arima_hourly", "single_tree_1")
    ] == [1, 1, 1]
