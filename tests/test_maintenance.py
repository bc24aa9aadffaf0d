import shutil
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.columns import COUNT, FILE_MONTH, HOUR, PREDICTION, ZONE
from curbcast.models.baselines import repeat_last_week
from curbcast.operators.features import build_features
from curbcast.operators.maintenance import (
    increment_counts,
    backfill_dates,
    reload_files,
    upsert_forecast_run,
)
from curbcast.operators.panel import bucket_counts
from curbcast.operators.refresh import Refresh, compute_count_deltas, refresh_features
from curbcast.operators.trips import normalize_events, union_all
from curbcast.plans import maintenance, maintenance_sql
from curbcast.plans.features import hourly_feature_table
from curbcast.sources import layouts
from curbcast.sources.layouts import MONTH, with_month_partition
from curbcast.timeline import Span
from tests.awkward_data import write_trips
from tests.support import (
    assert_same_rows,
    parse_ts,
    list_data_files,
    make_holidays_df,
    make_panel_df,
    run_sql,
    stopped_while_publishing,
    make_trips_df,
    collect_sorted_tuples,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_labelled_trips_df(spark, column, value, *trips):
    return normalize_events(
        make_trips_df(spark, *trips).withColumn(column, F.lit(value)), keep=[column]
    )


def get_changed_partitions(files_before, table) -> set[str]:
    return {
        path.parts[0].split("=")[1]
        for path in files_before ^ list_data_files(table.path)
    }


def test_backfill_replaces_only_mismatched_dates_and_restores_missing_partition(
    spark, tmp_path
):
    table = layouts.trip_table_with_source(spark, str(tmp_path))
    table.replace(
        make_labelled_trips_df(
            spark, "origin", "mirror", ("2024-01-01 08:00", 1), ("2024-01-02 08:00", 2)
        )
    )
    source_df = make_labelled_trips_df(
        spark, "origin", "source", ("2024-01-01 09:00", 7), ("2024-01-03 08:00", 3)
    )
    files_before = list_data_files(table.path)

    backfill_dates(table, source_df)
    assert get_changed_partitions(files_before, table) == {"2024-01-02", "2024-01-03"}
    shutil.rmtree(tmp_path / "pickup_date=2024-01-03")
    assert backfill_dates(table, source_df) == {date(2024, 1, 3)}
    assert backfill_dates(table, source_df) == set()
    assert collect_sorted_tuples(table.read().select(ZONE, "origin")) == [
        ("1", "mirror"),
        ("3", "source"),
    ]


def test_interrupted_reload_does_not_lose_or_duplicate_rows(spark, tmp_path):
    february_df = make_labelled_trips_df(
        spark,
        FILE_MONTH,
        FEBRUARY,
        ("2024-01-05 09:00", 1),
        ("2024-02-01 09:00", 2),
        (None, 3),
    )
    faulty_df = make_labelled_trips_df(
        spark, FILE_MONTH, JANUARY, ("2024-01-05 10:00", 4), ("2024-01-09 10:00", 5)
    )
    corrected_df = make_labelled_trips_df(
        spark,
        FILE_MONTH,
        JANUARY,
        *2 * [("2024-01-05 10:00", 4)],
        ("2024-01-06 10:00", 6),
        (None, 7),
    )
    table = layouts.trip_table_with_file_month(spark, str(tmp_path))
    table.replace(february_df.union(faulty_df))
    files_before = list_data_files(table.path)

    with stopped_while_publishing():
        reload_files(table, [JANUARY], corrected_df)
    shutil.rmtree(tmp_path / "pickup_date=2024-01-05")
    reload_files(table, [JANUARY], corrected_df)

    assert_same_rows(table.read(), february_df.union(corrected_df))
    assert "2024-02-01" not in get_changed_partitions(files_before, table)


def test_reload_job_picks_up_redownloaded_file(spark, tmp_path):
    trips = [
        (parse_ts("2024-01-05 10:00"), 4, JANUARY),
        (parse_ts("2024-01-05 11:00"), 4, FEBRUARY),
    ]
    options = {"file_months": ["2024-01-01"], "output_dir": tmp_path / "out"}
    write_trips(tmp_path, "trips_2024", trips)
    maintenance.monthly_file_reload(spark, str(tmp_path), **options)

    write_trips(
        tmp_path,
        "trips_2024",
        [*trips, (parse_ts("2024-01-06 10:00"), None, JANUARY), (None, 4, JANUARY)],
    )
    assert collect_sorted_tuples(
        maintenance.monthly_file_reload(spark, str(tmp_path), **options)
    ) == [
        (JANUARY, date(2024, 1, 5), 1, 1),
        (JANUARY, date(2024, 1, 6), 0, 1),
        (FEBRUARY, date(2024, 1, 5), 1, 1),
    ]


@pytest.mark.parametrize("order", ["aba", "bba"])
def test_increment_counts_is_idempotent_and_order_independent(spark, tmp_path, order):
    span = Span.of("2024-01-01", "2024-04-01")
    trips_by_file = {
        "a": make_trips_df(spark, ("2024-01-05 10:10", 1), ("2024-02-05 10:10", 1)),
        "b": make_trips_df(spark, ("2024-01-05 10:50", 1)),
    }
    table = layouts.counts_table(spark, str(tmp_path / "counts"))
    merged_flags = [
        increment_counts(table, bucket_counts(trips_by_file[name], span), name)
        for name in order
    ]
    assert sum(merged_flags) == 2
    assert collect_sorted_tuples(table.read().select(HOUR, COUNT)) == [
        (parse_ts("2024-01-05 10:00"), 2),
        (parse_ts("2024-02-05 10:00"), 1),
    ]


def test_interrupted_merge_job_resumes(spark, awkward_dir, tmp_path):
    with stopped_while_publishing(after=1):
        maintenance.hourly_counts_merge(spark, awkward_dir, output_dir=tmp_path)
    resumed_df = maintenance.hourly_counts_merge(
        spark, awkward_dir, output_dir=tmp_path
    )
    assert_same_rows(
        resumed_df, run_sql(maintenance_sql.HOURLY_COUNTS_MERGE, awkward_dir)
    )


def test_forecast_upsert_does_not_overwrite_newer_run(spark, tmp_path):
    panel_df = make_panel_df(
        spark, parse_ts("2024-01-14"), {"a": [1] * 168 + [2] * 168}
    )
    older_ts = parse_ts("2024-01-21")
    newer_ts = parse_ts("2024-01-28")
    table = layouts.latest_forecast_table(spark, str(tmp_path / "forecasts"))
    for issued_at in (newer_ts, older_ts, older_ts):
        upsert_forecast_run(table, repeat_last_week(panel_df, issued_at, weeks=2))
    assert collect_sorted_tuples(
        table.read().groupBy("issued_at", PREDICTION).count()
    ) == [(older_ts, 1, 168), (newer_ts, 2, 336)]


def test_refresh_job_matches_full_rebuild_as_monthly_files_arrive(
    spark, awkward_dir, tmp_path
):
    shutil.copy(f"{awkward_dir}/holidays.parquet", tmp_path)
    write_trips(
        tmp_path, "trips_2023", [(parse_ts("2023-12-30 10:00"), 1, date(2023, 12, 1))]
    )
    january_trips = [
        (parse_ts("2024-01-30 10:00"), 1, JANUARY),
        (parse_ts("2024-02-02 10:00"), 2, JANUARY),
    ]
    february_trips = [
        (parse_ts("2023-12-31 10:00"), 1, FEBRUARY),
        (parse_ts("2024-02-10 10:00"), 3, FEBRUARY),
    ]

    for landed_trips, end in [
        (january_trips, "2024-02-01"),
        *2 * [(january_trips + february_trips, "2024-03-01")],
    ]:
        write_trips(tmp_path, "trips_2024", landed_trips)
        options = {"span": Span.of("2023-12-01", end), "output_dir": tmp_path / "out"}
        assert (
            maintenance.feature_table_refresh(
                spark, tmp_path, first_open_year=2024, **options
            ).count()
            > 0
        )
        refreshed_table = layouts.feature_table(
            spark, str(tmp_path / "out" / "hourly_features")
        )
        assert_same_rows(
            refreshed_table.read().drop(MONTH),
            hourly_feature_table(spark, tmp_path, span=options["span"]),
        )


class TestFeatureRefresh:
    stored_span = Span.of("2024-01-01", "2024-04-10 07:00")
    span = Span.of("2024-01-01", "2024-05-03")

    @pytest.fixture
    def holidays(self, spark):
        return make_holidays_df(
            spark, ("US", "2024-01-15", 1, 1), ("US", "2024-04-11", 2, 0)
        )

    @pytest.fixture
    def earlier(self, spark):
        minute_offsets = np.random.default_rng(3).integers(
            0, 60 * self.stored_span.hours, 900
        )
        in_span_trips = [
            (str(self.span.start + timedelta(minutes=int(m))), 1 + i % 2)
            for i, m in enumerate(minute_offsets)
        ]
        future_dated_trips = [
            ("2024-04-20 10:00", 1),
            ("2024-04-21 10:00", 8),
            ("2024-06-01 10:00", 1),
        ]
        return make_trips_df(spark, *in_span_trips, *future_dated_trips)

    @pytest.fixture
    def counted(self, spark, earlier):
        # A late-arriving trip that affects features across a month boundary, an on-time trip, a new zone and an invalid row.
        new_trips = [
            ("2024-03-28 23:30", 1),
            ("2024-04-10 07:00", 2),
            ("2024-02-15 12:00", 9),
            (None, 3),
        ]
        return earlier.union(make_trips_df(spark, *new_trips))

    @pytest.fixture
    def refresh(self, earlier, counted):
        deltas_df = compute_count_deltas(
            bucket_counts(counted, self.span), bucket_counts(earlier, self.stored_span)
        )
        return Refresh("delivery", deltas_df, self.stored_span, self.span)

    @pytest.fixture
    def table(self, spark, tmp_path, earlier, holidays):
        feature_table = layouts.feature_table(spark, str(tmp_path))
        feature_table.replace(
            with_month_partition(build_features(earlier, holidays, self.stored_span))
        )
        return feature_table

    def assert_equals_rebuild(self, table, holidays, *trip_batches):
        assert_same_rows(
            table.read().drop(MONTH),
            build_features(union_all(trip_batches), holidays, self.span),
        )

    def test_matches_full_rebuild_and_rewrites_only_affected_partitions(
        self, table, refresh, counted, holidays
    ):
        files_before = list_data_files(table.path)
        changes_df = refresh_features(table, refresh, holidays, "US")

        assert changes_df.filter("previous_count IS NOT NULL").count() == 169
        assert {
            path.parts[0][-10:] for path in files_before - list_data_files(table.path)
        } == {"2024-03-01", "2024-04-01"}
        self.assert_equals_rebuild(table, holidays, counted)

    def test_interrupted_refresh_resumes(
        self, table, refresh, counted, holidays, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(type(table), "upsert", lambda *args: 1 / 0)
            refresh_features(table, refresh, holidays, "US")
        refresh_features(table, refresh, holidays, "US")
        self.assert_equals_rebuild(table, holidays, counted)

    def test_replaying_old_refresh_does_not_revert_later_refresh(
        self, spark, table, refresh, counted, holidays
    ):
        late_trips_df = make_trips_df(
            spark,
            ("2024-01-02 05:00", 2),
            ("2024-03-29 01:00", 1),
            ("2024-05-02 23:59", 9),
        )
        later_refresh = Refresh(
            "stragglers", bucket_counts(late_trips_df, self.span), self.span, self.span
        )
        for step in (refresh, later_refresh, refresh):
            refresh_features(table, step, holidays, "US")
        self.assert_equals_rebuild(table, holidays, counted, late_trips_df)
