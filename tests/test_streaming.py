"""Tests that stream output is independent of file order, file age, micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path

import pytest

from curbcast.columns import ZONE
from curbcast.plans import streams, streams_sql
from tests.awkward_data import write_requests, write_trips
from tests.support import (
    assert_same_rows,
    parse_ts,
    backdate_files,
    delete_last_commits,
    run_sql,
    collect_sorted_tuples,
)

TRIPS_BY_YEAR = {
    2022: [
        ("2022-01-01 00:00", 1),
        ("2022-03-13 02:30", 1),
        ("2022-03-13 02:30", 1),
        ("2077-01-01 00:00", 1),
    ],
    2023: [
        ("2022-03-20 02:10", 1),
        ("2022-12-28 09:00", 2),
        ("2023-01-04 10:00", 2),
        (None, 2),
    ],
    2024: [("2024-05-05 05:00", None), ("2026-05-01 00:00", 3)],
    2025: [
        ("2025-12-25 18:59", 1),
        ("2025-12-25 19:00", 1),
        ("2025-12-31 19:05", 1),
        ("2026-01-01 18:01", 1),
    ],
    2026: [
        ("2026-01-01 18:30", 1),
        ("2025-12-31 19:55", 1),
        ("2022-03-13 02:59", 1),
        ("2025-12-30 08:00", 4),
    ],
}
TRIP_STREAMS = [
    "stream_trip_ingest",
    "stream_hourly_counts",
    "stream_next_hour_features",
    "stream_error_monitor",
]


def write_yearly_trip_files(data_dir: Path, *years: int) -> None:
    for year in years:
        trips = [
            (pickup and parse_ts(pickup), zone, date(year, 1, 1))
            for pickup, zone in TRIPS_BY_YEAR[year]
        ]
        write_trips(data_dir, f"trips_{year}", trips)


@pytest.mark.parametrize("name", TRIP_STREAMS)
def test_stream_handles_backdated_out_of_order_files_and_batch_replay(
    spark, tmp_path, name
):
    job = getattr(streams, name)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_yearly_trip_files(data_dir, 2026, 2023)
    job(spark, str(data_dir), files_per_batch=1, output_dir=output_dir)
    delete_last_commits(output_dir)
    write_yearly_trip_files(data_dir, 2024, 2022, 2025)
    backdate_files(data_dir / "trips_2022.parquet", data_dir / "trips_2025.parquet")
    job(spark, str(data_dir), files_per_batch=1, output_dir=output_dir)

    rerun_df = job(spark, str(data_dir), output_dir=output_dir)
    assert_same_rows(rerun_df, run_sql(getattr(streams_sql, name.upper()), data_dir))


def test_invalid_rows_are_quarantined_with_rejection_reason(spark, tmp_path):
    write_yearly_trip_files(tmp_path, *TRIPS_BY_YEAR)
    streams.stream_trip_ingest(spark, str(tmp_path), output_dir=tmp_path)
    quarantine_df = spark.read.parquet(str(tmp_path / "streams/ingest/quarantine"))
    assert collect_sorted_tuples(quarantine_df.groupBy("verdict").count()) == [
        ("after_span", 2),
        ("no_time", 1),
        ("no_zone", 1),
    ]


def test_hours_before_span_yield_null_lags_and_are_excluded_from_means(spark, tmp_path):
    write_trips(
        tmp_path,
        "trips_2022",
        [
            (parse_ts(f"2022-01-01 0{hour}:30"), 1, date(2022, 1, 1))
            for hour in (0, 3, 3)
        ],
    )
    assert collect_sorted_tuples(
        streams.stream_next_hour_features(spark, str(tmp_path))
    ) == [
        (
            "1",
            parse_ts("2022-01-01 04:00"),
            2,
            None,
            None,
            0.75,
            0.75,
            parse_ts("2022-01-01 03:30"),
        )
    ]


def test_history_retains_at_most_one_week_per_zone(spark, awkward_dir, tmp_path):
    streams.stream_next_hour_features(spark, awkward_dir, output_dir=tmp_path)
    row_counts = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "streams/next_hour/history/0"))
            .groupBy(ZONE)
            .count()
        )
    )
    assert row_counts.keys() == {"2", "7", "10", "237"}
    assert max(row_counts.values()) <= 168


def test_requests_are_deduplicated_across_batches_and_restarts(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_yearly_trip_files(data_dir, *TRIPS_BY_YEAR)
    first_request = (1, parse_ts("2026-05-01 10:00"), 1, date(2027, 3, 14), 2)
    unmatched_request = (2, parse_ts("2026-05-01 11:00"), None, date(2027, 3, 14), 2)
    later_request = (3, parse_ts("2026-05-30 10:00"), 2, date(2027, 3, 14), 23)

    write_requests(
        data_dir,
        "demand_requests.parquet/a",
        [first_request, first_request, unmatched_request],
    )
    streams.stream_demand_lookup(spark, str(data_dir), output_dir=output_dir)
    delete_last_commits(output_dir)
    write_requests(data_dir, "demand_requests.parquet/b", [later_request])
    write_requests(
        data_dir,
        "demand_requests.parquet/c",
        [unmatched_request, first_request, later_request],
    )
    backdate_files(*data_dir.glob("demand_requests.parquet/[bc].parquet"))
    responses_df = streams.stream_demand_lookup(
        spark, str(data_dir), files_per_batch=1, output_dir=output_dir
    )
    assert_same_rows(responses_df, run_sql(streams_sql.STREAM_DEMAND_LOOKUP, data_dir))
