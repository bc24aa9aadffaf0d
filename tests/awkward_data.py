"""A small synthetic test dataset that covers many edge cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from curbcast.timeline import FULL_STUDY, offset_month_start

TIMESTAMP_TYPE = pa.timestamp("us")
NAN = float("nan")
PASSENGER_TYPES = {
    2022: pa.float64(),
    2023: pa.float64(),
    2024: pa.int64(),
    2025: pa.int64(),
    2026: pa.int32(),
}

# Pickup time, zone and source file month.
EDGE_CASE_TRIPS = [
    # On and around the span boundaries and cutoffs.
    ("2021-12-31 23:59:59.999999", 2, "2022-01"),
    ("2022-01-01 00:00:00", 2, "2022-01"),
    ("2022-01-24 23:59:59", 2, "2022-01"),
    ("2022-01-25 00:00:00", 2, "2022-01"),
    ("2022-02-01 00:00:00", 2, "2022-01"),
    ("2026-02-28 23:59:59.999999", 2, "2026-02"),
    ("2026-03-01 00:00:00", 2, "2026-03"),
    ("2026-04-30 23:59:59.999999", 2, "2026-04"),
    ("2026-05-01 00:00:00", 2, "2026-04"),
    # In hours skipped or repeated by DST transitions.
    ("2022-03-13 02:30:00", 2, "2022-03"),
    ("2022-11-06 01:30:00", 2, "2022-11"),
    ("2026-03-08 02:15:00", 237, "2026-03"),
    # Zone 10 goes inactive early, zone 7 first appears in the holdout, and zone 99 appears only outside the span.
    ("2022-01-03 08:00:00", 10, "2022-01"),
    ("2022-01-03 08:00:00", 10, "2022-01"),
    ("2022-06-30 23:10:00", 10, "2022-09"),
    ("2026-04-02 17:05:00", 7, "2026-04"),
    ("1969-12-31 23:30:00", 99, "2022-05"),
    ("2077-02-14 09:00:00", 99, "2023-05"),
    # Late and early arrivals across the last year boundary.
    ("2025-12-29 12:00:00", 2, "2026-02"),
    ("2025-09-30 23:00:00", 10, "2026-01"),
    ("2026-01-01 00:10:00", 2, "2025-12"),
    # Null pickup time, null zone, or both.
    (None, 2, "2022-12"),
    ("2022-12-12 12:00:00", None, "2022-12"),
    ("2022-12-12 12:00:00", None, "2022-12"),
    (None, None, "2024-02"),
]

# Region, date, pre-holiday days and post-holiday days.
HOLIDAYS = [
    ("US", date(2021, 12, 30), 0, 3),
    ("US", date(2022, 1, 15), 1, 1),
    ("US", date(2022, 1, 15), 2, 0),
    ("US", date(2022, 1, 16), 0, 1),
    ("US", date(2022, 1, 22), None, 2),
    ("US", date(2024, 7, 4), -1, 3),
    ("US", date(2025, 12, 31), -3, 1),
    ("US", date(2026, 3, 9), 1, 1),
    ("US", date(2026, 4, 30), 1, 5),
    ("US", None, 1, 1),
    ("us", date(2023, 3, 3), 1, 1),
    ("US ", date(2023, 4, 4), 0, 0),
    (None, date(2023, 5, 5), 1, 1),
]


def write_table(
    data_dir: Path, name: str, rows: list[tuple], **column_types: pa.DataType
) -> None:
    columns = {
        column: pa.array([row[i] for row in rows], dtype)
        for i, (column, dtype) in enumerate(column_types.items())
    }
    path = data_dir / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_trips(data_dir: Path, name: str, trips: list[tuple]) -> None:
    """Write (pickup time, zone, file month) rows to a Parquet file."""
    write_table(
        data_dir,
        name,
        trips,
        tpep_pickup_datetime=TIMESTAMP_TYPE,
        pulocationid=pa.int64(),
        file_month=pa.date32(),
    )


def write_requests(data_dir: Path, name: str, requests: list[tuple]) -> None:
    int_type = pa.int64()
    column_types = {
        "request_id": int_type,
        "requested_at": TIMESTAMP_TYPE,
        "zone_id": int_type,
        "target_date": pa.date32(),
    }
    write_table(data_dir, name, requests, **column_types, target_hour=int_type)


def write_edge_case_tables(data_dir: Path) -> None:
    trips = _generate_regular_trips() + [
        (
            pickup_time and datetime.fromisoformat(pickup_time),
            zone,
            date.fromisoformat(f"{file_month}-01"),
        )
        for pickup_time, zone, file_month in EDGE_CASE_TRIPS
    ]
    for year, passenger_type in PASSENGER_TYPES.items():
        rows = [
            (
                *trip,
                (1, None, 2)[i // 2 % 3],
                (1.5, NAN, None)[i // 4 % 3],
                ("N", "n ", None)[i // 8 % 3],
                0.75,
            )
            for i, trip in enumerate(trips)
            if trip[2].year == year
        ]
        column_types = {
            "tpep_pickup_datetime": TIMESTAMP_TYPE,
            "PULocationID" if year == 2023 else "pulocationid": (
                pa.int32() if year == 2023 else pa.int64()
            ),
            "file_month": pa.date32(),
            "passenger_count": passenger_type,
            "trip_distance": pa.float64(),
            "store_and_fwd_flag": pa.string(),
        }
        if year >= 2025:
            column_types["congestion_fee"] = pa.float64()
        write_table(data_dir, f"trips_{year}", rows, **column_types)
    _write_mirror(data_dir, [trip[:2] for trip in trips if trip[2].year == 2022])
    _write_auxiliary_tables(data_dir)


def _generate_regular_trips() -> list[tuple]:
    """Generate zone 237's trips (nearly all rows) with daily seasonality, holiday dips, one spike and two outages."""
    rng = np.random.default_rng(7)
    span = FULL_STUDY.span
    rate = 0.9 + 0.8 * np.sin(2 * np.pi * np.arange(span.hours) / 24)
    rate[20_000] = 40
    for holiday in {
        day
        for region, day, *_ in HOLIDAYS
        if region == "US" and day and day >= span.first_date
    }:
        first_hour = 24 * (holiday - span.first_date).days
        rate[first_hour : first_hour + 24] *= 0.4
    outage_dates = {date(2023, 12, 31), date(2024, 1, 1), date(2025, 7, 4)}
    trips = []
    for hour in np.repeat(np.arange(span.hours), rng.poisson(rate)):
        pickup_time = span.start + timedelta(
            hours=int(hour), minutes=10 * int(rng.integers(6))
        )
        months_late = int(rng.random() < 0.02 and pickup_time < FULL_STUDY.cutoff)
        if pickup_time.date() not in outage_dates:
            trips.append(
                (pickup_time, 237, offset_month_start(pickup_time, months_late).date())
            )
    return trips


def _write_mirror(data_dir: Path, source_trips: list[tuple]) -> None:
    def filter_by_date(day: date) -> list[tuple]:
        return [trip for trip in source_trips if trip[0] and trip[0].date() == day]

    missing = filter_by_date(date(2022, 12, 30))
    modified = filter_by_date(date(2022, 5, 5))
    mirror_trips = [
        trip for trip in source_trips if trip not in missing + modified
    ] + filter_by_date(date(2022, 1, 2))
    mirror_trips += [
        (pickup_time + timedelta(seconds=1), zone) for pickup_time, zone in modified
    ]
    mirror_trips += [(datetime(2019, 9, 9, 9), 2), (datetime(2022, 8, 8, 8), 55)]
    write_table(
        data_dir,
        "mirror_trips",
        mirror_trips,
        pickup_datetime=TIMESTAMP_TYPE,
        pickup_location_id=pa.int64(),
    )


def _write_auxiliary_tables(data_dir: Path) -> None:
    string_type = pa.string()
    int_type = pa.int64()
    date_type = pa.date32()
    float_type = pa.float64()
    write_table(
        data_dir,
        "holidays",
        HOLIDAYS,
        region=string_type,
        primary_date=date_type,
        preholiday_days=int_type,
        postholiday_days=int_type,
    )
    weather = [
        ("WX0001", date(2021, 12, 31), 30.0, 0.1),
        ("WX0001", date(2022, 1, 1), 32.0, 0.3),
        ("WX0001", date(2022, 1, 1), 32.0, 99.99),
        ("WX0001", date(2022, 1, 1), 35.0, 0.0),
        ("WX0001", date(2022, 1, 2), 9999.9, 0.01),
        ("WX0001", date(2022, 1, 3), NAN, NAN),
        ("WX0001", date(2022, 1, 4), None, 0.0),
        ("WX0001", date(2026, 4, 30), 60.0, 1.2),
        ("wx0001", date(2022, 1, 5), 50.0, 2.0),
    ]
    write_table(
        data_dir,
        "weather_daily",
        weather,
        stn=string_type,
        obs_date=date_type,
        temp=float_type,
        prcp=float_type,
    )
    zones = [
        (237, "Upper Quay", " North "),
        (237, "Upper Quay", None),
        (237, None, "East"),
        (237, "Éperon", "north"),
        (2, None, None),
        (2, None, "  "),
        (10, "Mill Row", "EAST"),
        (10, "Mill Row", "EAST"),
        (500, "No Trips", "West"),
    ]
    write_table(
        data_dir,
        "zones",
        zones,
        zone_id=int_type,
        zone_name=string_type,
        borough=string_type,
    )
    requested_at = datetime(2026, 5, 3, 12)
    requests = [
        (1, requested_at, 237, date(2026, 5, 10), 17),
        (1, requested_at, 237, date(2026, 5, 10), 17),
        (2, requested_at + timedelta(days=9), 237, date(1999, 5, 9), 17),
        (3, requested_at, 2, date(2022, 3, 13), 2),
        (4, requested_at, 7, date(2028, 2, 29), 24),
        (5, requested_at, 7, date(2026, 4, 2), None),
        (6, requested_at, 99, date(2026, 4, 2), 9),
        (7, requested_at, None, date(2026, 4, 2), 9),
        (8, requested_at, 2, None, -1),
    ]
    write_requests(data_dir, "demand_requests", requests)
    first_listed_at = datetime(2026, 3, 8, 2, 30)
    second_listed_at = datetime(2026, 5, 21, 9)
    listings = [
        ("notes.txt", 12, first_listed_at),
        ("yellow_tripdata_2022-01.parquet", 1_000_000, second_listed_at),
        ("yellow_tripdata_2022-02.parquet", 999_999, second_listed_at),
        ("yellow_tripdata_2022-03.parquet", 0, second_listed_at),
        ("Yellow_tripdata_2022-04.parquet", 50_000_000, second_listed_at),
        ("yellow_tripdata_2026-05.parquet", 50_000_000, second_listed_at),
    ]
    write_table(
        data_dir,
        "landing_files",
        listings,
        file_name=string_type,
        size_bytes=int_type,
        listed_at=TIMESTAMP_TYPE,
    )
