from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.columns import COUNT, HOUR, ZONE
from curbcast.functions.wallclock import in_span
from curbcast.operators.panel import bucket_counts, build_hourly_panel, filter_by_zones
from curbcast.operators.trips import normalize_events, union_sources
from curbcast.timeline import ONE_HOUR, Span
from tests.support import (
    assert_same_rows,
    parse_ts,
    to_pandas,
    make_trips_df,
    collect_sorted_tuples,
)

SPAN = Span.of("2024-01-01", "2024-01-01 04:00")


@pytest.fixture(scope="module")
def trips(spark):
    return make_trips_df(
        spark,
        ("2023-12-31 23:59:59", 1),
        ("2024-01-01 00:00:00", 1),
        ("2024-01-01 00:59:59", 1),
        ("2024-01-01 02:10:00", 1),
        ("2024-01-01 01:15:00", 2),
        ("2024-01-01 01:15:00", 2),
        ("2024-01-01 03:30:00", 10),
        ("2024-01-01 01:20:00", None),
        ("2024-01-01 04:00:00", 3),
        (None, 4),
    )


def test_panel_zero_fills_missing_hours_for_every_zone_in_span(trips):
    counts = (
        to_pandas(build_hourly_panel(trips, SPAN), HOUR)
        .groupby(ZONE)[COUNT]
        .apply(list)
        .to_dict()
    )
    assert counts == {"1": [2, 0, 1, 0], "10": [0, 0, 0, 1], "2": [0, 2, 0, 0]}


def test_panel_for_subperiod_matches_filtered_full_panel(trips):
    period = Span.of("2024-01-01 02:00", "2024-01-01 03:00")
    assert_same_rows(
        build_hourly_panel(trips, SPAN, period),
        build_hourly_panel(trips, SPAN).where(in_span(HOUR, period)),
    )


def test_panel_requires_hour_aligned_start(trips):
    with pytest.raises(ValueError, match="whole hour"):
        build_hourly_panel(trips, Span.of("2024-01-01 00:30", "2024-01-02"))


def test_pre_epoch_timestamps_round_down_to_bucket_start(spark):
    counts_df = bucket_counts(
        make_trips_df(spark, ("1969-12-31 23:30:00", 1)),
        Span.of("1969-01-01", "1971-01-01"),
    )
    assert collect_sorted_tuples(counts_df) == [("1", parse_ts("1969-12-31 23:00"), 1)]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-90, 500), st.sampled_from([1, 2, 30, None])), max_size=25
    )
)
def test_panel_matches_reference_counts_across_dst_transition(spark, minutes_and_zones):
    span = Span.starting(parse_ts("2024-03-10"), 7)
    trips = [
        (span.start + timedelta(minutes=minutes), zone)
        for minutes, zone in minutes_and_zones
    ]
    trip_counts = Counter(
        (str(zone), ts.replace(minute=0))
        for ts, zone in trips
        if zone and span.start <= ts < span.end
    )
    hours = [span.start + i * ONE_HOUR for i in range(span.hours)]
    expected = [
        (zone, hour, trip_counts[zone, hour])
        for zone in sorted({zone for zone, _ in trip_counts})
        for hour in hours
    ]
    assert (
        collect_sorted_tuples(
            build_hourly_panel(
                make_trips_df(spark, *[(str(ts), zone) for ts, zone in trips]), span
            )
        )
        == expected
    )


def test_zone_ids_normalize_to_same_string_across_numeric_types(spark):
    pickup_ts = parse_ts("2024-03-10 02:30")
    yearly_dfs = [
        spark.createDataFrame(
            [(pickup_ts, 237.0), (pickup_ts, float("nan"))], "t timestamp_ntz, z double"
        ),
        spark.createDataFrame(
            [("x", 237, pickup_ts)], "other string, Z int, t timestamp_ntz"
        ),
    ]
    assert collect_sorted_tuples(union_sources(yearly_dfs, "t", "z")) == [
        (pickup_ts, zone, pickup_ts.date()) for zone in (None, "237", "237")
    ]


def test_filter_by_zones_accepts_numeric_and_string_ids(trips):
    for df in (trips, normalize_events(trips)):
        assert filter_by_zones(df, [2, "10", "no such zone"]).count() == 3
