from datetime import date

import numpy as np
import pandas as pd

from curbcast.columns import COUNT, HISTORY_FEATURES, HOUR, ZONE
from curbcast.functions.wallclock import in_span
from curbcast.operators.features import (
    build_features,
    build_day_ahead_features,
    add_history_features,
)
from curbcast.operators.holidays import build_holiday_calendar, add_holiday_flags
from curbcast.operators.weather import aggregate_daily_weather, add_weather_features
from curbcast.sources.inputs import HOLIDAYS, WEATHER, read_trips
from curbcast.timeline import FULL_STUDY, Span
from tests.support import (
    assert_same_rows,
    parse_ts,
    get_executed_plan,
    make_holidays_df,
    make_panel_df,
    to_pandas,
    collect_sorted_tuples,
)


def test_lags_and_rolling_means_across_year_boundary(spark):
    ramp = np.arange(400)
    features_pdf = to_pandas(
        add_history_features(make_panel_df(spark, parse_ts("2023-12-25"), {"a": ramp})),
        HOUR,
    )

    assert features_pdf[list(HISTORY_FEATURES)].isna().sum().tolist() == [
        1,
        24,
        168,
        1,
        1,
    ]
    assert features_pdf.loc[5, ["roll_mean_24h", "roll_mean_7d"]].tolist() == [2.0, 2.0]
    for name, lag in zip(HISTORY_FEATURES, (1, 24, 168, 12.5, 84.5)):
        assert features_pdf[name][168:].tolist() == (ramp[168:] - lag).tolist()


def test_history_features_use_single_window_operator(spark):
    features_df = add_history_features(
        make_panel_df(spark, parse_ts("2024-01-01"), {"a": range(200)})
    )
    assert get_executed_plan(features_df).count("Window [") == 1


def test_count_affects_only_later_features_in_same_zone(spark):
    counts = np.random.default_rng(1).poisson(3, 400)
    perturbed_counts = counts + 50 * (np.arange(400) == 200)
    before_pdf, after_pdf = (
        to_pandas(
            add_history_features(
                make_panel_df(spark, parse_ts("2024-01-01"), {"a": series, "b": counts})
            ),
            ZONE,
            HOUR,
        )
        for series in (counts, perturbed_counts)
    )
    diff_pdf = before_pdf.drop(columns=COUNT).compare(after_pdf.drop(columns=COUNT))
    assert diff_pdf.index.tolist() == list(range(201, 369))


def test_day_ahead_features_do_not_leak_same_day_counts(spark):
    counts = np.random.default_rng(2).poisson(3, 24 * 9)
    perturbed_counts = counts + 50 * (np.arange(len(counts)) >= 24 * 8)
    before_df, after_df = (
        build_day_ahead_features(
            make_panel_df(spark, parse_ts("2024-01-01"), {"a": series})
        ).drop(COUNT)
        for series in (counts, perturbed_counts)
    )
    assert before_df.count() == 48
    assert_same_rows(before_df, after_df)


def test_period_features_match_filtered_full_build(spark, awkward_dir):
    trips_df = read_trips(spark, awkward_dir)
    holidays_df = HOLIDAYS.read(spark, awkward_dir)
    full_df = build_features(trips_df.repartition(5), holidays_df, FULL_STUDY.span)
    period_df = build_features(
        trips_df, holidays_df, FULL_STUDY.span, period=FULL_STUDY.holdout
    )
    assert_same_rows(period_df, full_df.where(in_span(HOUR, FULL_STUDY.holdout)))


def test_holiday_and_adjacent_flags_are_mutually_exclusive(spark):
    holidays_df = make_holidays_df(
        spark,
        ("US", "2024-01-01", 1, 1),
        ("US", "2024-01-15", 1, 1),
        ("US", "2024-01-15", 2, 0),
        ("US", "2024-01-16", 0, 1),
        ("US", "2024-01-26", None, 4),
    )
    calendar_pdf = to_pandas(build_holiday_calendar(holidays_df), "calendar_date")
    assert [day.day for day in calendar_pdf.query("is_holiday == 1").calendar_date] == [
        1,
        15,
        16,
        26,
    ]
    assert [
        day.day for day in calendar_pdf.query("is_holiday_adjacent == 1").calendar_date
    ] == [31, 2, 13, 14, 17]


def test_oversized_holiday_window_is_clipped_to_span(spark):
    span = Span.of("2024-01-01", "2024-01-03")
    holidays_df = make_holidays_df(
        spark, ("US", "2024-01-02", 10**15, 10**15), ("GB", "2024-01-01", 0, 0)
    )
    flagged_df = add_holiday_flags(
        make_panel_df(spark, span.start, {"a": [0] * 48}), holidays_df, span, "US"
    )
    assert collect_sorted_tuples(
        flagged_df.groupBy("is_holiday", "is_holiday_adjacent").count()
    ) == [(0, 1, 24), (1, 0, 24)]


def test_missing_weather_is_imputed_from_reference_period_only(spark):
    readings = [
        ("WX0001", date(2024, 1, 28), 30.0, 0.2),
        ("WX0001", date(2024, 1, 29), 40.0, 99.99),
        ("WX0001", date(2024, 1, 30), 9999.9, 3.0),
    ]
    span = Span.of("2024-01-28", "2024-02-02")
    daily_weather_df = aggregate_daily_weather(
        spark.createDataFrame(readings, WEATHER.schema)
    )
    panel_df = make_panel_df(spark, span.start, {"a": [0] * span.hours})
    imputed_pdf = to_pandas(
        add_weather_features(
            panel_df, daily_weather_df, span, Span.starting(span.start, 48)
        ),
        HOUR,
    )[::24]
    expected_pdf = pd.DataFrame(
        {"temp": [30.0, 40.0, 35.0, 35.0, 0.0], "prcp": [0.2, 0.2, 3.0, 0.2, 0.0]}
    )
    pd.testing.assert_frame_equal(
        imputed_pdf[["temp", "prcp"]].reset_index(drop=True), expected_pdf
    )
