from dataclasses import replace
from datetime import date

import pytest

from curbcast.timeline import (
    FULL_STUDY,
    TRIAL_STUDY,
    Span,
    as_datetime,
    offset_month_start,
)
from tests.support import parse_ts


def test_full_study_boundaries():
    assert FULL_STUDY.span.hours == 37_944
    assert FULL_STUDY.training == Span.of("2022-01-08", "2025-09-30 17:00")
    assert FULL_STUDY.validation == Span.of("2025-09-30 17:00", "2026-03-01")
    assert FULL_STUDY.holdout.hours == 1_464


@pytest.mark.parametrize("fraction, hours", [(0.0001, 1), (0.29, 29), (0.999, 99)])
def test_validation_split_uses_whole_hours_and_keeps_training_nonempty(fraction, hours):
    study = replace(
        TRIAL_STUDY, cutoff=parse_ts("2022-01-12 04:00"), validation_fraction=fraction
    )
    assert (study.validation.hours, study.training.hours) == (hours, 100 - hours)


def test_last_date_treats_span_end_as_exclusive():
    assert Span.of("2024-01-01", "2024-01-03").last_date == date(2024, 1, 2)
    assert Span.of("2024-01-01", "2024-01-03 00:00:01").last_date == date(2024, 1, 3)


def test_month_offset_crosses_year_boundaries():
    assert offset_month_start(parse_ts("2025-12-31 23:00")) == parse_ts("2026-01-01")
    assert offset_month_start(parse_ts("2026-03-01"), -4) == parse_ts("2025-11-01")


@pytest.mark.parametrize(
    "build",
    [
        lambda: Span.of("2024-01-02", "2024-01-02"),
        lambda: as_datetime("2024-01-02 00:00+01:00"),
        lambda: replace(TRIAL_STUDY, cutoff=parse_ts("2022-01-05")),
        lambda: replace(TRIAL_STUDY, cutoff=parse_ts("2022-02-01")),
        lambda: replace(TRIAL_STUDY, validation_fraction=1.0),
    ],
)
def test_rejects_invalid_timelines(build):
    with pytest.raises(ValueError):
        build()
