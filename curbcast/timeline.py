"""Wall-clock time intervals and the time-based splits of a forecasting study."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from fractions import Fraction

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
ONE_HOUR = timedelta(hours=1)


def as_datetime(value: str | date | datetime) -> datetime:
    """Convert an ISO string, date or datetime to a naive (wall-clock) datetime."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a time zone, got {value}")
    return parsed


def offset_month_start(timestamp: datetime, months: int = 1) -> datetime:
    """Return the start of the month that is ``months`` months after the month of ``timestamp``."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    return datetime(year, month + 1, 1)


@dataclass(frozen=True)
class Span:
    """The half-open interval ``[start, end)`` in wall-clock time, where every day has 24 hours."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a span must end after it starts, got [{self.start}, {self.end})"
            )

    @classmethod
    def of(cls, start: str | date | datetime, end: str | date | datetime) -> Span:
        return cls(as_datetime(start), as_datetime(end))

    @classmethod
    def starting(cls, start: datetime, hours: int) -> Span:
        return cls(start, start + hours * ONE_HOUR)

    @classmethod
    def ending(cls, end: datetime, hours: int) -> Span:
        return cls(end - hours * ONE_HOUR, end)

    @property
    def bounds(self) -> list[str]:
        """The start and end as strings that ``Span.of`` can parse."""
        return [str(self.start), str(self.end)]

    @property
    def months(self) -> list[date]:
        """The first date of each month that the span overlaps."""
        n_months = (
            (self.last_date.year - self.start.year) * 12
            + self.last_date.month
            - self.start.month
            + 1
        )
        return [
            offset_month_start(self.start, offset).date() for offset in range(n_months)
        ]

    @property
    def hours(self) -> int:
        return (self.end - self.start) // ONE_HOUR

    @property
    def first_date(self) -> date:
        return self.start.date()

    @property
    def last_date(self) -> date:
        return (self.end - timedelta.resolution).date()

    def widened(self, before: int = 0, after: int = 0) -> Span:
        """Return this span extended by ``before`` hours at the start and ``after`` hours at the end."""
        return Span(self.start - before * ONE_HOUR, self.end + after * ONE_HOUR)

    def covers(self, other: Span) -> bool:
        return self.start <= other.start and other.end <= self.end

    def clipped(self, bounds: Span) -> Span:
        return Span(max(self.start, bounds.start), min(self.end, bounds.end))


@dataclass(frozen=True)
class Study:
    """A timeline split chronologically into warm-up, training, validation and holdout periods.

    The first week is used only to compute lags, and the holdout starts at ``cutoff``. The last
    ``validation_fraction`` of the hours in between is used for validation and the rest for training.
    ``region`` selects the holiday calendar.
    """

    span: Span
    cutoff: datetime
    region: str = "US"
    validation_fraction: float = 0.1

    def __post_init__(self) -> None:
        if (
            not self.span.start + (HOURS_PER_WEEK + 1) * ONE_HOUR
            < self.cutoff
            < self.span.end
        ):
            raise ValueError(
                f"the cut-off {self.cutoff} must lie between the first week and the span's end"
            )
        if not 0 < self.validation_fraction < 1:
            raise ValueError(
                "the validation fraction must lie strictly between 0 and 1"
            )

    @property
    def history(self) -> Span:
        """All hours before the cutoff."""
        return Span(self.span.start, self.cutoff)

    @property
    def warmed_up(self) -> Span:
        """All hours with a full week of history."""
        return self.span.widened(before=-HOURS_PER_WEEK)

    @property
    def learning(self) -> Span:
        """The combined training and validation period."""
        return Span(self.warmed_up.start, self.cutoff)

    @property
    def validation(self) -> Span:
        # All zones share one dense timeline, so the split point can be computed from the calendar alone.
        hours = int(self.learning.hours * Fraction(str(self.validation_fraction)))
        return Span.ending(self.cutoff, max(1, hours))

    @property
    def training(self) -> Span:
        return Span(self.warmed_up.start, self.validation.start)

    @property
    def holdout(self) -> Span:
        return Span(self.cutoff, self.span.end)


# Four years and four months, with the last two months held out.
FULL_STUDY = Study(Span.of("2022-01-01", "2026-05-01"), cutoff=datetime(2026, 3, 1))

# One-month trial for comparing model families, with the last week held out.
TRIAL_STUDY = Study(Span.of("2022-01-01", "2022-02-01"), cutoff=datetime(2022, 1, 25))
