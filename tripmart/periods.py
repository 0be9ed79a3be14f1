"""Timezone-naive dates, times and intervals used as run parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Literal

Granularity = Literal["day", "month"]
DateLike = str | date | datetime


def parse_date(value: str | date | None, role: str = "date") -> date:
    """Parse a required date parameter. Strings must be formatted as ``yyyy-MM-dd``."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not value:
        raise ValueError(f"The {role} is required")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"The {role} must be written yyyy-MM-dd, not {value!r}")
    return date.fromisoformat(value)


def parse_moment(value: DateLike | None, role: str = "time") -> datetime:
    """Parse a timezone-naive datetime parameter. A date without a time means the start of that day."""
    if isinstance(value, str) and ":" in value:
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(parse_date(value, role), time.min)
    if value.tzinfo is not None:
        raise ValueError(
            f"The {role} must be a wall-clock time without a zone, not {value}"
        )
    return value


@dataclass(frozen=True, order=True)
class Period:
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"The period {self} ends before it starts")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def of(cls, start: DateLike | None, end: DateLike | None) -> Period:
        """Create a period from two dates or datetimes."""
        return cls(parse_moment(start, "start"), parse_moment(end, "end"))

    @classmethod
    def around(cls, day: date, granularity: Granularity) -> Period:
        """Return the calendar day or month containing ``day``."""
        if granularity == "day":
            start = datetime(day.year, day.month, day.day)
            return cls(start, start + timedelta(days=1))
        start = datetime(day.year, day.month, 1)
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def of_days(cls, start: str | date | None, end: str | date | None) -> Period:
        """Create a period of whole days from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls.of(parse_date(start, "start date"), parse_date(end, "end date"))

    @classmethod
    def of_months(cls, start: str | date | None, end: str | date | None) -> Period:
        """Create a period of whole calendar months, including the months of both ``start`` and ``end``."""
        days = cls.of_days(start, end)
        return cls(
            cls.around(days.start, "month").start, cls.around(days.end, "month").end
        )

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Create a period for a calendar year, including all of 31 December."""
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    def split(self, granularity: Granularity) -> list[Period]:
        """Split at day or month boundaries. The first and last periods may be partial."""
        periods, start = [], self.start
        while start < self.end:
            end = min(Period.around(start, granularity).end, self.end)
            periods.append(Period(start, end))
            start = end
        return periods

    def widened(self, granularity: Granularity) -> Period:
        """Return this period expanded to day or month boundaries."""
        inclusive_end = self.end - timedelta.resolution
        return Period(
            Period.around(self.start, granularity).start,
            Period.around(inclusive_end, granularity).end,
        )


# Default window for jobs that do not specify one.
ALL_TIME = Period(datetime.min, datetime.combine(date.max, time.min))
