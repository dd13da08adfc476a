"""Report windows over the UTC poll timestamp.

A window is a closed or half-open range of zoneless UTC timestamps.  Bounds
are computed in Python from an explicit instant, never from the clock, and
become literals that Spark pushes down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F



def ts_literal(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    text = value.isoformat(" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def parse_instant(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)


@dataclass(frozen=True)
class TimeWindow:
    """UTC range ``[start, end]`` (or ``[start, end)`` when ``end_inclusive`` is false)."""

    name: str
    start: datetime
    end: datetime
    end_inclusive: bool = True

    def contains(self, ts: Column | str) -> Column:
        t = F.col(ts) if isinstance(ts, str) else ts
        upper = t <= ts_literal(self.end) if self.end_inclusive else t < ts_literal(self.end)
        return (t >= ts_literal(self.start)) & upper


def date_window(name: str, first: str, last: str) -> TimeWindow:
    """Whole UTC days ``first`` to ``last``, both included."""
    start = datetime.fromisoformat(first)
    end = datetime.fromisoformat(last) + timedelta(days=1)
    return TimeWindow(name, start, end, end_inclusive=False)


def fixed_windows() -> list[TimeWindow]:
    """The demonstration windows: week 2023-01-15..25, day 2023-01-22, one hour on 2023-01-25."""
    return [
        date_window("week", "2023-01-15", "2023-01-25"),
        date_window("day", "2023-01-22", "2023-01-22"),
        TimeWindow("hour", datetime(2023, 1, 25, 6), datetime(2023, 1, 25, 7)),
    ]


def floor_hour(as_of: datetime | str) -> datetime:
    return parse_instant(as_of).replace(minute=0, second=0, microsecond=0)


def ceil_hour(instant: datetime | str) -> datetime:
    """The first full hour at or after ``instant``."""
    at = parse_instant(instant)
    return floor_hour(at) if at == floor_hour(at) else floor_hour(at) + timedelta(hours=1)


def rolling_windows(as_of: datetime | str) -> list[TimeWindow]:
    """Windows ending at ``as_of`` floored to the hour ``h``, both ends inclusive.

    hour is ``[h-1h, h]``, day ``[h-1d, h]``, and week runs from the Monday to
    the Sunday before the week of ``h``, at ``h``'s time of day.
    """
    h = floor_hour(as_of)
    w = h.weekday()
    return [
        TimeWindow("week", h - timedelta(days=w + 7), h - timedelta(days=w + 1)),
        TimeWindow("day", h - timedelta(days=1), h),
        TimeWindow("hour", h - timedelta(hours=1), h),
    ]


def report_id(as_of: datetime | str) -> str:
    """Report label of an instant: its hour, written ``yyyyMMdd-HH0000``."""
    return floor_hour(as_of).strftime("%Y%m%d-%H0000")


def any_window(windows: list[TimeWindow], ts: Column | str) -> Column:
    """True when ``ts`` falls in at least one of ``windows`` (a pushable OR of ranges)."""
    cond = None
    for w in windows:
        cond = w.contains(ts) if cond is None else cond | w.contains(ts)
    return cond
