"""Arithmetic on zoneless UTC timestamps that never consults the session zone.

``date_trunc`` and ``unix_micros`` reinterpret a zoneless value in the
session time zone, so they are avoided; ``timestampdiff`` and
``timestampadd`` on TIMESTAMP_NTZ are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def from_epoch_micros(us: Column | str) -> Column:
    """Zoneless timestamp ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(_EPOCH))


def floor_to_hour(ts: Column | str) -> Column:
    """The hour holding ``ts``: minutes, seconds and fraction set to zero."""
    us = epoch_micros(ts)
    return from_epoch_micros(F.floor(us / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / float(MICROS_PER_SECOND)


def add_micros(ts: Column | str, us: int | Column) -> Column:
    amount = F.lit(us) if isinstance(us, int) else us
    return F.timestamp_add("MICROSECOND", amount, _col(ts))
