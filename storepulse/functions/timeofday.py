"""Opening-hour bounds: parse ``H:MM:SS`` text into seconds since midnight.

There is no TIME type to lean on, so bounds are kept as integer seconds.
Parsing is a regular expression plus arithmetic, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted bound text: hour 0-23 with one or two digits, then minutes and
# seconds 0-59 with two digits each.  ``\z`` is the true end of the text:
# ``$`` in Java would also accept a trailing line break.
TIME_OF_DAY_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_since_midnight(text: Column | str) -> Column:
    """Seconds since midnight of an ``H:MM:SS`` bound, null when unreadable."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIME_OF_DAY_PATTERN, i).cast("int")

    return F.when(
        t.rlike(TIME_OF_DAY_PATTERN),
        part(1) * 3600 + part(2) * 60 + part(3),
    ).cast("int")


def hour_floor_seconds(local_ts: Column | str) -> Column:
    """Local hour of a wall-clock timestamp as seconds; minutes and seconds dropped."""
    return (F.hour(_col(local_ts)) * 3600).cast("int")
