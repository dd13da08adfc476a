"""Time-zone handling: validity of zone names and UTC to wall-clock conversion.

Timestamps are zoneless values that hold UTC.  ``convert_timezone`` turns
them into wall-clock time of a zone that varies by row, with daylight saving
applied, and never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IANA names that the JVM's database leaves out, with the zones they stand for.
LINKED_ZONES = {"EST": "-05:00", "MST": "-07:00", "HST": "-10:00", "ROC": "Asia/Taipei"}
# Zone used for stores with no zone row or only a null zone.
DEFAULT_ZONE = "America/Chicago"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_zone(zone: Column | str) -> Column:
    """True when the text is an IANA region id known to the JVM's zone database.

    The lookup is exact: wrong case, padding, empty text and offsets such as
    ``+05:30`` are not region ids.  Null gives false.  Evaluate it on the zone
    dimension, not on the fact table.
    """
    z = _col(zone)
    found = F.try_reflect(
        F.lit("java.time.zone.ZoneRulesProvider"), F.lit("getRules"), z, F.lit(False)
    )
    known = (found.isNotNull() & ~z.startswith("SystemV/")) | z.isin(*LINKED_ZONES)
    return F.coalesce(known, F.lit(False))


def to_local(ts_utc: Column | str, zone: Column | str) -> Column:
    """Wall-clock time in ``zone`` of a zoneless UTC timestamp.

    ``zone`` must already be screened with :func:`is_valid_zone`; pass null
    for rows that must not be converted.
    """
    name = _col(zone)
    for link, meant in LINKED_ZONES.items():
        name = F.when(_col(zone) == link, meant).otherwise(name)
    return F.convert_timezone(F.lit("UTC"), name, _col(ts_utc))


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts))
