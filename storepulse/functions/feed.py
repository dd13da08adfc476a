"""Parsing rules for poll batches that arrive as text.

A store id is a base-10 integer in BIGINT range once surrounding white space
is removed.  A timestamp is ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an
optional fraction of up to six digits and an optional ``' UTC'``, ``'Z'`` or
``'+00:00'`` suffix (no suffix also means UTC), and must name a real calendar
date and time.  Both rules are a regular expression plus a ``try_cast``,
evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store id text after trimming: optional sign, then decimal digits only.
STORE_ID_PATTERN = r"^[+-]?[0-9]+\z"

# Accepted timestamp text: date, separator, time, fraction, UTC suffix.
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?( UTC|Z|\+00:00)?\z"

BAD_STORE_ID = "bad_store_id"
BAD_TIMESTAMP = "bad_timestamp"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_store_id(text: Column | str) -> Column:
    """BIGINT value of a store id text, null when it is not a base-10 integer in range."""
    t = F.trim(_col(text))
    return F.when(t.rlike(STORE_ID_PATTERN), t.try_cast("bigint"))


def parse_utc_timestamp(text: Column | str) -> Column:
    """Zoneless UTC timestamp of an accepted timestamp text, null otherwise."""
    t = _col(text)
    canonical = F.concat(
        F.regexp_extract(t, TIMESTAMP_PATTERN, 1),
        F.lit(" "),
        F.regexp_extract(t, TIMESTAMP_PATTERN, 2),
        F.regexp_extract(t, TIMESTAMP_PATTERN, 3),
    )
    return F.when(t.rlike(TIMESTAMP_PATTERN), canonical.try_cast("timestamp_ntz"))


def bad_reason(store_id_text: Column | str, timestamp_text: Column | str) -> Column:
    """Why a feed row cannot be loaded, or null when it can."""
    return F.when(parse_store_id(store_id_text).isNull(), F.lit(BAD_STORE_ID)).when(
        parse_utc_timestamp(timestamp_text).isNull(), F.lit(BAD_TIMESTAMP)
    )
