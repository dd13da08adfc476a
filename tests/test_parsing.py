"""Text rules (opening-hour bounds, feed store ids and timestamps) against plain Python."""

from __future__ import annotations

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.functions.feed import parse_store_id, parse_utc_timestamp
from storepulse.functions.timeofday import seconds_since_midnight

BOUND = re.compile(r"([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")

bound_texts = st.one_of(
    st.builds(lambda h, m, s, pad: f"{h:02d}:{m:02d}:{s:02d}" if pad else f"{h}:{m:02d}:{s:02d}",
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.booleans()),
    st.sampled_from(["9:30", "24:00:00", " 09:00:00", "09:00:00 ", "09:00:00\n", "", "abc", "9:3:00", "23:59:59"]),
    st.text(alphabet="0123456789: ", max_size=9),
)


def python_seconds(t):
    m = BOUND.fullmatch(t) if t is not None else None
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None


@settings(max_examples=25, deadline=None)
@given(st.lists(bound_texts, min_size=1, max_size=40))
def test_bounds_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(seconds_since_midnight("t").alias("s")).collect()]
    assert got == [python_seconds(t) for t in texts]


instants = st.datetimes(min_value=datetime(1970, 1, 1), max_value=datetime(2031, 12, 31))
forms = st.sampled_from(["{d} {t}{f} UTC", "{d}T{t}{f}Z", "{d} {t}{f}", "{d}T{t}{f}+00:00", "{d} {t}{f}+00:00"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(instants, forms, st.integers(0, 6)), min_size=1, max_size=30))
def test_accepted_timestamp_forms_round_trip(spark, items):
    texts, expected = [], []
    for ts, form, digits in items:
        frac = f"{ts.microsecond:06d}"[:digits]
        texts.append(form.format(d=ts.strftime("%Y-%m-%d"), t=ts.strftime("%H:%M:%S"), f=f".{frac}" if digits else ""))
        expected.append(ts.replace(microsecond=int(frac.ljust(6, "0")) if digits else 0))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(parse_utc_timestamp("t").alias("v")).collect()] == expected


def test_rejected_timestamps_and_store_ids(spark):
    # Deliberately broken texts, made up for the test.
    bad_ts = ["2023-02-29 00:00:00", "2023-13-01 00:00:00", "2023-01-01 24:00:00", "2023-01-01 10:00:00.1234567",
              "2023-01-01 10:00", "N/A", "", "2023-01-01 10:00:00 utc", "2023-01-01  10:00:00", None]
    df = spark.createDataFrame([(t,) for t in bad_ts], "t string")
    assert all(r.v is None for r in df.select(parse_utc_timestamp("t").alias("v")).collect())
    ids = ["  42 ", "+7", "-3", "1e5", "store-1", "9223372036854775807", "9223372036854775808", "4.0", "", None, "0x10"]
    got = [r.v for r in spark.createDataFrame([(t,) for t in ids], "t string").select(parse_store_id("t").alias("v")).collect()]
    assert got == [42, 7, -3, None, None, 9223372036854775807, None, None, None, None, None]
