"""Stores that fail together, zones that fit the polls, and alerts for silent stores, against plain Python."""

import datetime as dt
import random
import tempfile
from itertools import pairwise
from zoneinfo import ZoneInfo

import pytest

from storepulse.functions.timewindows import ts_literal
from storepulse.plans import oracle_sql, polls, zone_fit
from storepulse.plans.models import weekly_opening_schedule
from storepulse.sources.tables import  read_table
from storepulse.streaming import quiet
from tests.test_streaming import split_into_parts, stream_of

FIRST = dt.datetime(2023, 1, 8)
HOUR = dt.timedelta(hours=1)


def test_suggested_zones_match_a_count_in_plain_python(spark, odd):
    status, hours, zones = (read_table(spark, odd, t) for t in ("store_status", "menu_hours", "store_timezone"))
    got = {r.store_id: r for r in zone_fit.store_zone_suggestions(status, hours, zones).collect()}
    names = zone_fit.candidate_zones(zones)
    assert names[0] == "America/Chicago" and len(set(names)) == len(names)
    schedule = {}
    for r in weekly_opening_schedule(hours).collect():
        schedule.setdefault((r.store_id, r.day), []).append((r.start_time_local, r.end_time_local))
    unplaced = {r.store_id for r in polls.effective_store_zones(status, zones).collect() if r.state in ("defaulted", "invalid")}
    seen = {}
    for r in status.where("status in ('active', 'inactive')").distinct().collect():
        if r.store_id in unplaced and any((r.store_id, d) in schedule for d in range(7)):
            seen.setdefault(r.store_id, []).append(r)
    assert got.keys() == seen.keys() and got
    for store in sorted(seen, key=lambda s: len(seen[s]))[:15]:
        fits = []
        for name in names:
            zone, n = ZoneInfo(name), 0
            for r in seen[store]:
                local = r.timestamp_utc.replace(tzinfo=dt.timezone.utc).astimezone(zone)
                clock = local.strftime("%H:%M:%S")
                is_open = any(s <= clock <= e for s, e in schedule.get((store, local.weekday()), []))
                n += is_open == (r.status == "active")
            fits.append(n)
        r = got[store]
        assert (r.suggested_zone, r.n_polls, r.n_fit, r.n_fit_default) == (names[fits.index(max(fits))], len(seen[store]), max(fits), fits[0])


def silences(rows, until, limit):
    """Silent times by a walk over each store's sorted instants."""
    by_store = {}
    for r in rows:
        if r.store_id is not None and FIRST <= r.timestamp_utc <= until:
            by_store.setdefault(r.store_id, set()).add(r.timestamp_utc)
    out = []
    for store, instants in by_store.items():
        for at, after in pairwise(sorted(instants) + [None]):
            if (after or until) - at > limit:
                out.append((store, at, at + limit, after))
    return sorted(out, key=str)


def test_silent_stores_with_late_polls_and_a_restart(spark, odd):
    status, until = read_table(spark, odd, "store_status"), dt.datetime(2023, 1, 26)
    folder, work = split_into_parts(status, 4), tempfile.mkdtemp(prefix="quiet-")
    quiet.quiet_store_alerts(spark, stream_of(spark, folder, "store_status", 2), work, f"{work}/cp")
    for _ in range(2):
        out = quiet.quiet_store_alerts(spark, stream_of(spark, folder, "store_status", 4), work, f"{work}/cp")
        assert sorted(map(tuple, out.collect()), key=str) == silences(status.collect(), until, 2 * HOUR)
    stale = {r.store_id for r in polls.poll_freshness(status, until).where("stale").collect() if r.last_poll_utc >= FIRST}
    assert {r.store_id for r in out.where("resumed_utc is null").collect()} == stale


def test_alert_is_raised_while_the_store_is_silent(spark):
    two = 2 * quiet.MICROS_PER_HOUR
    edges = spark.createDataFrame([], quiet.EDGES)
    for arrivals, expected in (
        ([(1, 0), (2, 0)], []),
        ([(2, 1), (2, 3)], [(1, 0, None)]),
        ([(2, 4), (1, 9)], [(1, 0, 9), (2, 4, None)]),
        # A late poll splits a silence, another ends one before it was noticed.
        ([(1, 5), (2, 6)], [(1, 0, 5), (1, 5, 9), (2, 6, None)]),
    ):
        arrived = spark.createDataFrame([(s, FIRST + h * HOUR) for s, h in arrivals], "store_id long, at timestamp_ntz")
        # One row per range, so that stitching of split stores takes part.
        edges = quiet.add_polls(edges, arrived, two, rows_per_split=1).checkpoint()
        now = edges.selectExpr("max(at)").first()[0]
        got = quiet.quiet_alerts(edges, ts_literal(now), two).collect()
        hours = lambda t: t and (t - FIRST) // HOUR
        assert sorted((r.store_id, hours(r.last_poll_utc), hours(r.resumed_utc)) for r in got) == expected
