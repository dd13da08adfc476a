"""Stored histories, overlapping outages and request delays against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storepulse.plans import history, ingest, polls, reports, students, uptime
from storepulse.sources.tables import STORE_STATUS, read_table, read_tables
from storepulse.sources.loads import read_batches
from tests.test_students import brute_replay

HOUR = dt.timedelta(hours=1)


def as_set(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_refreshed_history_equals_a_full_recomputation(spark, sf0001, tmp_path):
    status, hours, zones, feed = read_tables(spark, sf0001, "store_status", "menu_hours", "store_timezone", "status_feed")
    table, stored, revisions = (str(tmp_path / n) for n in ("polls", "history", "revisions"))
    ingest.start_poll_table(spark, status, table)
    history.start_uptime_history(status, hours, zones, stored)
    before = {d: os.stat(f"{stored}/{d}").st_mtime_ns for d in os.listdir(stored) if "=" in d}
    old = {(r.store_id, r.date_utc): r for r in spark.read.parquet(stored).collect()}

    revised = history.refresh_uptime_history(feed, hours, zones, table, stored, revisions, "a")
    columns = ["store_id", "date_utc", *history.MEASURES]
    anew = uptime.daily_uptime_history(read_batches(spark, table, STORE_STATUS), hours, zones)
    result = as_set(anew, *columns)
    assert as_set(spark.read.parquet(stored), *columns) == result
    rows = revised.collect()
    changed = {(r[0], r[1]): r[2:] for r in result if (r[0], r[1]) not in old or tuple(old[r[0], r[1]][m] for m in history.MEASURES) != r[2:]}
    assert {(r.store_id, r.date_utc): tuple(r[f"new_{m}"] for m in history.MEASURES) for r in rows} == changed and changed
    for r in rows:
        was = old.get((r.store_id, r.date_utc))
        assert [r[f"old_{m}"] for m in history.MEASURES] == [was[m] if was else None for m in history.MEASURES]
    touched = {f"date_utc={r.date_utc}" for r in rows}
    assert set(before) - touched and all(os.stat(f"{stored}/{d}").st_mtime_ns == t for d, t in before.items() if d not in touched)

    # A batch that runs again, and the same polls under another id, leave everything as it is.
    for batch, expected in (("a", len(rows)), ("b", 0)):
        again = history.refresh_uptime_history(feed.orderBy("store_id"), hours, zones, table, stored, revisions, batch)
        assert again.count() == expected
        assert as_set(spark.read.parquet(stored), *columns) == result


@pytest.mark.parametrize("split", [10**9, 25])
def test_versions_equal_a_sequential_replay(spark, sf0001, split):
    requests, stored = read_table(spark, sf0001, "student_requests"), read_table(spark, sf0001, "students")
    versions = history.student_version_history(requests, stored, rows_per_split=split).cache()
    log, rows = [r.asDict() for r in requests.collect()], [r.asDict() for r in stored.collect()]
    ids = sorted({r["request_id"] for r in log})
    for n in (ids[0] - 1, ids[len(ids) // 3], ids[-1]):
        _, expected = brute_replay(rows, [r for r in log if r["request_id"] <= n], "request_id")
        got = {r["_id"]: r.asDict() for r in history.collection_after(versions, n).collect()}
        # Generated ids depend on the whole log, so documents are compared with their values.
        values = lambda docs: sorted(str([d[f] for f in students.FIELDS]) for d in docs.values())
        assert values(got) == values(expected) and len(got) == len(expected)
    assert versions.groupBy("_id", "from_request").count().where("count > 1").count() == 0


def test_concurrent_outages_match_a_plain_sweep(spark):
    # Outages made up for this test: at full hours, at one instant, across midnight, without an end.
    t0 = dt.datetime(2023, 1, 8)
    at = lambda h, m=0, us=0: t0 + dt.timedelta(hours=h, minutes=m, microseconds=us)
    rows = [
        (1, "inactive", at(-3)), (1, "active", at(1)), (1, "inactive", at(1, 30)), (1, "active", at(1, 40)), (1, "inactive", at(1, 50)),
        (1, "active", at(3, 0, 1)), (2, "inactive", at(1)), (2, "active", at(1, 30)), (3, "inactive", at(2, 15)), (3, "active", at(2, 15, 1)),
        (3, "inactive", at(2, 45)), (4, "inactive", at(4)), (4, "active", at(5)), (5, "inactive", at(4, 59)), (6, "inactive", at(9)),
        (7, "inactive", at(-5)), (7, "active", at(0)), (None, "inactive", at(2)), (8, "unknown", at(2)),
    ]
    table = spark.createDataFrame(rows + rows[:4], STORE_STATUS)
    end = at(7)
    runs = [(r.store_id, max(r.start_utc, t0), min(r.recovered_utc or end, end)) for r in polls.store_outages(table).collect()]
    expected = []
    for h in range(7):
        low, high = at(h), at(h + 1)
        inside = [(s, max(a, low), min(b, high)) for s, a, b in runs if a < high and b > low]
        peak = max((sum(a <= t < b for _, a, b in inside) for t in {a for _, a, _ in inside}), default=0)
        expected.append((low, len({s for s, *_ in inside}), peak, sum((b - a) / HOUR for _, a, b in inside)))
    got = sorted(map(tuple, polls.concurrent_outages(table, t0, end).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(got, expected, strict=True))
    assert {r[1:] for r in polls.concurrent_outages(table.limit(0), t0, end).collect()} == {(0, 0, 0.0)}


@pytest.mark.parametrize("split", [10**9, 40])
def test_request_delays_match_a_scan_from_the_end(spark, sf0001, split):
    requests = read_table(spark, sf0001, "student_requests")
    log = sorted({r.request_id: (r.request_id, r.op, r.received_at) for r in requests.collect()}.values(), reverse=True)
    groups, first = defaultdict(list), dt.datetime.max
    for _, op, received in log:
        groups[op, received.replace(minute=0, second=0, microsecond=0)].append(max(dt.timedelta(0), received - first) / dt.timedelta(seconds=1))
        first = min(first, received)
    got = {(r.op, r.hour_start): r[2:] for r in students.student_request_latency(requests, rows_per_split=split).collect()}
    assert set(got) == set(groups) and any(r[1] for r in got.values())
    for key, delays in groups.items():
        p99 = min(d for d in delays if 100 * sum(x <= d for x in delays) >= 99 * len(delays))
        expected = (len(delays), sum(d > 0 for d in delays), sum(delays) / len(delays), p99, max(delays))
        assert all(abs(a - b) < 1e-6 for a, b in zip(got[key], expected, strict=True))


def test_reruns_without_rows_remove_old_ones(spark, tmp_path):
    days, ids = str(tmp_path / "days"), str(tmp_path / "ids")
    rows = spark.createDataFrame([(1, "2023-01-09"), (2, "2023-01-10")], "store_id long, d string")
    daily = rows.select("store_id", F.col("d").cast("date").alias("date_utc"))
    reports.store_by_date(daily, days)
    reports.store_by_date(daily.where("store_id = 3"), days, dates=["2023-01-10"])
    assert [r.store_id for r in spark.read.parquet(days).collect()] == [1]
    tagged = rows.select("store_id", F.col("d").alias("report_id"))
    reports.store_tagged(tagged, ids)
    reports.store_tagged(tagged.where("store_id = 1").withColumn("store_id", F.lit(5)), ids, ["2023-01-09", "2023-01-10"])
    assert [r.store_id for r in spark.read.parquet(ids).collect()] == [5]


def test_null_zone_rows_count_beside_named_ones(spark):
    noon = dt.datetime(2023, 1, 24, 12)
    status = spark.createDataFrame([(s, "active", noon) for s in (1, 2, 3, 4)], STORE_STATUS)
    zones = spark.createDataFrame([(1, None), (1, "America/New_York"), (2, None), (2, "America/Chicago"), (3, "nowhere")], "store_id long, timezone_str string")
    got = as_set(uptime.local_poll_times(status, zones), "store_id", "timezone_str", "zone_defaulted", "local_hour_seconds")
    chicago, york = ("America/Chicago", 6 * 3600), ("America/New_York", 7 * 3600)
    assert got == [(1, chicago[0], True, chicago[1]), (1, york[0], False, york[1]), (2, chicago[0], False, chicago[1]), (2, chicago[0], True, chicago[1]), (4, chicago[0], True, chicago[1])]
    profile = as_set(uptime.weekday_hour_profile(status, zones), "store_id", "local_hour", "n_polls")
    assert profile == [(1, 6, 1), (1, 7, 1), (2, 6, 1), (4, 6, 1)]
