"""Report sinks and the golden hand-computed report case."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from storepulse.plans import reports as R
from storepulse.plans import uptime as U
from storepulse.sources.tables import MENU_HOURS, STORE_STATUS, STORE_TIMEZONE, read_tables


@pytest.fixture(scope="module")
def golden(spark):
    """Made-up polls, hours and zones that pin each rule of the report (all dates 2023)."""
    polls = [
        (1, "active", datetime(2023, 1, 22, 3, 45)), (1, "active", datetime(2023, 1, 22, 3, 45)),
        (1, "inactive", datetime(2023, 1, 22, 8, 0)), (1, "active", datetime(2023, 1, 22, 12, 15)),
        (1, "active", datetime(2023, 1, 22, 12, 45)), (1, "active", datetime(2023, 1, 25, 6, 0)),
        (1, "active", datetime(2023, 1, 25, 7, 0)), (1, "inactive", datetime(2023, 1, 25, 7, 0, 1)),
        (2, "inactive", datetime(2023, 1, 22, 6, 30)), (2, "inactive", datetime(2023, 1, 25, 6, 30)),
        (3, "inactive", datetime(2023, 1, 22, 3, 10)), (3, "inactive", datetime(2023, 1, 25, 6, 20)),
        (4, "active", datetime(2023, 1, 22, 15, 0)),
        (5, "active", datetime(2023, 1, 22, 14, 45)), (5, "active", datetime(2023, 1, 22, 15, 5)),
        (5, "unknown", datetime(2023, 1, 22, 16, 5)),
        (6, "active", datetime(2023, 1, 23, 4, 30)),
        (7, "active", datetime(2023, 1, 22, 6, 10)), (7, "active", datetime(2023, 1, 25, 6, 10)),
    ]
    hours = [
        (1, 6, "09:00:00", "17:00:00"), (1, 2, "11:00:00", "17:00:00"),
        (2, 6, "00:00:00", "23:59:59"), (2, 2, "00:00:00", "23:59:59"),
        (3, 5, "18:00:00", "20:00:00"), (3, 5, "19:00:00", "23:00:00"), (3, 1, "22:00:00", "23:59:59"),
        (5, 6, "09:30:00", "17:00:00"), (6, 6, "22:00:00", "02:00:00"),
        (7, 6, "06:00:00", "07:00:00"), (7, 2, "06:00:00", "07:00:00"),
    ]
    zones = [(1, "Asia/Kolkata"), (3, "America/Los_Angeles"), (4, "America/New_York"), (5, "America/New_York"),
             (6, "America/Chicago"), (7, None)]
    return (spark.createDataFrame(polls, STORE_STATUS), spark.createDataFrame(hours, MENU_HOURS),
            spark.createDataFrame(zones, STORE_TIMEZONE))


def test_golden_report_both_profiles(golden):
    intended = [tuple(r) for r in U.uptime_report(*golden).collect()]
    assert intended == [(1, 4, 2, 2, 1, 120, 0), (2, 0, 2, 0, 1, 0, 60), (3, 0, 3, 0, 2, 0, 60)]
    literal = [tuple(r) for r in U.uptime_report_literal(*golden).collect()]
    assert literal == [(1, 2, 0, 1, 0, 60, 0), (3, 0, 2, 0, 1, 0, 60), (7, 2, 0, 1, 0, 60, 0)]
    per = {(r.period, r.store_id): (r.uptime, r.downtime) for r in U.period_uptime(*golden).collect()}
    assert per[("week", 5)] == (1, 0) and per[("day", 5)] == (1, 0) and ("hour", 5) not in per
    lit = {(r.period, r.store_id) for r in U.period_uptime(*golden).collect()}
    assert ("week", 4) not in lit


def test_join_of_periods_equals_fused_report(golden, spark, sf001):
    assert U.join_periods(U.period_uptime(*golden)).collect() == U.uptime_report(*golden).collect()
    t = read_tables(spark, sf001, "store_status", "menu_hours", "store_timezone")
    assert U.join_periods(U.period_uptime(*t)).collect() == U.uptime_report(*t).collect()


def test_snapshot_replaces_only_its_id_and_reads_twice(spark, golden):
    path = os.path.join(tempfile.mkdtemp(prefix="reports-"), "store")
    with pytest.raises(R.NoReportError):
        R.latest_report(spark, path)
    rep = U.uptime_report(*golden)
    R.store_report(rep, "2023-01-25 07:20:00", path)
    R.store_report(rep.limit(1), "2023-01-24 07:00:00", path)
    R.store_report(rep.where("store_id = 2"), "2023-01-25 07:59:59", path)
    stored = spark.read.parquet(path)
    assert {r.report_id: r.n for r in stored.groupBy("report_id").agg(F.count("*").alias("n")).collect()} == {
        "20230125-070000": 1, "20230124-070000": 1}
    a = sorted(R.latest_report(spark, path).collect())
    assert a == sorted(R.latest_report(spark, path).collect()) and [r.store_id for r in a] == [2]


def test_csv_export_lines_and_file(spark, golden):
    path = os.path.join(tempfile.mkdtemp(prefix="reports-"), "csv")
    lines = R.export_report_csv(U.uptime_report(*golden), path).collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert lines[0].line == ",".join(U.REPORT_CSV_HEADER)
    assert lines[1].line == "1,4,2,2,1,120,0"
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert [ln.rstrip("\n") for ln in fh] == [r.line for r in lines]
    empty = R.export_report_csv(U.uptime_report(*golden).limit(0), path + "2").collect()
    assert [r.line_no for r in empty] == [1]


def test_numbering_has_no_gaps_across_partitions(spark):
    df = spark.range(0, 10_000, 1, 13).orderBy(F.col("id").desc())
    got = R.number_rows(df, "n").select("id", "n").collect()
    assert sorted(r.n for r in got) == list(range(1, 10_001))
    assert all(r.n == 10_000 - r.id for r in got)


def test_rerunning_a_date_or_an_hour_replaces_only_it(spark, sf001):
    t = read_tables(spark, sf001, "store_status", "menu_hours", "store_timezone")
    root = tempfile.mkdtemp(prefix="reports-")
    R.store_by_date(U.daily_uptime_history(*t), f"{root}/daily")
    full = sorted(map(tuple, spark.read.parquet(f"{root}/daily").select("store_id", "date_utc", "uptime_hours").collect()))
    one = U.daily_uptime_history(*t, dates=["2023-01-20"])
    assert {r.date_utc.isoformat() for r in one.select("date_utc").distinct().collect()} == {"2023-01-20"}
    R.store_by_date(one, f"{root}/daily")
    again = sorted(map(tuple, spark.read.parquet(f"{root}/daily").select("store_id", "date_utc", "uptime_hours").collect()))
    assert again == full
    R.store_tagged(U.hourly_report_backfill(*t, "2023-01-20 00:00:00", "2023-01-20 03:00:00"), f"{root}/hourly")
    before = sorted(map(tuple, spark.read.parquet(f"{root}/hourly").collect()))
    R.store_tagged(U.hourly_report_backfill(*t, "2023-01-20 01:00:00", "2023-01-20 02:00:00"), f"{root}/hourly")
    assert sorted(map(tuple, spark.read.parquet(f"{root}/hourly").collect())) == before
    assert {r.report_id for r in spark.read.parquet(f"{root}/hourly").select("report_id").distinct().collect()} <= {
        "20230120-000000", "20230120-010000", "20230120-020000"}
