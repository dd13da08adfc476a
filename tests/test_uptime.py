"""The uptime report family against independent DuckDB statements of it."""

from __future__ import annotations

import pytest

from storepulse.plans import oracle_sql as Q
from storepulse.plans import uptime as U
from storepulse.sources.tables import read_tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001, "store_status", "menu_hours", "store_timezone")


def test_report_matches_oracle(tables, duckdb_of, sf001):
    got = U.uptime_report(*tables)
    assert got.columns == U.REPORT_COLUMNS
    exp = duckdb_of(sf001).execute(Q.UPTIME_REPORT_FIXED_WINDOWS).df()
    assert len(exp) > 0
    assert_same_rows(got, exp, ordered=True)


def test_literal_report_matches_oracle(tables, duckdb_of, sf001):
    exp = duckdb_of(sf001).execute(Q.UPTIME_REPORT_LITERAL_PROFILE).df()
    assert_same_rows(U.uptime_report_literal(*tables), exp, ordered=True)


def test_rolling_report_matches_oracle(tables, duckdb_of, sf001):
    exp = duckdb_of(sf001).execute(Q.UPTIME_REPORT_ROLLING_DEFAULT_INSTANT).df()
    assert_same_rows(U.uptime_report_rolling(*tables, as_of="2023-01-25 07:20:00"), exp, ordered=True)


def test_matches_and_local_times(tables, duckdb_of, sf001):
    con = duckdb_of(sf001)
    assert_same_rows(U.business_hour_matches(*tables), con.execute(Q.BUSINESS_HOUR_MATCHES).df())
    ss, _, tz = tables
    assert_same_rows(U.local_poll_times(ss, tz), con.execute(Q.LOCAL_POLL_TIMES).df())
    assert_same_rows(U.weekday_hour_profile(ss, tz), con.execute(Q.WEEKDAY_HOUR_PROFILE).df())


def test_rollups(tables, duckdb_of, sf001):
    con = duckdb_of(sf001)
    assert_same_rows(U.daily_uptime_history(*tables), con.execute(Q.DAILY_UPTIME_HISTORY).df())
    assert_same_rows(U.zone_uptime_summary(*tables), con.execute(Q.ZONE_UPTIME_SUMMARY).df())
    assert_same_rows(U.period_uptime(*tables), con.execute(Q.PERIOD_UPTIME).df())
    assert_same_rows(U.menu_hours_seconds(tables[1]), con.execute(Q.MENU_HOURS_SECONDS).df())


def test_period_law_gives_report(tables):
    """Stores present in all three windows of period_uptime, pivoted, are the report."""
    from pyspark.sql import functions as F

    p = U.period_uptime(*tables)
    piv = p.groupBy("store_id").pivot("period", ["week", "day", "hour"]).agg(
        F.first("uptime").alias("u"), F.first("downtime").alias("d")
    ).dropna()
    rep = U.uptime_report(*tables)
    a = sorted(tuple(r) for r in piv.select("store_id", "week_u", "week_d", "day_u", "day_d", "hour_u", "hour_d").collect())
    b = sorted(tuple(r) for r in rep.collect())
    assert a == b


def test_daily_history_sums_to_week(tables):
    from pyspark.sql import functions as F

    h = U.daily_uptime_history(*tables).where(F.col("date_utc").between("2023-01-15", "2023-01-25"))
    sums = h.groupBy("store_id").agg(F.sum("uptime_hours").alias("u"), F.sum("downtime_hours").alias("d"))
    week = U.period_uptime(*tables).where("period = 'week'").select("store_id", "uptime", "downtime")
    assert sorted(tuple(r) for r in sums.collect()) == sorted(tuple(r) for r in week.collect())


@pytest.mark.parametrize("as_of", ["2023-01-25 07:00:00", "2023-01-23 00:00:00", "2023-01-22 23:00:00", "2023-01-16 13:00:00"])
def test_backfill_equals_rolling_report(tables, as_of):
    from storepulse.functions.timewindows import report_id

    rid = report_id(as_of)
    back = U.hourly_report_backfill(*tables).where(f"report_id = '{rid}'").drop("report_id")
    rolling = U.uptime_report_rolling(*tables, as_of=as_of)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rolling.collect())


def test_report_ignores_repeats_and_partitioning(tables):
    ss, mh, tz = tables
    base = U.uptime_report(ss, mh, tz).collect()
    doubled = U.uptime_report(ss.unionByName(ss).repartition(7), mh.unionByName(mh).repartition(3), tz.unionByName(tz))
    assert doubled.collect() == base


def test_report_plan_scans_polls_once_with_pushed_filter(tables):
    plan = U.uptime_report(*tables)._jdf.queryExecution().executedPlan().toString()
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "store_status" in ln]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(timestamp_utc" in scans[0] and "IsNotNull(store_id)" in scans[0]
    assert "ReadSchema: struct<store_id:bigint,status:string,timestamp_utc:timestamp_ntz>" in scans[0]
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_side_output_lists_invalid_zones(tables):
    report, invalid = U.uptime_report_outputs(*tables)
    bad = invalid.collect()
    assert bad and all(r.timezone_str is not None for r in bad)
    names = {r.timezone_str for r in bad}
    assert "America/Chicago" not in names and "US/Central" not in names
    assert report.count() == U.uptime_report(*tables).count()
