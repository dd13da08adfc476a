"""CSV files, exported collections, and the reports on zones, schedules and pollers."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from storepulse.plans import ingest, models, polls, students, uptime
from storepulse.sources.files import exact_csv_reader, write_exact_csv
from storepulse.sources.tables import MENU_HOURS, STORE_STATUS, STORE_TIMEZONE, STUDENTS, read_tables

# Texts made up to be hard to keep in a CSV file.
TEXTS = ["", None, " a ", 'say "hi"', '"', "a,b", "back\\slash", "\\", '\\"', "two\nlines", "cr\rhere", "crlf\r\nhere", "\r", "\n", "\\N", "null", "é"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="files-")


def test_csv_keeps_every_text(spark, folder):
    at = datetime(2023, 1, 8, 1, 2, 3, 4)
    df = spark.createDataFrame([(i, t, at) for i, t in enumerate(TEXTS)] + [(None, None, None)] * 2, STORE_STATUS)
    assert rows(ingest.status_csv_roundtrip(df, f"{folder}/csv")) == rows(df)


def test_a_large_table_becomes_several_files(spark, folder):
    df = spark.range(10, numPartitions=1)
    write_exact_csv(df, f"{folder}/csv", rows_per_file=4)
    assert len([f for f in os.listdir(f"{folder}/csv") if f.endswith(".csv")]) == 3
    assert rows(exact_csv_reader(spark).schema(df.schema).csv(f"{folder}/csv")) == rows(df)


def test_csv_tables_load_once_and_bad_files_load_nothing(spark, folder):
    tz = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(0, "")], STORE_TIMEZONE)
    write_exact_csv(tz, f"{folder}/tz")
    for name, lines in {"hours": ["x,y,z,w", "1,0,9:00:00,10:00:00", "1,zero,9:00:00,10:00:00"], "status": ["a,b,c", "1,active"]}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    files = {"store_timezone": f"{folder}/tz", "menu_hours": f"{folder}/hours", "store_status": f"{folder}/status"}
    for batch in ("first", "second"):
        out = ingest.load_csv_tables(spark, files, f"{folder}/tables", batch)
        assert rows(out.select("table_name", "store_id", "timezone_str")) == rows(tz.distinct().selectExpr("'store_timezone'", "*"))
    log = spark.read.parquet(f"{folder}/tables/load_log").where("load_batch = 'first'")
    assert {r.table_name: r.outcome for r in log.collect()} == {"store_timezone": "loaded", "menu_hours": "rejected", "store_status": "rejected"}


def test_collection_comes_back_from_its_lines(spark, folder):
    docs = [("a1", " Zoë\n", None, "c", 3.1), ("a2", "", "e@x.org", None, None)]
    lines = [r.json for r in students.students_json(spark.createDataFrame(docs, STUDENTS)).collect()]
    lines += ['{ "gpa": "3.0", "more": [1], "_id": "a3" }', "{broken", "[1]", '{"name": "no id"}', '[{"_id": "x"}]']
    os.mkdir(f"{folder}/export")
    with open(f"{folder}/export/part", "w") as f:
        f.write("\n".join(lines) + "\n")
    got = students.restore_collection(spark, f"{folder}/export", f"{folder}/out")
    assert rows(got) == sorted([*docs, ("a3", None, None, None, 3.0)], key=repr)
    assert sorted(r.value for r in spark.read.parquet(f"{folder}/out/unreadable").collect()) == sorted(lines[3:])


def test_generated_id_is_found_when_the_last_prefixes_are_taken(spark):
    request = spark.createDataFrame([(5, "create", None)], "request_id long, op string, student_id string")
    taken = [f"{p:08x}{5:016x}" for p in [*range(0xFFFFFFFF, 0xFFFFFFF9, -1), 7]]
    got = students.assign_student_ids(request, spark.createDataFrame([(t,) for t in taken], "_id string")).first()
    assert got._id == f"fffffff9{5:016x}"


def test_zone_figures_add_up_to_the_period_uptime(spark, sf001):
    ss, mh, tz = read_tables(spark, sf001, "store_status", "menu_hours", "store_timezone")
    impact = uptime.zone_change_impact(ss, mh, tz).toPandas()
    assert len(impact) and (impact.groupby("store_id").size() > 1).all()
    null_zone = {r.store_id for r in tz.where("timezone_str is null").collect()}
    sums = impact[~impact.store_id.isin(null_zone)].groupby("store_id").uptime_last_week_in_hours.sum()
    week = uptime.period_uptime(ss, mh, tz).where("period = 'week'").toPandas().set_index("store_id").uptime
    assert sums.sum() > 0 and all(week.get(s, 0) == n for s, n in sums.items())


def test_schedule_merges_touching_hours_and_cuts_at_midnight(spark):
    hours = [(1, 6, "22:00:00", "2:00:00"), (1, 0, "02:00:01", "03:00:00"), (1, 0, "05:00:00", "05:00:00"), (1, 7, "1:00:00", "2:00:00"), (1, 1, "x", "2:00:00")]
    once = models.weekly_opening_schedule(spark.createDataFrame(hours, MENU_HOURS))
    assert rows(once) == [(1, 0, "00:00:00", "03:00:00"), (1, 0, "05:00:00", "05:00:00"), (1, 6, "22:00:00", "23:59:59")]
    assert rows(models.weekly_opening_schedule(once)) == rows(once)


def test_slowing_poller_has_a_positive_drift(spark):
    day = datetime(2023, 1, 9)
    times = [day + timedelta(days=d, seconds=s) for d, gap in enumerate((60, 70, 80)) for s in (0, gap, 2 * gap)]
    rows_ = [(1, "active", t) for t in times[:3]] + [(2, "active", t) for t in times]
    got = {r.store_id: r for r in polls.poll_schedule_drift(spark.createDataFrame(rows_, STORE_STATUS)).collect()}
    assert (got[1].n_gaps, got[1].n_days, got[1].mean_gap_s, got[1].drift_s_per_day) == (2, 1, 60.0, None)
    means = [60.0, (86400 - 120 + 140) / 3, (86400 - 140 + 160) / 3]
    assert got[2].n_gaps == 8 and got[2].drift_s_per_day == pytest.approx((means[2] - means[0]) / 2)


def test_backfill_starts_at_the_next_full_hour_and_labels_hours_without_the_session_zone(spark):
    at = [datetime(2023, 3, 5) + timedelta(hours=h) for h in range(24 * 8)]
    ss = spark.createDataFrame([(1, "active", t) for t in at], STORE_STATUS)
    mh = spark.createDataFrame([(1, d, "0:00:00", "23:59:59") for d in range(7)], MENU_HOURS)
    tz = spark.createDataFrame([(1, "Europe/Paris")], STORE_TIMEZONE)
    got = uptime.hourly_report_backfill(ss, mh, tz, "2023-03-12 00:30:00", "2023-03-12 04:00:00")
    assert sorted(r.report_id for r in got.collect()) == [f"20230312-0{h}0000" for h in (1, 2, 3)]
