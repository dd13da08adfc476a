"""Streams fed in several late, shuffled batches, and restarted, equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storepulse.plans import ingest as I
from storepulse.plans import polls as P
from storepulse.plans import students as S
from storepulse.plans import uptime as U
from storepulse.plans import weather as W
from storepulse.sources.tables import SCHEMAS, read_table
from storepulse.streaming import polls as SP
from storepulse.streaming import students as SS
from storepulse.streaming import weather as SW
from storepulse.streaming.tables import read_stream_folder


def split_into_parts(df, n: int, seed: int = 7):
    """Write ``df`` as ``n`` files in a shuffled order (late rows land in later files)."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    parts = df.withColumn("_p", (F.rand(seed) * n).cast("int"))
    for k in range(n):
        parts.where(F.col("_p") == k).drop("_p").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{k}"))
    return folder


def stream_of(spark, folder: str, name: str, upto: int):
    """A stream over the first ``upto`` part folders (copied in as files)."""
    src = os.path.join(folder, "stream")
    os.makedirs(src, exist_ok=True)
    for k in range(upto):
        part = os.path.join(folder, f"part{k}")
        for f in os.listdir(part):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(src, f"p{k}-{f}")):
                os.link(os.path.join(part, f), os.path.join(src, f"p{k}-{f}"))
    return read_stream_folder(spark, src, SCHEMAS[name])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_poll_ingest_stream_with_restart(spark, sf001):
    feed, ss = read_table(spark, sf001, "status_feed"), read_table(spark, sf001, "store_status")
    folder = split_into_parts(feed, 4)
    work = tempfile.mkdtemp(prefix="stream-work-")
    I.start_poll_table(spark, ss, f"{work}/polls")
    args = (f"{work}/polls", f"{work}/quarantine", f"{work}/cp")
    SP.poll_ingest_stream(spark, stream_of(spark, folder, "status_feed", 2), *args)
    out = SP.poll_ingest_stream(spark, stream_of(spark, folder, "status_feed", 4), *args)
    assert rows(out) == rows(I.insert_new_polls(feed, ss))


def test_hourly_uptime_and_outage_streams(spark, sf001):
    ss, mh, tz = (read_table(spark, sf001, n) for n in ("store_status", "menu_hours", "store_timezone"))
    folder = split_into_parts(ss, 3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = SP.hourly_uptime_stream(spark, stream_of(spark, folder, "store_status", 3), mh, tz, work, f"{work}/cp")
    from storepulse.functions.instants import floor_to_hour

    exp = U.matches(ss, mh, tz).groupBy("store_id", floor_to_hour("timestamp_utc").alias("window_start")).agg(
        F.count_if(F.col("status") == "active").alias("uptime"), F.count_if(F.col("status") == "inactive").alias("downtime"))
    assert rows(got) == rows(exp)
    work2 = tempfile.mkdtemp(prefix="stream-work-")
    SP.outage_stream(spark, stream_of(spark, folder, "store_status", 1), work2, f"{work2}/cp")
    out = SP.outage_stream(spark, stream_of(spark, folder, "store_status", 3), work2, f"{work2}/cp")
    assert rows(out) == rows(P.store_outages(ss))


def test_weather_streams(spark, sf001):
    req, cities, obs = (read_table(spark, sf001, n) for n in ("city_requests", "cities", "weather_observations"))
    folder = split_into_parts(obs, 3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = SW.latest_weather_stream(spark, stream_of(spark, folder, "weather_observations", 3), f"{work}/t", f"{work}/cp")
    assert rows(got) == rows(W.latest_weather_by_coordinate(obs, "2100-01-01 00:00:00"))
    folder = split_into_parts(req, 3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = SW.city_request_stream(spark, stream_of(spark, folder, "city_requests", 3), cities, work, f"{work}/cp")
    from storepulse.functions.instants import floor_to_hour

    exp = W.geocode_city_requests(req, cities).groupBy("city_id", floor_to_hour("requested_at").alias("window_start")).agg(
        F.count("*").alias("n_requests"))
    assert rows(got) == rows(exp)


def test_student_stream_equals_replay_by_arrival_time(spark, sf001):
    req, st = read_table(spark, sf001, "student_requests"), read_table(spark, sf001, "students")
    folder = split_into_parts(req, 3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    SS.student_request_stream(spark, stream_of(spark, folder, "student_requests", 2), st, work, f"{work}/cp")
    got = SS.student_request_stream(spark, stream_of(spark, folder, "student_requests", 3), st, work, f"{work}/cp")
    exp = S.apply_student_requests(req, st, order_by="received_at")
    assert rows(got.select(*S.DOC_COLUMNS)) == rows(exp.select(*S.DOC_COLUMNS))


def test_student_stream_in_many_late_batches(spark, sf001):
    req, st = read_table(spark, sf001, "student_requests"), read_table(spark, sf001, "students")
    folder = split_into_parts(req, 6, seed=11)
    work = tempfile.mkdtemp(prefix="stream-work-")
    for upto in (2, 4, 6):
        got = SS.student_request_stream(spark, stream_of(spark, folder, "student_requests", upto), st, work, f"{work}/cp")
    exp = S.apply_student_requests(req, st, order_by="received_at")
    assert rows(got.select(*S.DOC_COLUMNS)) == rows(exp.select(*S.DOC_COLUMNS))
