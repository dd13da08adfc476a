"""Runnable jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the Parquet
tables (``store_status.parquet`` and so on) and returns the job's result as
a DataFrame.  Jobs that write keep their outputs in a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import history, ingest, levels, models, outages, polls, reports, students, uptime, weather, zone_fit
from storepulse.session import fresh_dir
from storepulse.sources.loads import read_batch, read_batches, write_batch
from storepulse.sources.tables import SCHEMAS, STORE_STATUS, read_table, read_tables
from storepulse.streaming import polls as stream_polls
from storepulse.streaming import quiet
from storepulse.streaming import students as stream_students
from storepulse.streaming import weather as stream_weather
from storepulse.streaming.tables import read_stream_table

STORE_TABLES = ("store_status", "menu_hours", "store_timezone")


def _stores(spark: SparkSession, root: str) -> list[DataFrame]:
    return read_tables(spark, root, *STORE_TABLES)


# -- report family ----------------------------------------------------------

def uptime_report(spark: SparkSession, root: str) -> DataFrame:
    """The report; stores whose zone is invalid are written beside it."""
    report, invalid_zones = uptime.uptime_report_outputs(*_stores(spark, root))
    invalid_zones.write.parquet(fresh_dir(spark, "invalid_zone_stores"))
    return report


def uptime_report_literal(spark: SparkSession, root: str) -> DataFrame:
    return uptime.uptime_report_literal(*_stores(spark, root))


def uptime_report_rolling(spark: SparkSession, root: str) -> DataFrame:
    return uptime.uptime_report_rolling(*_stores(spark, root), as_of="2023-01-25 07:20:00")


def invalid_zone_stores(spark: SparkSession, root: str) -> DataFrame:
    return uptime.invalid_zone_stores(read_table(spark, root, "store_timezone"))


def zone_change_impact(spark: SparkSession, root: str) -> DataFrame:
    return uptime.zone_change_impact(*_stores(spark, root))


def weekly_opening_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The schedule, written as a table that can stand in for ``menu_hours``."""
    out = fresh_dir(spark, "weekly_opening_schedule")
    models.weekly_opening_schedule(read_table(spark, root, "menu_hours")).write.parquet(out)
    return spark.read.schema(SCHEMAS["menu_hours"]).parquet(out)


def poll_schedule_drift(spark: SparkSession, root: str) -> DataFrame:
    return polls.poll_schedule_drift(read_table(spark, root, "store_status"))


def period_uptime(spark: SparkSession, root: str) -> DataFrame:
    return uptime.period_uptime(*_stores(spark, root))


def business_hour_matches(spark: SparkSession, root: str) -> DataFrame:
    return uptime.business_hour_matches(*_stores(spark, root))


def local_poll_times(spark: SparkSession, root: str) -> DataFrame:
    ss, _, tz = _stores(spark, root)
    return uptime.local_poll_times(ss, tz)


def menu_hours_seconds(spark: SparkSession, root: str) -> DataFrame:
    return uptime.menu_hours_seconds(read_table(spark, root, "menu_hours"))


def zone_uptime_summary(spark: SparkSession, root: str) -> DataFrame:
    return uptime.zone_uptime_summary(*_stores(spark, root))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    ss, _, tz = _stores(spark, root)
    return uptime.weekday_hour_profile(ss, tz)


def daily_uptime_history(spark: SparkSession, root: str) -> DataFrame:
    """Backfill per store and UTC date, written partitioned by date and read back."""
    out = fresh_dir(spark, "daily_uptime_history")
    reports.store_by_date(uptime.daily_uptime_history(*_stores(spark, root)), out)
    back = spark.read.parquet(out)
    return back.select("store_id", "date_utc", "uptime_hours", "downtime_hours", "n_matches")


def refresh_uptime_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed into a copy of the poll table and return the stored history's revised rows."""
    status, hours, zones = _stores(spark, root)
    base = fresh_dir(spark, "refresh_uptime_history")
    ingest.start_poll_table(spark, status, f"{base}/polls")
    history.start_uptime_history(status, hours, zones, f"{base}/history")
    feed = read_table(spark, root, "status_feed")
    return history.refresh_uptime_history(feed, hours, zones, f"{base}/polls", f"{base}/history", f"{base}/revisions", "feed")


def hourly_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rolling report at every hour of the history, stored by report_id and read back."""
    out = fresh_dir(spark, "hourly_report_backfill")
    reports.store_tagged(uptime.hourly_report_backfill(*_stores(spark, root)), out)
    back = spark.read.parquet(out)
    return back.select("report_id", *uptime.REPORT_COLUMNS)


def report_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store the rolling report for the default instant and read the newest report back."""
    out = fresh_dir(spark, "report_snapshot")
    as_of = "2023-01-25 07:20:00"
    reports.store_report(uptime.uptime_report_rolling(*_stores(spark, root), as_of=as_of), as_of, out)
    return reports.latest_report(spark, out)


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "report_csv_export")
    return reports.export_report_csv(uptime.uptime_report(*_stores(spark, root)), out)


# -- poll analytics ---------------------------------------------------------

def store_status_totals(spark: SparkSession, root: str) -> DataFrame:
    return polls.store_status_totals(read_table(spark, root, "store_status"))


def status_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return polls.status_value_profile(read_table(spark, root, "store_status"))


def conflicting_polls(spark: SparkSession, root: str) -> DataFrame:
    return polls.conflicting_polls(read_table(spark, root, "store_status"))


def poll_freshness(spark: SparkSession, root: str) -> DataFrame:
    return polls.poll_freshness(read_table(spark, root, "store_status"))


def poll_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    return polls.poll_gap_stats(read_table(spark, root, "store_status"))


def approx_poll_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return polls.approx_poll_gap_quantiles(read_table(spark, root, "store_status"))


def store_outages(spark: SparkSession, root: str) -> DataFrame:
    return polls.store_outages(read_table(spark, root, "store_status"))


def concurrent_outages(spark: SparkSession, root: str) -> DataFrame:
    return polls.concurrent_outages(read_table(spark, root, "store_status"))


def outage_opening_hours(spark: SparkSession, root: str) -> DataFrame:
    return outages.outage_opening_hours(*_stores(spark, root))


def stores_failing_together(spark: SparkSession, root: str) -> DataFrame:
    return outages.stores_failing_together(*_stores(spark, root))


def store_zone_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return zone_fit.store_zone_suggestions(*_stores(spark, root))


def outage_survival(spark: SparkSession, root: str) -> DataFrame:
    return outages.outage_survival(read_table(spark, root, "store_status"))


def hourly_status_grid(spark: SparkSession, root: str) -> DataFrame:
    return polls.hourly_status_grid(read_table(spark, root, "store_status"))


def downtime_outlier_stores(spark: SparkSession, root: str) -> DataFrame:
    return polls.downtime_outlier_stores(read_table(spark, root, "store_status"))


def approx_distinct_stores_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return polls.approx_distinct_stores_by_zone(*read_tables(spark, root, "store_status", "store_timezone"))


def stores_missing_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return polls.stores_missing_dimensions(*read_tables(spark, root, "store_status", "store_timezone", "menu_hours"))


def effective_store_zones(spark: SparkSession, root: str) -> DataFrame:
    return polls.effective_store_zones(*read_tables(spark, root, "store_status", "store_timezone"))


def overlapping_hours(spark: SparkSession, root: str) -> DataFrame:
    return polls.overlapping_hours(read_table(spark, root, "menu_hours"))


# -- loads ------------------------------------------------------------------

def insert_new_polls(spark: SparkSession, root: str) -> DataFrame:
    """Insert-ignore the feed into a copy of the poll table; return the rows added."""
    feed, ss = read_tables(spark, root, "status_feed", "store_status")
    table = fresh_dir(spark, "insert_new_polls")
    ingest.start_poll_table(spark, ss, table)
    write_batch(ingest.insert_new_polls(feed, ss), table, "feed")
    return read_batch(spark, table, STORE_STATUS, "feed")


def checked_status_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed, write it only when clean, and return the rows that fail."""
    feed = read_table(spark, root, "status_feed")
    return ingest.checked_status_write(feed, fresh_dir(spark, "checked_status_load"), "feed")


def ingest_store_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, ss, mh, tz = read_tables(spark, root, "status_feed", "store_status", "menu_hours", "store_timezone")
    base = fresh_dir(spark, "ingest_store_tables")
    poll_table = f"{base}/store_status"
    ingest.start_poll_table(spark, ss, poll_table)
    audit, rejects = ingest.ingest_store_tables(
        spark, feed, mh, tz, poll_table, f"{base}/menu_hours", f"{base}/store_timezone", f"{base}/audit", "batch-1"
    )
    rejects.write.parquet(f"{base}/rejects")
    return audit


def ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    feed, ss = read_tables(spark, root, "status_feed", "store_status")
    base = fresh_dir(spark, "ingest_restart")
    poll_table = f"{base}/store_status"
    ingest.start_poll_table(spark, ss, poll_table)
    return ingest.ingest_restart(spark, feed, poll_table, f"{base}/quarantine", "run-1")


def append_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Append the renamed feed to a copy of the poll table by position; return the table."""
    feed, ss = read_tables(spark, root, "status_feed", "store_status")
    table = fresh_dir(spark, "append_by_position")
    ingest.start_poll_table(spark, ss, table)
    appended = ingest.append_by_position(feed.toDF("id", "state", "seen_at"), ss.limit(0))
    write_batch(appended, table, "append-1")
    return read_batches(spark, table, STORE_STATUS)


def status_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    ss = read_table(spark, root, "store_status")
    return ingest.status_csv_roundtrip(ss, fresh_dir(spark, "status_csv_roundtrip"))


# -- student collection -----------------------------------------------------

def _student_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "student_requests"), read_table(spark, root, "students")


def _write_collection(spark: SparkSession, collection: DataFrame, name: str) -> DataFrame:
    """Write a collection snapshot to a new folder and read it back."""
    out = fresh_dir(spark, name)
    collection.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_student_ids(spark: SparkSession, root: str) -> DataFrame:
    return students.validate_student_ids(read_table(spark, root, "student_requests"))


def validate_student_creates(spark: SparkSession, root: str) -> DataFrame:
    return students.validate_student_creates(read_table(spark, root, "student_requests"))


def assign_student_ids(spark: SparkSession, root: str) -> DataFrame:
    return students.assign_student_ids(*_student_tables(spark, root))


def insert_students(spark: SparkSession, root: str) -> DataFrame:
    """Insert valid creates; the new collection is written as a snapshot."""
    req, st = _student_tables(spark, root)
    out = fresh_dir(spark, "insert_students")
    outcomes = students.insert_students(req, st)
    outcomes.write.mode("overwrite").parquet(out + "/outcomes")
    back = spark.read.parquet(out + "/outcomes")
    students.collection_with_inserts(st, back).write.mode("overwrite").parquet(out + "/collection")
    return back


def lookup_students(spark: SparkSession, root: str) -> DataFrame:
    return students.lookup_students(*_student_tables(spark, root))


def patch_students(spark: SparkSession, root: str) -> DataFrame:
    """Apply all valid patches; the patched collection is written as a snapshot."""
    req, st = _student_tables(spark, root)
    out = fresh_dir(spark, "patch_students")
    patched = students.patch_students(req, st)
    patched.write.mode("overwrite").parquet(out + "/patches")
    back = spark.read.parquet(out + "/patches")
    students.collection_with_patches(st, back).write.mode("overwrite").parquet(out + "/collection")
    return back


def delete_students(spark: SparkSession, root: str) -> DataFrame:
    """Apply deletes; the collection without deleted documents is written as a snapshot."""
    req, st = _student_tables(spark, root)
    out = fresh_dir(spark, "delete_students")
    outcomes = students.delete_students(req, st)
    outcomes.write.mode("overwrite").parquet(out + "/outcomes")
    back = spark.read.parquet(out + "/outcomes")
    students.collection_without_deleted(st, back).write.mode("overwrite").parquet(out + "/collection")
    return back


def list_students(spark: SparkSession, root: str) -> DataFrame:
    return students.list_students(read_table(spark, root, "students"), 1000)


def students_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the collection as JSON lines and return (_id, json)."""
    return students_json_export_to(read_table(spark, root, "students"), fresh_dir(spark, "students_json_export"))


def students_json_export_to(collection: DataFrame, out: str) -> DataFrame:
    docs = students.students_json(collection)
    docs.select("json").write.mode("overwrite").text(out)
    return docs


def invalid_stored_students(spark: SparkSession, root: str) -> DataFrame:
    return students.invalid_stored_students(read_table(spark, root, "students"))


def student_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return students.student_email_duplicates(read_table(spark, root, "students"))


def student_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return students.student_duplicate_groups(read_table(spark, root, "students"))


def course_enrollment_summary(spark: SparkSession, root: str) -> DataFrame:
    return students.course_enrollment_summary(read_table(spark, root, "students"))


def apply_student_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay the log; the resulting collection is written as a new snapshot."""
    return _write_collection(spark, students.apply_student_requests(*_student_tables(spark, root)), "apply_student_requests")


def student_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return students.student_request_outcomes(*_student_tables(spark, root))


def student_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every document, written as a table and read back."""
    out = fresh_dir(spark, "student_version_history")
    history.student_version_history(*_student_tables(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def student_request_latency(spark: SparkSession, root: str) -> DataFrame:
    return students.student_request_latency(read_table(spark, root, "student_requests"))


# -- city weather -----------------------------------------------------------

def _city_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return read_tables(spark, root, "city_requests", "cities", "weather_observations")


def geocode_city_requests(spark: SparkSession, root: str) -> DataFrame:
    req, cities, _ = _city_tables(spark, root)
    return weather.geocode_city_requests(req, cities).drop("requested_at")


def latest_weather_by_coordinate(spark: SparkSession, root: str) -> DataFrame:
    return weather.latest_weather_by_coordinate(read_table(spark, root, "weather_observations"))


def city_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.city_weather(*_city_tables(spark, root))


def request_time_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.request_time_weather(*_city_tables(spark, root))


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return weather.city_name_collisions(read_table(spark, root, "cities"))


def unknown_city_requests(spark: SparkSession, root: str) -> DataFrame:
    req, cities, _ = _city_tables(spark, root)
    return weather.unknown_city_requests(req, cities)


def city_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    req, cities, _ = _city_tables(spark, root)
    return weather.city_name_suggestions(req, cities)


def city_request_counts(spark: SparkSession, root: str) -> DataFrame:
    req, cities, _ = _city_tables(spark, root)
    return weather.city_request_counts(req, cities)


def daily_city_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.daily_city_weather(read_table(spark, root, "weather_observations"))


def observation_quality(spark: SparkSession, root: str) -> DataFrame:
    _, cities, obs = _city_tables(spark, root)
    return weather.observation_quality(obs, cities)


def nearest_observed_site(spark: SparkSession, root: str) -> DataFrame:
    _, cities, obs = _city_tables(spark, root)
    return weather.nearest_observed_site(cities, obs)


def approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    req, cities, _ = _city_tables(spark, root)
    return weather.top_cities(req, cities, 20)


def approx_median_temperature(spark: SparkSession, root: str) -> DataFrame:
    return weather.approx_median_temperature(read_table(spark, root, "weather_observations"))


def approx_daily_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    return weather.city_requests_geocoded_daily_names(read_table(spark, root, "city_requests"))


# -- streams ----------------------------------------------------------------

def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_stream_table(spark, root, name, SCHEMAS[name])


def poll_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "poll_ingest_stream")
    ingest.start_poll_table(spark, read_table(spark, root, "store_status"), f"{base}/store_status")
    return stream_polls.poll_ingest_stream(
        spark, _stream(spark, root, "status_feed"), f"{base}/store_status", f"{base}/quarantine", f"{base}/_checkpoint"
    )


def hourly_uptime_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "hourly_uptime_stream")
    mh, tz = read_tables(spark, root, "menu_hours", "store_timezone")
    return stream_polls.hourly_uptime_stream(spark, _stream(spark, root, "store_status"), mh, tz, base, f"{base}/_checkpoint")


def outage_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "outage_stream")
    return stream_polls.outage_stream(spark, _stream(spark, root, "store_status"), base, f"{base}/_checkpoint")


def quiet_store_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "quiet_store_alerts")
    return quiet.quiet_store_alerts(spark, _stream(spark, root, "store_status"), base, f"{base}/_checkpoint")


def latest_weather_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "latest_weather_stream")
    return stream_weather.latest_weather_stream(spark, _stream(spark, root, "weather_observations"), f"{base}/latest",
                                    f"{base}/_checkpoint")


def city_request_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "city_request_stream")
    return stream_weather.city_request_stream(spark, _stream(spark, root, "city_requests"), read_table(spark, root, "cities"), base,
                                  f"{base}/_checkpoint")


def student_request_stream(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "student_request_stream")
    return stream_students.student_request_stream(spark, _stream(spark, root, "student_requests"), read_table(spark, root, "students"),
                                     base, f"{base}/_checkpoint")


# -- estimates and forecasts ------------------------------------------------

def interpolated_uptime(spark: SparkSession, root: str) -> DataFrame:
    return models.interpolated_uptime(*_stores(spark, root))


def store_inactivity_model(spark: SparkSession, root: str) -> DataFrame:
    ss, mh, tz = _stores(spark, root)
    return models.store_inactivity_model(ss, tz, mh)


def downtime_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.downtime_forecast(*_stores(spark, root))


def uptime_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return levels.uptime_level_changes(uptime.daily_uptime_history(*_stores(spark, root)))


def hourly_temperature_series(spark: SparkSession, root: str) -> DataFrame:
    return weather.hourly_temperature_series(read_table(spark, root, "weather_observations"))


def temperature_nowcast(spark: SparkSession, root: str) -> DataFrame:
    return models.temperature_nowcast(read_table(spark, root, "weather_observations"))


def report_coverage(spark: SparkSession, root: str) -> DataFrame:
    return models.report_coverage(*_stores(spark, root))
