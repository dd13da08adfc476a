"""Estimates and forecasts: hand-computed cases and held-out accuracy."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from storepulse.functions.timewindows import TimeWindow
from storepulse.plans import models as M
from storepulse.sources.tables import MENU_HOURS, STORE_STATUS, STORE_TIMEZONE, read_table


def test_interpolated_durations_by_hand(spark):
    # Made-up polls: store 1 opens 09:00-10:30 on Mondays; store 2 overnight from Sunday 22:00 to 02:00.
    ss = spark.createDataFrame(
        [(1, "active", datetime(2023, 1, 16, 10, 0)), (1, "inactive", datetime(2023, 1, 16, 10, 40)),
         (2, "active", datetime(2023, 1, 16, 1, 0)), (2, "unknown", datetime(2023, 1, 16, 1, 30)),
         (None, "active", datetime(2023, 1, 16, 1, 0))], STORE_STATUS)
    mh = spark.createDataFrame([(1, 0, "09:00:00", "10:30:00"), (2, 6, "22:00:00", "02:00:00"),
                                (2, 6, "23:00:00", "23:30:00")], MENU_HOURS)
    tz = spark.createDataFrame([(1, "UTC"), (2, "UTC")], STORE_TIMEZONE)
    w = [TimeWindow("week", datetime(2023, 1, 15), datetime(2023, 1, 17), False)]
    got = {r.store_id: (round(r.uptime, 6), round(r.downtime, 6)) for r in M.interpolated_uptime(ss, mh, tz, windows=w).collect()}
    assert got == {1: (round(80 / 60, 6), round(10 / 60, 6)), 2: (2.0, 0.0)}


def test_interpolated_durations_fit_in_windows(spark, sf001):
    ss, mh, tz = (read_table(spark, sf001, n) for n in ("store_status", "menu_hours", "store_timezone"))
    r = M.interpolated_uptime(ss, mh, tz).collect()
    limit = {"week": 11 * 24, "day": 24, "hour": 60}
    assert r and all(0 <= x.uptime + x.downtime <= limit[x.period] + 1e-9 for x in r)


def test_inactivity_model_beats_overall_rate_on_later_polls(spark, sf001):
    ss, tz = read_table(spark, sf001, "store_status"), read_table(spark, sf001, "store_timezone")
    cut = "2023-01-20 00:00:00"
    prof = M.inactivity_profile(ss, tz, before=cut)
    from storepulse.plans.uptime import distinct_polls, localize_polls, zone_rows

    later = localize_polls(distinct_polls(ss, F.col("timestamp_utc") >= F.lit(cut).cast("timestamp_ntz")), zone_rows(tz))
    later = later.where(F.col("status").isin("active", "inactive")).select(
        "store_id", "local_weekday", (F.col("local_hour_seconds") / 3600).cast("int").alias("local_hour"),
        (F.col("status") == "inactive").cast("double").alias("y"))
    p_all = prof.agg(F.sum("n_inactive") / F.sum("n_polls")).first()[0]
    stores = prof.select("store_id", "p_store").distinct()
    j = later.join(prof.drop("p_store"), ["store_id", "local_weekday", "local_hour"], "left").join(stores, "store_id")
    j = j.withColumn("p", F.coalesce("p_inactive", "p_store"))
    model, base = j.agg(F.avg((F.col("p") - F.col("y")) ** 2), F.avg((F.lit(p_all) - F.col("y")) ** 2)).first()
    assert model < base


def test_downtime_forecast_beats_yesterday_on_held_out_day(spark, sf001):
    ss, mh, tz = (read_table(spark, sf001, n) for n in ("store_status", "menu_hours", "store_timezone"))
    from storepulse.plans.uptime import daily_uptime_history

    hist = daily_uptime_history(ss, mh, tz)
    actual = hist.where(F.col("date_utc") == "2023-01-24").select("store_id", F.col("downtime_hours").alias("y"))
    fc = M.downtime_forecast(ss, mh, tz, forecast_date="2023-01-24")
    stores = fc.select("store_id")
    y = stores.join(actual, "store_id", "left").fillna(0.0, ["y"])
    j = y.join(fc, "store_id").join(
        hist.where(F.col("date_utc") == "2023-01-23").select("store_id", F.col("downtime_hours").alias("yday")), "store_id", "left"
    ).fillna(0.0, ["yday"])
    model, naive = j.agg(F.avg(F.abs(F.col("expected_downtime_hours") - F.col("y"))), F.avg(F.abs(F.col("yday") - F.col("y")))).first()
    assert model <= naive


def test_nowcast_beats_climatology_on_held_out_readings(spark, sf001):
    obs = read_table(spark, sf001, "weather_observations")
    from storepulse.plans.weather import current_readings

    r = current_readings(obs)
    last = r.groupBy("latitude", "longitude").agg(F.max("observed_at").alias("last"))
    held = r.join(last, ["latitude", "longitude"]).where(F.col("observed_at") == F.col("last")).select(
        "latitude", "longitude", "observed_at", F.col("temperature").alias("y"))
    train = obs.join(held.select("latitude", "longitude", "observed_at"), ["latitude", "longitude", "observed_at"], "left_anti")
    pred = M.temperature_nowcast(train)
    j = held.join(pred, ["latitude", "longitude"]).where(F.col("predicted_for") == F.col("observed_at"))
    mean = r.agg(F.avg("temperature")).first()[0]
    n, model, clim = j.agg(F.count("*"), F.avg(F.abs(F.col("predicted_temperature") - F.col("y"))),
                           F.avg(F.abs(F.lit(mean) - F.col("y")))).first()
    assert n >= 20 and model < clim and math.isfinite(model)


def test_report_coverage_by_hand_and_bounds(spark, sf001):
    # Made-up rows: store 1 open 09:00-10:30 on Mondays, store 2 from Sunday 22:00 to Monday 02:00.
    ss = spark.createDataFrame(
        [(1, "active", datetime(2023, 1, 16, 10, 0)), (1, "inactive", datetime(2023, 1, 16, 10, 40)),
         (2, "active", datetime(2023, 1, 16, 1, 0))], STORE_STATUS)
    mh = spark.createDataFrame([(1, 0, "09:00:00", "10:30:00"), (2, 6, "22:00:00", "02:00:00"),
                                (2, 6, "23:00:00", "23:30:00")], MENU_HOURS)
    tz = spark.createDataFrame([(1, "UTC"), (2, "UTC")], STORE_TIMEZONE)
    w = [TimeWindow("week", datetime(2023, 1, 15), datetime(2023, 1, 17), False)]
    got = {r.store_id: (round(r.open_hours, 6), round(r.covered_hours, 6), round(r.coverage, 6))
           for r in M.report_coverage(ss, mh, tz, windows=w).collect()}
    assert got == {1: (1.5, 1.5, 1.0), 2: (4.0, 2.0, 0.5)}
    real = M.report_coverage(*(read_table(spark, sf001, n) for n in ("store_status", "menu_hours", "store_timezone")))
    rows = real.collect()
    assert rows and all(0.0 <= r.coverage <= 1.0 + 1e-9 for r in rows)


def test_open_time_of_months_is_exact_and_not_cut_into_quarter_hours(spark):
    # Made-up store: open 22:00-02:30 from Saturdays, over both clock changes of a year.
    ss = spark.createDataFrame([(1, "active", datetime(2023, 3, 12, 9, 0))], STORE_STATUS)
    mh = spark.createDataFrame([(1, 5, "22:00:00", "02:30:00"), (1, 9, "00:00:00", "05:00:00")], MENU_HOURS)
    tz = spark.createDataFrame([(1, "America/New_York")], STORE_TIMEZONE)
    start, hours = datetime(2023, 3, 1, 0, 20), 24 * 270
    w = [TimeWindow("week", start, start + timedelta(hours=hours), False)]
    report = M.report_coverage(ss, mh, tz, windows=w)
    (row,) = report.collect()
    minutes = (start.replace(tzinfo=UTC) + timedelta(minutes=i) for i in range(60 * hours))
    local = [t.astimezone(ZoneInfo("America/New_York")) for t in minutes]
    is_open = [t.weekday() == 5 and t.hour >= 22 or t.weekday() == 6 and (t.hour, t.minute) < (2, 30) for t in local]
    assert row.open_hours * 60 == sum(is_open)
    # A store's time is not cut into a row for each quarter hour.
    assert "sequence(" not in report._jdf.queryExecution().optimizedPlan().toString()
