"""Estimates and forecasts built on the poll, hours and weather tables.

* :func:`interpolated_uptime` turns point polls into durations: each poll's
  status is taken to hold half-way to its neighbouring polls (at most
  ``max_extend`` either side), and the covered time is intersected with the
  store's opening hours in local time.
* :func:`store_inactivity_model` learns a store's chance of being inactive
  per local weekday and hour, smoothed towards the store's and the overall
  rate, and scores future hours.
* :func:`downtime_forecast` forecasts the next day's business-hours downtime
  from the daily history with weights that decay with age.
* :func:`temperature_nowcast` extrapolates each site's recent readings one
  hour ahead with a least-squares trend.

Every fit is an aggregate (sums that combine map-side), so a store or site
owning a large share of the rows never lands in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from storepulse.functions.instants import MICROS_PER_HOUR, add_micros, epoch_micros, from_epoch_micros, seconds_between
from storepulse.functions.timewindows import TimeWindow, fixed_windows, parse_instant, ts_literal
from storepulse.functions.zones import DEFAULT_ZONE, to_local, weekday_monday0
from storepulse.operators.ordered import DEFAULT_ROWS_PER_SPLIT, neighbors, spread
from storepulse.plans.uptime import daily_uptime_history, menu_hours_seconds, zone_rows
from storepulse.plans.weather import current_readings

QUARTER_MICROS = 15 * 60 * 1_000_000
DAY_SECONDS = 86_400
DAY = 24 * MICROS_PER_HOUR
WEEK = 7 * DAY
# One store's polls meet its opening hours in up to so many tasks.
STORE_PARTS = 16


# --------------------------------------------------------------------------
# Opening hours as merged local intervals
# --------------------------------------------------------------------------

def opening_intervals(menu_hours: DataFrame) -> DataFrame:
    """Merged opening intervals per store and local weekday, as ``[start, end)`` seconds.

    An interval whose end is before its start runs past midnight and is cut
    into the evening of its day and the morning of the next.  An end of
    23:59:59 closes at midnight.  Overlapping intervals are merged, so time
    is never counted twice.
    """
    h = menu_hours_seconds(menu_hours).where(F.col("valid") & F.col("store_id").isNotNull())
    end = F.when(F.col("end_seconds") == DAY_SECONDS - 1, DAY_SECONDS).otherwise(F.col("end_seconds"))
    same_day = h.where(F.col("end_seconds") > F.col("start_seconds")).select(
        "store_id", "day", F.col("start_seconds").alias("s"), end.alias("e")
    )
    overnight = h.where(F.col("end_seconds") < F.col("start_seconds"))
    evening = overnight.select("store_id", "day", F.col("start_seconds").alias("s"), F.lit(DAY_SECONDS).alias("e"))
    morning = overnight.select(
        "store_id", ((F.col("day") + 1) % 7).alias("day"), F.lit(0).alias("s"), F.col("end_seconds").alias("e")
    )
    pieces = same_day.unionByName(evening).unionByName(morning).where(F.col("e") > F.col("s"))
    return merge_intervals(pieces)


def merge_intervals(pieces: DataFrame) -> DataFrame:
    """Intervals ``[s, e)`` per store and day joined where they overlap or touch, as open_s and close_s."""
    pieces = pieces.distinct()
    # A store has a handful of intervals per weekday, so this window is small.
    w = Window.partitionBy("store_id", "day").orderBy("s", "e")
    running_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn("_new", F.coalesce(F.col("s") > running_end, F.lit(True)))
    grouped = starts.withColumn("_grp", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("store_id", "day", "_grp").agg(F.min("s").alias("open_s"), F.max("e").alias("close_s")).drop("_grp")


def weekly_opening_schedule(menu_hours: DataFrame) -> DataFrame:
    """Opening hours as a clean weekly schedule: nothing overlaps and nothing crosses midnight.

    Both bounds of an interval are open seconds.  One that ends before it starts
    runs into the next day and becomes two rows.  Rows with a day outside 0 to 6
    or an unreadable bound are left out.
    """
    h = menu_hours_seconds(menu_hours).where(F.col("valid") & F.col("day").between(0, 6))
    start, end = F.col("start_seconds"), F.col("end_seconds")
    first = h.select("store_id", "day", start.alias("s"), F.when(end < start, DAY_SECONDS).otherwise(end + 1).alias("e"))
    rest = h.where(end < start).select("store_id", ((F.col("day") + 1) % 7).alias("day"), F.lit(0).alias("s"), (end + 1).alias("e"))

    def clock(seconds: Column) -> Column:
        return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)

    return merge_intervals(first.unionByName(rest)).select(
        "store_id", "day", clock(F.col("open_s")).alias("start_time_local"), clock(F.col("close_s") - 1).alias("end_time_local")
    )


def zone_offsets(zones: DataFrame, low: int, high: int) -> DataFrame:
    """Stretches ``[since, until)`` of constant offset from UTC for each distinct ``zone``, in microseconds."""
    # Offsets from UTC change at quarter hours.
    steps = F.explode(F.sequence(F.lit(low), F.lit(high - 1), F.lit(QUARTER_MICROS)))
    at = zones.select("zone").distinct().select("zone", steps.alias("since"))
    at = at.withColumn("offset", epoch_micros(to_local(from_epoch_micros("since"), F.col("zone"))) - F.col("since"))
    # A zone has one row per quarter hour of the range, whatever the number of stores.
    order = Window.partitionBy("zone").orderBy("since")
    changes = at.withColumn("was", F.lag("offset").over(order)).where("was is null or was != offset")
    return changes.select("zone", "since", F.coalesce(F.lead("since").over(order), F.lit(high)).alias("until"), "offset")


def opened_by(local: Column) -> Column:
    """Open time of ``spans`` from a fixed Monday to a local instant: whole weeks, then the part of one."""
    # 1970-01-01 was a Thursday.
    since = local + F.lit(3 * DAY)
    part = F.pmod(since, F.lit(WEEK))
    none = F.lit(0).cast("long")
    whole = F.aggregate("spans", none, lambda n, x: n + x["e"] - x["s"])
    begun = F.aggregate("spans", none, lambda n, x: n + F.greatest(F.least(part, x["e"]) - x["s"], none))
    return F.floor(since / F.lit(WEEK)) * whole + begun


# --------------------------------------------------------------------------
# Interpolated durations
# --------------------------------------------------------------------------

def poll_coverage(store_status: DataFrame, max_extend_minutes: int = 60,
                  rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """The stretch of time each poll speaks for: half-way to its neighbours, capped.

    Polls are the distinct (store, instant) pairs with status ``active`` or
    ``inactive``; an instant reported both ways counts as inactive.
    """
    cap = max_extend_minutes * 60 * 1_000_000
    known = store_status.where(F.col("store_id").isNotNull() & F.col("status").isin("active", "inactive"))
    polls = (
        spread(known.select("store_id", "timestamp_utc", "status"), "store_id", "timestamp_utc")
        .groupBy("store_id", "timestamp_utc")
        .agg(F.max((F.col("status") == "inactive").cast("int")).alias("down"))
        .withColumn("_us", epoch_micros("timestamp_utc"))
    )
    nb = neighbors(polls, ["store_id"], ["timestamp_utc"], "_us", carry=["_us"], rows_per_split=rows_per_split)
    before = F.least(F.coalesce((F.col("_us") - F.col("_prev._us")) / 2, F.lit(cap)), F.lit(cap)).cast("long")
    after = F.least(F.coalesce((F.col("_next._us") - F.col("_us")) / 2, F.lit(cap)), F.lit(cap)).cast("long")
    return nb.select(
        "store_id",
        "down",
        (F.col("_us") - before).alias("from_us"),
        (F.col("_us") + after).alias("to_us"),
    )


def single_zones(store_timezone: DataFrame) -> DataFrame:
    """Stores whose zone rows name exactly one valid zone (null rows read as the default)."""
    return (
        zone_rows(store_timezone)
        .groupBy("store_id")
        .agg(F.count_distinct("zone").alias("_n"), F.min(F.when(F.col("zone_valid"), F.col("zone"))).alias("_zone"),
             F.min(F.col("zone_valid").cast("int")).alias("_all_valid"))
        .where((F.col("_n") == 1) & (F.col("_all_valid") == 1))
        .select("store_id", "_zone")
    )


def opening_calendar(menu_hours: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """One row per store with opening hours: its ``zone`` and ``spans``, the open parts of a week.

    Spans are microseconds since Monday 00:00, none overlapping and none crossing midnight.
    Stores with one valid zone use it; stores with no zone row use the default
    zone; other stores are left out.
    """

    def in_week(bound: str) -> Column:
        return (F.col("day") * DAY_SECONDS + F.col(bound)) * F.lit(1_000_000).cast("long")

    span = F.struct(in_week("open_s").alias("s"), in_week("close_s").alias("e"))
    hours = opening_intervals(menu_hours).where(F.col("day").between(0, 6)).groupBy("store_id").agg(F.collect_list(span).alias("spans"))
    has_zone_row = store_timezone.select("store_id").distinct().withColumn("_has_row", F.lit(True))
    located = hours.join(single_zones(store_timezone), "store_id", "left").join(has_zone_row, "store_id", "left")
    return located.where(F.col("_zone").isNotNull() | F.col("_has_row").isNull()).select(
        "store_id", F.coalesce(F.col("_zone"), F.lit(DEFAULT_ZONE)).alias("zone"), "spans"
    )


def _window_array(windows: list[TimeWindow]):
    # Durations: a window's closing instant adds no length, so every window is [start, end).
    return F.array(*[
        F.struct(F.lit(w.name).alias("period"), epoch_micros(ts_literal(w.start)).alias("ws"),
                 epoch_micros(ts_literal(w.end)).alias("we"))
        for w in windows
    ])


def window_stretches(store_timezone: DataFrame, windows: list[TimeWindow]) -> DataFrame:
    """The windows in parts ``[first, last)`` of constant offset from UTC, for each zone in use."""
    start, end = min(w.start for w in windows), max(w.end for w in windows)
    low, high = ((t - datetime(1970, 1, 1)) // timedelta(minutes=15) for t in (start, end))
    zones = single_zones(store_timezone).select(F.col("_zone").alias("zone"))
    default = store_timezone.sparkSession.range(1).select(F.lit(DEFAULT_ZONE).alias("zone"))
    first, last = F.greatest("since", "_w.ws"), F.least("until", "_w.we")
    return (
        zone_offsets(zones.unionByName(default), low * QUARTER_MICROS, (high + 1) * QUARTER_MICROS)
        .select("zone", "offset", "since", "until", F.explode(_window_array(windows)).alias("_w"))
        .select("zone", "offset", F.col("_w.period").alias("period"), first.alias("first"), last.alias("last"))
        .where(F.col("last") > F.col("first"))
    )


def report_coverage(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    windows: list[TimeWindow] | None = None,
    max_extend_minutes: int = 60,
) -> DataFrame:
    """Per polled store and window: open business hours, hours the polls speak for, and their share.

    Low coverage means the report's counts rest on few polls.  Open time is a
    difference of running totals per stretch of constant offset from UTC, so a
    window costs the same whatever its length; covered time is that of
    :func:`interpolated_uptime`.
    """
    windows = windows or fixed_windows()
    stores = store_status.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    opening = stores.join(opening_calendar(menu_hours, store_timezone), "store_id")
    opened = opened_by(F.col("last") + F.col("offset")) - opened_by(F.col("first") + F.col("offset"))
    open_time = opening.join(F.broadcast(window_stretches(store_timezone, windows)), "zone").groupBy("store_id", "period").agg(
        (F.sum(opened) / 1e6 / 3600.0).alias("open_hours")
    )
    covered = interpolated_uptime(store_status, menu_hours, store_timezone, windows, max_extend_minutes)
    scale = F.when(F.col("period") == "hour", F.lit(60.0)).otherwise(F.lit(1.0))
    covered = covered.select("store_id", "period", ((F.col("uptime") + F.col("downtime")) / scale).alias("covered_hours"))
    j = open_time.join(covered, ["store_id", "period"], "left").where(F.col("open_hours") > 0)
    return j.select(
        "store_id",
        "period",
        "open_hours",
        F.coalesce(F.col("covered_hours"), F.lit(0.0)).alias("covered_hours"),
        (F.coalesce(F.col("covered_hours"), F.lit(0.0)) / F.col("open_hours")).alias("coverage"),
    )


def interpolated_uptime(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    windows: list[TimeWindow] | None = None,
    max_extend_minutes: int = 60,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Uptime and downtime durations within business hours per store and window.

    Coverage is cut where a window ends or its zone's offset from UTC changes.
    Open time in a part is a difference of two running totals, so it is exact
    and costs the same whatever the part's length.  A store is listed when its
    polls speak for a weekday with hours.  Stores use their single valid zone, or the
    default zone when they have none; stores with several or invalid zones
    are left out.  Columns: store_id, period, uptime, downtime and unit
    (hours for week and day, minutes for the hour, as in the report).
    """
    windows = windows or fixed_windows()
    lo = min(w.start for w in windows)
    hi = max(w.end for w in windows)
    # A poll speaks for a window from one extension away at most, and a neighbour
    # more than two further away leaves that extension whole.
    reach = timedelta(minutes=3 * max_extend_minutes)
    t = F.col("timestamp_utc")
    near = store_status.where((t >= ts_literal(lo - reach)) & (t <= ts_literal(hi + reach)))
    cov = poll_coverage(near, max_extend_minutes, rows_per_split)
    lo_us = epoch_micros(ts_literal(lo))
    hi_us = epoch_micros(ts_literal(hi))
    part = F.pmod(F.floor(F.col("from_us") / MICROS_PER_HOUR), F.lit(STORE_PARTS)).cast("int")
    cov = cov.where((F.col("to_us") > lo_us) & (F.col("from_us") < hi_us)).withColumn("_part", part)
    calendar = opening_calendar(menu_hours, store_timezone).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(STORE_PARTS - 1))))
    cov = spread(cov, "store_id", "_part", sized_by=near).join(calendar, ["store_id", "_part"])
    stretches = window_stretches(store_timezone, windows).groupBy("zone").agg(
        F.collect_list(F.struct("period", "offset", "first", "last")).alias("_stretches")
    )
    # Only the stretches that a poll speaks for become rows, and none of these is joined or shuffled again.
    met = F.filter("_stretches", lambda x: (x["first"] < F.col("to_us")) & (F.col("from_us") < x["last"]))
    parts = cov.join(F.broadcast(stretches), "zone").select("store_id", "down", "spans", "from_us", "to_us", F.inline(met)).select(
        "store_id", "period", "down", "spans",
        (F.greatest("from_us", "first") + F.col("offset")).alias("_from"),
        (F.least("to_us", "last") + F.col("offset")).alias("_to"),
    ).where(F.col("_to") > F.col("_from"))

    def day(local: Column) -> Column:
        # 1970-01-01 was a Thursday.
        return F.floor((local + F.lit(3 * DAY)) / F.lit(DAY))

    parts = parts.withColumn("_day", day(F.col("_from"))).withColumn("_more", day(F.col("_to") - 1) - F.col("_day"))
    has_hours = F.exists("spans", lambda x: F.pmod(F.floor(x["s"] / F.lit(DAY)) - F.col("_day"), F.lit(7)) <= F.col("_more"))
    overlap = opened_by(F.col("_to")) - opened_by(F.col("_from"))
    opened = parts.where(has_hours).select("store_id", "period", "down", overlap.alias("open_us"))
    per = opened.groupBy("store_id", "period").agg(
        F.sum(F.when(F.col("down") == 0, F.col("open_us")).otherwise(0)).alias("_up"),
        F.sum(F.when(F.col("down") == 1, F.col("open_us")).otherwise(0)).alias("_down"),
    )
    scale = F.when(F.col("period") == "hour", F.lit(60.0)).otherwise(F.lit(1.0))
    return per.select(
        "store_id",
        "period",
        (F.col("_up") / 1e6 / 3600.0 * scale).alias("uptime"),
        (F.col("_down") / 1e6 / 3600.0 * scale).alias("downtime"),
        F.when(F.col("period") == "hour", F.lit("minutes")).otherwise(F.lit("hours")).alias("unit"),
    )


# --------------------------------------------------------------------------
# Inactivity by local weekday and hour
# --------------------------------------------------------------------------

def inactivity_profile(
    store_status: DataFrame, store_timezone: DataFrame, before: datetime | str | None = None,
    store_weight: float = 5.0, global_weight: float = 20.0,
) -> DataFrame:
    """Smoothed chance of ``inactive`` per store, local weekday and local hour.

    ``p = (inactive + store_weight * p_store) / (polls + store_weight)`` with
    ``p_store`` itself pulled towards the overall rate with ``global_weight``.
    Only polls before ``before`` are used when it is given.
    """
    from storepulse.plans.uptime import distinct_polls, localize_polls

    used = F.col("store_id").isNotNull() & F.col("status").isin("active", "inactive")
    if before is not None:
        used &= F.col("timestamp_utc") < ts_literal(before)
    polls = distinct_polls(spread(store_status.where(used).select("store_id", "status", "timestamp_utc"), "store_id", "timestamp_utc"))
    local = localize_polls(polls, zone_rows(store_timezone))
    down = (F.col("status") == "inactive").cast("long")
    cells = local.groupBy("store_id", "local_weekday", (F.col("local_hour_seconds") / 3600).cast("int").alias("local_hour")).agg(
        F.count("*").alias("n_polls"), F.sum(down).alias("n_inactive")
    )
    per_store = cells.groupBy("store_id").agg(F.sum("n_polls").alias("_sn"), F.sum("n_inactive").alias("_sd"))
    overall = per_store.agg((F.sum("_sd") / F.sum("_sn")).alias("_pg")).withColumn("_k", F.lit(0))
    per_store = per_store.withColumn("_k", F.lit(0)).join(F.broadcast(overall), "_k").select(
        "store_id", ((F.col("_sd") + global_weight * F.col("_pg")) / (F.col("_sn") + global_weight)).alias("p_store")
    )
    return cells.join(per_store, "store_id").select(
        "store_id", "local_weekday", "local_hour", "n_polls", "n_inactive",
        ((F.col("n_inactive") + store_weight * F.col("p_store")) / (F.col("n_polls") + store_weight)).alias("p_inactive"),
        "p_store",
    )


def store_inactivity_model(
    store_status: DataFrame, store_timezone: DataFrame, menu_hours: DataFrame,
    as_of: datetime | str = "2023-01-26 00:00:00", horizon_hours: int = 24,
) -> DataFrame:
    """Score each store's next ``horizon_hours`` UTC hours with its learnt inactive chance.

    Hours when the store is closed are flagged; hours of a weekday and hour
    the store was never polled in fall back to the store's overall rate.
    """
    start = parse_instant(as_of).replace(minute=0, second=0, microsecond=0)
    profile = inactivity_profile(store_status, store_timezone, before=as_of)
    stores = profile.select("store_id", "p_store").distinct()
    hours = F.explode(F.sequence(ts_literal(start), ts_literal(start + timedelta(hours=horizon_hours - 1)), F.expr("INTERVAL 1 HOUR")))
    grid = stores.select("store_id", "p_store", hours.alias("hour_start_utc"))
    zones = zone_rows(store_timezone).where(F.col("zone_valid")).groupBy("store_id").agg(F.min("zone").alias("_zone"))
    g = grid.join(zones, "store_id", "left")
    local = to_local("hour_start_utc", F.coalesce(F.col("_zone"), F.lit(DEFAULT_ZONE)))
    g = g.select("store_id", "p_store", "hour_start_utc", weekday_monday0(local).alias("local_weekday"),
                 F.hour(local).alias("local_hour"))
    open_ = opening_intervals(menu_hours).select("store_id", F.col("day").alias("local_weekday"), "open_s", "close_s")
    is_open = g.join(open_, ["store_id", "local_weekday"], "left").groupBy(
        "store_id", "hour_start_utc", "local_weekday", "local_hour", "p_store"
    ).agg(F.max(F.coalesce((F.col("local_hour") * 3600 >= F.col("open_s")) & (F.col("local_hour") * 3600 < F.col("close_s")),
                           F.lit(False))).alias("open"))
    scored = is_open.join(profile.drop("p_store"), ["store_id", "local_weekday", "local_hour"], "left")
    return scored.select(
        "store_id", "hour_start_utc", "local_weekday", "local_hour", "open",
        F.coalesce(F.col("n_polls"), F.lit(0)).alias("n_polls"),
        F.coalesce(F.col("p_inactive"), F.col("p_store")).alias("p_inactive"),
    )


# --------------------------------------------------------------------------
# Next-day downtime
# --------------------------------------------------------------------------

def downtime_forecast(
    store_status: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame,
    forecast_date: str = "2023-01-26", lookback_days: int = 28, half_life_days: float = 3.0,
) -> DataFrame:
    """Expected business-hours downtime (poll hours) per store for ``forecast_date``.

    The forecast is the average of the daily history before that date,
    weighted by ``0.5 ** (age / half_life_days)``: recent days count most,
    and the weighted sums combine map-side.
    """
    day = datetime.fromisoformat(forecast_date)
    hist = daily_uptime_history(store_status, menu_hours, store_timezone).where(
        (F.col("date_utc") < F.lit(forecast_date).cast("date"))
        & (F.col("date_utc") >= F.lit((day - timedelta(days=lookback_days)).date().isoformat()).cast("date"))
    )
    age = F.datediff(F.lit(forecast_date).cast("date"), F.col("date_utc"))
    w = F.pow(F.lit(0.5), age / F.lit(half_life_days))
    agg = hist.groupBy("store_id").agg(
        (F.sum(w * F.col("downtime_hours")) / F.sum(w)).alias("expected_downtime_hours"),
        (F.sum(w * F.col("n_matches")) / F.sum(w)).alias("expected_business_polls"),
        F.count("*").alias("days_used"),
    )
    return agg.select("store_id", F.lit(forecast_date).cast("date").alias("forecast_date"), "expected_downtime_hours",
                      "expected_business_polls", "days_used")


# --------------------------------------------------------------------------
# Next-hour temperature
# --------------------------------------------------------------------------

def temperature_nowcast(observations: DataFrame, window_hours: int = 6, min_readings: int = 3) -> DataFrame:
    """Each site's temperature one hour after its latest reading.

    A least-squares line is fitted to the site's valid readings of the last
    ``window_hours`` before its latest one (from five running sums), and
    extended one hour; with fewer than ``min_readings`` readings the latest
    value is carried forward.
    """
    r = current_readings(observations)
    last = r.groupBy("latitude", "longitude").agg(F.max("observed_at").alias("as_of"))
    recent = r.join(last, ["latitude", "longitude"]).where(
        F.col("observed_at") > F.col("as_of") - F.make_dt_interval(hours=F.lit(window_hours))
    )
    t = seconds_between("as_of", "observed_at") / 3600.0
    y = F.col("temperature")
    s = recent.groupBy("latitude", "longitude", "as_of").agg(
        F.count("*").alias("n"), F.sum(t).alias("st"), F.sum(y).alias("sy"), F.sum(t * t).alias("stt"), F.sum(t * y).alias("sty"),
        F.max(F.struct(F.col("observed_at"), y.alias("y"))).alias("_last"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when((F.col("n") >= min_readings) & (F.abs(denom) > 1e-9),
                   (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    prediction = F.coalesce(intercept + slope * 1.0, F.col("_last.y"))
    return s.select(
        "latitude", "longitude", "as_of",
        add_micros(F.col("as_of"), MICROS_PER_HOUR).alias("predicted_for"),
        prediction.alias("predicted_temperature"),
        F.coalesce(slope, F.lit(0.0)).alias("trend_per_hour"),
        F.col("n").alias("n_readings"),
    )
