"""Business-hours uptime and downtime of stores.

A poll is matched with the opening intervals of its store: the poll is turned
into the store's wall-clock time, and a *match* is a (poll, zone row, hours
row) triple with the same store, the local weekday equal to the hours row's
``day`` (Monday 0), and ``start <= local hour (minutes dropped) <= end``.
Uptime counts matches whose status is exactly ``active``, downtime those
exactly ``inactive``.

Two profiles exist.  ``intended`` reads the end bound from its own column and
gives stores with no zone row, or a null zone, the default zone.  ``literal``
keeps the report's historical behaviour for comparison: every interval ends
where it starts, stores with no zone row are dropped, and a null zone means
UTC.

All windows of a report are computed in one pass: the polls are scanned once
with the OR of the window ranges pushed to the scan, matched once, and reduced
by one conditional aggregate per store.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from storepulse.functions.instants import MICROS_PER_HOUR, epoch_micros, from_epoch_micros
from storepulse.functions.timeofday import hour_floor_seconds, seconds_since_midnight
from storepulse.functions.timewindows import (
    TimeWindow,
    any_window,
    ceil_hour,
    date_window,
    fixed_windows,
    parse_instant,
    report_id,
    rolling_windows,
    ts_literal,
)
from storepulse.functions.zones import DEFAULT_ZONE, is_valid_zone, to_local, weekday_monday0
from storepulse.session import shared_dir

INTENDED = "intended"
LITERAL = "literal"

REPORT_COLUMNS = [
    "store_id",
    "uptime_last_week_in_hours",
    "downtime_last_week_in_hours",
    "uptime_last_day_in_hours",
    "downtime_last_day_in_hours",
    "uptime_last_hour_in_minutes",
    "downtime_last_hour_in_minutes",
]

# Header of the report's CSV download, in column order.
REPORT_CSV_HEADER = [
    "store_id",
    "uptime_last_week(in hours)",
    "downtime_last_week(in hours)",
    "uptime_last_day(in hours)",
    "downtime_last_day(in hours)",
    "uptime_last_hour(in minutes)",
    "downtime_last_hour(in minutes)",
]

ACTIVE = "active"
INACTIVE = "inactive"


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------

def distinct_polls(store_status: DataFrame, where: Column | None = None) -> DataFrame:
    """Distinct polls with a store id, optionally restricted by a timestamp predicate.

    The predicate is applied before the distinct so that it reaches the scan.
    """
    polls = store_status.select("store_id", "status", "timestamp_utc").where(F.col("store_id").isNotNull())
    if where is not None:
        polls = polls.where(where)
    return polls.distinct()


def zone_rows(store_timezone: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Distinct zone rows with the zone each one localises with and whether it is valid.

    Columns: store_id, timezone_str (as stored), zone (effective), zone_valid.
    Validity is decided here, on the dimension, so the fact table never pays
    for the zone lookup.  A null row counts like any other and stands for the
    default zone, also when the store has a named zone besides.
    """
    fallback = DEFAULT_ZONE if profile == INTENDED else "UTC"
    zones = store_timezone.select("store_id", "timezone_str").where(F.col("store_id").isNotNull()).distinct()
    zone = F.coalesce(F.col("timezone_str"), F.lit(fallback))
    return zones.withColumn("zone", zone).withColumn("zone_valid", is_valid_zone(zone))


def menu_hours_seconds(menu_hours: DataFrame) -> DataFrame:
    """Distinct opening-hour rows with bounds parsed into seconds since midnight.

    A bound parses when it reads ``H:MM:SS`` or ``HH:MM:SS`` (hour 0-23), with
    nothing trimmed.  ``valid`` needs both bounds; ``overnight`` and ``empty``
    flag intervals whose end is before, or equal to, their start.
    """
    rows = menu_hours.select("store_id", "day", "start_time_local", "end_time_local").distinct()
    start = seconds_since_midnight("start_time_local")
    end = seconds_since_midnight("end_time_local")
    both = start.isNotNull() & end.isNotNull()
    return rows.select(
        "store_id",
        "day",
        "start_time_local",
        "end_time_local",
        start.alias("start_seconds"),
        end.alias("end_seconds"),
        both.alias("valid"),
        (both & (end < start)).alias("overnight"),
        (both & (end == start)).alias("empty"),
    )


# --------------------------------------------------------------------------
# Localisation and matching
# --------------------------------------------------------------------------

def localize_polls(polls: DataFrame, zones: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Pair each distinct poll with each distinct zone row of its store, in local time.

    ``intended`` keeps stores with no zone row (default zone); ``literal``
    drops them.  Rows whose zone is not a valid IANA region are removed; a
    store whose only zone is invalid is not given the default.

    Columns: store_id, status, timestamp_utc, timezone_str (effective zone),
    zone_defaulted, local_time, local_weekday, local_hour_seconds.
    """
    how = "left" if profile == INTENDED else "inner"
    joined = polls.join(zones, "store_id", how)
    fallback = DEFAULT_ZONE if profile == INTENDED else "UTC"
    zone = F.coalesce(F.col("zone"), F.lit(fallback))
    valid = F.coalesce(F.col("zone_valid"), F.lit(True))
    local = to_local("timestamp_utc", zone)
    return (
        joined.where(valid)
        .select(
            "store_id",
            "status",
            "timestamp_utc",
            zone.alias("timezone_str"),
            F.col("timezone_str").isNull().alias("zone_defaulted"),
            local.alias("local_time"),
        )
        .withColumn("local_weekday", weekday_monday0("local_time"))
        .withColumn("local_hour_seconds", hour_floor_seconds("local_time"))
    )


def open_intervals(menu_hours: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Distinct hours rows usable for matching, as (store_id, day, start_seconds, end_seconds).

    Under ``literal`` every interval ends where it starts.
    """
    h = menu_hours_seconds(menu_hours).where(F.col("store_id").isNotNull())
    if profile == LITERAL:
        h = h.where(F.col("start_seconds").isNotNull()).withColumn("end_seconds", F.col("start_seconds"))
    else:
        h = h.where(F.col("valid"))
    return h.select("store_id", "day", "start_seconds", "end_seconds", "start_time_local", "end_time_local")


def match_hours(localized: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join localised polls to the intervals of their store and local weekday.

    An equi-join on (store_id, day) with the hour range as residual condition.
    A poll that fits two intervals gives two rows.
    """
    polls = localized.withColumnRenamed("local_weekday", "day")
    return polls.join(intervals, ["store_id", "day"], "inner").where(
        (F.col("local_hour_seconds") >= F.col("start_seconds"))
        & (F.col("local_hour_seconds") <= F.col("end_seconds"))
    )


def matches(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    profile: str = INTENDED,
    where: Column | None = None,
) -> DataFrame:
    """Every (poll, zone row, hours row) match, optionally for polls satisfying ``where``."""
    polls = distinct_polls(store_status, where)
    local = localize_polls(polls, zone_rows(store_timezone, profile), profile)
    return match_hours(local, open_intervals(menu_hours, profile))


def business_hour_matches(store_status: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """The detailed fact table behind the report: one row per match, over all polls."""
    m = matches(store_status, menu_hours, store_timezone)
    return m.select(
        "store_id",
        "timestamp_utc",
        "status",
        "timezone_str",
        "local_time",
        "day",
        "start_seconds",
        "end_seconds",
    )


def local_poll_times(store_status: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """Every distinct poll in its store's wall-clock time, once per distinct valid zone row.

    A null zone row and a missing one mean the default zone; ``zone_defaulted``
    tells those rows from a zone row that names it.
    """
    local = localize_polls(distinct_polls(store_status), zone_rows(store_timezone))
    return local.select(
        "store_id",
        "timestamp_utc",
        "status",
        "timezone_str",
        "zone_defaulted",
        "local_time",
        "local_weekday",
        "local_hour_seconds",
    )


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def window_counts(matched: DataFrame, windows: list[TimeWindow], keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Per key (a store) and window: active, inactive and total matches, in one aggregate."""
    aggs = []
    for w in windows:
        inside = w.contains("timestamp_utc")
        aggs += [
            F.count_if(inside & _is(ACTIVE)).alias(f"up_{w.name}"),
            F.count_if(inside & _is(INACTIVE)).alias(f"down_{w.name}"),
            F.count_if(inside).alias(f"n_{w.name}"),
        ]
    return matched.groupBy(*keys).agg(*aggs)


def _report_from_counts(counts: DataFrame, names: tuple[str, str, str] = ("week", "day", "hour")) -> DataFrame:
    week, day, hour = names
    present = (F.col(f"n_{week}") > 0) & (F.col(f"n_{day}") > 0) & (F.col(f"n_{hour}") > 0)
    return counts.where(present).select(
        "store_id",
        F.col(f"up_{week}").alias("uptime_last_week_in_hours"),
        F.col(f"down_{week}").alias("downtime_last_week_in_hours"),
        F.col(f"up_{day}").alias("uptime_last_day_in_hours"),
        F.col(f"down_{day}").alias("downtime_last_day_in_hours"),
        (F.col(f"up_{hour}") * 60).alias("uptime_last_hour_in_minutes"),
        (F.col(f"down_{hour}") * 60).alias("downtime_last_hour_in_minutes"),
    )


def uptime_report(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    windows: list[TimeWindow] | None = None,
    profile: str = INTENDED,
) -> DataFrame:
    """The seven-column report: per store, week and day in hours and the last hour in minutes.

    ``windows`` are (week, day, hour), by default the fixed demonstration
    windows.  Only stores with at least one match in every window appear,
    ordered by store_id.
    """
    windows = windows or fixed_windows()
    m = matches(store_status, menu_hours, store_timezone, profile, where=any_window(windows, "timestamp_utc"))
    counts = window_counts(m, windows)
    return _report_from_counts(counts).orderBy("store_id")


def uptime_report_literal(store_status: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """The report under the ``literal`` profile (see module docstring)."""
    return uptime_report(store_status, menu_hours, store_timezone, profile=LITERAL)


def uptime_report_rolling(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    as_of: datetime | str = "2023-01-25 07:20:00",
) -> DataFrame:
    """The report over rolling windows ending at ``as_of`` (UTC) floored to the hour."""
    return uptime_report(store_status, menu_hours, store_timezone, windows=rolling_windows(as_of))


def invalid_zone_stores(store_timezone: DataFrame) -> DataFrame:
    """Side output of the report: stores with a zone text that is no IANA region id."""
    z = zone_rows(store_timezone)
    return (
        z.where(F.col("timezone_str").isNotNull() & ~F.col("zone_valid"))
        .select("store_id", "timezone_str")
        .orderBy("store_id", "timezone_str")
    )


def uptime_report_outputs(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    windows: list[TimeWindow] | None = None,
    profile: str = INTENDED,
) -> tuple[DataFrame, DataFrame]:
    """The report and its side output: stores whose zone text is no IANA region id.

    Those stores' polls never match under that zone, so the side output says
    why they may be missing from the report.
    """
    return uptime_report(store_status, menu_hours, store_timezone, windows, profile), invalid_zone_stores(store_timezone)


def zone_change_impact(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    windows: list[TimeWindow] | None = None,
) -> DataFrame:
    """The report's figures of stores with several valid zones, as if each were the only one.

    A null zone reads as the default one and invalid names are ignored.  A window
    without matches counts 0; ``in_report`` tells whether the report would list
    the store under that zone.
    """
    windows = windows or fixed_windows()
    zones = zone_rows(store_timezone).where("zone_valid").select("store_id", "zone").distinct()
    several = zones.groupBy("store_id").count().where("count > 1").select("store_id")
    zones = zones.join(several, "store_id", "left_semi")
    polls = distinct_polls(store_status, any_window(windows, "timestamp_utc")).join(several, "store_id", "left_semi")
    rows = zones.select("store_id", F.col("zone").alias("timezone_str"), "zone", F.lit(True).alias("zone_valid"))
    matched = match_hours(localize_polls(polls, rows), open_intervals(menu_hours))
    keys = ("store_id", "timezone_str")
    counts = zones.withColumnRenamed("zone", "timezone_str").join(window_counts(matched, windows, keys), list(keys), "left").na.fill(0)
    week, day, hour = (w.name for w in windows)
    return counts.select(
        *keys,
        F.col(f"up_{week}").alias("uptime_last_week_in_hours"),
        F.col(f"down_{week}").alias("downtime_last_week_in_hours"),
        F.col(f"up_{day}").alias("uptime_last_day_in_hours"),
        F.col(f"down_{day}").alias("downtime_last_day_in_hours"),
        (F.col(f"up_{hour}") * 60).alias("uptime_last_hour_in_minutes"),
        (F.col(f"down_{hour}") * 60).alias("downtime_last_hour_in_minutes"),
        ((F.col(f"n_{week}") > 0) & (F.col(f"n_{day}") > 0) & (F.col(f"n_{hour}") > 0)).alias("in_report"),
    )


def period_uptime(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    windows: list[TimeWindow] | None = None,
) -> DataFrame:
    """Per window and store with a match in that window: uptime and downtime.

    The hour window is in minutes (counts times 60), the others in polls read
    as hours.  A store need not appear in every window.
    """
    windows = windows or fixed_windows()
    m = matches(store_status, menu_hours, store_timezone, where=any_window(windows, "timestamp_utc"))
    counts = window_counts(m, windows)
    per_window = F.array(*[
        F.struct(
            F.lit(w.name).alias("period"),
            (F.col(f"up_{w.name}") * (60 if w.name == "hour" else 1)).alias("uptime"),
            (F.col(f"down_{w.name}") * (60 if w.name == "hour" else 1)).alias("downtime"),
            F.col(f"n_{w.name}").alias("n"),
        )
        for w in windows
    ])
    return (
        counts.select("store_id", F.inline(per_window))
        .where(F.col("n") > 0)
        .select("period", "store_id", "uptime", "downtime")
    )


def join_periods(period_rows: DataFrame) -> DataFrame:
    """The report from per-window rows, by inner joins of the three windows on store_id.

    This is the three-query form of the report; :func:`uptime_report` gets
    the same rows from one aggregate.  A store missing from any window drops
    out, and rows come ordered by store_id.
    """
    def one(name: str, up: str, down: str) -> DataFrame:
        return period_rows.where(F.col("period") == name).select(
            "store_id", F.col("uptime").alias(up), F.col("downtime").alias(down)
        )

    week = one("week", "uptime_last_week_in_hours", "downtime_last_week_in_hours")
    day = one("day", "uptime_last_day_in_hours", "downtime_last_day_in_hours")
    hour = one("hour", "uptime_last_hour_in_minutes", "downtime_last_hour_in_minutes")
    return week.join(day, "store_id").join(hour, "store_id").select(*REPORT_COLUMNS).orderBy("store_id")


def daily_uptime_history(
    store_status: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame, dates: list[str] | None = None
) -> DataFrame:
    """Per store and UTC date of the poll: business-hours uptime, downtime and matches.

    ``dates`` (``YYYY-MM-DD``) limits the work to those days, as day ranges
    pushed to the scan, for rerunning single dates.
    """
    where = None
    for d in dates or []:
        one = date_window("d", d, d).contains("timestamp_utc")
        where = one if where is None else where | one
    m = matches(store_status, menu_hours, store_timezone, where=where)
    return m.groupBy("store_id", F.col("timestamp_utc").cast("date").alias("date_utc")).agg(
        F.count_if(_is(ACTIVE)).alias("uptime_hours"),
        F.count_if(_is(INACTIVE)).alias("downtime_hours"),
        F.count("*").alias("n_matches"),
    )


def zone_uptime_summary(store_status: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """Fixed-week uptime and downtime rolled up by the zone used, plus a total row (zone null)."""
    week = fixed_windows()[0]
    m = matches(store_status, menu_hours, store_timezone, where=week.contains("timestamp_utc"))
    return m.rollup("timezone_str").agg(
        F.countDistinct("store_id").alias("n_stores"),
        F.count_if(_is(ACTIVE)).alias("uptime"),
        F.count_if(_is(INACTIVE)).alias("downtime"),
    )


def weekday_hour_profile(store_status: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """Availability heat map: polls and statuses per store, local weekday and local hour.

    A poll counts once per distinct zone, so a null zone row adds nothing beside one that names the default.
    """
    zones = zone_rows(store_timezone).withColumn("timezone_str", F.col("zone")).distinct()
    local = localize_polls(distinct_polls(store_status), zones)
    return local.groupBy(
        "store_id",
        F.col("local_weekday").alias("local_weekday"),
        (F.col("local_hour_seconds") / 3600).cast("int").alias("local_hour"),
    ).agg(
        F.count("*").alias("n_polls"),
        F.count_if(_is(ACTIVE)).alias("n_active"),
        F.count_if(_is(INACTIVE)).alias("n_inactive"),
    )


# --------------------------------------------------------------------------
# Backfill of the rolling report at every hour
# --------------------------------------------------------------------------

def hour_label(hour: Column) -> Column:
    """The report label of a zoneless hour, written ``yyyyMMdd-HH0000``.

    It is cut from the timestamp's text: ``date_format`` would read the value in the
    session time zone, where some hours do not exist.
    """
    text = hour.cast("string")
    return F.concat(F.replace(F.substring(text, 1, 10), F.lit("-"), F.lit("")), F.lit("-"), F.substring(text, 12, 2), F.lit("0000"))


def hourly_report_backfill(
    store_status: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    start: datetime | str = "2023-01-09 00:00:00",
    end: datetime | str = "2023-01-26 00:00:00",
) -> DataFrame:
    """The rolling report as it read at every hour ``start <= as_of < end``, tagged by report_id.

    Running the report once per hour would scan the polls hundreds of times.
    Instead the matches are reduced once to an hourly cube per store: all
    matches of each UTC hour, and those exactly on the hour, since window
    ends are inclusive.  Every window of an as_of is then a fixed range of
    hours before it, summed with range frames over the cube.

    A store can only appear at an as_of whose hour window holds a match, so
    the only as_ofs evaluated are each matched hour plus one, and matched
    hours with polls exactly on the hour.  Both the cube and these
    candidates are bounded by the hours in range per store, not by the
    number of polls, so a hot store costs no more than any other.
    """
    t0 = ceil_hour(start)
    t1 = parse_instant(end)
    if t1 <= t0:
        raise ValueError("end must be after start")
    # The earliest window any as_of reads starts 13 days before it.
    lo = t0 - timedelta(days=14)

    m = matches(
        store_status,
        menu_hours,
        store_timezone,
        where=(F.col("timestamp_utc") >= ts_literal(lo)) & (F.col("timestamp_utc") < ts_literal(t1)),
    )
    hour_index = F.floor(epoch_micros("timestamp_utc") / MICROS_PER_HOUR).cast("long")
    on_hour = (epoch_micros("timestamp_utc") % MICROS_PER_HOUR) == 0
    metrics = ("up", "down", "n")
    cube = m.groupBy("store_id", hour_index.alias("hi")).agg(
        F.count_if(_is(ACTIVE)).alias("up"),
        F.count_if(_is(INACTIVE)).alias("down"),
        F.count("*").alias("n"),
        F.count_if(on_hour & _is(ACTIVE)).alias("up_on"),
        F.count_if(on_hour & _is(INACTIVE)).alias("down_on"),
        F.count_if(on_hour).alias("n_on"),
    )
    # The cube feeds several branches below; stored, it is computed from one scan of the polls.
    shared_dir(store_status.sparkSession)
    cube = cube.checkpoint()
    first_hi = int((t0 - datetime(1970, 1, 1)).total_seconds() // 3600)
    last_hi = int(((t1 - datetime(1970, 1, 1)).total_seconds() - 1) // 3600)
    candidates = (
        cube.select("store_id", (F.col("hi") + 1).alias("hi"))
        .unionByName(cube.where(F.col("n_on") > 0).select("store_id", "hi"))
        .distinct()
        .where(F.col("hi").between(first_hi, last_hi))
    )
    # A week window always ends on the Sunday before the week of as_of, at
    # as_of's hour; its sums are computed once at that hour and joined back.
    weekday = F.weekday(from_epoch_micros(F.col("hi") * MICROS_PER_HOUR))
    week_ends = candidates.select("store_id", (F.col("hi") - (weekday + 1) * 24).alias("hi")).distinct()
    zeros = [F.lit(0).cast("long").alias(c) for c in ("up", "down", "n", "up_on", "down_on", "n_on")]
    rows = (
        cube.withColumn("_kind", F.lit(0))
        .unionByName(candidates.select("store_id", "hi", *zeros, F.lit(1).alias("_kind")))
        .unionByName(week_ends.select("store_id", "hi", *zeros, F.lit(2).alias("_kind")))
    )
    per_store = Window.partitionBy("store_id").orderBy("hi")

    def total(col: str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(col).over(per_store.rangeBetween(first, last)), F.lit(0))

    sums = []
    for c in metrics:
        on_now = total(f"{c}_on", 0, 0)
        sums += [
            (total(c, -1, -1) + on_now).alias(f"{c}_hour"),
            (total(c, -24, -1) + on_now).alias(f"{c}_day"),
            (total(c, -144, -1) + on_now).alias(f"{c}_week"),
        ]
    summed = rows.select("store_id", "hi", "_kind", *sums).where(F.col("_kind") > 0)
    at = summed.where(F.col("_kind") == 1).select(
        "store_id", "hi", *[F.col(f"{c}_{p}") for c in metrics for p in ("hour", "day")],
        (F.col("hi") - (weekday + 1) * 24).alias("_week_end"),
    )
    weeks = summed.where(F.col("_kind") == 2).select(
        "store_id", F.col("hi").alias("_week_end"), *[F.col(f"{c}_week") for c in metrics]
    )
    counts = at.join(weeks, ["store_id", "_week_end"], "left").na.fill(0, [f"{c}_week" for c in metrics])
    present = (F.col("n_week") > 0) & (F.col("n_day") > 0) & (F.col("n_hour") > 0)
    return counts.where(present).select(
        hour_label(from_epoch_micros(F.col("hi") * MICROS_PER_HOUR)).alias("report_id"),
        "store_id",
        F.col("up_week").alias("uptime_last_week_in_hours"),
        F.col("down_week").alias("downtime_last_week_in_hours"),
        F.col("up_day").alias("uptime_last_day_in_hours"),
        F.col("down_day").alias("downtime_last_day_in_hours"),
        (F.col("up_hour") * 60).alias("uptime_last_hour_in_minutes"),
        (F.col("down_hour") * 60).alias("downtime_last_hour_in_minutes"),
    )


def tag_report(report: DataFrame, as_of: datetime | str) -> DataFrame:
    """Add the report_id column of ``as_of`` in front of a report."""
    return report.select(F.lit(report_id(as_of)).alias("report_id"), *REPORT_COLUMNS)
