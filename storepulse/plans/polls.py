"""Poll-level analytics that need no opening hours: totals, profiles, gaps, outages.

Per-store sequences (gaps between polls, outage runs, carried-forward status)
use the skew-splitting ordered scans of :mod:`storepulse.operators.ordered`,
so a store owning a large share of the polls is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from storepulse.functions.instants import MICROS_PER_HOUR, epoch_micros, floor_to_hour, from_epoch_micros, seconds_between
from storepulse.functions.timewindows import ceil_hour, parse_instant, ts_literal
from storepulse.session import shared_dir
from storepulse.operators.ordered import DEFAULT_ROWS_PER_SPLIT, carry_last, neighbors, spread

ACTIVE = "active"
INACTIVE = "inactive"


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def _keyed_distinct(store_status: DataFrame) -> DataFrame:
    return store_status.select("store_id", "status", "timestamp_utc").where(F.col("store_id").isNotNull()).distinct()


def store_status_totals(store_status: DataFrame) -> DataFrame:
    """All-time distinct polls per store, split into active, inactive and other."""
    return _keyed_distinct(store_status).groupBy("store_id").agg(
        F.count("*").alias("n_polls"),
        F.count_if(_is(ACTIVE)).alias("n_active"),
        F.count_if(_is(INACTIVE)).alias("n_inactive"),
        F.count_if(~F.coalesce(_is(ACTIVE) | _is(INACTIVE), F.lit(False))).alias("n_other"),
    )


def status_value_profile(store_status: DataFrame) -> DataFrame:
    """Every raw status text (null included) with its row count, store count and meaning."""
    counted = F.when(_is(ACTIVE), "up").when(_is(INACTIVE), "down").otherwise("neither")
    return store_status.groupBy("status").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("store_id").alias("n_stores"),
    ).select("status", "n_rows", "n_stores", counted.alias("counted_as"))


def conflicting_polls(store_status: DataFrame) -> DataFrame:
    """Store instants that carry two or more different statuses (null counts as one)."""
    g = (
        store_status.where(F.col("store_id").isNotNull())
        .groupBy("store_id", "timestamp_utc")
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
            F.max(F.col("status").isNull()).alias("has_null"),
        )
    )
    n_values = F.size("statuses") + F.when(F.col("has_null"), 1).otherwise(0)
    return g.where(n_values >= 2).select("store_id", "timestamp_utc", "n_rows", "statuses", "has_null")


def poll_freshness(
    store_status: DataFrame,
    as_of: datetime | str = "2023-01-26 00:00:00",
    stale_after_hours: float = 2.0,
) -> DataFrame:
    """Each store's last poll at or before ``as_of``, its status and whether it went quiet.

    The latest instant comes from a partial aggregate; the status at that
    instant from a join on (store_id, instant), which spreads a hot store
    over its instants instead of one task.
    """
    upto = store_status.where(F.col("store_id").isNotNull() & (F.col("timestamp_utc") <= ts_literal(as_of)))
    last = upto.groupBy("store_id").agg(F.max("timestamp_utc").alias("last_poll_utc"))
    at_last = upto.select("store_id", F.col("timestamp_utc").alias("last_poll_utc"), "status")
    status = at_last.join(last, ["store_id", "last_poll_utc"], "inner").groupBy("store_id", "last_poll_utc").agg(
        F.min("status").alias("last_status")
    )
    hours = seconds_between("last_poll_utc", ts_literal(as_of)) / 3600.0
    return status.select(
        "store_id",
        "last_poll_utc",
        "last_status",
        hours.alias("hours_since"),
        (hours > F.lit(float(stale_after_hours))).alias("stale"),
    )


def _instants(store_status: DataFrame) -> DataFrame:
    polls = store_status.where(F.col("store_id").isNotNull()).select("store_id", "timestamp_utc")
    return spread(polls, "store_id", "timestamp_utc").distinct()


def poll_gaps(store_status: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Every gap between consecutive distinct poll instants of a store, in seconds."""
    inst = _instants(store_status).withColumn("_us", epoch_micros("timestamp_utc"))
    nb = neighbors(inst, ["store_id"], ["timestamp_utc"], "_us", rows_per_split=rows_per_split)
    return nb.where(F.col("_prev").isNotNull()).select(
        "store_id",
        "timestamp_utc",
        seconds_between(F.col("_prev.timestamp_utc"), F.col("timestamp_utc")).alias("gap_s"),
    )


def poll_gap_stats(store_status: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Per store: instants, gaps, and the smallest, largest and mean gap in seconds."""
    inst = _instants(store_status).groupBy("store_id").agg(F.count("*").alias("n_instants"))
    gaps = poll_gaps(store_status, rows_per_split).groupBy("store_id").agg(
        F.min("gap_s").alias("min_gap_s"), F.max("gap_s").alias("max_gap_s"), F.avg("gap_s").alias("mean_gap_s")
    )
    n_gaps = F.col("n_instants") - 1
    return inst.join(gaps, "store_id", "left").select(
        "store_id", "n_instants", n_gaps.alias("n_gaps"), "min_gap_s", "max_gap_s", "mean_gap_s"
    )


def poll_schedule_drift(
    store_status: DataFrame,
    start: datetime | str = "2023-01-08 00:00:00",
    end: datetime | str = "2023-01-26 00:00:00",
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Per store, how its mean gap between polls changes from day to day, to find slowing pollers.

    Polls count when ``start <= t < end``, and a gap belongs to the UTC date of
    its later poll.  ``drift_s_per_day`` is the slope of the least-squares line
    through the daily means, null when only one day has gaps.
    """
    t = F.col("timestamp_utc")
    inside = store_status.where((t >= ts_literal(parse_instant(start))) & (t < ts_literal(parse_instant(end))))
    day = F.floor(epoch_micros("timestamp_utc") / (24 * MICROS_PER_HOUR)).cast("double")
    daily = poll_gaps(inside, rows_per_split).groupBy("store_id", day.alias("_day")).agg(
        F.count("*").alias("_n"), F.sum("gap_s").alias("_sum"), F.avg("gap_s").alias("_mean")
    )
    return daily.groupBy("store_id").agg(
        F.sum("_n").alias("n_gaps"),
        F.count("*").alias("n_days"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_gap_s"),
        F.when(F.count("*") > 1, F.regr_slope("_mean", "_day")).alias("drift_s_per_day"),
    )


def approx_poll_gap_quantiles(
    store_status: DataFrame, accuracy: int = 10_000, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Median, 90th and 99th percentile gap per store from a mergeable quantile sketch.

    ``percentile_approx`` returns observed values (never interpolated) with
    rank error at most ``n / accuracy``, and combines map-side.
    """
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return (
        poll_gaps(store_status, rows_per_split)
        .groupBy("store_id")
        .agg(F.count("*").alias("n_gaps"), q.alias("_q"))
        .select("store_id", "n_gaps", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"))
    )


def store_outages(store_status: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Every maximal run of consecutive inactive polls of a store.

    Elements are the distinct (instant, status) pairs with status exactly
    ``active`` or ``inactive``, ordered by instant then status.  A run starts
    at an inactive element whose predecessor is not inactive; every element
    of a run carries its start forward; the run is then one group.
    """
    known = store_status.where(F.col("store_id").isNotNull() & (_is(ACTIVE) | _is(INACTIVE)))
    elems = (
        spread(known.select("store_id", "timestamp_utc", "status"), "store_id", "timestamp_utc")
        .distinct()
        .withColumn("_us", epoch_micros("timestamp_utc"))
    )
    order = ["timestamp_utc", "status"]
    nb = neighbors(elems, ["store_id"], order, "_us", rows_per_split=rows_per_split, keep_split=True)
    inactive = _is(INACTIVE)
    starts = inactive & (F.col("_prev").isNull() | (F.col("_prev.status") != F.lit(INACTIVE)))
    ends = inactive & (F.col("_next").isNull() | (F.col("_next.status") != F.lit(INACTIVE)))
    marked = nb.withColumn("_start", F.when(starts, F.col("timestamp_utc"))).withColumn("_end", ends)
    carried = carry_last(
        marked, ["store_id"], order, ["_start"], "_us", rows_per_split=rows_per_split, prefix="run_"
    )
    return (
        carried.where(inactive)
        .groupBy("store_id", F.col("run__start").alias("start_utc"))
        .agg(
            F.max("timestamp_utc").alias("end_utc"),
            F.count("*").alias("n_polls"),
            F.max(F.when(F.col("_end"), F.col("_next.timestamp_utc"))).alias("recovered_utc"),
        )
    )


def concurrent_outages(
    store_status: DataFrame, start: datetime | str = "2023-01-08 00:00:00", end: datetime | str = "2023-01-26 00:00:00"
) -> DataFrame:
    """Per hour ``start <= h < end``: stores down at all, most down at one instant, and store-hours down.

    Outage starts and ends are changes of the number of stores down.  Changes at one
    instant are added up first, so an incident that hits all stores at once is one row.
    Each minute is scanned on its own, and running totals over the minutes of the range
    link them, so no task holds more than one minute's instants or one row per minute.
    """
    t0, t1 = ceil_hour(start), parse_instant(end)
    low, high = (int((t - datetime(1970, 1, 1)).total_seconds()) * 1_000_000 for t in (t0, t1))
    runs = store_outages(store_status).select(
        "store_id", epoch_micros("start_utc").alias("begin"), F.coalesce(epoch_micros("recovered_utc"), F.lit(high)).alias("over")
    )
    runs = runs.where((F.col("begin") < high) & (F.col("over") > low))
    runs = runs.select("store_id", F.greatest("begin", F.lit(low)).alias("begin"), F.least("over", F.lit(high)).alias("over"))
    # The outages feed two branches below.
    shared_dir(store_status.sparkSession)
    runs = runs.checkpoint()

    def hour(column: str) -> Column:
        return F.floor(F.col(column) / MICROS_PER_HOUR) * MICROS_PER_HOUR

    grid = store_status.sparkSession.range(low, high, MICROS_PER_HOUR, 1).select(F.col("id").alias("at"), F.lit(0).alias("change"))
    changes = (
        runs.select(F.col("begin").alias("at"), F.lit(1).alias("change"))
        .unionByName(runs.where(F.col("over") < high).select(F.col("over").alias("at"), F.lit(-1).alias("change")))
        .unionByName(grid)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", hour("at"))
        .withColumn("minute", F.floor(F.col("at") / (MICROS_PER_HOUR // 60)))
    )
    running = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    minutes = changes.withColumn("level", running).groupBy("hour", "minute").agg(
        F.sum("change").alias("change"),
        F.max("level").alias("top"),
        F.sum(F.col("change") * (F.col("hour") + MICROS_PER_HOUR - F.col("at"))).alias("micros"),
        F.sum(F.when(F.col("at") == F.col("hour"), F.col("change")).otherwise(0)).alias("on_hour"),
    )
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    hours = minutes.groupBy("hour").agg(
        F.min_by("before", "minute").alias("before"),
        F.max(F.col("before") + F.col("top")).alias("peak_down"),
        F.sum("micros").alias("micros"),
        F.sum("on_hour").alias("on_hour"),
    )
    # Stores that go down within an hour at whose start they were up.
    went_down = runs.where(F.col("begin") > hour("begin")).select("store_id", hour("begin").alias("hour"), F.lit(False).alias("was_down"))
    was_down = runs.where((F.col("begin") <= hour("over")) & (hour("over") < F.col("over"))).select(
        "store_id", hour("over").alias("hour"), F.lit(True).alias("was_down")
    )
    fresh = went_down.unionByName(was_down).groupBy("store_id", "hour").agg(F.max("was_down").alias("was_down"))
    fresh = fresh.where(~F.col("was_down")).groupBy("hour").agg(F.count("*").alias("fresh"))
    return hours.join(fresh, "hour", "left").select(
        from_epoch_micros("hour").alias("hour_start"),
        (F.col("before") + F.col("on_hour") + F.coalesce("fresh", F.lit(0))).alias("stores_down"),
        "peak_down",
        (F.col("before") + F.col("micros") / MICROS_PER_HOUR).alias("down_hours"),
    )


def hourly_status_grid(
    store_status: DataFrame,
    start: datetime | str = "2023-01-08 00:00:00",
    end: datetime | str = "2023-01-26 00:00:00",
) -> DataFrame:
    """Each store's last known status carried onto an hourly grid ``start <= h < end``.

    Polls are first reduced to one row per store and hour (count and latest
    poll, ``active`` winning a tie at one instant); everything before
    ``start`` collapses into a single hour just before it.  The carry-forward
    then runs over the grid, whose size per store is fixed by the time span.
    """
    t0 = ceil_hour(start)
    t1 = parse_instant(end)
    before = ts_literal(t0) - F.expr("INTERVAL 1 HOUR")
    polls = (
        store_status.where(
            F.col("store_id").isNotNull() & (_is(ACTIVE) | _is(INACTIVE)) & (F.col("timestamp_utc") < ts_literal(t1))
        )
        .select("store_id", "status", "timestamp_utc")
        .distinct()
    )
    rank = F.when(_is(ACTIVE), 1).otherwise(0)
    hourly = polls.groupBy(
        "store_id", F.greatest(floor_to_hour("timestamp_utc"), before).alias("hour_start")
    ).agg(
        F.count("*").alias("n"),
        F.max(F.struct(F.col("timestamp_utc").alias("ts"), rank.alias("r"), F.col("status").alias("s"))).alias("_last"),
    )
    last_hour = ts_literal(t1) - F.expr("INTERVAL 1 MICROSECOND")
    grid = (
        hourly.select("store_id")
        .distinct()
        .select("store_id", F.explode(F.sequence(before, floor_to_hour(last_hour), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    )
    dense = grid.join(hourly, ["store_id", "hour_start"], "left")
    w = Window.partitionBy("store_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    carried = dense.withColumn("_carried", F.last("_last", ignorenulls=True).over(w))
    in_hour = F.col("hour_start") >= ts_literal(t0)
    return carried.where(in_hour).select(
        "store_id",
        "hour_start",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_polls"),
        F.col("_carried.s").alias("last_status"),
        F.col("_carried.ts").alias("last_poll_utc"),
    )


def downtime_outlier_stores(store_status: DataFrame, min_polls: int = 20, z_threshold: float = 3.0) -> DataFrame:
    """Stores whose inactive share is more than ``z_threshold`` deviations above the mean.

    The population mean and standard deviation form a single-row table that
    is broadcast to the per-store rows.
    """
    per_store = (
        _keyed_distinct(store_status)
        .groupBy("store_id")
        .agg(F.count_if(_is(ACTIVE) | _is(INACTIVE)).alias("n_polls"), F.count_if(_is(INACTIVE)).alias("_down"))
        .where(F.col("n_polls") >= min_polls)
        .withColumn("down_ratio", F.col("_down") / F.col("n_polls"))
        .withColumn("_k", F.lit(0))
    )
    stats = per_store.groupBy("_k").agg(F.avg("down_ratio").alias("_mean"), F.stddev_pop("down_ratio").alias("_sd"))
    z = (F.col("down_ratio") - F.col("_mean")) / F.col("_sd")
    return (
        per_store.join(F.broadcast(stats), "_k")
        .where(F.col("_sd") > 0)
        .select("store_id", "n_polls", "down_ratio", z.alias("z"))
        .where(F.col("z") > z_threshold)
    )


def approx_distinct_stores_by_zone(store_status: DataFrame, store_timezone: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct polling stores per stored zone text (null for stores with no zone row).

    Polls are first reduced to their distinct store ids (map-side), so the
    join and the sketch work on the store dimension, not the poll facts.
    """
    stores = store_status.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    zones = store_timezone.select("store_id", "timezone_str").distinct()
    return (
        stores.join(zones, "store_id", "left")
        .groupBy("timezone_str")
        .agg(F.approx_count_distinct("store_id", rsd).cast("double").alias("est_stores"))
    )


def stores_missing_dimensions(store_status: DataFrame, store_timezone: DataFrame, menu_hours: DataFrame) -> DataFrame:
    """Polled stores the report cannot place: no zone row, only null zones, an invalid zone, no hours."""
    from storepulse.functions.zones import is_valid_zone

    polls = _keyed_distinct(store_status).groupBy("store_id").agg(F.count("*").alias("n_polls"))
    zones = (
        store_timezone.select("store_id", "timezone_str")
        .distinct()
        .withColumn("_bad", F.col("timezone_str").isNotNull() & ~is_valid_zone("timezone_str"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("_rows"),
            F.count("timezone_str").alias("_named"),
            F.max("_bad").alias("_invalid"),
        )
    )
    hours = menu_hours.select("store_id").distinct().withColumn("_has_hours", F.lit(True))
    j = polls.join(zones, "store_id", "left").join(hours, "store_id", "left")
    out = j.select(
        "store_id",
        "n_polls",
        F.col("_rows").isNull().alias("no_zone_row"),
        (F.col("_rows").isNotNull() & (F.col("_named") == 0)).alias("null_zone_only"),
        F.coalesce(F.col("_invalid"), F.lit(False)).alias("invalid_zone"),
        F.col("_has_hours").isNull().alias("no_hours"),
    )
    return out.where(F.col("no_zone_row") | F.col("null_zone_only") | F.col("invalid_zone") | F.col("no_hours"))


def effective_store_zones(store_status: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """Each known store's resolved zone, with the reason when it cannot be resolved."""
    from storepulse.functions.zones import DEFAULT_ZONE, is_valid_zone

    ids = (
        store_status.select("store_id")
        .where(F.col("store_id").isNotNull())
        .distinct()
        .unionByName(store_timezone.select("store_id").where(F.col("store_id").isNotNull()))
        .distinct()
    )
    rows = store_timezone.select("store_id", "timezone_str").distinct().withColumn(
        "_valid", is_valid_zone("timezone_str")
    )
    z = rows.groupBy("store_id").agg(
        F.count("*").alias("n_zone_rows"),
        F.sort_array(F.collect_set("timezone_str")).alias("zones"),
        F.sort_array(F.collect_set(F.when(F.col("timezone_str").isNotNull() & ~F.col("_valid"), F.col("timezone_str")))).alias(
            "invalid_zones"
        ),
        F.sort_array(F.collect_set(F.when(F.col("_valid"), F.col("timezone_str")))).alias("_valid_zones"),
    )
    j = ids.join(z, "store_id", "left")
    n_valid = F.coalesce(F.size("_valid_zones"), F.lit(0))
    n_invalid = F.coalesce(F.size("invalid_zones"), F.lit(0))
    no_named = F.coalesce(F.size("zones"), F.lit(0)) == 0
    state = (
        F.when(n_invalid > 0, "invalid")
        .when(no_named, "defaulted")
        .when(n_valid >= 2, "ambiguous")
        .otherwise("ok")
    )
    effective = F.when(n_invalid > 0, F.lit(None)).when(no_named, F.lit(DEFAULT_ZONE)).when(
        n_valid == 1, F.col("_valid_zones")[0]
    )
    return j.select(
        "store_id",
        F.coalesce(F.col("n_zone_rows"), F.lit(0)).cast("long").alias("n_zone_rows"),
        F.coalesce(F.col("zones"), F.array().cast("array<string>")).alias("zones"),
        F.coalesce(F.col("invalid_zones"), F.array().cast("array<string>")).alias("invalid_zones"),
        effective.alias("effective_zone"),
        state.alias("state"),
    )


def overlapping_hours(menu_hours: DataFrame) -> DataFrame:
    """Pairs of distinct intervals of one store and weekday sharing at least one second.

    Intervals are joined on (store_id, day) with the overlap as residual
    condition; a store has a handful of intervals per weekday, so the groups
    the join pairs up are small.
    """
    from storepulse.plans.uptime import menu_hours_seconds

    iv = (
        menu_hours_seconds(menu_hours)
        .where(F.col("valid") & (F.col("end_seconds") >= F.col("start_seconds")) & F.col("store_id").isNotNull())
        .select("store_id", "day", "start_seconds", "end_seconds")
        .distinct()
    )
    a = iv.select("store_id", "day", F.col("start_seconds").alias("start_a"), F.col("end_seconds").alias("end_a"))
    b = iv.select("store_id", "day", F.col("start_seconds").alias("start_b"), F.col("end_seconds").alias("end_b"))
    first = (F.col("start_a") < F.col("start_b")) | ((F.col("start_a") == F.col("start_b")) & (F.col("end_a") < F.col("end_b")))
    overlap = (F.col("start_a") <= F.col("end_b")) & (F.col("start_b") <= F.col("end_a"))
    return a.join(b, ["store_id", "day"]).where(first & overlap).select(
        "store_id", "day", "start_a", "end_a", "start_b", "end_b"
    )

