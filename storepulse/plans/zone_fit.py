"""Time zones for stores that have no usable one, judged by when their polls find them open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.instants import epoch_micros
from storepulse.functions.zones import DEFAULT_ZONE, is_valid_zone, to_local
from storepulse.plans.models import DAY, WEEK
from storepulse.plans.outages import weekly_spans
from storepulse.plans.polls import effective_store_zones
from storepulse.plans.uptime import ACTIVE, INACTIVE, distinct_polls


def candidate_zones(store_timezone: DataFrame) -> list[str]:
    """The default zone, then every valid stored zone by how many stores have it, then by name.

    The time-zone database bounds the list at a few hundred names.
    """
    named = store_timezone.where(F.col("timezone_str").isNotNull()).groupBy("timezone_str").agg(F.count_distinct("store_id").alias("n"))
    found = named.where(is_valid_zone("timezone_str") & (F.col("timezone_str") != DEFAULT_ZONE)).collect()
    return [DEFAULT_ZONE] + [r.timezone_str for r in sorted(found, key=lambda r: (-r.n, r.timezone_str))]


def store_zone_suggestions(store_status: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame) -> DataFrame:
    """For stores whose zone is missing or invalid, the zone in which most of their polls make sense.

    A poll fits a zone when it is active while the store is open there, or inactive while
    it is closed.  Equal zones are decided by the order of :func:`candidate_zones`.  Stores
    without readable opening hours or without an active or inactive poll have no row.

    Each poll is tried in every zone within its task, and only counts per store and zone
    are shuffled.
    """
    zones = F.array(*[F.lit(z) for z in candidate_zones(store_timezone)])
    unplaced = effective_store_zones(store_status, store_timezone).where(F.col("state").isin("defaulted", "invalid"))
    stores = weekly_spans(menu_hours).join(unplaced.select("store_id"), "store_id")
    polls = distinct_polls(store_status, F.col("status").isin(ACTIVE, INACTIVE)).join(stores, "store_id")
    tried = polls.select("store_id", "status", "timestamp_utc", "spans", F.posexplode(zones).alias("place", "zone"))
    # Microseconds since Monday 00:00; 1970-01-01 was a Thursday.
    local = F.pmod(epoch_micros(to_local("timestamp_utc", "zone")) + F.lit(3 * DAY), F.lit(WEEK))
    tried = tried.select("store_id", "status", "spans", "place", "zone", local.alias("local"))
    is_open = F.exists("spans", lambda x: (x["s"] <= F.col("local")) & (F.col("local") < x["e"]))
    fits = tried.groupBy("store_id", "place", "zone").agg(
        F.count("*").alias("n_polls"), F.count_if(is_open == (F.col("status") == ACTIVE)).alias("n_fit")
    )
    return fits.groupBy("store_id").agg(
        F.max_by("zone", F.struct("n_fit", -F.col("place"))).alias("suggested_zone"),
        F.max("n_polls").alias("n_polls"),
        F.max("n_fit").alias("n_fit"),
        F.max(F.when(F.col("place") == 0, F.col("n_fit"))).alias("n_fit_default"),
    )
