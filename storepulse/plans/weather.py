"""City weather: geocoding city names and attaching stored observations.

A city name resolves through the dictionary after Unicode lower-casing
(nothing trimmed); when several entries share a name, the one with the
smallest latitude, then longitude, then city_id wins.  Observations are keyed
by exact coordinates; the current weather of a coordinate pair is its latest
observation (greatest observed_at, then greatest observation_id).

The dictionary is a dimension of fixed size, so joins against it are planned
as broadcasts by the adaptive planner's size check.  Per-coordinate
sequences (the as-of join) use the skew-splitting scans of
:mod:`storepulse.operators.ordered`: one city draws a tenth of all requests.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.instants import MICROS_PER_HOUR, epoch_micros, from_epoch_micros
from storepulse.functions.timewindows import ts_literal
from storepulse.operators.ordered import DEFAULT_ROWS_PER_SPLIT, carry_last, neighbors
from storepulse.session import shared_dir

# Temperature written by stations that failed to measure.
SENTINEL_TEMPERATURE = -999.0
EARTH_RADIUS_KM = 6371.0
# Side of the first cubes that a nearest-site search looks in, in Earth radii: about 127 km.
WIDEST_FIRST_CELL = 0.02


def distinct_requests(city_requests: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing a request_id are copies)."""
    return city_requests.dropDuplicates(["request_id"])


def dictionary_winners(cities: DataFrame) -> DataFrame:
    """One entry per lower-cased name: the one geocoding picks."""
    return cities.groupBy(F.lower("city").alias("name_lower")).agg(
        F.min(F.struct("latitude", "longitude", "city_id")).alias("_w")
    ).select("name_lower", F.col("_w.city_id").alias("city_id"), F.col("_w.latitude").alias("latitude"),
             F.col("_w.longitude").alias("longitude"))


def geocode_city_requests(city_requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Each distinct request with the coordinates of its city (null when unknown)."""
    req = distinct_requests(city_requests)
    return req.join(dictionary_winners(cities), F.lower(req.city) == F.col("name_lower"), "left").select(
        "request_id", "city", "city_id", "latitude", "longitude", "requested_at"
    )


def latest_weather_by_coordinate(observations: DataFrame, as_of: datetime | str = "2023-01-25 07:00:00") -> DataFrame:
    """Each observed coordinate pair's latest observation at or before ``as_of``.

    One aggregate: the maximum of (observed_at, observation_id, values),
    combined map-side, so a heavily observed site costs no single task.
    """
    latest = (
        observations.where(F.col("observed_at") <= ts_literal(as_of))
        .groupBy("latitude", "longitude")
        .agg(F.max(F.struct("observed_at", "observation_id", "temperature", "windspeed", "weathercode")).alias("_l"))
    )
    return latest.select(
        "latitude",
        "longitude",
        F.col("_l.observation_id").alias("observation_id"),
        F.col("_l.observed_at").alias("observed_at"),
        F.col("_l.temperature").alias("temperature"),
        F.col("_l.windspeed").alias("windspeed"),
        F.col("_l.weathercode").alias("weathercode"),
    )


def city_weather(
    city_requests: DataFrame, cities: DataFrame, observations: DataFrame, as_of: datetime | str = "2023-01-25 07:00:00"
) -> DataFrame:
    """Current weather (as of one instant) for every request: name to coordinates to observation."""
    geo = geocode_city_requests(city_requests, cities)
    w = latest_weather_by_coordinate(observations, as_of).select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "observed_at", "temperature", "windspeed",
        "weathercode"
    )
    j = geo.join(w, (geo.latitude == w._lat) & (geo.longitude == w._lon), "left")
    return j.select(
        "request_id", "city", "city_id", "latitude", "longitude", "observed_at", "temperature", "windspeed", "weathercode"
    )


def request_time_weather(
    city_requests: DataFrame, cities: DataFrame, observations: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """For each request, the latest observation at its city at or before the request time.

    An as-of join written as a union and a carry-forward: observations and
    geocoded requests of one coordinate pair are ordered by time (an
    observation before a request at the same instant, and the greater id
    last among equal observations); each request picks up the last
    observation carried to it.
    """
    geo = geocode_city_requests(city_requests, cities)
    obs = observations.dropDuplicates(["observation_id"]).select(
        "latitude",
        "longitude",
        F.col("observed_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("observation_id").alias("_id"),
        F.struct("observation_id", "observed_at", "temperature").alias("_obs"),
    )
    located = geo.where(F.col("latitude").isNotNull())
    reqs = located.select(
        "latitude",
        "longitude",
        F.col("requested_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("request_id").alias("_id"),
        F.lit(None).cast(obs.schema["_obs"].dataType).alias("_obs"),
    )
    seq = obs.unionByName(reqs).withColumn("_us", epoch_micros("_t"))
    carried = carry_last(
        seq, ["latitude", "longitude"], ["_t", "_kind", "_id"], ["_obs"], "_us", rows_per_split=rows_per_split
    )
    found = carried.where(F.col("_kind") == 1).select(F.col("_id").alias("request_id"), F.col("last__obs").alias("_o"))
    return geo.join(found, "request_id", "left").select(
        "request_id",
        "requested_at",
        "city_id",
        F.col("_o.observation_id").alias("observation_id"),
        F.col("_o.observed_at").alias("observed_at"),
        F.col("_o.temperature").alias("temperature"),
    )


def city_name_collisions(cities: DataFrame) -> DataFrame:
    """Lower-cased names held by two or more dictionary rows, with the entry geocoding picks."""
    g = cities.groupBy(F.lower("city").alias("name_lower")).agg(
        F.count("*").alias("n_cities"),
        F.countDistinct("latitude", "longitude").alias("n_places"),
        F.countDistinct("country_code").alias("n_countries"),
        F.min(F.struct("latitude", "longitude", "city_id")).alias("_w"),
    )
    return g.where(F.col("n_cities") >= 2).select(
        "name_lower", "n_cities", "n_places", "n_countries", F.col("_w.latitude").alias("latitude"),
        F.col("_w.longitude").alias("longitude")
    )


def unknown_city_requests(city_requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Requested names the dictionary cannot resolve, with how often and when they were asked."""
    names = cities.select(F.lower("city").alias("name_lower")).distinct()
    req = distinct_requests(city_requests).where(F.col("city").isNotNull()).withColumn("name_lower", F.lower("city"))
    unknown = req.join(names, "name_lower", "left_anti")
    return unknown.groupBy("name_lower").agg(
        F.count("*").alias("n_requests"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
    )


def deletion_variants(text: Column, max_deletes: int = 2) -> Column:
    """Every string obtained from ``text`` by deleting at most ``max_deletes`` characters.

    Two strings within edit distance k always share such a variant, so an
    equi-join on variants finds every candidate pair without comparing all
    pairs.
    """
    def one_less(s: Column) -> Column:
        return F.when(
            F.length(s) > 0,
            F.transform(
                F.sequence(F.lit(1), F.length(s)),
                lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
            ),
        ).otherwise(F.array().cast("array<string>"))

    levels = [F.array(text)]
    current = F.array(text)
    for _ in range(max_deletes):
        current = F.array_distinct(F.flatten(F.transform(current, one_less)))
        levels.append(current)
    return F.array_distinct(F.flatten(F.array(*levels)))


def city_name_suggestions(city_requests: DataFrame, cities: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each unresolved name, the dictionary names at the smallest edit distance (1 to 2).

    Candidates come from an equi-join on deletion variants; the exact
    Levenshtein distance then decides.  Requested names too long to match any
    dictionary name are left out first, as variants grow with the square of the length.
    """
    names = cities.select(F.lower("city").alias("dict_name")).distinct()
    longest = names.agg(F.max(F.length("dict_name"))).first()[0] or 0
    unknown = unknown_city_requests(city_requests, cities).select("name_lower")
    unknown = unknown.where(F.length("name_lower") <= longest + max_distance)
    u = unknown.select("name_lower", F.explode(deletion_variants(F.col("name_lower"), max_distance)).alias("v"))
    d = names.select("dict_name", F.explode(deletion_variants(F.col("dict_name"), max_distance)).alias("v"))
    pairs = u.join(d, "v").select("name_lower", "dict_name").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("name_lower", "dict_name")).where(
        (F.col("distance") >= 1) & (F.col("distance") <= max_distance)
    )
    best = scored.groupBy("name_lower").agg(F.min("distance").alias("best"))
    return (
        scored.join(best, "name_lower")
        .where(F.col("distance") == F.col("best"))
        .groupBy("name_lower")
        .agg(F.first("best").cast("int").alias("distance"), F.sort_array(F.collect_list("dict_name")).alias("suggestions"))
    )


def city_request_counts(city_requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Requests per resolved city and UTC date; unresolved and null names under city_id null."""
    geo = geocode_city_requests(city_requests, cities)
    return geo.groupBy("city_id", F.col("requested_at").cast("date").alias("date_utc")).agg(
        F.countDistinct("request_id").alias("n_requests")
    )


def current_readings(observations: DataFrame) -> DataFrame:
    """Valid readings: the latest correction of each (coordinates, time), sentinel and null dropped."""
    winners = (
        observations.distinct()
        .groupBy("latitude", "longitude", "observed_at")
        .agg(F.max(F.struct("observation_id", "temperature")).alias("_w"))
        .select("latitude", "longitude", "observed_at", F.col("_w.temperature").alias("temperature"))
    )
    return winners.where(F.col("temperature").isNotNull() & (F.col("temperature") != F.lit(SENTINEL_TEMPERATURE)))


def daily_city_weather(observations: DataFrame) -> DataFrame:
    """Daily minimum, maximum and mean temperature per coordinate pair and UTC date."""
    r = current_readings(observations)
    return r.groupBy("latitude", "longitude", F.col("observed_at").cast("date").alias("date_utc")).agg(
        F.count("*").alias("n_readings"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("mean_temp"),
    )


def approx_median_temperature(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median temperature per coordinate pair from a mergeable quantile sketch (an observed value)."""
    r = current_readings(observations)
    return r.groupBy("latitude", "longitude").agg(
        F.count("*").alias("n_readings"),
        F.percentile_approx("temperature", 0.5, accuracy).alias("median_temp"),
    )


def observation_quality(observations: DataFrame, cities: DataFrame) -> DataFrame:
    """Observations the lookup cannot use or should not trust, with their issues in order."""
    per_id = observations.groupBy("observation_id").agg(
        F.count("*").alias("_rows"),
        F.first("latitude").alias("latitude"),
        F.first("longitude").alias("longitude"),
        F.first("observed_at").alias("observed_at"),
        F.first("temperature", ignorenulls=False).alias("temperature"),
    )
    newest = observations.groupBy("latitude", "longitude", "observed_at").agg(F.max("observation_id").alias("_newest"))
    places = cities.select(F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon")).distinct()
    j = per_id.join(newest, ["latitude", "longitude", "observed_at"], "left").join(
        places, (F.col("latitude") == F.col("_clat")) & (F.col("longitude") == F.col("_clon")), "left"
    )
    from storepulse.functions.documents import errors_array

    issues = errors_array(
        ("no_city", F.col("_clat").isNull()),
        ("null_temperature", F.col("temperature").isNull()),
        ("sentinel_temperature", F.coalesce(F.col("temperature") == F.lit(SENTINEL_TEMPERATURE), F.lit(False))),
        ("superseded", F.col("_newest") > F.col("observation_id")),
        ("repeated", F.col("_rows") > 1),
    )
    return j.select("observation_id", issues.alias("issues")).where(F.size("issues") > 0)


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_observed_site(cities: DataFrame, observations: DataFrame, cell: float | None = None) -> DataFrame:
    """For each city without its own observations, the nearest observed coordinate pair.

    Exact, without comparing every city with every site.  Points become unit
    vectors in a grid of cubes of side ``cell``; a city is compared with the
    sites of the 27 cubes around it.  Any site outside those cubes is more
    than ``cell`` away in straight-line distance, so when the best candidate
    is within ``cell`` it is the true nearest.  Cities not settled at one
    level move to a grid twice as coarse; a grid coarser than the sphere
    holds every site, so the search always ends.  By default the first cubes
    are so small that evenly spread sites would have about one each.
    """
    spark = cities.sparkSession
    shared_dir(spark)
    sites = observations.select("latitude", "longitude").distinct()
    site_keys = sites.select(F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    todo = cities.join(site_keys, (F.col("latitude") == F.col("_slat")) & (F.col("longitude") == F.col("_slon")),
                       "left_anti").select("city_id", "latitude", "longitude")
    sv = sites.select(F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"),
                      *[v.alias(f"s{i}") for i, v in enumerate(_unit_vector(F.col("latitude"), F.col("longitude")))])
    cv = todo.select("city_id", "latitude", "longitude",
                     *[v.alias(f"c{i}") for i, v in enumerate(_unit_vector(F.col("latitude"), F.col("longitude")))])
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    results = []
    remaining = cv
    n_sites = sites.count()
    if n_sites == 0:
        return spark.createDataFrame([], "city_id bigint, site_latitude double, site_longitude double, distance_km double")
    size = cell or min(WIDEST_FIRST_CELL, math.sqrt(4 * math.pi / n_sites))
    while True:
        s_cells = sv.select("*", *[F.floor(F.col(f"s{i}") / size).alias(f"k{i}") for i in range(3)])
        c_cells = remaining.select(
            "*", F.explode(offsets).alias("_off")
        ).select("*", *[(F.floor(F.col(f"c{i}") / size) + F.col("_off")[i]).alias(f"k{i}") for i in range(3)])
        cand = c_cells.join(s_cells, ["k0", "k1", "k2"])
        chord = F.sqrt(sum((F.col(f"c{i}") - F.col(f"s{i}")) ** 2 for i in range(3)))
        dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("site_latitude"), F.col("site_longitude"))
        best = cand.groupBy("city_id").agg(
            F.min(F.struct(dist.alias("d"), F.col("site_latitude"), F.col("site_longitude"), chord.alias("chord"))).alias("_b")
        )
        settled = best.where(F.col("_b.chord") <= F.lit(size)).select(
            "city_id", F.col("_b.site_latitude").alias("site_latitude"), F.col("_b.site_longitude").alias("site_longitude"),
            F.col("_b.d").alias("distance_km"),
        ).checkpoint()
        results.append(settled)
        remaining = remaining.join(settled.select("city_id"), "city_id", "left_anti").checkpoint()
        if size >= 2.0 or remaining.limit(1).count() == 0:
            break
        size *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def city_requests_geocoded_daily_names(city_requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct typed names (lower-cased) per UTC date of request."""
    req = distinct_requests(city_requests).where(F.col("city").isNotNull())
    return req.groupBy(F.col("requested_at").cast("date").alias("date_utc")).agg(
        F.approx_count_distinct(F.lower("city"), rsd).cast("double").alias("est_names")
    )


def top_cities(city_requests: DataFrame, cities: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested resolved cities with their request counts.

    Counts per city are exact (a partial aggregate over a bounded key set),
    so they are within any tolerance asked of an estimate.
    """
    geo = geocode_city_requests(city_requests, cities).where(F.col("city_id").isNotNull())
    counts = geo.groupBy("city_id").agg(F.count("*").cast("double").alias("est_requests"))
    return counts.orderBy(F.desc("est_requests"), "city_id").limit(k)



def hourly_temperature_series(observations: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """An unbroken hourly temperature series per observed place, from its first to its last reading.

    The latest correction of an instant counts, then only valid temperatures.  An hour
    without a reading of its own lies on the straight line between the readings around
    it, whose distance is ``gap_hours``.  Each reading fills the hours up to the next one.
    """
    place = ["latitude", "longitude"]
    latest = observations.groupBy(*place, "observed_at").agg(F.max_by(F.struct("temperature"), "observation_id").alias("r"))
    valid = F.col("t").isNotNull() & ~F.isnan("t") & (F.col("t") != SENTINEL_TEMPERATURE)
    readings = latest.select(*place, epoch_micros("observed_at").alias("at"), F.col("r.temperature").alias("t")).where(valid)
    linked = neighbors(readings, place, ["at"], "at", carry=["t"], rows_per_split=rows_per_split)
    first = F.ceil(F.col("at") / MICROS_PER_HOUR) * MICROS_PER_HOUR
    # The last reading has an hour only if it lies on one.
    until = F.coalesce(F.col("_next.at") - 1, F.col("at"))
    hours = linked.where(first <= until).withColumn("hour", F.explode(F.sequence(first, until, F.lit(MICROS_PER_HOUR))))
    own, gap = F.col("hour") == F.col("at"), F.col("_next.at") - F.col("at")
    line = F.col("t") + (F.col("_next.t") - F.col("t")) * ((F.col("hour") - F.col("at")) / gap)
    # Rounding must not lead out of the range of the two readings.
    line = F.least(F.greatest(line, F.least("t", "_next.t")), F.greatest("t", "_next.t"))
    return hours.select(
        *place,
        from_epoch_micros("hour").alias("hour_start"),
        F.when(own, F.col("t")).otherwise(line).alias("temperature"),
        F.when(own, F.lit(0.0)).otherwise(gap / MICROS_PER_HOUR).alias("gap_hours"),
    )
