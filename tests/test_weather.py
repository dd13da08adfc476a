"""City weather jobs against DuckDB, brute force, and error bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from storepulse.plans import oracle_sql as Q
from storepulse.plans import weather as W
from storepulse.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def tabs(spark, sf001):
    return (read_table(spark, sf001, "city_requests"), read_table(spark, sf001, "cities"),
            read_table(spark, sf001, "weather_observations"))


@pytest.fixture(scope="module")
def con(duckdb_of, sf001):
    return duckdb_of(sf001)


def test_geocode_and_current_weather(tabs, con):
    req, cities, obs = tabs
    got = W.geocode_city_requests(req, cities).select("request_id", "city", "city_id", "latitude", "longitude")
    assert_same_rows(got, con.execute(Q.GEOCODE_CITY_REQUESTS).df())
    assert_same_rows(W.latest_weather_by_coordinate(obs), con.execute(Q.LATEST_WEATHER_DEFAULT_INSTANT).df())
    assert_same_rows(W.city_weather(req, cities, obs), con.execute(Q.CITY_WEATHER_DEFAULT_INSTANT).df())


@pytest.mark.parametrize("split", [10**9, 40])
def test_request_time_weather(tabs, con, split):
    req, cities, obs = tabs
    assert_same_rows(W.request_time_weather(req, cities, obs, rows_per_split=split), con.execute(Q.REQUEST_TIME_WEATHER).df())


def test_dictionary_reports(tabs, con):
    req, cities, obs = tabs
    assert_same_rows(W.city_name_collisions(cities), con.execute(Q.CITY_NAME_COLLISIONS).df())
    assert_same_rows(W.unknown_city_requests(req, cities), con.execute(Q.UNKNOWN_CITY_REQUESTS).df())
    assert_same_rows(W.city_request_counts(req, cities), con.execute(Q.CITY_REQUEST_COUNTS).df())


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_suggestions_equal_all_pairs(tabs, con):
    """Every (unknown, dictionary) pair is compared; byte distance only pre-filters (2 code points <= 8 bytes)."""
    req, cities, _ = tabs
    pairs = con.execute(
        """WITH req AS (SELECT DISTINCT ON (request_id) * FROM city_requests),
           u AS (SELECT DISTINCT lower(city) AS n FROM req WHERE city IS NOT NULL
                 AND lower(city) NOT IN (SELECT lower(city) FROM cities)),
           d AS (SELECT DISTINCT lower(city) AS m FROM cities)
           SELECT n, m FROM u, d WHERE levenshtein(n, m) <= 8"""
    ).fetchall()
    best = {}
    for n, m in pairs:
        k = levenshtein(n, m)
        if 1 <= k <= 2:
            if n not in best or k < best[n][0]:
                best[n] = (k, [m])
            elif k == best[n][0]:
                best[n][1].append(m)
    exp = {n: (k, sorted(ms)) for n, (k, ms) in best.items()}
    got = {r.name_lower: (r.distance, list(r.suggestions)) for r in W.city_name_suggestions(req, cities).collect()}
    assert got == exp and len(got) > 0


def test_names_too_long_to_match_cost_nothing(spark, tabs):
    req, cities, _ = tabs
    # Invented names: a pasted text, and the longest city with two letters more.
    longest = max((r.city.lower() for r in cities.collect()), key=len)
    at = dt.datetime(2023, 1, 9)
    rows = spark.createDataFrame([(1, "x" * 20_000, at), (2, longest + "qq", at)], "request_id long, city string, requested_at timestamp_ntz")
    got = W.city_name_suggestions(rows.select(*req.columns), cities).collect()
    assert [(r.name_lower, r.distance) for r in got] == [(longest + "qq", 2)] and longest in got[0].suggestions


def test_observation_reports(tabs, con):
    _, cities, obs = tabs
    assert_same_rows(W.daily_city_weather(obs), con.execute(Q.DAILY_CITY_WEATHER).df())
    assert_same_rows(W.observation_quality(obs, cities), con.execute(Q.OBSERVATION_QUALITY).df())


def test_nearest_site_equals_brute_force(spark, tabs):
    _, cities, obs = tabs
    got = {r.city_id: r for r in W.nearest_observed_site(cities, obs).collect()}
    finer = W.nearest_observed_site(cities, obs, cell=0.01).collect()
    assert {r.city_id: r.distance_km for r in finer} == {i: r.distance_km for i, r in got.items()}
    sites = sorted({(r.latitude, r.longitude) for r in obs.select("latitude", "longitude").collect()})
    site_set = set(sites)
    todo = [r for r in cities.collect() if (r.latitude, r.longitude) not in site_set]
    assert len(got) == len(todo)

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for r in todo[::40]:
        d, lat, lon = min((hav(r.latitude, r.longitude, a, b), a, b) for a, b in sites)
        g = got[r.city_id]
        assert math.isclose(g.distance_km, d, rel_tol=1e-9, abs_tol=1e-6)
        assert (g.site_latitude, g.site_longitude) == (lat, lon) or math.isclose(
            hav(r.latitude, r.longitude, g.site_latitude, g.site_longitude), d, rel_tol=1e-12)


def test_estimates_within_bounds(tabs, con):
    req, cities, obs = tabs
    exact = dict(con.execute(
        "SELECT CAST(requested_at AS DATE), count(DISTINCT lower(city)) FROM (SELECT DISTINCT ON (request_id) * FROM city_requests) "
        "WHERE city IS NOT NULL GROUP BY 1").fetchall())
    for r in W.city_requests_geocoded_daily_names(req).collect():
        assert abs(r.est_names - exact[r.date_utc]) <= 0.05 * exact[r.date_utc]
    med = W.approx_median_temperature(obs).where(F.col("n_readings") > 20).limit(30).collect()
    readings = W.current_readings(obs)
    for r in med:
        vals = sorted(x.temperature for x in readings.where((F.col("latitude") == r.latitude) & (F.col("longitude") == r.longitude)).collect())
        n = len(vals)
        assert n == r.n_readings
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_temp]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    top = W.top_cities(req, cities, 20).collect()
    assert len(top) == 20 and top[0].est_requests >= top[-1].est_requests
