"""Level changes of daily uptime and hourly temperature series, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from storepulse.plans import levels, weather
from storepulse.sources.tables import WEATHER_OBSERVATIONS, read_table

HISTORY = "store_id long, date_utc date, uptime_hours long, downtime_hours long, n_matches long"


def cheapest_division(days, penalty):
    """All divisions tried one by one."""
    def run(part):
        u, d = (sum(x[i] for x in part) for i in (0, 1))
        return -2 * sum(x * math.log(x / (u + d)) for x in (u, d) if x)

    price = penalty * math.log(sum(map(sum, days)))
    every = []
    for k in range(len(days)):
        for cuts in combinations(range(1, len(days)), k):
            edges = [0, *cuts, len(days)]
            every.append((k * price + sum(run(days[a:b]) for a, b in zip(edges, edges[1:])), k, cuts))
    least = min(c for c, *_ in every)
    return list(min((k, cuts) for c, k, cuts in every if c <= least + 1e-6)[1])


def test_level_changes_match_all_divisions(spark):
    rng, rows, expected = random.Random(11), [], {}
    first = dt.date(2023, 1, 8)
    for store in range(40):
        shares = [rng.choice([0.05, 0.5, 0.95])] * 4 + [rng.choice([0.05, 0.5, 0.95])] * 5
        days = [(u := sum(rng.random() < p for _ in range(12)), 12 - u) for p in shares]
        if store < 3:
            days = [(6, 6)] * 9 if store else [(12, 0)] * 5 + [(0, 12)] * 4
        rows += [(store, first + dt.timedelta(days=i), u, d, 12) for i, (u, d) in enumerate(days)]
        for at in cheapest_division(days, 3.0):
            expected[store, first + dt.timedelta(days=at)] = None
    rows += [(50, first, 0, 0, 3), (51, first, 1, 0, 1), (52, first, 5, 5, 10)]
    table = spark.createDataFrame(rows, HISTORY)
    got = levels.uptime_level_changes(table).collect()
    assert {(r.store_id, r.changed_on) for r in got} == set(expected) and len(got) == len(expected)
    assert [tuple(r) for r in got if r.store_id == 0] == [(0, dt.date(2023, 1, 13), 1.0, 0.0)]
    swapped = table.toDF("store_id", "date_utc", "downtime_hours", "uptime_hours", "n_matches")
    assert {(r.store_id, r.changed_on) for r in levels.uptime_level_changes(swapped).collect()} == set(expected)


@pytest.mark.parametrize("split", [10**9, 30])
def test_hourly_series_matches_straight_lines(spark, sf0001, split):
    odd = [
        (900001, 1.5, 2.5, dt.datetime(2023, 1, 9, 0, 30), 10.0, 1.0, 0), (900002, 1.5, 2.5, dt.datetime(2023, 1, 9, 3, 30), 16.0, 1.0, 0),
        (900003, 1.5, 2.5, dt.datetime(2023, 1, 9, 2), -999.0, 1.0, 0), (900004, 3.5, 2.5, dt.datetime(2023, 1, 9, 2), 4.0, 1.0, 0),
        (900005, 3.5, 2.5, dt.datetime(2023, 1, 9, 2), 5.0, 1.0, 0), (900006, 4.5, 2.5, dt.datetime(2023, 1, 9, 2, 1), 5.0, 1.0, 0),
    ]
    table = read_table(spark, sf0001, "weather_observations").unionByName(spark.createDataFrame(odd, WEATHER_OBSERVATIONS))
    latest = {}
    for r in table.orderBy("observation_id").collect():
        latest[r.latitude, r.longitude, r.observed_at] = r.temperature
    places = defaultdict(list)
    for (a, b, at), t in latest.items():
        if t is not None and not math.isnan(t) and t != -999.0:
            places[a, b].append((at, t))
    expected, hour = {}, dt.timedelta(hours=1)
    for place, readings in places.items():
        readings.sort()
        at = readings[0][0].replace(minute=0, second=0, microsecond=0)
        own = dict(readings)
        while at <= readings[-1][0]:
            if at in own:
                expected[*place, at] = (own[at], 0.0)
            elif at > readings[0][0]:
                (a, x), (b, y) = max(r for r in readings if r[0] < at), min(r for r in readings if r[0] > at)
                expected[*place, at] = (x + (y - x) * ((at - a) / (b - a)), (b - a) / hour)
            at += hour
    got = {tuple(r)[:3]: tuple(r)[3:] for r in weather.hourly_temperature_series(table, rows_per_split=split).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
    assert [v[0] for k, v in sorted(got.items()) if k[:2] == (1.5, 2.5)] == pytest.approx([11, 13, 15])
