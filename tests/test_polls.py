"""Poll analytics against DuckDB, and the skew-splitting scans against plain windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.plans import oracle_sql as Q
from storepulse.plans import polls as P
from storepulse.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def ss(spark, sf001):
    return read_table(spark, sf001, "store_status")


@pytest.fixture(scope="module")
def con(duckdb_of, sf001):
    return duckdb_of(sf001)


def test_totals_profile_conflicts(ss, con):
    assert_same_rows(P.store_status_totals(ss), con.execute(Q.STORE_STATUS_TOTALS).df())
    assert_same_rows(P.status_value_profile(ss), con.execute(Q.STATUS_VALUE_PROFILE).df())
    assert_same_rows(P.conflicting_polls(ss), con.execute(Q.CONFLICTING_POLLS).df())


def test_freshness_gaps_outliers(ss, con):
    assert_same_rows(P.poll_freshness(ss), con.execute(Q.POLL_FRESHNESS_DEFAULT).df())
    assert_same_rows(P.poll_gap_stats(ss), con.execute(Q.POLL_GAP_STATS).df())
    assert_same_rows(P.downtime_outlier_stores(ss), con.execute(Q.DOWNTIME_OUTLIER_STORES).df())


def test_outages_and_grid(ss, con):
    assert_same_rows(P.store_outages(ss), con.execute(Q.STORE_OUTAGES).df())
    assert_same_rows(P.hourly_status_grid(ss), con.execute(Q.HOURLY_STATUS_GRID_DEFAULT).df())


def test_dimension_checks(spark, sf001, ss, con):
    tz = read_table(spark, sf001, "store_timezone")
    mh = read_table(spark, sf001, "menu_hours")
    assert_same_rows(P.stores_missing_dimensions(ss, tz, mh), con.execute(Q.STORES_MISSING_DIMENSIONS).df())
    assert_same_rows(P.effective_store_zones(ss, tz), con.execute(Q.EFFECTIVE_STORE_ZONES).df())
    assert_same_rows(P.overlapping_hours(mh), con.execute(Q.OVERLAPPING_HOURS).df())


def test_split_scans_equal_unsplit(ss):
    """Splitting hot stores into many ranges changes nothing in the results."""
    a = P.store_outages(ss)
    b = P.store_outages(ss, rows_per_split=50)
    assert sorted(a.collect()) == sorted(b.collect())
    g1 = P.poll_gap_stats(ss)
    g2 = P.poll_gap_stats(ss, rows_per_split=37)
    assert sorted(g1.collect()) == sorted(g2.collect())


def test_approximations_within_bounds(spark, sf001, ss, con):
    tz = read_table(spark, sf001, "store_timezone")
    est = {r.timezone_str: r.est_stores for r in P.approx_distinct_stores_by_zone(ss, tz).collect()}
    exact = con.execute(
        """SELECT z.timezone_str, count(DISTINCT s.store_id) AS n FROM store_status s
           LEFT JOIN (SELECT DISTINCT store_id, timezone_str FROM store_timezone) z USING (store_id)
           WHERE s.store_id IS NOT NULL GROUP BY z.timezone_str"""
    ).fetchall()
    assert len(est) == len(exact)
    for zone, n in exact:
        assert abs(est[zone] - n) <= 0.05 * n
    q = P.approx_poll_gap_quantiles(ss).where(F.col("n_gaps") > 50).limit(20).collect()
    gaps = P.poll_gaps(ss)
    for r in q:
        vals = sorted(x.gap_s for x in gaps.where(F.col("store_id") == r.store_id).collect())
        n = len(vals)
        for qq, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            import math

            exact_rank = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
