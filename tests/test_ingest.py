"""Loads: parsing rules against DuckDB, and the reload, restart and rejection laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storepulse.plans import ingest as I
from storepulse.plans import oracle_sql as Q
from storepulse.sources.loads import read_batches
from storepulse.sources.tables import STORE_STATUS, read_table
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return read_table(spark, sf001, "status_feed")


@pytest.fixture(scope="module")
def ss(spark, sf001):
    return read_table(spark, sf001, "store_status")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="storepulse-ingest-")


def test_insert_new_polls_matches_oracle(feed, ss, duckdb_of, sf001):
    exp = duckdb_of(sf001).execute(Q.INSERT_NEW_POLLS).df()
    got = I.insert_new_polls(feed, ss)
    assert_same_rows(got, exp, columns=["store_id", "status", "timestamp_utc"])
    assert got.count() > 0


def test_checked_load_writes_only_clean_batches(spark, feed, duckdb_of, sf001):
    exp = duckdb_of(sf001).execute(Q.CHECKED_STATUS_LOAD).df()
    assert_same_rows(I.checked_status_load(feed), exp)
    root = scratch()
    bad = I.checked_status_write(feed, os.path.join(root, "polls"), "b1")
    assert bad.count() == len(exp) > 0
    assert not os.path.exists(os.path.join(root, "polls"))
    clean = feed.join(I.checked_status_load(feed).select("store_id", "timestamp_utc"), ["store_id", "timestamp_utc"], "left_anti")
    clean = clean.where(F.col("store_id").isNotNull() & F.col("timestamp_utc").isNotNull()).select(
        "store_id", "status", "timestamp_utc"
    )
    assert I.checked_status_write(clean, os.path.join(root, "polls"), "b2").count() == 0
    assert read_batches(spark, os.path.join(root, "polls"), STORE_STATUS).count() == clean.count()


def test_ingest_store_tables_audit_and_reload(spark, sf001, feed, ss):
    mh = read_table(spark, sf001, "menu_hours")
    tz = read_table(spark, sf001, "store_timezone")
    root = scratch()
    paths = [os.path.join(root, n) for n in ("polls", "hours", "zones", "audit")]
    I.start_poll_table(spark, ss, paths[0])
    audit, bad = I.ingest_store_tables(spark, feed, mh, tz, *paths, batch_id="b1")
    a = {r.table_name: r for r in audit.collect()}
    assert a["store_status"].outcome == "rejected" and a["store_status"].rows_inserted == 0
    assert a["store_status"].rows_bad == bad.where("table_name = 'store_status'").count() > 0
    assert a["menu_hours"].outcome == "loaded"
    assert a["menu_hours"].rows_inserted == mh.distinct().count()
    assert a["store_timezone"].rows_inserted == tz.distinct().count()
    assert read_batches(spark, paths[0], STORE_STATUS).count() == ss.count()
    # Reloading the same batches under a new id adds nothing.
    audit2, _ = I.ingest_store_tables(spark, feed, mh, tz, *paths, batch_id="b2")
    assert {r.table_name: r.rows_inserted for r in audit2.collect()} == {"store_status": 0, "menu_hours": 0, "store_timezone": 0}


def test_restart_and_repeat_give_same_table(spark, feed, ss):
    def run(stop_first: bool, twice: bool):
        root = scratch()
        table = os.path.join(root, "polls")
        I.start_poll_table(spark, ss, table)
        if stop_first:
            I.ingest_restart(spark, feed, table, os.path.join(root, "quarantine"), "r1", stop_after=3)
        out = I.ingest_restart(spark, feed, table, os.path.join(root, "quarantine"), "r1")
        if twice:
            out = I.ingest_restart(spark, feed, table, os.path.join(root, "quarantine"), "r1")
        return sorted(out.collect(), key=str)

    once = run(False, False)
    assert once == run(True, False)
    assert once == run(False, True)
    added = ss.count() + I.insert_new_polls(feed, ss).count()
    assert len(once) == added


def test_append_by_position(feed, ss):
    batch = feed.toDF("id", "state", "seen_at")
    out = I.append_by_position(batch, ss)
    assert out.columns == ["store_id", "status", "timestamp_utc"]
    good = feed.count() - I.checked_status_load(feed).count()
    assert out.count() == ss.count() + good


def test_csv_roundtrip_is_lossless(spark, ss):
    path = os.path.join(scratch(), "csv")
    back = I.status_csv_roundtrip(ss, path)
    a = sorted(map(tuple, ss.collect()), key=str)
    b = sorted(map(tuple, back.collect()), key=str)
    assert a == b
    inferred = {f.name: f.dataType.simpleString() for f in I.read_status_csv(spark, path, infer=True).schema.fields}
    assert inferred == {"store_id": "bigint", "status": "string", "timestamp_utc": "timestamp_ntz"}
