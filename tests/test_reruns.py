"""Reruns, folders of files, uneven keys and zone names."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.functions.zones import is_valid_zone, to_local
from storepulse.operators import ordered
from storepulse.operators.ordered import SPLIT, split_hot_keys
from storepulse.plans import polls as poll_plans
from storepulse.plans import models, reports
from storepulse.sources.loads import checked_write, create_table, read_batches
from storepulse.sources.tables import SCHEMAS, STORE_STATUS
from storepulse.streaming.tables import read_snapshot, read_stream_table, run_until_caught_up, write_snapshot


def test_hot_keys_split_evenly_despite_stray_values(spark):
    polls = spark.range(20_000).select(
        F.lit(1).alias("store"), F.when(F.col("id") == 0, -1e12).when(F.col("id") == 1, 1e12).otherwise(F.col("id")).alias("at")
    )
    sizes = [r["count"] for r in split_hot_keys(polls, ["store"], "at", 2000).groupBy(SPLIT).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 4000


def test_ranges_of_a_hot_key_are_scanned_in_different_tasks(spark):
    # Joins by key would gather the ranges again; small tables are not broadcast by themselves here.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    polls = spark.range(20_000).select(F.floor(F.col("id") / 20_000).alias("store"), F.col("id").alias("at"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        order = Window.partitionBy("store", SPLIT).orderBy("at")
        scanned = split_hot_keys(polls, ["store"], "at", 2000).withColumn("place", F.row_number().over(order))
        tasks = scanned.where("place = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks > 1


def test_more_polls_are_made_distinct_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    at = F.timestamp_add("SECOND", F.col("id"), F.lit(dt.datetime(2023, 1, 9)).cast("timestamp_ntz"))
    rows = spark.range(20_000).select((F.col("id") % 3).alias("store_id"), F.lit("inactive").alias("status"), at.alias("timestamp_utc"))
    instants = poll_plans._instants(rows.union(rows))
    sizes = [r["count"] for r in instants.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 2000


@pytest.mark.parametrize("scan", [poll_plans.store_outages, models.poll_coverage])
def test_polls_are_spread_before_repeats_are_dropped(spark, sf0001, monkeypatch, scan):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    polls = spark.read.schema(SCHEMAS["store_status"]).parquet(f"{sf0001}/store_status.parquet")
    plan = scan(polls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("RepartitionByExpression") > plan.rindex("Aggregate")


def test_time_is_cut_into_pieces_after_the_joins(spark, sf0001):
    tables = [spark.read.schema(SCHEMAS[n]).parquet(f"{sf0001}/{n}.parquet") for n in ("store_status", "menu_hours", "store_timezone")]
    plan = models.interpolated_uptime(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")


def test_an_empty_report_replaces_an_earlier_one(spark, tmp_path):
    path = str(tmp_path / "reports")
    columns = reports.REPORT_COLUMNS
    full = spark.createDataFrame([(1, *[1.0] * (len(columns) - 1))], ["n", *columns[1:]]).withColumnRenamed("n", columns[0])
    reports.store_report(full, "2023-01-25 07:20:00", path)
    assert reports.latest_report(spark, path).count() == 1
    reports.store_report(full.limit(0), "2023-01-25 07:20:00", path)
    with pytest.raises(reports.NoReportError):
        reports.latest_report(spark, path)


def test_a_corrected_batch_loads_after_a_rejection(spark, tmp_path):
    path = str(tmp_path / "polls")
    create_table(spark, path, STORE_STATUS)
    schema = "store_id string, status string, timestamp_utc string"
    wrong = spark.createDataFrame([("x1", "active", "2023-01-24 09:00:00.1 UTC")], schema)
    right = spark.createDataFrame([("1", "active", "2023-01-24 09:00:00.1 UTC")], schema)
    assert checked_write(wrong, path, "a/b 1").count() == 1
    assert checked_write(right, path, "a/b 1").count() == 0
    assert [r.load_batch for r in read_batches(spark, path, STORE_STATUS, keep_batch=True).collect()] == ["a/b 1"]


def test_an_emptied_snapshot_stays_empty(spark, tmp_path):
    path, rows = str(tmp_path / "snapshot"), spark.range(3)
    write_snapshot(rows, path, 0)
    write_snapshot(rows.limit(0), path, 1)
    assert read_snapshot(spark, path, rows.schema).count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_folders_of_files(spark, sf0001, tmp_path, files):
    polls = spark.read.schema(SCHEMAS["store_status"]).parquet(f"{sf0001}/store_status.parquet")
    polls.repartition(files).write.parquet(str(tmp_path / "store_status.parquet"))
    seen = []
    stream = read_stream_table(spark, str(tmp_path), "store_status", SCHEMAS["store_status"])
    run_until_caught_up(stream, lambda batch, _: seen.append(batch.count()), str(tmp_path / "checkpoint"))
    assert sum(seen) == polls.count()


def test_linked_zone_names(spark):
    zones = spark.createDataFrame([(z,) for z in ["EST", "MST", "HST", "ROC", "SystemV/EST5", "Europe/Paris", "nowhere"]], "z string")
    noon = F.lit("2023-01-24 12:00:00").cast("timestamp_ntz")
    got = zones.select("z", F.when(is_valid_zone("z"), to_local(noon, F.when(is_valid_zone("z"), F.col("z")))).alias("t")).collect()
    hours = {r.z: r.t and (r.t - dt.datetime(2023, 1, 24, 12)).total_seconds() / 3600 for r in got}
    assert hours == {"EST": -5, "MST": -7, "HST": -10, "ROC": 8, "SystemV/EST5": None, "Europe/Paris": 1, "nowhere": None}
