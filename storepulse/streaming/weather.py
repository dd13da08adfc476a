"""Streaming jobs over weather data: the latest-weather table and request counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.instants import floor_to_hour
from storepulse.plans.weather import dictionary_winners
from storepulse.session import shared_dir
from storepulse.streaming.tables import (
    read_epoch,
    read_ledger,
    read_snapshot,
    run_until_caught_up,
    write_epoch,
    write_snapshot,
)

LATEST = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("observation_id", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("weathercode", T.IntegerType()),
])


def _newest_per_pair(df: DataFrame) -> DataFrame:
    best = df.groupBy("latitude", "longitude").agg(
        F.max(F.struct("observed_at", "observation_id", "temperature", "windspeed", "weathercode")).alias("_b")
    )
    return best.select(
        "latitude", "longitude", F.col("_b.observation_id").alias("observation_id"),
        F.col("_b.observed_at").alias("observed_at"), F.col("_b.temperature").alias("temperature"),
        F.col("_b.windspeed").alias("windspeed"), F.col("_b.weathercode").alias("weathercode"),
    )


def latest_weather_stream(spark: SparkSession, observation_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Upsert arriving observations into a table of the latest one per coordinate pair.

    A row replaces the stored one when it is later, or equally late with a
    greater id; late and repeated rows are settled by that rule.  Each epoch
    reduces its rows to one per pair map-side, merges them with the previous
    version (one row per observed pair, a bounded table) and writes the next
    version.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        previous = read_snapshot(spark, table, LATEST, before=epoch_id)
        merged = _newest_per_pair(previous.unionByName(_newest_per_pair(batch.select(*LATEST.fieldNames()))))
        write_snapshot(merged.checkpoint(), table, epoch_id)

    shared_dir(spark)
    run_until_caught_up(observation_stream, handle, checkpoint)
    return read_snapshot(spark, table, LATEST)


SEEN_REQUESTS = T.StructType([T.StructField("request_id", T.LongType())])
REQUEST_COUNTS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_requests", T.LongType()),
])


def city_request_stream(
    spark: SparkSession, request_stream: DataFrame, cities: DataFrame, work_dir: str, checkpoint: str
) -> DataFrame:
    """Requests per resolved city (null for unresolved) and UTC hour, as requests arrive.

    Request ids already counted in an earlier epoch are skipped (anti-join
    with the ledger of seen ids); each epoch writes its partial counts, and
    the table's value is their sum.
    """
    seen_path = f"{work_dir}/seen_requests"
    counts_path = f"{work_dir}/counts"
    winners = dictionary_winners(cities).select("name_lower", "city_id")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        req = batch.dropDuplicates(["request_id"]).checkpoint()
        seen = read_ledger(spark, seen_path, SEEN_REQUESTS, before_epoch=epoch_id)
        # Only seen ids inside this batch's id range can repeat one of its ids;
        # the range is pushed to the ledger scan.
        lo, hi = req.agg(F.min("request_id"), F.max("request_id")).first()
        if lo is not None:
            seen = seen.where(F.col("request_id").between(lo, hi))
        new = req.join(seen, "request_id", "left_anti")
        write_epoch(new.select("request_id"), seen_path, epoch_id)
        fresh = read_epoch(spark, seen_path, SEEN_REQUESTS, epoch_id).join(req, "request_id")
        geo = fresh.join(winners, F.lower(fresh.city) == winners.name_lower, "left")
        delta = geo.groupBy("city_id", floor_to_hour("requested_at").alias("window_start")).agg(
            F.count("*").alias("n_requests")
        )
        write_epoch(delta, counts_path, epoch_id)

    shared_dir(spark)
    run_until_caught_up(request_stream, handle, checkpoint)
    return read_ledger(spark, counts_path, REQUEST_COUNTS).groupBy("city_id", "window_start").agg(
        F.sum("n_requests").alias("n_requests")
    )
