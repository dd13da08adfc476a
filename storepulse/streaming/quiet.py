"""Alerts for stores whose polls stop arriving.

Spark's own keyed state drops events older than its watermark, but here a poll counts
however late it arrives.  The state is therefore a table of its own.  It holds no poll
history, only the polls at the edges of quiet stretches: a late poll changes an alert
only by falling inside such a stretch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.instants import MICROS_PER_HOUR, add_micros, epoch_micros
from storepulse.functions.timewindows import ts_literal
from storepulse.operators.ordered import DEFAULT_ROWS_PER_SPLIT, carry_last, neighbors, spread
from storepulse.session import shared_dir
from storepulse.streaming.tables import read_snapshot, run_until_caught_up, versions, write_snapshot

# ``quiet``: no poll is known between this one and ``next_utc`` (null: the store's last poll).
EDGES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("quiet", T.BooleanType()),
    T.StructField("next_utc", T.TimestampNTZType()),
])
ALERTS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("last_poll_utc", T.TimestampNTZType()),
    T.StructField("alert_utc", T.TimestampNTZType()),
    T.StructField("resumed_utc", T.TimestampNTZType()),
])


def add_polls(edges: DataFrame, polls: DataFrame, quiet_micros: int, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """The edges of all stores after ``polls`` (store_id, at) have arrived."""
    touched = polls.select("store_id").distinct()
    known = edges.select("store_id", "at", "quiet").join(touched, "store_id", "left_semi")
    points = spread(known.unionByName(polls.withColumn("quiet", F.lit(None).cast("boolean"))), "store_id", "at")
    points = points.groupBy("store_id", "at").agg(F.max("quiet").alias("quiet"))
    points = points.withColumn("us", epoch_micros("at"))
    points = neighbors(points, ["store_id"], ["at"], "us", rows_per_split=rows_per_split, keep_split=True)
    points = carry_last(points, ["store_id"], ["at"], ["quiet"], "us", inclusive=False, rows_per_split=rows_per_split)
    # A new poll splits the stretch it falls in; before a store's first known poll all is quiet.
    before = F.coalesce("last_quiet", F.lit(True))
    after = F.coalesce("quiet", before)

    def long(start: Column, end: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", start, end) > quiet_micros

    first = F.col("_prev").isNull()
    follows = first | (before & long(F.col("_prev.at"), F.col("at")))
    quiet = after & (F.col("_next").isNull() | long(F.col("at"), F.col("_next.at")))
    changed = points.select("store_id", "at", quiet.alias("quiet"), F.col("_next.at").alias("next_utc"), follows.alias("follows"))
    changed = changed.where(F.col("quiet") | F.col("follows")).drop("follows")
    return edges.join(touched, "store_id", "left_anti").unionByName(changed)


def quiet_alerts(edges: DataFrame, now: Column, quiet_micros: int) -> DataFrame:
    """Alerts as they stand at ``now``: a store's last poll raises one once it is old enough."""
    length = F.timestamp_diff("MICROSECOND", F.col("at"), F.coalesce(F.col("next_utc"), now))
    return edges.where(F.col("quiet") & (length > quiet_micros)).select(
        "store_id", F.col("at").alias("last_poll_utc"), add_micros("at", quiet_micros).alias("alert_utc"), F.col("next_utc").alias("resumed_utc")
    )


def quiet_store_alerts(
    spark: SparkSession,
    poll_stream: DataFrame,
    work_dir: str,
    checkpoint: str,
    start: datetime | str = "2023-01-08 00:00:00",
    until: datetime | str = "2023-01-26 00:00:00",
    quiet_after_hours: float = 2,
) -> DataFrame:
    """Keep a table of the times when a store had no poll for over ``quiet_after_hours``.

    The newest poll of any store serves as the clock, so a store that falls silent gets its
    alert while the others go on.  A late poll withdraws, splits or closes alerts.  When
    the stream has no more polls, stores still silent are judged as of ``until``.

    Each epoch writes a new version of the edges and of the alert table, so a repeated
    epoch or a restart changes nothing.
    """
    edges_path, alerts_path = f"{work_dir}/edges", f"{work_dir}/alerts"
    quiet_micros = round(quiet_after_hours * MICROS_PER_HOUR)
    counted = F.col("store_id").isNotNull() & (F.col("timestamp_utc") >= ts_literal(start)) & (F.col("timestamp_utc") <= ts_literal(until))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        polls = spread(batch.where(counted).select("store_id", F.col("timestamp_utc").alias("at")), "store_id", "at").distinct()
        edges = read_snapshot(spark, edges_path, EDGES, before=epoch_id)
        write_snapshot(add_polls(edges, polls, quiet_micros), edges_path, epoch_id)
        edges = read_snapshot(spark, edges_path, EDGES)
        newest = edges.agg(F.max("at")).first()[0]
        write_snapshot(quiet_alerts(edges, ts_literal(newest or until), quiet_micros), alerts_path, epoch_id)

    shared_dir(spark)
    run_until_caught_up(poll_stream, handle, checkpoint)
    written = versions(spark, edges_path)
    if written:
        final = quiet_alerts(read_snapshot(spark, edges_path, EDGES), ts_literal(until), quiet_micros)
        write_snapshot(final, alerts_path, written[-1])
    return read_snapshot(spark, alerts_path, ALERTS)
