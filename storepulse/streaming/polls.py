"""Streaming jobs over arriving polls: ingest, hourly uptime, outages.

Each job reads its source as a file stream and handles every micro-batch
with ``foreachBatch``.  Outputs are ledgers or versioned snapshots keyed by
the epoch (see :mod:`storepulse.streaming.tables`), so results are exact
however late a poll arrives, and a restart from the checkpoint repeats
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.instants import floor_to_hour
from storepulse.plans.polls import store_outages
from storepulse.plans.uptime import matches
from storepulse.sources.loads import BATCH_COL, bad_feed_rows, insert_ignore, parsed_polls, read_batches, write_batch
from storepulse.sources.tables import STATUS_FEED, STORE_STATUS
from storepulse.session import shared_dir
from storepulse.streaming.tables import (
    days_touched,
    read_epoch,
    read_ledger,
    read_snapshot,
    run_until_caught_up,
    write_epoch,
    write_snapshot,
)

POLL_KEY = ["store_id", "timestamp_utc"]
QUARANTINE = T.StructType(list(STATUS_FEED.fields) + [T.StructField("reason", T.StringType())])


def poll_ingest_stream(
    spark: SparkSession,
    feed_stream: DataFrame,
    poll_table: str,
    quarantine_table: str,
    checkpoint: str,
) -> DataFrame:
    """Insert-ignore every arriving feed batch into ``poll_table``; return the rows appended.

    ``poll_table`` is a batch table (see :mod:`storepulse.sources.loads`)
    holding the existing polls.  Each epoch writes its new keys as batch
    ``epoch-N``, checking against every other batch, and its bad rows to the
    quarantine table.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        tag = f"epoch-{epoch_id:08d}"
        raw = batch.toDF(*STATUS_FEED.fieldNames())
        write_batch(bad_feed_rows(raw), quarantine_table, tag)
        good = parsed_polls(raw).checkpoint()
        current = read_batches(spark, poll_table, STORE_STATUS, keep_batch=True)
        current = current.where(F.col(BATCH_COL) != tag).select(*POLL_KEY)
        # Only target rows on the days this epoch touches can share a key with it.
        days = days_touched(good, "timestamp_utc")
        if days is not None:
            current = current.where(days)
        write_batch(insert_ignore(good, current, POLL_KEY, pick="status"), poll_table, tag)

    shared_dir(spark)
    run_until_caught_up(feed_stream, handle, checkpoint)
    appended = read_batches(spark, poll_table, STORE_STATUS, keep_batch=True)
    return appended.where(F.col(BATCH_COL).startswith("epoch-")).drop(BATCH_COL)


HOURLY_COUNTS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("uptime", T.LongType()),
    T.StructField("downtime", T.LongType()),
    T.StructField("n", T.LongType()),
])


def hourly_uptime_stream(
    spark: SparkSession,
    poll_stream: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    work_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Business-hours uptime and downtime per store and UTC hour, maintained as polls arrive.

    Each epoch keeps only polls never seen before (an anti-join against the
    ledger of seen polls), matches them with the static hours and zones, and
    writes their per-hour counts as a ledger partition.  The table's value is
    the sum over epochs, so late polls simply add to their hour.
    """
    seen_path = f"{work_dir}/seen_polls"
    counts_path = f"{work_dir}/hourly_counts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        polls = batch.select(*STORE_STATUS.fieldNames()).distinct()
        seen = read_ledger(spark, seen_path, STORE_STATUS, before_epoch=epoch_id)
        days = days_touched(polls, "timestamp_utc")
        if days is not None:
            seen = seen.where(days)
        cond = None
        for c in STORE_STATUS.fieldNames():
            e = polls[c].eqNullSafe(seen[c])
            cond = e if cond is None else cond & e
        new = polls.join(seen, cond, "left_anti")
        write_epoch(new, seen_path, epoch_id)
        fresh = read_epoch(spark, seen_path, STORE_STATUS, epoch_id)
        m = matches(fresh, menu_hours, store_timezone)
        delta = m.groupBy("store_id", floor_to_hour("timestamp_utc").alias("window_start")).agg(
            F.count_if(F.col("status") == "active").alias("uptime"),
            F.count_if(F.col("status") == "inactive").alias("downtime"),
            F.count("*").alias("n"),
        )
        write_epoch(delta, counts_path, epoch_id)

    shared_dir(spark)
    run_until_caught_up(poll_stream, handle, checkpoint)
    totals = read_ledger(spark, counts_path, HOURLY_COUNTS)
    return totals.groupBy("store_id", "window_start").agg(
        F.sum("uptime").alias("uptime"), F.sum("downtime").alias("downtime")
    )


OUTAGES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("start_utc", T.TimestampNTZType()),
    T.StructField("end_utc", T.TimestampNTZType()),
    T.StructField("n_polls", T.LongType()),
    T.StructField("recovered_utc", T.TimestampNTZType()),
])


def outage_stream(
    spark: SparkSession,
    poll_stream: DataFrame,
    work_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the outage table equal to the outages of all polls seen so far.

    Each epoch appends its polls to a ledger, recomputes the outages of only
    the stores it touched (from their full history, so a late poll can split,
    join or end earlier outages), and writes a new version of the table:
    untouched stores' outages carried over, touched stores' replaced.
    Outages that did not exist before the epoch and are still open become
    alert rows.
    """
    polls_path = f"{work_dir}/polls"
    table_path = f"{work_dir}/outages"
    alerts_path = f"{work_dir}/alerts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.select(*STORE_STATUS.fieldNames()), polls_path, epoch_id)
        history = read_ledger(spark, polls_path, STORE_STATUS)
        earliest = (
            read_epoch(spark, polls_path, STORE_STATUS, epoch_id)
            .where(F.col("store_id").isNotNull())
            .groupBy("store_id")
            .agg(F.min("timestamp_utc").alias("_since"))
        )
        previous = read_snapshot(spark, table_path, OUTAGES, before=epoch_id)
        # An outage that recovered at or before a store's earliest new poll
        # cannot change; the store's sequence is recomputed only from the
        # latest such recovery, which is an active poll.
        mine = previous.join(earliest, "store_id")
        stable = mine.where(F.col("recovered_utc") <= F.col("_since")).drop("_since")
        resume = stable.groupBy("store_id").agg(F.max("recovered_utc").alias("_resume"))
        touched = earliest.select("store_id").join(resume, "store_id", "left")
        suffix = history.join(touched, "store_id").where(F.col("_resume").isNull() | (F.col("timestamp_utc") >= F.col("_resume")))
        # The join gathers each store's polls; dealing them out again keeps a large store from staying
        # in one task.  They are read several times below.
        suffix = suffix.drop("_resume").repartition(*STORE_STATUS.fieldNames()).checkpoint()
        recomputed = store_outages(suffix)
        kept = previous.join(earliest.select("store_id"), "store_id", "left_anti")
        current = kept.unionByName(stable).unionByName(recomputed).checkpoint()
        write_snapshot(current, table_path, epoch_id)
        opened = current.join(previous.select("store_id", "start_utc"), ["store_id", "start_utc"], "left_anti")
        write_epoch(opened.select("store_id", "start_utc", F.lit("outage_opened").alias("alert")), alerts_path, epoch_id)

    shared_dir(spark)
    run_until_caught_up(poll_stream, handle, checkpoint)
    return read_snapshot(spark, table_path, OUTAGES)
