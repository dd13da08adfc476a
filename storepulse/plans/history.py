"""Stored histories kept current: daily uptime as poll batches arrive, and every version of a student document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ordered import DEFAULT_ROWS_PER_SPLIT, neighbors
from storepulse.plans.ingest import insert_new_polls
from storepulse.plans.reports import store_by_date
from storepulse.plans.students import DOC_COLUMNS, FIELDS, score_requests
from storepulse.plans.uptime import daily_uptime_history
from storepulse.session import shared_dir
from storepulse.sources.loads import BATCH_COL, partition_path, read_batch, read_batches, table_exists, write_batch
from storepulse.sources.tables import STORE_STATUS

MEASURES = ["uptime_hours", "downtime_hours", "n_matches"]


def revise_history(added: DataFrame, history: DataFrame) -> DataFrame:
    """History rows that ``added`` (the daily history of new polls alone) changes, before and after.

    Every count is a sum over polls and a new poll shares no store and instant with an
    old one, so new counts are the stored ones plus those of the new polls.
    """
    days = [r[0] for r in added.select("date_utc").distinct().collect()]
    stored = history.where(F.col("date_utc").isin(days)).select(
        F.col("store_id"), F.col("date_utc"), *[F.col(m).alias(f"old_{m}") for m in MEASURES]
    )
    joined = added.join(stored, ["store_id", "date_utc"], "left")
    pairs = [(F.col(f"old_{m}"), (F.coalesce(f"old_{m}", F.lit(0)) + F.col(m)).alias(f"new_{m}")) for m in MEASURES]
    return joined.select("store_id", "date_utc", *[c for pair in pairs for c in pair])


def restate_history(revised: DataFrame, path: str) -> None:
    """Write revised rows into the history at ``path``, rewriting only the dates they lie on.

    The new values are absolute, so a restatement that was cut short can be run again.
    """
    spark = revised.sparkSession
    days = [r[0] for r in revised.select("date_utc").distinct().collect()]
    if not days:
        return
    kept = spark.read.parquet(path).where(F.col("date_utc").isin(days)).join(revised, ["store_id", "date_utc"], "left_anti")
    fresh = revised.select("store_id", "date_utc", *[F.col(f"new_{m}").alias(m) for m in MEASURES])
    shared_dir(spark)
    # Stored first: the files being read are the ones replaced.
    store_by_date(kept.select(*fresh.columns).unionByName(fresh).checkpoint(), path)


def refresh_uptime_history(
    feed: DataFrame,
    menu_hours: DataFrame,
    store_timezone: DataFrame,
    poll_table: str,
    history: str,
    revisions: str,
    batch_id: str,
) -> DataFrame:
    """Load a text poll batch and bring the stored daily history up to date; return the revised rows.

    Only the new polls are matched with opening hours.  The revisions of each batch are
    kept, so a batch that was stopped midway resumes from where it was; run it to its end
    before the next one.  Loading the same polls again under another id revises nothing.
    """
    spark = feed.sparkSession
    if not table_exists(spark, f"{partition_path(revisions, BATCH_COL, batch_id)}/_SUCCESS"):
        polls = read_batches(spark, poll_table, STORE_STATUS, keep_batch=True).where(F.col(BATCH_COL) != batch_id)
        write_batch(insert_new_polls(feed, polls.drop(BATCH_COL)), poll_table, batch_id)
        new = read_batch(spark, poll_table, STORE_STATUS, batch_id)
        shared_dir(spark)
        added = daily_uptime_history(new, menu_hours, store_timezone).checkpoint()
        write_batch(revise_history(added, spark.read.parquet(history)), revisions, batch_id)
    revised = spark.read.parquet(partition_path(revisions, BATCH_COL, batch_id))
    restate_history(revised, history)
    return revised


def student_version_history(
    requests: DataFrame, students: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Every version of every document, with the requests that started and ended it.

    ``from_request`` is null for versions of the initial collection, ``to_request`` for
    current ones.  The collection as it stood after request n is :func:`collection_after`.
    """
    _, scored = score_requests(requests, students, rows_per_split=rows_per_split)
    created = F.col("outcome") == "created"
    values = [
        F.when(created, F.col(f"c_{f}")).otherwise(F.coalesce(F.col(f"u_{f}"), F.col(f"_before_{f}"))).alias(f) for f in FIELDS
    ]
    changes = scored.where(F.col("outcome").isin("created", "modified", "deleted")).select(
        F.col("target").alias("_id"), F.col("request_id").alias("from_request"), (F.col("outcome") == "deleted").alias("gone"), *values
    )
    first = students.select("_id", F.lit(None).cast("long").alias("from_request"), F.lit(False).alias("gone"), *FIELDS)
    # Initial versions come before every request, whatever its number.
    rows = changes.unionByName(first).withColumn("started", F.col("from_request").isNotNull())
    position = F.coalesce(F.col("from_request"), F.lit(0))
    ordered = neighbors(rows, ["_id"], ["started", "from_request"], position, rows_per_split=rows_per_split)
    versions = ordered.where(~F.col("gone"))
    return versions.select("_id", "from_request", F.col("_next.from_request").alias("to_request"), *FIELDS)


def collection_after(versions: DataFrame, request_id: int) -> DataFrame:
    """The collection as it stood just after a request, from the version table."""
    begun = F.col("from_request").isNull() | (F.col("from_request") <= request_id)
    lasting = F.col("to_request").isNull() | (F.col("to_request") > request_id)
    return versions.where(begun & lasting).select(*DOC_COLUMNS)


def start_uptime_history(polls: DataFrame, menu_hours: DataFrame, store_timezone: DataFrame, path: str) -> None:
    """Store the daily history of all polls at ``path``, the base that later batches revise."""
    store_by_date(daily_uptime_history(polls, menu_hours, store_timezone), path)
