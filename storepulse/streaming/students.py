"""Streaming replay of student requests into the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.plans.students import DOC_COLUMNS, assign_student_ids, replay_requests
from storepulse.session import shared_dir
from storepulse.sources.tables import STUDENT_REQUESTS, STUDENTS
from storepulse.streaming.tables import (
    read_epoch,
    read_ledger,
    read_snapshot,
    run_until_caught_up,
    versions,
    write_epoch,
    write_snapshot,
)

LEDGER = T.StructType(list(STUDENT_REQUESTS.fields) + [T.StructField("target", T.StringType())])
FRONTIER = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("last_at", T.TimestampNTZType()),
    T.StructField("last_id", T.LongType()),
])


def _position(at: str = "received_at", rid: str = "request_id"):
    return F.struct(F.col(at).alias("at"), F.col(rid).alias("id"))


def student_request_stream(
    spark: SparkSession,
    request_stream: DataFrame,
    students: DataFrame,
    work_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Apply requests as they arrive, in received_at order, keeping the collection current.

    Each epoch appends its new request ids to the request ledger (repeats of
    applied ids are ignored), with the document id each request targets.  A
    document whose new requests all come after the last request applied to
    it continues from its stored state, replaying only the new requests; a
    document that received a late request is replayed from the snapshot over
    its whole history, so the late request takes effect where it belongs in
    time.  The next collection version is the previous one with the touched
    documents replaced; each request gets an outcome row.  Returns the
    current collection.
    """
    ledger = f"{work_dir}/requests"
    table = f"{work_dir}/collection"
    frontier_path = f"{work_dir}/frontier"
    outcomes_path = f"{work_dir}/outcomes"
    snapshot = students.select(*DOC_COLUMNS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        reqs = batch.select(*STUDENT_REQUESTS.fieldNames()).dropDuplicates(["request_id"])
        earlier = read_ledger(spark, ledger, LEDGER, before_epoch=epoch_id)
        new = reqs.join(earlier.select("request_id"), "request_id", "left_anti")
        log_creates = earlier.select(*STUDENT_REQUESTS.fieldNames()).where(F.col("op") == "create").unionByName(new)
        ids = assign_student_ids(new, snapshot, supplied_from=log_creates).select("request_id", "_id")
        targeted = new.join(ids, "request_id", "left").select(
            *STUDENT_REQUESTS.fieldNames(),
            F.when(F.col("op") == "create", F.col("_id")).otherwise(F.col("student_id")).alias("target"),
        )
        write_epoch(targeted, ledger, epoch_id)
        fresh = read_epoch(spark, ledger, LEDGER, epoch_id).checkpoint()

        touched = fresh.where(F.col("target").isNotNull()).groupBy("target").agg(
            F.min(_position()).alias("_first"), F.max(_position()).alias("_last")
        )
        frontier = read_snapshot(spark, frontier_path, FRONTIER, before=epoch_id)
        t = touched.join(frontier, "target", "left")
        in_order = F.col("last_at").isNull() | (F.col("_first") > _position("last_at", "last_id"))
        t = t.withColumn("_fast", in_order).checkpoint()
        fast_keys = t.where(F.col("_fast")).select("target")
        slow_keys = t.where(~F.col("_fast")).select("target")

        if any(v < epoch_id for v in versions(spark, table)):
            current = read_snapshot(spark, table, STUDENTS, before=epoch_id)
        else:
            current = snapshot
        # Documents with only later requests: continue from their stored state.
        fast_reqs = fresh.join(fast_keys, "target", "left_semi").unionByName(fresh.where(F.col("target").isNull()))
        fast_docs = current.join(fast_keys.withColumnRenamed("target", "_id"), "_id", "left_semi")
        fast_out, fast_coll = replay_requests(
            fast_reqs.drop("target"), fast_docs, order_by="received_at",
            ids=fast_reqs.where(F.col("op") == "create").select("request_id", F.col("target").alias("_id")),
        )
        # Documents that received a late request: their whole history again.
        history = read_ledger(spark, ledger, LEDGER).join(slow_keys, "target", "left_semi")
        slow_docs = snapshot.join(slow_keys.withColumnRenamed("target", "_id"), "_id", "left_semi")
        slow_out, slow_coll = replay_requests(
            history.drop("target"), slow_docs, order_by="received_at",
            ids=history.where(F.col("op") == "create").select("request_id", F.col("target").alias("_id")),
        )
        keys = touched.select(F.col("target").alias("_id"))
        replaced = fast_coll.unionByName(slow_coll).join(keys, "_id", "left_semi")
        nxt = current.join(keys, "_id", "left_anti").unionByName(replaced)
        write_snapshot(nxt.checkpoint(), table, epoch_id)

        moved = t.select(
            "target",
            F.when(F.col("last_at").isNull() | (F.col("_last") > _position("last_at", "last_id")), F.col("_last"))
            .otherwise(_position("last_at", "last_id")).alias("_p"),
        ).select("target", F.col("_p.at").alias("last_at"), F.col("_p.id").alias("last_id"))
        write_snapshot(frontier.join(touched.select("target"), "target", "left_anti").unionByName(moved).checkpoint(),
                       frontier_path, epoch_id)
        outcomes = fast_out.unionByName(slow_out.join(fresh.select("request_id"), "request_id", "left_semi"))
        write_epoch(outcomes, outcomes_path, epoch_id)

    shared_dir(spark)
    run_until_caught_up(request_stream, handle, checkpoint)
    return read_snapshot(spark, table, STUDENTS)
