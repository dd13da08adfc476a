"""The loader jobs: text poll batches, opening hours and zones into their tables.

Every job validates before it writes.  The poll table's key is
(store_id, timestamp_utc); a new poll is inserted only when no row of the
table has its key, repeats within a batch collapse to one row per key, and
the smallest status wins (null before any text).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.files import exact_csv_reader, write_exact_csv
from storepulse.sources.loads import (
    BATCH_COL,
    append_audit,
    bad_feed_rows,
    bind_by_position,
    checked_write,
    classify_feed,
    create_table,
    insert_ignore,
    load_table,
    parsed_polls,
    poll_table_copy,
    read_batches,
    table_exists,
    write_batch,
)
from storepulse.streaming.tables import days_touched
from storepulse.sources.tables import MENU_HOURS, SCHEMAS, STATUS_FEED, STORE_STATUS, STORE_TIMEZONE

POLL_KEY = ["store_id", "timestamp_utc"]


def insert_new_polls(feed: DataFrame, store_status: DataFrame) -> DataFrame:
    """The polls an insert-ignore of ``feed`` adds to ``store_status``: one per new key.

    Only days from the feed's first to its last are read from the poll table.
    """
    batch, polls = parsed_polls(feed), store_status.select(*POLL_KEY)
    days = days_touched(batch, "timestamp_utc")
    return insert_ignore(batch, polls if days is None else polls.where(days), POLL_KEY, pick="status")


def checked_status_load(feed: DataFrame) -> DataFrame:
    """Every feed row that makes the batch fail, raw text unchanged, with its reason."""
    return bad_feed_rows(feed)


def append_by_position(batch: DataFrame, store_status: DataFrame) -> DataFrame:
    """``store_status`` with the loadable rows of ``batch`` appended, columns matched by position.

    ``batch`` has three text columns in the poll table's order, whatever
    their names.  No deduplication: repeated rows are appended again.
    """
    positional = batch.toDF(*STATUS_FEED.fieldNames())
    coerced = bind_by_position(parsed_polls(positional), STORE_STATUS)
    return store_status.select(*STORE_STATUS.fieldNames()).unionByName(coerced)


def _audit_reasoned(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed batch with a ``reason`` column: a value that cannot take the target's type."""
    bound = df.toDF(*schema.fieldNames())
    checks = [
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f"bad_{f.name}"))
        for f in schema.fields
    ]
    return bound.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
        F.coalesce(*checks).alias("reason"),
    )


def ingest_store_tables(
    spark: SparkSession,
    feed: DataFrame,
    menu_hours_batch: DataFrame,
    store_timezone_batch: DataFrame,
    poll_table: str,
    hours_table: str,
    zone_table: str,
    audit_table: str,
    batch_id: str,
) -> tuple[DataFrame, DataFrame]:
    """Load the three batches, each accepted or rejected whole; one audit row per table.

    Polls are keyed by (store_id, timestamp_utc) with the smallest status
    winning; hours and zones are keyed by all their columns.  Returns the
    audit rows of this batch and the bad rows of rejected batches.
    """
    polls = classify_feed(feed.toDF(*STATUS_FEED.fieldNames())).select(
        F.col("_store_id").alias("store_id"), "status", F.col("_ts").alias("timestamp_utc"), "reason"
    )
    results = []
    rejects = []
    r, bad = load_table(spark, "store_status", polls, poll_table, STORE_STATUS, POLL_KEY, batch_id, pick="status")
    results.append(r)
    if r["outcome"] == "rejected":
        rejects.append(
            bad_feed_rows(feed.toDF(*STATUS_FEED.fieldNames())).select(
                F.lit("store_status").alias("table_name"),
                F.to_json(F.struct("store_id", "status", "timestamp_utc")).alias("row"),
                "reason",
            )
        )
    for name, batch, schema, table in (
        ("menu_hours", menu_hours_batch, MENU_HOURS, hours_table),
        ("store_timezone", store_timezone_batch, STORE_TIMEZONE, zone_table),
    ):
        classified = _audit_reasoned(batch, schema)
        r, bad = load_table(spark, name, classified, table, schema, schema.fieldNames(), batch_id)
        results.append(r)
        if r["outcome"] == "rejected":
            rejects.append(bad.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*schema.fieldNames())).alias("row"), "reason"))
    audit = append_audit(spark, audit_table, results, batch_id)
    reject_schema = "table_name string, row string, reason string"
    bad_rows = spark.createDataFrame([], reject_schema)
    for rj in rejects:
        bad_rows = bad_rows.unionByName(rj)
    return audit, bad_rows


def ingest_restart(
    spark: SparkSession,
    feed: DataFrame,
    poll_table: str,
    quarantine_table: str,
    run_id: str,
    n_chunks: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the feed's good rows into ``poll_table`` in restartable chunks; return the whole table.

    Feed rows are split into ``n_chunks`` by a hash of their key, so every
    key lives in exactly one chunk and chunks are independent.  Each chunk is
    written as its own batch (``run_id``-chunk) and then recorded in a
    progress table; a rerun skips recorded chunks and redoes any other one
    from scratch, replacing whatever a stopped attempt left.  Bad rows go to
    the quarantine table.  ``stop_after`` stops after that many chunks, to
    exercise a restart.
    """
    if not table_exists(spark, poll_table):
        raise ValueError(f"no poll table at {poll_table}")
    progress_table = poll_table.rstrip("/") + "_progress"
    progress_schema = T.StructType([T.StructField("chunk", T.StringType())])
    create_table(spark, progress_table, progress_schema)
    done = {r.chunk for r in read_batches(spark, progress_table, progress_schema).where(F.col("chunk").startswith(run_id)).collect()}

    raw = feed.toDF(*STATUS_FEED.fieldNames())
    write_batch(bad_feed_rows(raw), quarantine_table, run_id)
    good = parsed_polls(raw).withColumn("_chunk", F.pmod(F.xxhash64(*POLL_KEY), F.lit(n_chunks)))
    processed = 0
    for k in range(n_chunks):
        chunk_id = f"{run_id}-{k:04d}"
        if chunk_id in done:
            continue
        if stop_after is not None and processed >= stop_after:
            break
        current = read_batches(spark, poll_table, STORE_STATUS, keep_batch=True)
        current = current.where(F.col(BATCH_COL) != chunk_id).select(*POLL_KEY)
        part = good.where(F.col("_chunk") == k).drop("_chunk")
        write_batch(insert_ignore(part, current, POLL_KEY, pick="status"), poll_table, chunk_id)
        write_batch(spark.createDataFrame([(chunk_id,)], progress_schema), progress_table, chunk_id)
        processed += 1
    return read_batches(spark, poll_table, STORE_STATUS)


def start_poll_table(spark: SparkSession, store_status: DataFrame, poll_table: str) -> None:
    """A poll table at ``poll_table`` that starts as a copy of ``store_status``."""
    poll_table_copy(spark, store_status, poll_table)


def write_status_csv(store_status: DataFrame, path: str, single_file: bool = False) -> None:
    """Write polls as headed CSV with microsecond timestamps, keeping spaces and nulls.

    Null is written as an empty field and an empty text as ``""``, so both
    survive a read.  ``single_file`` coalesces to one ordered file, for small
    exports only.
    """
    df = store_status.select(*STORE_STATUS.fieldNames())
    if single_file:
        write_exact_csv(df.coalesce(1), path, rows_per_file=0)
    else:
        write_exact_csv(df, path)


def read_status_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a poll CSV folder with the declared schema (or with type inference)."""
    reader = exact_csv_reader(spark)
    if not infer:
        return reader.schema(STORE_STATUS).csv(path)
    # Zoneless timestamps are inferred as TIMESTAMP_NTZ only under this
    # setting; inference happens when the reader is built, so it is set just
    # for that call and then restored.
    conf = spark.conf
    previous = conf.get("spark.sql.timestampType", None)
    conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        return reader.option("inferSchema", True).option("preferDate", False).csv(path)
    finally:
        if previous is None:
            conf.unset("spark.sql.timestampType")
        else:
            conf.set("spark.sql.timestampType", previous)


def status_csv_roundtrip(store_status: DataFrame, path: str) -> DataFrame:
    """Write the poll table as CSV at ``path`` and read it back with its declared schema."""
    write_status_csv(store_status, path)
    return read_status_csv(store_status.sparkSession, path)


def checked_status_write(feed: DataFrame, target_table: str, batch_id: str) -> DataFrame:
    """Write the feed's polls to ``target_table`` only if no row is bad; return the bad rows."""
    return checked_write(feed.toDF(*STATUS_FEED.fieldNames()), target_table, batch_id)


def load_csv_tables(spark: SparkSession, files: dict[str, str], base: str, batch_id: str) -> DataFrame:
    """Load headed CSV files (table name -> path) into their tables under ``base``.

    Columns match by position, whatever the header says.  A row equal in all
    columns to one already loaded is skipped, so a second load adds nothing.  One
    unreadable value or a wrong number of fields rejects that table's load whole;
    the others still load.  Outcomes go to the ``load_log`` table.  Returns the
    rows of all tables, with the columns a table lacks as null.
    """
    log, loaded = [], None
    for name, path in files.items():
        schema, table = SCHEMAS[name], f"{base}/{name}"
        parsed = exact_csv_reader(spark).schema(T.StructType([*schema.fields, T.StructField("reason", T.StringType())]))
        # Parsed once: the check and the load both read the staged rows.
        write_batch(parsed.option("columnNameOfCorruptRecord", "reason").csv(path), f"{base}/{name}_staged", batch_id)
        staged = spark.read.parquet(f"{base}/{name}_staged/{BATCH_COL}={batch_id}")
        create_table(spark, table, schema)
        outcome, _ = load_table(spark, name, staged, table, schema, schema.fieldNames(), batch_id)
        log.append(outcome)
        rows = read_batches(spark, table, schema).withColumn("table_name", F.lit(name))
        loaded = rows if loaded is None else loaded.unionByName(rows, allowMissingColumns=True)
    append_audit(spark, f"{base}/load_log", log, batch_id)
    return loaded.select("table_name", *[c for c in loaded.columns if c != "table_name"])
