"""Loading batches into Parquet tables: insert-ignore, checked loads, audits.

A target table is a Parquet folder partitioned by ``load_batch``.  Each load
writes its rows as one partition by that partition's own path, so running
the same batch again replaces exactly its own rows and nothing else, and a
job that dies mid-write leaves no partial partition after the rerun.  That is
what makes every load here safe to repeat and to resume.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.feed import bad_reason, parse_store_id, parse_utc_timestamp
from storepulse.sources.tables import STORE_STATUS

BATCH_COL = "load_batch"


# --------------------------------------------------------------------------
# Batch tables
# --------------------------------------------------------------------------

def with_batch_column(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.StringType())])


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch table at ``path`` unless one is there already."""
    if not table_exists(spark, path):
        spark.createDataFrame([], with_batch_column(schema)).write.mode("append").partitionBy(BATCH_COL).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_batches(spark: SparkSession, path: str, schema: T.StructType, keep_batch: bool = False) -> DataFrame:
    """All rows of a batch table (optionally with their ``load_batch``)."""
    df = spark.read.schema(with_batch_column(schema)).parquet(path)
    return df if keep_batch else df.drop(BATCH_COL)


def partition_path(path: str, column: str, value: str | int) -> str:
    """Folder of the partition ``column`` = ``value``; Spark reads the %XX in its name back as characters."""
    name = re.sub(r"[^\w .~-]", lambda m: f"%{ord(m[0]):02X}" if ord(m[0]) < 256 else m[0], str(value))
    return f"{path}/{column}={name}"


def replace_partition(df: DataFrame, path: str, column: str, value: str | int) -> None:
    """Write ``df`` as the partition ``column`` = ``value`` of the table at ``path``.

    The partition is written by its own path, so a result without rows replaces
    an earlier one too.
    """
    df.write.mode("overwrite").parquet(partition_path(path, column, value))


def write_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Write ``df`` as batch ``batch_id`` of the table, replacing that batch only."""
    replace_partition(df, path, BATCH_COL, batch_id)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: str) -> DataFrame:
    return read_batches(spark, path, schema, keep_batch=True).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)


# --------------------------------------------------------------------------
# Text poll batches
# --------------------------------------------------------------------------

def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``reason`` (null for loadable rows) and the parsed values."""
    return feed.select(
        "store_id",
        "status",
        "timestamp_utc",
        bad_reason("store_id", "timestamp_utc").alias("reason"),
        parse_store_id("store_id").alias("_store_id"),
        parse_utc_timestamp("timestamp_utc").alias("_ts"),
    )


def bad_feed_rows(feed: DataFrame) -> DataFrame:
    """Every row that would make a load fail, raw text unchanged, with its reason."""
    return classify_feed(feed).where(F.col("reason").isNotNull()).select("store_id", "status", "timestamp_utc", "reason")


def parsed_polls(feed: DataFrame) -> DataFrame:
    """Loadable feed rows in the poll table's types; bad rows dropped."""
    return (
        classify_feed(feed)
        .where(F.col("reason").isNull())
        .select(F.col("_store_id").alias("store_id"), "status", F.col("_ts").alias("timestamp_utc"))
    )


def bind_by_position(batch: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Rename a batch's columns to the target's, by position, and coerce to its types."""
    if len(batch.columns) != len(target_schema.fields):
        raise ValueError(f"batch has {len(batch.columns)} columns, target has {len(target_schema.fields)}")
    renamed = batch.toDF(*[f.name for f in target_schema.fields])
    return renamed.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target_schema.fields])


# --------------------------------------------------------------------------
# Insert-ignore
# --------------------------------------------------------------------------

def smallest_text_null_first(c: str) -> Column:
    """Aggregate: null when any value is null, else the smallest by code point."""
    return F.when(F.max(F.col(c).isNull()), F.lit(None)).otherwise(F.min(c))


def one_per_key(batch: DataFrame, keys: list[str], pick: str | None = None) -> DataFrame:
    """Collapse repeats within a batch to one row per key.

    ``pick`` names a column whose smallest value (null first) wins; without it
    the key is all columns and this is a plain distinct.
    """
    if pick is None:
        return batch.distinct()
    others = [c for c in batch.columns if c not in keys and c != pick]
    if others:
        raise ValueError("one_per_key needs every non-key column to be the pick column")
    return batch.groupBy(*keys).agg(smallest_text_null_first(pick).alias(pick)).select(*batch.columns)


def new_rows(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``, nulls comparing equal."""
    cond = None
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    for k in keys:
        c = batch[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return batch.join(t, cond, "left_anti")


def insert_ignore(batch: DataFrame, target: DataFrame, keys: list[str], pick: str | None = None) -> DataFrame:
    """The rows an insert-ignore adds: one per new key, existing rows winning."""
    return new_rows(one_per_key(batch, keys, pick), target, keys)


# --------------------------------------------------------------------------
# Checked loads and audit rows
# --------------------------------------------------------------------------

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_bad", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def load_table(
    spark: SparkSession,
    name: str,
    classified: DataFrame,
    target_path: str,
    target_schema: T.StructType,
    keys: list[str],
    batch_id: str,
    pick: str | None = None,
) -> tuple[dict, DataFrame]:
    """Validate a whole batch, then insert-ignore it into a batch table, or reject it.

    ``classified`` holds the target columns plus ``reason`` (null for good
    rows).  One aggregate decides the outcome; a batch with any bad row
    writes nothing.  Returns the audit values and the batch's bad rows.
    """
    counts = classified.agg(F.count("*").alias("n"), F.count("reason").alias("bad")).first()
    rows_read, rows_bad = int(counts["n"]), int(counts["bad"])
    bad = classified.where(F.col("reason").isNotNull())
    if rows_bad:
        return dict(table_name=name, rows_read=rows_read, rows_bad=rows_bad, rows_inserted=0, outcome="rejected"), bad
    create_table(spark, target_path, target_schema)
    current = read_batches(spark, target_path, target_schema, keep_batch=True)
    current = current.where(F.col(BATCH_COL) != batch_id).drop(BATCH_COL)
    batch = classified.select(*[f.name for f in target_schema.fields])
    write_batch(insert_ignore(batch, current, keys, pick), target_path, batch_id)
    inserted = read_batch(spark, target_path, target_schema, batch_id).count()
    return dict(table_name=name, rows_read=rows_read, rows_bad=0, rows_inserted=inserted, outcome="loaded"), bad


def append_audit(spark: SparkSession, audit_path: str, rows: list[dict], batch_id: str) -> DataFrame:
    """Append one audit row per table under ``batch_id``; returns those rows."""
    df = spark.createDataFrame([tuple(r[f.name] for f in AUDIT_SCHEMA.fields) for r in rows], AUDIT_SCHEMA)
    write_batch(df, audit_path, batch_id)
    return read_batch(spark, audit_path, AUDIT_SCHEMA, batch_id)


def checked_write(feed: DataFrame, target_path: str, batch_id: str) -> DataFrame:
    """Write a text poll batch only when every row is good; return the bad rows.

    The bad rows are materialised (written next to the target) before the
    decision, so the answer returned is the one the decision was based on.
    """
    spark = feed.sparkSession
    bad_path = target_path.rstrip("/") + "_rejects"
    write_batch(bad_feed_rows(feed), bad_path, batch_id)
    bad_schema = T.StructType(list(feed.schema.fields) + [T.StructField("reason", T.StringType())])
    bad = read_batch(spark, bad_path, bad_schema, batch_id)
    if bad.limit(1).count() == 0:
        write_batch(parsed_polls(feed), target_path, batch_id)
    return bad


def poll_table_copy(spark: SparkSession, store_status: DataFrame, path: str) -> None:
    """Start a poll batch table at ``path`` holding a copy of ``store_status`` as batch ``initial``."""
    create_table(spark, path, STORE_STATUS)
    write_batch(store_status.select(*STORE_STATUS.fieldNames()), path, "initial")
