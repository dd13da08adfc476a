"""Table layouts that make streaming writes idempotent and restartable.

Structured Streaming's ``foreachBatch`` may run an epoch again after a
failure.  Every write here is keyed by the epoch id and replaces exactly that
epoch's output, so a replayed epoch changes nothing.  Two layouts are used:

* a *ledger*: one partition per epoch of new rows (appended facts, partial
  counts); the table's value is the union or the sum over all epochs;
* a *versioned snapshot*: one partition per epoch holding the whole current
  state; readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.loads import is_folder, replace_partition, table_exists

VERSION = "version"
EPOCH = "epoch"


def read_stream_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table ``name`` under ``root``: ``<name>.parquet``, one file or a folder of files.

    Without ``files_per_batch`` a micro-batch takes all files there are.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{root}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_stream_folder(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream every Parquet file of a folder, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available through ``handler(batch, epoch_id)``, then stop.

    Progress is recorded in ``checkpoint``: a restart resumes after the last
    committed epoch.
    """
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def _write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    replace_partition(df, path, column, value)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one epoch of a ledger, replacing that epoch only."""
    _write_partition(df, path, EPOCH, epoch_id)


def read_ledger(spark: SparkSession, path: str, schema: T.StructType, before_epoch: int | None = None) -> DataFrame:
    """All rows of a ledger, optionally only those of epochs before ``before_epoch``."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).parquet(path)
    if before_epoch is not None:
        df = df.where(F.col(EPOCH) < before_epoch)
    return df.drop(EPOCH)


def read_epoch(spark: SparkSession, path: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """The rows one epoch wrote to a ledger."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).parquet(path).where(F.col(EPOCH) == epoch_id).drop(EPOCH)


def days_touched(batch: DataFrame, ts_col: str) -> Column | None:
    """A pushable filter on ``ts_col`` from the batch's first UTC day to its last.

    Later reads of large tables can then skip row groups outside those days.
    Without any timestamp in the batch there is no filter.
    """
    first, last = batch.agg(F.min(ts_col).cast("date"), F.max(ts_col).cast("date")).first()
    if first is None:
        return None
    start, end = (F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz") for d in (first, last))
    return (F.col(ts_col) >= start) & (F.col(ts_col) < end + F.expr("INTERVAL 1 DAY"))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a snapshot table, ascending."""
    if not table_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION}="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest version of a snapshot table (older than ``before`` when given); empty if none."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(VERSION, T.LongType())])
    return spark.read.schema(full).parquet(path).where(F.col(VERSION) == vs[-1]).drop(VERSION)


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Write a whole new version of a snapshot table, replacing that version only."""
    _write_partition(df, path, VERSION, version)
