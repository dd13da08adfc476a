"""Records dealt over weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, scaled by the shard's weight, and
the highest one takes the record.  A new shard can only win records for itself, so
growing from n to n + 1 equal shards moves one record in n + 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import read_table
from storepulse.session import fresh_dir

SHARDS = 24
# A record takes some room besides its text.
RECORD_BYTES = 8


def draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's bid for a key: an exponential variate's inverse times the weight, and the shard."""
    # The text of a key hashes alike whether it is stored as an int or a long.
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    return F.struct((F.lit(-float(weight)) / F.log((bits + 0.5) / 2.0**53)).alias("bid"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that a key belongs to; null keys are one key.  Weights must be above 0."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    bids = [draw(key, i, w) for i, w in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def number_in_shards(records: DataFrame, shards: int, path: str) -> DataFrame:
    """Append ``slot``, a number from 0 without gaps within each ``shard``.

    The records are stored at ``path`` with their place among their task's own; adding
    what earlier tasks hold of the shard needs only counts, so no record is sorted or
    moved and a large shard is no burden on any task.
    """
    schema = T.StructType([*records.schema.fields, T.StructField("_place", T.LongType())])
    at = records.columns.index("shard")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shards, np.int64)
        for batch in batches:
            shard = batch.column(at).to_numpy()
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) + np.repeat(held - np.cumsum(counts) + counts, counts)
            held += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=schema.names)

    records.mapInArrow(places, schema).withColumn("_task", F.spark_partition_id()).write.parquet(path)
    stored = records.sparkSession.read.parquet(path)
    sizes = stored.groupBy("shard", "_task").agg(F.count("*").alias("_n"))
    earlier = F.expr("sum(_n) over (partition by shard order by _task rows between unbounded preceding and 1 preceding)")
    before = sizes.select("shard", "_task", F.coalesce(earlier, F.lit(0)).alias("_before"))
    numbered = stored.join(before, ["shard", "_task"])
    return numbered.select(*records.columns, (F.col("_before") + F.col("_place")).alias("slot"))


def write_shards(docs: DataFrame, path: str, weights: list[float], id_col: str = "doc_id") -> None:
    """Write whole records to a new table at ``path``, one folder per shard.

    Adaptive execution gives a large shard several files.  An input column named
    ``shard`` is replaced; empty tables give an empty one.
    """
    placed = docs.withColumn("shard", shard_of(F.col(id_col), weights))
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def place_records(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per record: its size and checksum, its shard and slot, and its shard if there were one more.

    Null texts are as empty ones.  Repeated rows share a shard and have slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(
        F.col(id_col),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), [1.0] * shards).alias("shard"),
        shard_of(F.col(id_col), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_in_shards(records, shards, fresh_dir(docs.sparkSession, "shards"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents over 24 shards; id and shard count alone decide where each goes."""
    placed = place_records(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
