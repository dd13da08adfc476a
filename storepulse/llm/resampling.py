"""Documents drawn so that the sample resembles a target corpus.

Texts are bags of word n-grams hashed into buckets.  A bucket's gain is how much
more often the target holds it than the corpus does, on a log scale; a document's
weight is the sum over its n-grams.  Weights plus Gumbel noise, ranked, draw
without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, read_table
from storepulse.plans.reports import number_rows
from storepulse.session import fresh_dir

BUCKETS = 10_000
# Text whose n-grams are held in memory at once.
BLOCK_BYTES = 1 << 20
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Words and the buckets of all runs of one to three words, block by block of a text."""
    data, at, before = (text or "").encode("utf-8", "replace").translate(WORDS_ONLY), 0, []
    while at < len(data):
        end = data.find(b" ", at + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        words = before + data[at:end].split()
        spaced = b" ".join(words).replace(b" ", b"\n ").split(b"\n")
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced[1:], ones))
        threes = list(map(crc32, spaced[2:], twos))
        old = len(before)
        new = ones[old:] + twos[max(old - 1, 0) :] + threes[max(old - 2, 0) :]
        yield len(words) - old, np.array(new, np.int64) % BUCKETS
        at, before = end, words[-2:]


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py()):
                    total.update(buckets.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], names=["bucket", "n"])

    rows = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs])


WEIGHED = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")])


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """Append ``n_words``, ``n_features`` and ``weight``; a null or empty text has 0 of each."""

    def start():
        def of_text(text: str | None) -> tuple[int, int, int]:
            parts = [(n, len(b), int(gains[b].sum())) for n, b in feature_buckets(text)]
            return tuple(map(sum, zip((0, 0, 0), *parts, strict=True)))

        return lambda texts: [pa.array(c, pa.int64()) for c in zip(*(of_text(t.as_py()) for t in texts), strict=True)]

    return append_columns(docs, [text_col], WEIGHED, start)


def noise(key: F.Column, seed: int) -> F.Column:
    """Thousandths of a Gumbel variate that a record's key decides, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n_words, n_features, weight, score and its rank if drawn.

    ``percent`` of the documents with ``min_words`` words are drawn, highest scores
    first, then smallest ids.  Null texts have weight 0 and are never drawn; a null id
    gets noise like any other; repeated rows are drawn one by one.  The other columns of
    ``docs`` are left out, so those may have any names: join the ids to get them.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    path = fresh_dir(spark, "resampling")
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    # Stored, the weights are computed once, though sorting reads its input twice.
    weigh(texts, gains).drop("text").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("score", F.col("weight") + noise(F.col("key"), seed))
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    ordered = scored.orderBy(F.desc(fit), F.desc("score"), F.asc_nulls_last("key"), "row")
    ranked = number_rows(ordered.drop("row"), "place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return ranked.select(F.col("key").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank"))


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts."""
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
