"""Token counts of whole texts, without shuffling a single word.

Byte-pair merges of this kind of vocabulary never cross from one
space-separated word into the next, so a text's token count is the sum of its
words' counts.  Two tables hold those: the corpus's most frequent words with
their counts, broadcast to every worker, and a cache per worker for all others.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, read_table, tokenizer_bytes

# A word with the spaces before it.  One of the spaces is the tokenizer's own
# word mark, which it adds by itself to whatever it encodes.
SPACED_WORD = re.compile(r" +[^ ]*")
SPACE_MARK = "▁"
FREQUENT_WORDS = 4096
CACHED_WORDS = 400_000
CONTEXT_TOKENS = 4096


class WordLengths(dict):
    """Token counts by word: the frequent ones for good, others until the cache is full."""

    def __init__(self, frequent: dict[str, int], model: bytes, limit: int = CACHED_WORDS):
        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        # The word mark alone is one token; encoding an empty text gives none.
        count = len(self.encode(word)) if word else 1
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        if len(word) <= 64:
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if SPACE_MARK in text:
            text = text.replace(SPACE_MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(self[m[1:]] for m in SPACED_WORD.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


def check_word_bounded(model: bytes) -> None:
    """Raise unless no vocabulary piece reaches from one word into the next."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    inside = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    if any(inside.search(sp.id_to_piece(i)) for i in range(sp.get_piece_size())):
        raise ValueError("the vocabulary has pieces that span words; counts by word would be wrong")


def frequent_words(docs: DataFrame, text_col: str = "text", k: int = FREQUENT_WORDS) -> list[str]:
    """About the ``k`` most frequent words of all texts.

    Tasks keep bounded frequency sketches and only those are merged.  An
    approximate answer is enough: a word missing here is counted through a cache.
    """
    words = docs.select(F.explode(F.split(F.col(text_col), " ")).alias("w")).where(F.length("w") <= 64)
    # One answer per group of tasks first, so that no single task merges all sketches.
    parts = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")).agg(F.expr(f"approx_top_k(w, {k}, {4 * k})").alias("top"))
    top = parts.select(F.explode("top").alias("t")).groupBy("t.item").agg(F.sum("t.count").alias("n"))
    return [r["item"] for r in top.orderBy(F.desc("n"), "item").limit(k).collect()]


def count_tokens(
    docs: DataFrame, model: bytes, text_col: str = "text", output: str = "n_tokens", frequent: int = FREQUENT_WORDS
) -> DataFrame:
    """Append the token count of every whole text; a null or empty text has 0.

    Counts equal the tokenizer's own for the whole text without begin, end or
    other added tokens.  Repeated rows and null keys are counted like any row.
    """
    check_word_bounded(model)
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = {w: len(sp.encode(w)) if w else 1 for w in frequent_words(docs, text_col, frequent)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def start():
        lengths = WordLengths(shared.value, model)
        return lambda texts: [pa.array([lengths.of_text(t.as_py()) for t in texts], pa.int64())]

    return append_columns(docs, [text_col], T.StructType([T.StructField(output, T.LongType())]), start)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context of 4,096 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_bytes()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
