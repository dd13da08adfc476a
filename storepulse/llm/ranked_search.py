"""Best documents for each query text, found with the best position algorithm.

A term's impact list holds the documents with the term, greatest impact first.  A
query reads its lists from the top.  Every document met is looked up in all lists at
once, which also tells its place in each.  A list's best position is the end of its
unbroken run of places seen this way.  No unseen document can score more than the
impacts just past the best positions add up to, and once that is strictly below the
last score still needed, the search stops.

Each batch of documents is a shard with lists of its own, built where the documents
are read, so no term's documents ever meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from storepulse.llm.common import ranges, read_table
from storepulse.llm.words import Powers, chunks, word_fingerprints

RESULTS = 50
# Query text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
FIRST_READ = 16
MERGED_TASKS = 64


@dataclass
class Queries:
    """Query ids, the fingerprints of all query words in order, and each query's terms as places in those."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        powers, words = Powers(), {}
        for item, text in rows:
            found = word_fingerprints([(text or "").encode("utf-8", "replace")], powers)[0]
            words[item] = np.union1d(words.get(item, found[:0]), found)
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words.values()]))
        return cls(list(words), vocabulary, [np.searchsorted(vocabulary, w) for w in words.values()])


def postings(texts: list[str | None], vocabulary: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """Words of each text, and text, term and count of each known term in it, in this order."""
    lengths, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)]
    for first, part in chunks(texts):
        words, at = word_fingerprints(part, powers)
        lengths[first : first + len(part)] = np.diff(at)
        slot = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[slot] == words)
        text = np.searchsorted(at, known, side="right") - 1 + first
        found.append(text * len(vocabulary) + slot[known])
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    return lengths, pairs // len(vocabulary), pairs % len(vocabulary), counts


def corpus_statistics(docs: DataFrame, queries: Queries, text_col: str) -> tuple[int, int, np.ndarray]:
    """Texts with words, their words, and the texts that hold each query term."""
    vocabulary = queries.vocabulary
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, powers = np.zeros(size + 2, np.int64), Powers()
        for batch in batches:
            lengths, _, term, _ = postings(batch.column(0).to_pylist(), vocabulary, powers)
            totals += np.append(np.bincount(term, minlength=size), [np.count_nonzero(lengths), lengths.sum()])
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "n"])

    totals = np.zeros(size + 2, np.int64)
    for term, n in docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class ImpactLists:
    """A shard's postings by term, greatest impact first, and by text for direct access."""

    def __init__(self, text: np.ndarray, term: np.ndarray, impact: np.ndarray, texts: int, terms: int):
        order = np.lexsort((-impact, term))
        self.text, self.impact = text[order], impact[order]
        self.lists = np.searchsorted(term[order], np.arange(terms + 1))
        self.entries = np.searchsorted(text, np.arange(texts + 1))
        self.term, self.entry_impact, self.place = term, impact, np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts of at least the score ``least``, the ``k`` best and their ties among them, with scores."""
        wanted = np.zeros(len(self.lists) - 1, bool)
        wanted[terms] = True
        best, end = self.lists[terms], self.lists[terms + 1]
        read, step = best, FIRST_READ
        marks = bytearray(len(self.text))
        seen, met = np.frombuffer(marks, np.uint8), np.zeros(len(self.entries) - 1, bool)
        texts, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while self.impact[best[best < end]].sum() >= least:
            read = np.maximum(read, best)
            upto = np.minimum(read + step, end)
            new = np.unique(self.text[ranges(read, upto)])
            new = new[~met[new]]
            met[new] = True
            first, last = self.entries[new], self.entries[new + 1]
            entry = ranges(first, last)
            counted = wanted[self.term[entry]]
            sums = np.concatenate([[0], np.cumsum(np.where(counted, self.entry_impact[entry], 0))])
            ends = np.cumsum(last - first)
            texts = np.append(texts, new)
            scores = np.append(scores, sums[ends] - sums[ends - (last - first)])
            seen[self.place[entry[counted]]] = 1
            gaps = [(marks.find(0, a, b), b) for a, b in zip(best.tolist(), end.tolist(), strict=True)]
            best = np.array([b if gap < 0 else gap for gap, b in gaps], np.int64)
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            read, step = upto, step * 2
        good = scores >= least
        return texts[good], scores[good]


def search_block(docs: DataFrame, queries: Queries, k: int, id_col: str, text_col: str, out: T.StructType) -> DataFrame:
    """The ``k`` best documents of each task for each query: item_id, doc_id and score."""
    n, words, holding = corpus_statistics(docs, queries, text_col)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((vars(queries), weight))
    types = [to_arrow_type(f.dataType) for f in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, weight = shared.value
        queries, powers = Queries(**values), Powers()
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lengths, text, term, count = postings(batch.column(1).to_pylist(), queries.vocabulary, powers)
            norm = 50 + 50 * lengths * n // max(words, 1)
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[text]))
            lists = ImpactLists(text, term, impact, len(ids), len(queries.vocabulary))
            for q, terms in enumerate(queries.terms):
                held, scores = top[q]
                found, new = lists.search(terms, k, int(scores[-1]) if len(scores) == k else 1)
                held, scores = np.append(held, ids[found]), np.append(scores, new)
                order = np.lexsort((held, -scores))[:k]
                top[q] = held[order], scores[order]
        for item, (held, scores) in zip(queries.ids, top, strict=True):
            columns = [[item] * len(held), held, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=out.names)

    return docs.select(F.col(id_col).cast("long"), text_col).where(F.col(id_col).isNotNull()).mapInArrow(run, out)


def best_ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = RESULTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents that score highest for each query: item_id, rank, doc_id, score.

    ``queries`` has item_id and text; the texts of one id are one query.  Null and empty
    texts match nothing.  Only scores above 0 count; equal ones are ranked by document
    id, which must be whole numbers.  Documents without an id count in the statistics but
    can't be named, so they are left out.  Repeated rows are ranked one by one.  Queries
    are collected and broadcast in blocks of bounded text, all texts of an id in one block.
    """
    known = queries.select("item_id", "text").distinct()
    blocks = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    out = T.StructType([queries.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = docs.sparkSession.createDataFrame([], out)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        wanted = Queries.of([(r[0], r[1]) for r in rows])
        if len(wanted.vocabulary):
            found = found.unionByName(search_block(docs, wanted, k, id_col, text_col, out))
    # Tasks are merged in groups first, so that no task gets every other's results for a query.
    groups = found.withColumn("part", F.spark_partition_id() % MERGED_TASKS)
    return best_ranked(best_ranked(groups, k, "item_id", "part"), k, "item_id").select("item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
