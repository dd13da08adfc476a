"""Benchmark phrases found in training texts with an FM-index per shard.

A phrase is 13 consecutive words of a benchmark item, or a whole item of fewer.
Each batch of documents is a shard.  Its words become numbers, stretches that no
phrase could lie in are dropped, and the rest is indexed: suffix array, Burrows-
Wheeler transform, wavelet matrix.  All phrases are searched backwards at once,
their occurrences located from sampled suffix positions, and overlapping ones merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, ranges, read_table
from storepulse.llm.words import BASE, Powers, chunks, mix, word_fingerprints

PHRASE_WORDS = 13
# A document is contaminated when benchmark phrases cover a twentieth of its words.
CONTAMINATED_SHARE = 20
# Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 16_000_000
SAMPLE_EVERY = 8
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Positions of ``s`` in the order of their suffixes, by doubling the compared length."""
    _, rank = np.unique(s, return_inverse=True)
    n, step = len(s), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank.astype(np.int64) * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if new[order[-1]] == n - 1 or step >= n:
            return order
        rank, step = new, step * 2


class FMIndex:
    """Full-text index of a sequence of numbers from 0 to ``symbols`` - 1."""

    def __init__(self, s: np.ndarray, symbols: int):
        order = suffix_array(s)
        self.n = len(s)
        self.last = s[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(s, minlength=symbols))])
        self.bits = max(1, int(symbols - 1).bit_length())
        self.ones, self.zeros = [], []
        level = self.last
        for b in range(self.bits - 1, -1, -1):
            bit = (level >> b) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(self.n - int(bit.sum()))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        # Positions kept for every eighth place in the text; others are reached by stepping back.
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``upto`` entries of the transform."""
        low, high = np.zeros_like(upto), upto
        for b, ones, zeros in zip(range(self.bits - 1, -1, -1), self.ones, self.zeros, strict=True):
            one = ((symbol >> b) & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``phrases``."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, k]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the suffix order."""
        out, steps = np.full(len(rows), -1), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = self.sampled[rows[open_]]
            known = at >= 0
            out[open_[known]] = at[known] + steps
            open_ = open_[~known]
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps += 1
        return out


@dataclass
class Phrases:
    """Phrases over a vocabulary, as rows of word numbers (from 1).

    For each length there are the phrases and the items that have them: phrase ``i``
    belongs to the entries ``first[i]`` to ``first[i + 1]`` of ``owners``, places in ``names``.
    """

    vocabulary: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    pairs: np.ndarray
    shortest: int
    names: list[str]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]]) -> Phrases:
        powers, words, bounds = Powers(), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, part in chunks([text for _, text in items]):
            new, at = word_fingerprints(part, powers)
            words.append(new)
            bounds.append(at[1:] + bounds[-1][-1])
        words, bounds = np.concatenate(words), np.concatenate(bounds)
        vocabulary, number = np.unique(words, return_inverse=True)
        number = (number + 1).astype(np.int32)
        names = sorted({item for item, _ in items if item is not None})
        place = {name: i for i, name in enumerate(names)}
        owner = np.array([place.get(item, -1) for item, _ in items], np.int64)

        begin, n_words = bounds[:-1], np.diff(bounds)
        sizes = np.minimum(n_words, PHRASE_WORDS)
        lengths = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            of_size = sizes == size
            n_phrases = n_words[of_size] - size + 1
            start = ranges(begin[of_size], begin[of_size] + n_phrases)
            prints = np.zeros(len(start), np.uint64)
            for k in range(size):
                prints = prints * np.uint64(BASE) + words[start + k]
            _, one, phrase = np.unique(mix(prints), return_index=True, return_inverse=True)
            of = np.repeat(owner[of_size], n_phrases)
            named = np.unique(phrase[of >= 0] * max(len(names), 1) + of[of >= 0])
            phrase, owners = np.divmod(named, max(len(names), 1))
            table = np.stack([number[start[one] + k] for k in range(size)], axis=1)
            lengths[size] = (table, np.searchsorted(phrase, np.arange(len(table) + 1)), owners)
        pairs = np.zeros(1 << 20, bool)
        within = np.ones(len(words) + 1, bool)
        within[bounds] = False
        second = np.flatnonzero(within[:-1])
        pairs[pair_slot(number[second - 1], number[second])] = True
        return cls(vocabulary, lengths, pairs, min(lengths, default=0), names)


def pair_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (mix(a.astype(np.uint64) * np.uint64(BASE) + b.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)


def stretches(words: np.ndarray, at: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a text sequence that may hold a phrase, as numbers with 0 between them.

    Two neighbours belong together if some phrase has them side by side; a
    stretch shorter than every phrase cannot hold one.  Also returns each
    number's position among ``words``.
    """
    slot = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[slot] == words, slot + 1, 0)
    joined = np.zeros(len(words) + 1, bool)
    near = np.flatnonzero((number[1:] > 0) & (number[:-1] > 0)) + 1
    joined[near] = phrases.pairs[pair_slot(number[near - 1], number[near])]
    joined[at[at < len(words)]] = False
    first = np.flatnonzero(~joined[:-1])
    length = np.diff(np.append(first, len(words)))
    keep = (length >= phrases.shortest) & (number[first] > 0)
    first, length = first[keep], length[keep]
    ends = np.cumsum(length + 1)
    position = np.full(int(ends[-1]) if len(ends) else 0, -1)
    for f, n, e in zip(first, length, ends, strict=True):
        position[e - n - 1 : e - 1] = np.arange(f, f + n)
    return np.where(position >= 0, number[position], 0), position


def occurrences(texts: list[str | None], phrases: Phrases, powers: Powers) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
    """Words of each text, and for texts with phrases their (start, end) word ranges and items."""
    counts, bounds, numbers, positions, base = np.zeros(len(texts), np.int64), [0], [], [], 0
    for i, part in chunks(texts):
        words, at = word_fingerprints(part, powers)
        counts[i : i + len(part)] = np.diff(at)
        bounds += (at[1:] + base).tolist()
        if len(words) and phrases.by_length:
            number, position = stretches(words, at, phrases)
            numbers.append(number)
            positions.append(np.where(position >= 0, position + base, -1))
        base += len(words)
    hits: dict[int, tuple[list, set]] = {}
    text = np.concatenate([np.zeros(1, np.int64), *numbers])
    if len(text) > 1:
        position, bounds = np.concatenate([[-1], *positions]), np.array(bounds)
        index = FMIndex(text, len(phrases.vocabulary) + 1)
        for size, (table, first, owners) in phrases.by_length.items():
            low, high = index.search(table)
            which = np.repeat(np.arange(len(table)), high - low)
            rows = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True) if b > a] or [np.zeros(0, np.int64)])
            start = position[index.locate(rows)]
            doc = np.searchsorted(bounds, start, side="right") - 1
            for d, s, w in zip(doc.tolist(), (start - bounds[doc]).tolist(), which.tolist(), strict=True):
                spans, found = hits.setdefault(d, ([], set()))
                spans.append((s, s + size))
                found.update(phrases.names[o] for o in owners[first[w] : first[w + 1]])
    return counts, hits


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_spans", T.ArrayType(SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def find_phrases(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Append each text's ``n_words``, the merged ``word_spans`` of phrases and their ``items``.

    ``benchmark`` has item_id and text.  It is cut into blocks of bounded size; each
    block is broadcast and searched for in turn, without moving the documents.  A
    null or empty text has no words; items without words are never found, and the
    words of an item without id count as found but name no item.
    """
    spark = docs.sparkSession
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks = max(1, -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    empty = {f.name: F.lit(None).cast(f.dataType) for f in FOUND.fields}
    found = docs.select(*[c for c in docs.columns if c.lower() not in empty], *[v.alias(k) for k, v in empty.items()])
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(vars(Phrases.of([(r[0], r[1]) for r in rows])))

        def start(shared=shared):
            phrases, powers = Phrases(**shared.value), Powers()

            def work(texts: pa.Array, spans: pa.Array, items: pa.Array) -> list[pa.Array]:
                counts, hits = occurrences(texts.to_pylist(), phrases, powers)
                old_spans, old_items = spans.to_pylist(), items.to_pylist()
                all_spans, all_items = [], []
                for i in range(len(counts)):
                    new, names = hits.get(i, ((), ()))
                    all_spans.append([{"start": a, "end": b} for a, b in merge([*new, *((s["start"], s["end"]) for s in old_spans[i] or ())])])
                    all_items.append(sorted({*names, *(old_items[i] or ())}))
                return [pa.array(counts), pa.array(all_spans, SPANS), pa.array(all_items, pa.list_(pa.string()))]

            return work

        found = append_columns(found, [text_col, "word_spans", "items"], FOUND, start)
    return found


def hit_words() -> Column:
    return F.aggregate("word_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    return (hit_words() > 0) & (hit_words() * CONTAMINATED_SHARE >= F.col("n_words"))


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words and what stands between their words."""
    words, out, at = [m.span() for m in WORD.finditer(text)], [], 0
    for start, end in spans:
        out.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join(out) + text[at:]


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_phrases(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
