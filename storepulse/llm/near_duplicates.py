"""Near-duplicate texts by weighted minimum hashing of their word shingles.

Two texts are linked when the multisets of their five-word shingles overlap by
0.8 or more (weighted Jaccard).  Candidates come from BagMinHash signatures: each
shingle runs Poisson processes over the levels of its count, in ascending
order, and each signature register keeps the earliest point that falls to it.
The chance that two registers agree is exactly the weighted Jaccard similarity.

Texts that agree in a band of registers meet in a bucket.  Within a bucket, texts
are first paired with its hubs, the members that share buckets with most other
texts, which links most groups at little cost.  Texts of a bucket that are then
still in different classes are compared with each other, block by block.  All
comparisons are of whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.common import append_columns, read_table, spare_names, without
from storepulse.llm.words import Powers, chunks, mix, shingles, word_fingerprints
from storepulse.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair meets in at least one band with probability 0.99995.
BANDS, ROWS = 25, 5
HUBS = 3
PAIRS_PER_TASK_GROUP = 500
# Bounds of the blocks in which the texts of a bucket are compared with each other.
BLOCK_TEXTS, BLOCK_CHARS = 500, 4_000_000
BROADCAST_NODES = 1_000_000
U32 = float(1 << 32)


def bag_min_hash(elements: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """The signature of a multiset: for each register the time of its earliest point.

    Counts are cut into the levels [0,1), [1,2), [2,4), [4,8) and so on.  A level
    is one Poisson process whose rate is its width; a point above the element's
    count is void.  Processes run only until they pass the latest register.
    """
    levels = [(0, 0, 1)]
    top = int(counts.max())
    while levels[-1][1] + levels[-1][2] < top:
        low = levels[-1][1] + levels[-1][2]
        levels.append((len(levels), low, low))
    seeds, rate, low, count = [], [], [], []
    for number, start, width in levels:
        on = counts > start
        seeds.append(mix(elements[on] + np.uint64(number * 0xD1B54A32D192ED03 % 2**64)))
        rate.append(np.full(len(seeds[-1]), float(width)))
        low.append(np.full(len(seeds[-1]), float(start)))
        count.append(counts[on].astype(float))
    seeds, rate, low, count = map(np.concatenate, (seeds, rate, low, count))
    times, earliest, drawn = np.zeros(len(seeds)), np.full(registers, np.inf), 0
    while len(seeds):
        ahead = max(1, 5 * registers // len(seeds))
        steps = np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bits = mix(seeds[:, None] + steps)
        gaps = -np.log(((bits >> np.uint64(32)).astype(float) + 0.5) / U32) / rate[:, None]
        # Added up one by one, so that a time does not depend on how many points are drawn at once.
        gaps[:, 0] += times
        points = np.cumsum(gaps, axis=1)
        place = (bits & np.uint64(0xFFFFFFFF)).astype(np.int64) * registers
        height = low[:, None] + (place & 0xFFFFFFFF) / U32 * rate[:, None]
        real = height < count[:, None]
        np.minimum.at(earliest, (place >> 32)[real], points[real])
        times, drawn = points[:, -1], drawn + ahead
        on = times < earliest.max()
        seeds, rate, low, count, times = seeds[on], rate[on], low[on], count[on], times[on]
    return earliest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of registers."""
    rows = signature.view(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def with_bands(docs: DataFrame, text_col: str) -> DataFrame:
    """Append ``bands``, the bucket keys of every text; texts without words have none."""

    def start():
        powers = Powers()

        def work(column: pa.Array) -> list[pa.Array]:
            out = []
            for _, part in chunks(column.to_pylist()):
                words, at = word_fingerprints(part, powers)
                for i in range(len(part)):
                    bag = shingles(words[at[i] : at[i + 1]], SHINGLE_WORDS)
                    out.append(band_keys(bag_min_hash(*np.unique(bag, return_counts=True), BANDS * ROWS)) if len(bag) else None)
            return [pa.array(out, pa.list_(pa.int64()))]

        return work

    return append_columns(docs, [text_col], T.StructType([T.StructField("bands", T.ArrayType(T.LongType()))]), start)


def ranked_members(signed: DataFrame) -> DataFrame:
    """The texts of each bucket of two or more, by rank; those up to ``HUBS`` are its hubs.

    A text's weight is the number of texts it shares buckets with.  The texts of
    greatest weight in a bucket are its hubs; those lie at the centre of a group
    of edited copies, which is where its members are most alike.
    """
    rows = signed.select("node", F.explode("bands").alias("bucket"))
    crowd = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(crowd, "bucket").select("node", "bucket", "n")
    weight = rows.groupBy("node").agg(F.sum("n").alias("weight"))
    rows = rows.join(weight, "node").select("node", "bucket", F.struct(-F.col("weight"), "node").alias("order"))
    first = Window.partitionBy("bucket").orderBy("order")
    return rows.withColumn("rank", F.row_number().over(first))


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs (node, hub) to verify: each text with the hubs of all its buckets."""
    hubs = members.where(F.col("rank") <= HUBS).select("bucket", F.col("order").alias("hub"))
    # The lighter of two texts asks the heavier one, so no pair is made twice.
    pairs = members.join(hubs, "bucket").where("order > hub")
    return pairs.select("node", F.col("hub.node").alias("hub")).distinct()


def multiset(text: str | None, powers: Powers) -> Counter:
    words, _ = word_fingerprints([(text or "").encode("utf-8", "replace")], powers)
    return Counter(shingles(words, SHINGLE_WORDS).tolist())


def overlap(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared count over total count."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    shared = sum(min(n, large[x]) for x, n in small.items() if x in large)
    return shared / max(1, a.total() + b.total() - shared)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole texts overlap enough.

    Texts are sent to their hub.  A hub that many ask is dealt to as many
    groups, each with a copy of the hub's text, and a task streams its groups.
    """
    busy = pairs.groupBy("hub").agg(F.ceil(F.count("*") / PAIRS_PER_TASK_GROUP).cast("int").alias("groups"))
    asked = pairs.join(busy, "hub").select("node", "hub", F.pmod(F.hash("node"), "groups").alias("part"))
    own = busy.select(F.col("hub").alias("node"), "hub", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    sent = asked.unionByName(own).join(texts, "node").select("hub", "part", (F.col("node") != F.col("hub")).alias("asks"), "node", "text")
    dealt = sent.repartition("hub", "part").sortWithinPartitions("hub", "part", "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, hub, bag = Powers(), None, Counter()
        for b in batches:
            found = []
            for key, asks, node, text in zip(*[b.column(c).to_pylist() for c in ("hub", "asks", "node", "text")], strict=True):
                if not asks:
                    hub, bag = key, multiset(text, powers)
                elif key == hub and overlap(bag, multiset(text, powers)) >= similarity:
                    found.append((node, hub))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return dealt.mapInArrow(compare, "a binary, b binary")


def elements(text: str | None, powers: Powers) -> np.ndarray:
    """A text's multiset of shingles as a set: the repeats of a shingle get values of their own."""
    words, _ = word_fingerprints([(text or "").encode("utf-8", "replace")], powers)
    bag, counts = np.unique(shingles(words, SHINGLE_WORDS), return_counts=True)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(bag, counts) + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class Block:
    """Texts indexed by their elements, to compare another text with all of them at once."""

    def __init__(self, texts: list[np.ndarray]):
        self.sizes = np.array([len(t) for t in texts])
        found = np.concatenate(texts)
        order = np.argsort(found)
        self.elements, self.owner = found[order], np.repeat(np.arange(len(texts)), self.sizes)[order]

    def overlaps(self, text: np.ndarray) -> np.ndarray:
        """The weighted Jaccard similarity of ``text`` to each text of the block."""
        low = np.searchsorted(self.elements, text)
        n = np.searchsorted(self.elements, text, "right") - low
        at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        shared = np.bincount(self.owner[at], minlength=len(self.sizes))
        return shared / np.maximum(1, self.sizes + len(text) - shared)


def unsettled_members(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Texts to compare within their buckets, dealt to blocks, as (bucket, part, against, asks, node, root).

    Only texts that are no hubs, in buckets where those are of several classes.
    Each asks all texts that are outside the bucket's largest class, so that a
    large class is never compared with itself.
    """
    rest = members.where(F.col("rank") > HUBS).select("bucket", "node").join(placed.select("node", "root", "chars"), "node")
    prints = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"print{i}") for i in (0, 1)]
    classes = rest.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), *prints)
    largest = F.max(F.struct("n", "root", "chars"))
    buckets = classes.groupBy("bucket").agg(
        largest.alias("largest"), F.sum("n").alias("n"), F.sum("chars").alias("chars"), *[F.bit_xor(f"print{i}").alias(f"print{i}") for i in (0, 1)]
    ).where("n > largest.n")

    def blocks(n: Column, chars: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(chars / BLOCK_CHARS)).cast("int")

    # Buckets with the same texts are one.
    once = buckets.groupBy("n", "print0", "print1").agg(F.min(F.struct("bucket", "largest", "chars")).alias("b")).select(
        "b.bucket",
        F.col("b.largest.root").alias("main"),
        blocks(F.col("n"), F.col("b.chars")).alias("asking"),
        blocks(F.col("n") - F.col("b.largest.n"), F.col("b.chars") - F.col("b.largest.chars")).alias("asked"),
    )
    rows = rest.join(once, "bucket")

    def dealt(asks: bool, own: str, other: str) -> DataFrame:
        part, every = F.pmod(F.xxhash64("node"), own).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        names = ("part", "against") if asks else ("against", "part")
        return rows.where(F.lit(asks) | (F.col("root") != F.col("main"))).select(
            "bucket", part.alias(names[0]), every.alias(names[1]), F.lit(asks).alias("asks"), "node", "root"
        )

    return dealt(True, "asking", "asked").unionByName(dealt(False, "asked", "asking"))


def class_links(dealt: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes of which two texts of one bucket overlap enough."""
    group = ["bucket", "part", "against"]
    rows = dealt.join(texts, "node").select(*group, "asks", "root", "text").repartition(*group).sortWithinPartitions(*group, "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, current, roots, asked, block, found = Powers(), None, [], [], None, set()
        for b in batches:
            new = set()
            for *key, asks, root, text in zip(*[c.to_pylist() for c in b.columns], strict=True):
                if key != current:
                    current, roots, asked, block = key, [], [], None
                if not asks:
                    roots.append(root)
                    asked.append(elements(text, powers))
                elif asked:
                    block = block or Block(asked)
                    alike = np.flatnonzero(block.overlaps(elements(text, powers)) >= similarity)
                    new.update((min(root, roots[i]), max(root, roots[i])) for i in alike.tolist() if roots[i] != root)
            new -= found
            found |= new
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in new], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return rows.mapInArrow(compare, "a binary, b binary").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root)."""
    # Both directions come from one reading of the links, which cost a comparison of texts each.
    back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    edges = links.select(F.inline(F.array(F.struct("a", "b"), back))).distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")).checkpoint()
    while True:
        # Take the best root among the neighbours, then that root's own root.
        near = edges.join(roots, edges.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        onward = roots.select(F.col("node").alias("via"), F.col("root").alias("next"))
        moved = step.join(onward, "via", "left").select("node", "old", F.coalesce("next", "via").alias("root")).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("old != root").isEmpty():
            return roots


def texts_of(nodes: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """The texts of ``nodes``, each once, as (node, text)."""
    needed = nodes.select("node").distinct()
    # A short list of texts goes to all tasks, so that no other text is shuffled.
    needed = F.broadcast(needed) if needed.count() <= BROADCAST_NODES else needed
    texts = docs.select(F.unhex(F.md5(text_col)).alias("node"), F.col(text_col).alias("text"))
    return texts.join(needed, "node", "left_semi").dropDuplicates(["node"])


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Append ``class_id`` to every row: the smallest id among the texts it is linked to.

    Links chain: a text belongs to the class of each text it is linked to.
    Exact copies are one class.  A null text and a text without words is like no
    other and has its own id; a repeated row gets the same class each time.
    """
    shared_dir(docs.sparkSession)
    docs = without(docs, ["class_id"])
    node, found = spare_names(docs, "node", "class")
    keyed = docs.withColumn(node, F.unhex(F.md5(text_col)))
    ids = with_bands(keyed.select(F.col(node).alias("node"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    ids = ids.where("bands is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first(F.length("text")).alias("chars")).checkpoint()
    members = ranked_members(ids).checkpoint()
    pairs = hub_pairs(members).checkpoint()
    compared = pairs.select("node").unionByName(pairs.select(F.col("hub").alias("node")))
    roots = components(verified(pairs, texts_of(compared, docs, text_col), similarity))
    placed = ids.select("node", "id", "chars").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    dealt = unsettled_members(members, placed).checkpoint()
    if not dealt.isEmpty():
        joined = components(class_links(dealt, texts_of(dealt, docs, text_col), similarity)).select(F.col("node").alias("root"), F.col("root").alias("top"))
        placed = placed.join(joined, "root", "left").withColumn("root", F.coalesce("top", "root"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("class_id"))
    classes = placed.join(smallest, "root").select(F.col("node").alias(node), F.col("class_id").alias(found))
    return keyed.join(classes, node, "left").select(*docs.columns, F.coalesce(found, id_col).alias("class_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
