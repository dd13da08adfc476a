"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of 200 bytes that also starts anywhere else.
Comparing all suffixes of a corpus would shuffle every position many times over,
so positions are compared in groups, by strings of growing length:

1. Each position is represented by an anchor, the least fingerprint of a 33-byte
   string among those inside its 200 bytes.  The choice depends on the content
   alone, so equal strings have equal anchors.  About one position in 85 is one.
   Positions whose anchor string is unique drop out.
2. Anchors whose whole surroundings are repeated settle all their positions.
3. Only the remaining anchors, at the edges of repeated passages, send their
   surroundings to be compared position by position with those of the same anchor.

Every step is exact up to 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import read_table, spare_names, without
from storepulse.llm.words import BASE, Powers, mix
from storepulse.session import shared_dir

SPAN = 200
GRAM = 33
REACH = SPAN - GRAM + 1
# Surroundings of one anchor string that a task compares at once; more are compared through a join.
GROUP_ROWS = 20_000


def prefix_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    sums = np.zeros(data.shape[:-1] + (data.shape[-1] + 1,), np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: data.shape[-1]], axis=-1, out=sums[..., 1:])
    return sums


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(x)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], onward[width - 1 : n])


class Anchors:
    """The anchors of a text: positions ``at``, and the range ``first`` to ``last`` of starts each stands for."""

    def __init__(self, data: bytes, powers: Powers):
        self.size = len(data)
        self.raw = np.frombuffer(data, np.uint8)
        up, self.down = powers.upto(self.size + 1)
        self.sums = prefix_sums(self.raw, up)
        grams = self.prints(np.arange(self.size - GRAM + 1), GRAM)
        places = np.arange(len(grams), dtype=np.uint64)
        least = sliding_minimum((grams & np.uint64(0xFFFFFFFF00000000)) | places, REACH) & np.uint64(0xFFFFFFFF)
        self.first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.last = np.append(self.first[1:], len(least)) - 1
        self.at = least[self.first].astype(np.int64)
        self.gram = grams[self.at]

    def prints(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])

    def surroundings(self) -> np.ndarray:
        """Fingerprints of all that the strings with an anchor can cover, and of where the text cuts it off."""
        start, end = np.maximum(0, self.at - REACH + 1), np.minimum(self.size, self.at + SPAN)
        cut = (self.at - start) * 1024 + end - self.at
        return mix(self.prints(start, end - start) + cut.astype(np.uint64) * np.uint64(BASE))


def batch(columns: dict[str, tuple[pa.DataType, list]]) -> pa.RecordBatch:
    arrays = [pa.concat_arrays([pa.array(p, t) for p in parts]) if parts else pa.array([], t) for t, parts in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def find_anchors(texts: DataFrame) -> DataFrame:
    """(key, n, gram, around) for every anchor of every row of ``texts`` (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for b in batches:
            keys, number, gram, around = [], [], [], []
            for key, text in zip(b.column("key").to_pylist(), b.column("text").to_pylist(), strict=True):
                data = (text or "").encode("utf-8", "replace")
                if len(data) >= SPAN:
                    found = Anchors(data, powers)
                    keys.append([key] * len(found.at))
                    number.append(np.arange(len(found.at), dtype=np.int32))
                    gram.append(found.gram.view(np.int64))
                    around.append(found.surroundings().view(np.int64))
            yield batch({"key": (pa.binary(), keys), "n": (pa.int32(), number), "gram": (pa.int64(), gram), "around": (pa.int64(), around)})

    return texts.mapInArrow(run, "key binary, n int, gram long, around long")


CONTEXT = "key binary, n int, gram long, open boolean, crowd long, low int, high int, own_low int, own_high int, bytes binary"


def send_contexts(asked: DataFrame) -> DataFrame:
    """The surroundings of the anchors in ``asked`` (key, text, anchors), padded to one length.

    A string is named by how far before its anchor it starts: ``low`` to ``high``
    lie inside the text, ``own_low`` to ``own_high`` are represented by this anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for b in batches:
            rows = []
            for key, text, anchors in zip(*[b.column(c).to_pylist() for c in ("key", "text", "anchors")], strict=True):
                data = text.encode("utf-8", "replace")
                found, padded = Anchors(data, powers), bytes(REACH) + data + bytes(SPAN)
                for a in anchors:
                    at = int(found.at[a["n"]])
                    rows.append((
                        key, a["n"], a["gram"], a["open"], a["crowd"], max(0, at + SPAN - len(data)), min(REACH - 1, at),
                        at - int(found.last[a["n"]]), at - int(found.first[a["n"]]), padded[at + 1 : at + REACH + SPAN],
                    ))
            types = (pa.binary(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), *[pa.int32()] * 4, pa.binary())
            names = ["key", "n", "gram", "open", "crowd", "low", "high", "own_low", "own_high", "bytes"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return asked.mapInArrow(run, CONTEXT)


def string_prints(contexts: list[dict], powers: Powers) -> np.ndarray:
    """Fingerprints of each context's strings by distance; those cut off by the text's ends are 0."""
    up, down = powers.upto(REACH + SPAN)
    sums = prefix_sums(np.frombuffer(b"".join(c["bytes"] for c in contexts), np.uint8).reshape(len(contexts), -1), up)
    start = REACH - 1 - np.arange(REACH)
    prints = mix((sums[:, start + SPAN] - sums[:, start]) * down[start])
    distance = np.arange(REACH)
    low, high = (np.array([c[k] for c in contexts])[:, None] for k in ("low", "high"))
    return np.where((distance >= low) & (distance <= high), prints, 0)


def repeated_in_group(contexts: list[dict], powers: Powers) -> list[tuple[bytes, int, list[int]]]:
    """For each open anchor the distances at which another context has the same string."""
    if len(contexts) < 2:
        return []
    prints = string_prints(contexts, powers)
    order = np.argsort(prints, axis=0)
    ranked = np.take_along_axis(prints, order, axis=0)
    same = np.zeros((len(contexts) + 1, REACH), bool)
    same[1:-1] = (ranked[1:] == ranked[:-1]) & (ranked[1:] != 0)
    repeated = np.zeros_like(prints, bool)
    np.put_along_axis(repeated, order, same[1:] | same[:-1], axis=0)
    out = []
    for c, row in zip(contexts, repeated, strict=True):
        if c["open"]:
            hits = np.flatnonzero(row[c["own_low"] : c["own_high"] + 1]) + c["own_low"]
            if len(hits):
                out.append((c["key"], c["n"], hits.tolist()))
    return out


HITS = "key binary, n int, distances array<int>"


def compare_groups(contexts: DataFrame) -> DataFrame:
    """Compare the contexts of each anchor string inside one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, group = Powers(), []

        def result(found: list) -> pa.RecordBatch:
            types = (pa.binary(), pa.int32(), pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], names=["key", "n", "distances"])

        for b in batches:
            found = []
            for row in b.to_pylist():
                if group and group[0]["gram"] != row["gram"]:
                    found += repeated_in_group(group, powers)
                    group = []
                group.append(row)
            yield result(found)
        yield result(repeated_in_group(group, powers))

    return contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, HITS)


def compare_crowds(contexts: DataFrame) -> DataFrame:
    """The same for anchor strings with more contexts than a task should hold: a row per string, and a join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for b in batches:
            rows = b.to_pylist()
            for i in range(0, len(rows), 500):
                part = rows[i : i + 500]
                prints = string_prints(part, powers)
                which, distance = np.nonzero(prints)
                wanted = [part[w]["open"] and part[w]["own_low"] <= d <= part[w]["own_high"] for w, d in zip(which.tolist(), distance.tolist(), strict=True)]
                columns = {
                    "key": (pa.binary(), [[part[w]["key"] for w in which.tolist()]]), "n": (pa.int32(), [[part[w]["n"] for w in which.tolist()]]),
                    "gram": (pa.int64(), [[part[w]["gram"] for w in which.tolist()]]), "distance": (pa.int32(), [distance.astype(np.int32)]),
                    "string": (pa.int64(), [prints[which, distance].view(np.int64)]), "wanted": (pa.bool_(), [wanted]),
                }
                yield batch(columns)

    strings = contexts.mapInArrow(run, "key binary, n int, gram long, distance int, string long, wanted boolean")
    same = ["gram", "distance", "string"]
    repeated = strings.groupBy(*same).count().where("count > 1").select(*same)
    return strings.where("wanted").join(repeated, same).groupBy("key", "n").agg(F.collect_list("distance").alias("distances"))


REMOVED = "key binary, removed array<struct<start:long,end:long>>, kept_sha256 string"


def removed_ranges(starts: np.ndarray, size: int) -> list[dict[str, int]]:
    """The merged byte ranges that the strings beginning at ``starts`` (true or false per byte) cover."""
    change = np.zeros(size + 1, np.int64)
    change[:-1] += starts
    change[SPAN:] -= starts[: size + 1 - SPAN]
    covered = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8)
    turns = np.diff(covered)
    return [{"start": a, "end": b} for a, b in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist(), strict=True)]


def remove(marked: DataFrame) -> DataFrame:
    """Apply the findings (key, text, whole anchors, single distances) to each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for b in batches:
            keys, removed, digests = [], [], []
            for key, text, whole, parts in zip(*[b.column(c).to_pylist() for c in ("key", "text", "whole", "parts")], strict=True):
                data = text.encode("utf-8", "replace")
                found, starts = Anchors(data, powers), np.zeros(len(data), bool)
                for n in whole:
                    starts[found.first[n] : found.last[n] + 1] = True
                for part in parts:
                    starts[found.at[part["n"]] - np.array(part["distances"])] = True
                ranges, digest, at = removed_ranges(starts, len(data)), hashlib.sha256(), 0
                for r in ranges:
                    digest.update(data[at : r["start"]])
                    at = r["end"]
                digest.update(data[at:])
                keys.append(key)
                removed.append(ranges)
                digests.append(digest.hexdigest())
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(removed, spans), pa.array(digests, pa.string())], names=["key", "removed", "kept_sha256"])

    return marked.mapInArrow(run, REMOVED)


def text_key(column: str) -> Column:
    return F.unhex(F.md5(F.coalesce(column, F.lit(""))))


def find_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``removed``, the byte ranges of repeated strings in each text, and ``kept_sha256`` of the rest.

    Texts are UTF-8 bytes and never joined.  A null text is empty.  A row that
    repeats another's text loses all of it, if it has 200 bytes.
    """
    shared_dir(docs.sparkSession)
    docs = without(docs, ["removed", "kept_sha256"])
    keyed = docs.select(text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    texts = keyed.where(F.octet_length("text") >= SPAN).dropDuplicates(["key"])
    anchors = find_anchors(keyed)
    shared = anchors.groupBy("gram").count().where("count > 1").select("gram")
    anchors = anchors.join(shared, "gram").checkpoint()
    # Anchors with equal surroundings are one class, and its first member speaks for it.
    classes = anchors.groupBy("gram", "around").agg(F.count("*").alias("members"), F.min(F.struct("key", "n")).alias("first"))
    crowds = classes.groupBy("gram").agg(F.count("*").alias("crowd"), F.count_if(F.col("members") == 1).alias("open"))
    mixed = crowds.where("crowd > 1 and open > 0").select("gram", "crowd")
    asked = classes.join(mixed, "gram").select("first.key", F.struct("first.n", "gram", (F.col("members") == 1).alias("open"), "crowd").alias("anchor"))
    asked = asked.groupBy("key").agg(F.collect_list("anchor").alias("anchors")).checkpoint()
    contexts = send_contexts(texts.join(asked, "key").select("key", "text", "anchors"))
    if asked.where(F.exists("anchors", lambda a: a["crowd"] > GROUP_ROWS)).isEmpty():
        hits = compare_groups(contexts)
    else:
        small = F.col("crowd") <= GROUP_ROWS
        hits = compare_groups(contexts.where(small)).unionByName(compare_crowds(contexts.where(~small)))
    whole = anchors.join(classes.where("members > 1").select("gram", "around"), ["gram", "around"]).select("key", "n")
    # Copies of a text report the same anchors, hence a set.
    none = F.lit(None)
    found = (
        whole.select("key", F.col("n").alias("whole"), none.cast("struct<n:int,distances:array<int>>").alias("part"))
        .unionByName(hits.select("key", none.cast("int").alias("whole"), F.struct("n", "distances").alias("part")))
        .groupBy("key")
        .agg(F.collect_set("whole").alias("whole"), F.collect_list("part").alias("parts"))
    )
    removed = remove(texts.join(found, "key").select("key", "text", "whole", "parts"))
    key, sha = spare_names(docs, "key", "sha")
    rows = docs.select(*docs.columns, text_key(text_col).alias(key), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias(sha))
    joined = rows.join(removed.withColumnRenamed("key", key), key, "left")
    empty = F.array().cast("array<struct<start:long,end:long>>")
    return joined.select(*docs.columns, F.coalesce("removed", empty).alias("removed"), F.coalesce("kept_sha256", sha).alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the byte strings that the corpus repeats."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return find_repeats(sized).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )
