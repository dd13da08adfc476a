"""Resampling, ranked search and sharding against plain Python."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepulse.llm import ranked_search, resampling, sharding
from tests.llm.test_pairs_and_repeats import invented, words_of

SCHEMA = "doc_id long, text string"


def features(text):
    w = words_of(text)
    return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


@pytest.mark.parametrize("block", [1 << 20, 1, 40])
def test_word_runs_across_blocks_of_a_text(monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    for text in [None, "", " ! ", "One", "a B", "É é, x2 日本 y\x85z\n\tq", invented(random.Random(1), 300)]:
        parts = list(resampling.feature_buckets(text))
        assert sum(n for n, _ in parts) == len(words_of(text))
        assert Counter(b for _, part in parts for b in part.tolist()) == Counter(features(text))


def test_resampling_matches_plain_counts(spark):
    rng = random.Random(7)
    docs = [(i, invented(rng, rng.choice([0, 5, 19, 20, 60]), "abcÉ")) for i in range(300)]
    docs += [(300, None), (301, ""), (5, docs[5][1]), (None, invented(rng, 30))]
    target = [(i, invented(rng, 40, "ab")) for i in range(20)] + [(99, None)]
    s, t = (Counter(f for _, text in rows for f in features(text)) for rows in (docs, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    expected = []
    for i, text in docs:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in features(text))
        expected.append((i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words_of(text)) >= 20))
    fit = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = fit[: len(fit) * 5 // 100]
    table = spark.createDataFrame(docs, SCHEMA).withColumn("weight", F.lit("old")).repartition(5)
    got = resampling.resample(table, spark.createDataFrame(target, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(r[:4] for r in expected)
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [r[0] for r in drawn]
    assert resampling.resample(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0


def ranking_by_brute_force(docs, items, k):
    counts = [(d, Counter(words_of(t))) for d, t in docs]
    holding = Counter(w for _, c in counts for w in c)
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for w, df in holding.items()}
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(words_of(text))
    for item, terms in queries.items():
        scores = []
        for d, c in counts:
            if d is not None and c:
                m = 50 + 50 * c.total() * n // total
                score = sum(weight[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * m)) for w in terms if c[w])
                if score > 0:
                    scores.append((-score, d))
        yield from ((item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block_chars", [4_000_000, 100])
def test_rankings_match_all_scores(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = random.Random(9)
    docs = [(i, invented(rng, rng.choice([0, 3, 30, 300]), "abc")) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(7, docs[7][1]), (None, "a b c"), (2000, None), (2001, "a " * 50_000)]
    items = [(i, invented(rng, rng.choice([1, 4, 25]), "abc")) for i in range(12)] + [(3, "a B"), (20, None), (21, "?"), (22, "zzzz"), (None, "b")]
    expected = list(ranking_by_brute_force(docs, items, 10))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        table = spark.createDataFrame(docs, SCHEMA).withColumn("score", F.lit("old")).repartition(4)
        got = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, got)) == Counter(expected)
    empty = spark.createDataFrame([], SCHEMA)
    assert ranked_search.search(empty, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert ranked_search.search(table, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_search_stops_before_the_lists_end():
    rng = random.Random(3)
    texts = [invented(rng, 30, "ab") for _ in range(3000)] + ["rare words here"] * 60
    queries = ranked_search.Queries.of([(1, "rare words")])
    _, text, term, count = ranked_search.postings(texts, queries.vocabulary, ranked_search.Powers())
    lists = ranked_search.ImpactLists(text, term, count * 100, len(texts), len(queries.vocabulary))
    found, scores = lists.search(queries.terms[0], 50, 1)
    # All 60 tie with the last place, so none may be missed.
    assert len(found) == 60 and set(scores.tolist()) == {200}


def test_shards_take_records_only_for_themselves_when_one_is_added(spark):
    docs = [(i, None if i % 50 == 0 else "é" * (i % 7)) for i in range(4000)] + [(None, "x")] * 30 + [(1, "again")]
    got = sharding.place_records(spark.createDataFrame(docs, SCHEMA).withColumn("shard", F.lit("old")).repartition(6), shards=5).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs
    )
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    moved = sum(r.grown_shard == 5 for r in got) / len(got)
    assert abs(moved - 1 / 6) < 0.03
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / len(got) - 0.2) < 0.03
    assert len({r.shard for r in got if r.doc_id == 1}) == 1
    assert sharding.place_records(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_of_unequal_weight(spark, tmp_path):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    sharding.write_shards(rows, f"{tmp_path}/shards", [1, 2, 3])
    stored = spark.read.parquet(f"{tmp_path}/shards")
    sizes = {r["shard"]: r["count"] / 6000 for r in stored.groupBy("shard").count().collect()}
    assert stored.select("doc_id").distinct().count() == 6000
    assert all(abs(sizes[i] - (i + 1) / 6) < 0.03 for i in range(3))
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), [1.0, 0.0])
