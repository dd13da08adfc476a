"""Near-duplicates, repeated strings, benchmark phrases and neighbours against brute force."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import decontaminate, near_duplicates, nearest, repeated_text
from storepulse.llm.words import Powers

SCHEMA = "doc_id long, text string"


def words_of(text):
    lower = {i: i + 32 for i in range(65, 91)}
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))


def invented(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n))


def test_signature_agreement_is_the_weighted_similarity():
    rng = np.random.default_rng(1)
    off = []
    for _ in range(20):
        items, a = rng.integers(1, 2**63, 60).astype(np.uint64), rng.integers(0, 6, 60)
        b = np.where(rng.random(60) < 0.8, a, rng.integers(0, 6, 60))
        x, y = (near_duplicates.bag_min_hash(items[c > 0], c[c > 0], 2000) for c in (a, b))
        off.append((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(off)) < 0.008


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(12):
        base = invented(rng, 120).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [None, "", "!!!", "one", "One.", "x " * 4000, "x " * 4000]
    docs = [(i, t) for i, t in enumerate(rows)] + [(3, rows[3]), (None, rows[4])]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, SCHEMA).withColumn("class_id", F.lit("old"))).collect()
    assert len(got) == len(docs)
    shingles = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, t in enumerate(rows) if (w := words_of(t))}
    root = {i: i for i in range(len(rows))}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in shingles:
        for j in range(i):
            if j in shingles:
                both = (shingles[i] & shingles[j]).total()
                if both >= 0.8 * (shingles[i].total() + shingles[j].total() - both):
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == {i: find(i) for i in root}
    assert next(r.class_id for r in got if r.doc_id is None) == find(4)
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_of_a_large_bucket_that_are_alike_only_to_each_other(spark, monkeypatch):
    # All texts meet in one bucket, which is cut into several blocks.
    monkeypatch.setattr(near_duplicates, "with_bands", lambda docs, _: docs.withColumn("bands", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7, raising=False)
    rng = random.Random(6)
    base, docs = invented(rng, 100), []
    for i in range(0, 40, 2):
        # Half of each pair's words are in all texts.
        text = f"{base} {invented(rng, 100)}"
        docs += [(i, text), (i + 1, f"{text} end")]
    docs += [(i, f"{base} {base} {i}") for i in range(40, 70)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: min(i - i % 2, 40) for i, _ in docs}


def test_texts_are_compared_once_for_both_directions_of_a_link(spark):
    read = spark.sparkContext.accumulator(0)

    def compare(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    schema = "a binary, b binary"
    links = spark.createDataFrame([(b"b", b"c"), (b"b", b"a")], schema).mapInArrow(compare, schema)
    roots = {(bytes(r.node), bytes(r.root)) for r in near_duplicates.components(links).collect()}
    assert (roots, read.value) == ({(b"a", b"a"), (b"b", b"a"), (b"c", b"a")}, 2)


def repeats_by_brute_force(docs):
    data = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    for d, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        yield str(d), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("group_rows", [20_000, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_text, "GROUP_ROWS", group_rows)
    rng = random.Random(4)
    shared = [invented(rng, 110, "abcdé") for _ in range(5)]
    docs = [
        (i, invented(rng, rng.randint(0, 70)) + rng.choice(shared)[rng.randint(0, 150) : rng.randint(200, 400)] + rng.choice(shared)[rng.randint(0, 50) :])
        for i in range(40)
    ]
    docs += [(100, None), (101, ""), (102, "x" * 1000), (103, shared[0]), (103, shared[0]), (None, "ab" * 300), (105, "x" * 199)]
    got = repeated_text.find_repeats(spark.createDataFrame(docs, SCHEMA)).collect()
    found = [(str(r.doc_id), sum(s.end - s.start for s in r.removed), len(r.removed), r.kept_sha256) for r in got]
    assert sorted(found) == sorted(repeats_by_brute_force(docs))
    assert repeated_text.find_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_match_a_plain_search(spark, monkeypatch):
    # Several small blocks of benchmark text, searched one after another.
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 60)
    rng = random.Random(3)

    def line(n):
        return " ".join(rng.choice("abAc") for _ in range(n))

    docs = [(i, line(rng.choice([0, 1, 3, 50, 200]))) for i in range(60)] + [(99, None), (1, "a b c")]
    items = [(i, line(rng.choice([3, 5, 14, 20]))) for i in range(12)] + [(5, ""), (6, None)]
    phrases = defaultdict(set)
    for item, text in items:
        w = words_of(text)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            phrases[tuple(w[k : k + 13])].add(str(item))
    expected = []
    for d, text in docs:
        w, hit, found = words_of(text), set(), set()
        for phrase, names in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= names
        expected.append((d, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    got = decontaminate.find_phrases(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    rows = got.select("doc_id", "n_words", decontaminate.hit_words(), "items", decontaminate.is_contaminated()).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert decontaminate.remove_spans("a, b c! d", [(1, 3)]) == "a, ! d"


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbors(table.where("vec_id % 50 = 0 or vec_id is null"), table).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    by_query = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query[r.query_id].append(r.vec_id)
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -score.round(12)))[:5].tolist()) & set(by_query[q]))
    assert set(by_query) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert by_query[100] == [101, 102, 103, 104, 105]


def test_vectors_of_different_lengths_are_compared_apart(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [0.9, 0.0, 0.1]), (5, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbors(table, table).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(1, 1, 2), (2, 1, 1), (3, 1, 4), (4, 1, 3)]


def test_neighbour_search_sends_no_vectors_through_the_driver(spark):
    rows = [(i, [float(i % 7), float(i % 11), 1.0]) for i in range(300)]
    found = nearest.nearest_neighbors(*[spark.createDataFrame(rows, "vec_id long, embedding array<double>")] * 2)
    assert found.count() == 1500
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_word_overlap_counts_repeats():
    a, b = (near_duplicates.multiset(t, Powers()) for t in ("a b c d e " * 3, "A b, c d e " * 3))
    assert near_duplicates.overlap(a, b) == 1.0


def test_many_phrases_fit_in_the_memory_of_one_process():
    words = [f"w{i % 7919}" for i in range(400_000)]
    items = [(str(i % 900), " ".join(words[i : i + 80])) for i in range(0, len(words), 80)]
    tracemalloc.start()
    phrases = decontaminate.Phrases.of(items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * sum(len(t) for _, t in items)
    table, first, owners = phrases.by_length[13]
    expected = {}
    for name, text in items:
        text = text.split()
        for i in range(len(text) - 12):
            expected.setdefault(tuple(text[i : i + 13]), set()).add(name)
    assert len(table) == len(expected)
    got = sorted(len(set(owners[a:b].tolist())) for a, b in zip(first[:-1], first[1:], strict=True))
    assert got == sorted(map(len, expected.values()))
