"""Approximate nearest neighbours by cosine, with a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size.  A task builds each shard's
hierarchical graph, stored as flat arrays of neighbour numbers.  Queries are
dealt to blocks, every block is searched in every shard, and the shards' best
are merged.  Equal vectors share one node of the graph.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import read_table

SHARD_VECTORS = 4096
BLOCK_QUERIES = 2048
LINKS = 12
BUILD_WIDTH = 48
SEARCH_WIDTH = 96


class SmallWorld:
    """A graph over unit vectors; ``links[level]`` holds each node's neighbours, -1 where free."""

    def __init__(self, unit: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0):
        self.unit, self.links, self.entry = unit, links or [], entry
        self.seen, self.visit = np.zeros(len(unit), np.int64), 0

    def near(self, q: np.ndarray, entries: list[tuple[float, int]], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nodes most like ``q`` that a best-first walk from ``entries`` finds."""
        self.visit += 1
        seen, visit, links, unit = self.seen, self.visit, self.links[level], self.unit
        for _, e in entries:
            seen[e] = visit
        ahead = [(-s, e) for s, e in entries]
        heapq.heapify(ahead)
        best = list(entries)
        heapq.heapify(best)
        while ahead:
            s, node = heapq.heappop(ahead)
            if len(best) >= width and -s < best[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[seen[around] != visit]
            seen[around] = visit
            for score, other in zip((unit[around] @ q).tolist(), around.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (score, other))
                elif score > best[0][0]:
                    heapq.heapreplace(best, (score, other))
                else:
                    continue
                heapq.heappush(ahead, (-score, other))
        return best

    def spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` neighbours, preferring those not closer to an already chosen one."""
        found = sorted(found, reverse=True)
        nodes = np.array([n for _, n in found])
        alike = self.unit[nodes] @ self.unit[nodes].T
        chosen: list[int] = []
        for i, (score, _) in enumerate(found):
            if len(chosen) < most and (not chosen or alike[i, chosen].max() < score):
                chosen.append(i)
        rest = [i for i in range(len(found)) if i not in set(chosen)]
        return nodes[(chosen + rest)[:most]].tolist()

    def build(self, seed: int = 1) -> SmallWorld:
        n = len(self.unit)
        levels = np.minimum((-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int), 6)
        self.links = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, np.int32) for level in range(int(levels.max(initial=0)) + 1)]
        top = -1
        for node in range(n):
            q, own = self.unit[node], int(levels[node])
            if top >= 0:
                entries = [(float(self.unit[self.entry] @ q), self.entry)]
                for level in range(top, -1, -1):
                    entries = self.near(q, entries, BUILD_WIDTH if level <= own else 1, level)
                    if level <= own:
                        self.join(node, entries, level)
            if own > top:
                top, self.entry = own, node
        return self

    def join(self, node: int, found: list[tuple[float, int]], level: int) -> None:
        links = self.links[level]
        chosen = self.spread(found, LINKS)
        links[node, : len(chosen)] = chosen
        for other in chosen:
            free = np.flatnonzero(links[other] < 0)
            if len(free):
                links[other, free[0]] = node
            else:
                near = np.append(links[other], node)
                scores = (self.unit[near] @ self.unit[other]).tolist()
                kept = self.spread(list(zip(scores, near.tolist(), strict=True)), links.shape[1])
                links[other] = kept

    def search(self, q: np.ndarray, width: int) -> list[int]:
        found = [(float(self.unit[self.entry] @ q), self.entry)]
        for level in range(len(self.links) - 1, -1, -1):
            found = self.near(q, found, width if level == 0 else 1, level)
        return [n for _, n in found]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have a direction: no null, non-finite or all-zero vectors."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), v.alias("vector")
    )


def unit_rows(v: np.ndarray) -> np.ndarray:
    scaled = v / np.abs(v).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


INDEX = "shard int, width int, size int, vectors binary, ids binary, owners binary, entry int, links array<binary>"


def build_index(vectors: DataFrame, k: int, shards: int) -> DataFrame:
    """One row per shard and vector length with its graph in flat arrays.

    Of equal vectors only the ``k`` + 1 smallest ids are kept: ties go to smaller
    ids and at most one is the query itself, so no other can be in an answer.
    """
    first = Window.partitionBy("vector").orderBy("id")
    nodes = vectors.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    nodes = nodes.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending")]).combine_chunks()
        exact = np.array(table["vector"].to_pylist(), np.float64)
        graph = SmallWorld(unit_rows(exact)).build()
        ids = table["ids"].to_pylist()
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "width": pa.array([exact.shape[1]], pa.int32()),
            "size": pa.array([len(exact)], pa.int32()),
            "vectors": [exact.tobytes()],
            "ids": [np.array([i for own in ids for i in own], np.int64).tobytes()],
            "owners": [np.repeat(np.arange(len(ids)), [len(own) for own in ids]).tobytes()],
            "entry": pa.array([graph.entry], pa.int32()),
            "links": pa.array([[level.tobytes() for level in graph.links]], pa.list_(pa.binary())),
        })

    return nodes.groupBy("shard", F.size("vector")).applyInArrow(build, INDEX)


def best_of(graph: SmallWorld, exact: np.ndarray, ids: np.ndarray, owners: np.ndarray, query: int, q: np.ndarray, k: int) -> list[tuple]:
    """The shard's ``k`` best (query, id, score), scored in double precision on the original vectors."""
    nodes = np.array(sorted(graph.search(unit_rows(q[None])[0], max(k, SEARCH_WIDTH))))
    scale = np.abs(exact[nodes]).max(axis=1, keepdims=True)
    v, w = exact[nodes] / scale, q / np.abs(q).max()
    score = (v @ w) / (np.linalg.norm(v, axis=1) * np.linalg.norm(w))
    rows = []
    for node, s in zip(nodes, score, strict=True):
        a, b = np.searchsorted(owners, [node, node + 1])
        rows += [(-s, i) for i in ids[a:b].tolist() if i != query]
    return [(query, i, -s) for s, i in heapq.nsmallest(k, rows)]


def nearest_neighbors(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each query: query_id, rank, vec_id, score.

    Nearness is the cosine; ties go to the smaller id, and a row with the query's
    own id is no answer.  Rows without a direction or an id take no part, and
    vectors are compared only with those of their own length.
    """
    base, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    shards = max(1, -(-base.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    index = build_index(base, k, shards)
    asked = asked.select(
        "id",
        "vector",
        F.size("vector").alias("width"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    part = ["shard", "width", "block"]

    def search(block: pa.Table, graphs: pa.Table) -> pa.Table:
        out = []
        if block.num_rows:
            for row in graphs.to_pylist():
                exact = np.frombuffer(row["vectors"]).reshape(row["size"], -1)
                links = [np.frombuffer(x, np.int32).reshape(row["size"], -1) for x in row["links"]]
                graph = SmallWorld(unit_rows(exact), links, row["entry"])
                ids, owners = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["owners"], np.int64)
                for query, q in zip(block["id"].to_pylist(), block["vector"], strict=True):
                    out += best_of(graph, exact, ids, owners, query, q.values.to_numpy(), k)
        columns = [[r[i] for r in out] for i in range(3)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    # Grouped on both sides and not joined: a join may send one side to every executor through
    # Spark's driver, and the queries of all shards together are far larger than the queries.
    found = asked.groupBy(*part).cogroup(index.groupBy(*part)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbors(vectors.where(F.col("vec_id") % 50 == 0), vectors)
