"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is trained on at most ``sample`` vectors and indexes all of them.
Leaves are visited best first through a priority queue; the number of visits
grows until queries of the sample reach the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 4096


class Tree:
    """Nodes of a k-means tree: centre, children, and the leaf number of those without."""

    def __init__(self, points: np.ndarray, branch: int = 8, leaf: int = 200) -> None:
        self.centres, self.children, self.leaf_of, rng = [points.mean(0)], [[]], [-1], np.random.default_rng(1)
        self.leaves, todo = 0, [(0, points)]
        while todo:
            node, own = todo.pop()
            if len(own) > leaf:
                centres = own[rng.choice(len(own), branch, replace=False)]
                for _ in range(12):
                    near = self.nearest(own, centres)
                    centres = np.array([own[near == k].mean(0) if (near == k).any() else centres[k] for k in range(branch)])
                parts = [own[self.nearest(own, centres) == k] for k in range(branch)]
                if max(map(len, parts)) < len(own):
                    for centre, part in zip(centres, parts):
                        self.children[node].append(len(self.centres))
                        todo.append((len(self.centres), part))
                        self.centres.append(centre), self.children.append([]), self.leaf_of.append(-1)
                    continue
            self.leaf_of[node], self.leaves = self.leaves, self.leaves + 1

    @staticmethod
    def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if self.children[node] and len(rows):
                near = self.nearest(points[rows], np.array([self.centres[c] for c in self.children[node]]))
                todo += [(c, rows[near == k]) for k, c in enumerate(self.children[node])]
            else:
                out[rows] = self.leaf_of[node]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf_of[node] >= 0:
                yield self.leaf_of[node]
            for c in self.children[node]:
                heapq.heappush(queue, (-float(query @ self.centres[c]), c))


def visits_for(tree: Tree, points: np.ndarray, recall: float, k: int) -> int:
    """Leaf visits after which the sample's queries have found ``recall`` of their nearest points."""
    leaf, needed = tree.leaf(points), []
    for query in points[:200]:
        place = {x: i for i, x in enumerate(tree.visit(query), 1)}
        needed += [place[x] for x in leaf[np.argsort(-(points @ query))[:k]]]
    return int(np.quantile(needed, recall, method="higher"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.98, sample: int = 10000) -> DataFrame:
    """The ``k`` largest inner products of each query, its own row left out.

    Both tables hold ``vec_id`` and ``embedding``.  Vectors that are null, zero
    or hold null or non-finite values take no part.  Ties go to the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    some = [r.v for r in vectors.orderBy(F.xxhash64("vec_id")).limit(sample).collect()]
    result = "query_id long, vec_id long, score double"
    if not some:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.array(some)
    tree = Tree(points)
    visits = visits_for(tree, points, recall, k)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=tree.leaf(np.stack(b.v)) if len(b) else [])

    placed = vectors.mapInPandas(place, "vec_id long, v array<double>, leaf long")
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}

    def leaves_for(query: np.ndarray) -> list[int]:
        """At least ``visits`` leaves, and more until they hold ``k`` vectors besides the query's own."""
        leaves, held = [], 0
        for leaf in tree.visit(query):
            if len(leaves) >= visits and held > k:
                break
            leaves.append(leaf)
            held += sizes.get(leaf, 0)
        return leaves

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(leaf=[leaves_for(q) for q in b.v]).explode("leaf").astype({"leaf": "int64"})

    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    stored = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    asked = (queries.mapInPandas(plan, "vec_id long, v array<double>, leaf long").join(blocks, "leaf")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))

    def search(q: pd.DataFrame, s: pd.DataFrame) -> pd.DataFrame:
        out = []
        s = s.sort_values("vec_id")
        ids, points = s.vec_id.to_numpy(), np.stack(s.v) if len(s) else None
        for query, v in zip(q.vec_id, q.v) if len(s) else ():
            scores = np.einsum("ij,j->i", points, v)
            best = np.argsort(-scores, kind="stable")[:k + 1]
            best = best[ids[best] != query]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["leaf", "block"]
    found = asked.select(*keys, "vec_id", "v").groupBy(keys).cogroup(stored.select(*keys, "vec_id", "v").groupBy(keys)).applyInPandas(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
