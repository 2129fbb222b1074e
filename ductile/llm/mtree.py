"""Exact nearest vectors by inner product with M-trees.

Vectors are dealt into shards of bounded size, each indexed by an M-tree:
pages of vectors around a centre, with the radius that covers them and their
distances to it. A search opens the most promising page first and stops when
no other page can hold a better vector. Distances stored in the pages rule
out most vectors and pages by the triangle inequality before anything is
computed for them.

Inner products become distances by giving every stored vector one more
component that makes all of a shard equally long; the nearest vector then
has the largest inner product.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir, ensure_importable

SHARD_ROWS = 8192
QUERY_BLOCK = 4096
PAGE = 128
FANOUT = 16


@dataclass
class Node:
    """A page: a centre, the radius around it, and either pages or vectors, each with its distance to the centre."""

    centre: np.ndarray
    radius: float
    distances: np.ndarray
    pages: list[Node] = field(default_factory=list)
    rows: np.ndarray | None = None


def build(points: np.ndarray, rows: np.ndarray) -> Node:
    """M-tree over ``points[rows]``; equal points stay together in one page, in order of row."""
    centre = points[rows].mean(axis=0)
    distances = np.linalg.norm(points[rows] - centre, axis=1)
    if len(rows) <= PAGE or distances.max() - distances.min() == 0 and (points[rows] == points[rows[0]]).all():
        order = np.argsort(distances, kind="stable")
        return Node(centre, float(distances.max()), distances[order], rows=rows[order])
    # Routing points spread out: each next one is the farthest from those before.
    seeds = [int(distances.argmax())]
    nearest = np.linalg.norm(points[rows] - points[rows[seeds[0]]], axis=1)
    owner = np.zeros(len(rows), np.int64)
    while len(seeds) < FANOUT and nearest.max() > 0:
        seeds.append(int(nearest.argmax()))
        to_seed = np.linalg.norm(points[rows] - points[rows[seeds[-1]]], axis=1)
        owner[to_seed < nearest] = len(seeds) - 1
        nearest = np.minimum(nearest, to_seed)
    pages = [build(points, rows[owner == i]) for i in range(len(seeds)) if (owner == i).any()]
    return Node(centre, float(distances.max()), np.array([np.linalg.norm(p.centre - centre) for p in pages]), pages)


@dataclass
class Tree:
    """One shard: ids in ascending order, vectors, and the tree over their lengthened forms."""

    ids: np.ndarray
    vectors: np.ndarray
    square: float
    root: Node

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Tree:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        squares = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        return cls(ids, vectors, float(squares.max()), build(points, np.arange(len(ids))))

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[float, int]]:
        """The ``k`` largest (inner product, id), without the id ``own``; ties to the smaller id."""
        point, square = np.append(query, 0.0), float(query @ query) + self.square
        slack = 1e-9 * (1 + square)
        best: list[tuple[float, int]] = []  # heap of (score, -id)
        reach = np.inf  # distance beyond which no vector can enter
        queue = [(0.0, 0, float(np.linalg.norm(point - self.root.centre)), self.root)]
        opened = 0
        while queue and queue[0][0] <= reach:
            _, _, to_centre, node = heapq.heappop(queue)
            # Nothing can be nearer than the difference of two known distances.
            near = np.abs(to_centre - node.distances)
            if node.rows is None:
                for i, page in enumerate(node.pages):
                    if near[i] - page.radius <= reach:
                        distance = float(np.linalg.norm(point - page.centre))
                        opened += 1
                        heapq.heappush(queue, (max(0.0, distance - page.radius), opened, distance, page))
                continue
            rows = node.rows[near <= reach]
            if node.radius == 0:
                rows = rows[:k + 1]  # equal vectors: only the smallest ids can count
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for score, one in zip(scores.tolist(), self.ids[rows].tolist(), strict=True):
                if one != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -one))
            if len(best) == k:
                reach = float(np.sqrt(max(0.0, square - 2 * best[0][0]) + slack))
        return [(score, -one) for score, one in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have an integer id and an array of doubles. Returns
    ``query_id``, ``rank`` (from 1), the id column and ``score``. A vector is
    not its own neighbour (same id); ties go to the smaller id; a query with
    fewer candidates has fewer rows. Rows with a null id, a null or empty
    vector, or a component that is null or not finite take no part. Only
    vectors of equal length meet. Rows equal in id and vector are one row.

    Each shard's index holds at most about ``SHARD_ROWS`` vectors. Queries
    visit every shard in blocks, and a shard returns ``k`` rows per query.
    """
    ensure_importable(vectors.sparkSession)
    ensure_checkpoint_dir(vectors.sparkSession)

    def sound(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
                "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        ).where(F.size("vector") > 0).dropDuplicates().withColumn("size", F.size("vector"))

    held, asked = sound(vectors), sound(queries)
    shards = held.count() // SHARD_ROWS + 1
    blocks = asked.count() // QUERY_BLOCK + 1

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        tree = Tree.of(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64))
        return pd.DataFrame({"size": rows["size"][:1], "shard": rows["shard"][:1], "tree": [pickle.dumps(tree)]})

    def search(trees: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(trees) and len(rows):
            tree = pickle.loads(trees["tree"].iloc[0])
            for one, vector in zip(rows["id"], rows["vector"], strict=True):
                found += [(one, near, score) for score, near in tree.search(np.asarray(vector, np.float64), one, k)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    trees = (
        held.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).groupBy("size", "shard")
        .applyInPandas(index, "size int, shard bigint, tree binary").checkpoint()
    )
    keys = ["size", "shard", "block"]
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).join(
        trees.select("size", (F.col("shard") + 0).alias("shard")), "size")
    spread = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
