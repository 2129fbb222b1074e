"""Shortest roads between many node pairs at once, for graphs of any size.

The graph is divided into blocks of neighbouring nodes, such as map cells.
Each round, every block that searches have reached relaxes them through all
of its own roads at once and hands on what leaves the block. The number of
rounds is therefore the number of blocks a road crosses, not the number of
its segments. A task holds the roads of one block and the searches that
entered it; the graph as a whole is never in one place.

A search ends when all its targets are found and nothing that is left to
relax is shorter than the farthest of them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir, ensure_importable

# Node ids per block where the roads name no blocks.
BLOCK_IDS = 10_000
_LABEL = "s bigint, n bigint, block string, d double, path array<bigint>, entered boolean"


def _relax(roads: pd.DataFrame, entered: pd.DataFrame) -> pd.DataFrame:
    """Carry the searches that entered a block through it.

    Returns the targets reached and the nodes of other blocks reached, each
    by a shortest way; of equally short ways into a node the one from the
    smaller node id counts. A search stops once it has all its targets:
    what it would reach later is farther away than they are.
    """
    ahead = defaultdict(list)
    for src, dst, length, block in zip(*(roads[c].tolist() for c in ("src", "dst", "length", "dst_block")), strict=True):
        ahead[src].append((dst, length, block))
    here = roads["src_block"].iloc[0] if len(roads) else None
    out = []
    for s, starts in entered.groupby("s", sort=False):
        left, bound = set(starts["targets"].iloc[0].tolist()), starts["bound"].iloc[0]
        begun = dict(zip(starts["n"].tolist(), starts["path"], strict=True))
        distance = dict(zip(begun, starts["d"].tolist(), strict=True))
        previous, place, reached = {}, {}, []
        queue = [(d, node) for node, d in distance.items()]
        heapq.heapify(queue)
        done = set()
        while queue and left:
            d, node = heapq.heappop(queue)
            if node in done:
                continue
            done.add(node)
            if node in left:
                left.discard(node)
                reached.append(node)
            if node in place:
                continue  # another block goes on from here
            for following, length, block in ahead[node]:
                way, known = d + length, distance.get(following)
                if way <= bound and (known is None or way < known):
                    distance[following], previous[following] = way, node
                    if block != here:
                        place[following] = block
                    heapq.heappush(queue, (way, following))
                elif way == known and node < previous.get(following, node):
                    previous[following] = node
        for node in {*reached, *(n for n in place if n in done)}:
            path = [node]
            while path[-1] in previous:
                path.append(previous[path[-1]])
            path = [*begun[path[-1]].tolist(), *path[-2::-1]]
            out.append((s, node, place.get(node, here), distance[node], path, node in place))
    return pd.DataFrame(out, columns=["s", "n", "block", "d", "path", "entered"])


def shortest_paths_with_nodes(pairs: DataFrame, roads: DataFrame, source: str = "src_node",
                              target: str = "dst_node") -> DataFrame:
    """Least total length and its node path (``array<bigint>``) for every distinct pair.

    ``roads`` has ``src``, ``dst`` and a ``length`` that is not negative; of
    parallel roads the shortest counts. ``block`` may name the block of the
    ``src`` node, best a piece of the map; without it blocks are ranges of
    node ids. Returns ``(source, target, total_length, path)``:
    0 and one node when the two are the same, nulls when there is no way.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_importable(spark)
    if "block" not in roads.columns:
        roads = roads.withColumn("block", F.floor(F.col("src") / BLOCK_IDS))
    places = roads.groupBy(F.col("src").alias("node")).agg(F.min(F.col("block").cast("string")).alias("block")).checkpoint()
    edges = (
        roads.groupBy("src", "dst").agg(F.min("length").alias("length"))
        .join(places.select(F.col("node").alias("src"), F.col("block").alias("src_block")), "src")
        .join(places.select(F.col("node").alias("dst"), F.col("block").alias("dst_block")), "dst", "left").checkpoint()
    )
    wanted = pairs.select(F.col(source).cast("bigint").alias("s"), F.col(target).cast("bigint").alias("t")).where(
        "s is not null and t is not null").distinct().checkpoint()
    searches = wanted.groupBy("s").agg(F.collect_set("t").alias("targets"))
    best = searches.join(places.withColumnRenamed("node", "s"), "s", "left").select(
        "s", F.col("s").alias("n"), "block", F.lit(0.0).alias("d"), F.array("s").alias("path"), F.lit(True).alias("entered")
    ).checkpoint()
    new = best
    while True:
        reached = wanted.join(best.select("s", F.col("n").alias("t"), "d"), ["s", "t"], "left").groupBy("s").agg(
            F.when(F.count_if(F.col("d").isNull()) == 0, F.max("d")).otherwise(float("inf")).alias("bound"))
        entered = new.where("entered and block is not null").join(searches, "s").join(reached, "s").where("d <= bound")
        candidates = edges.groupBy("src_block").cogroup(entered.groupBy("block")).applyInPandas(_relax, _LABEL)
        least = candidates.groupBy("s", "n").agg(F.min(F.struct("d", "path", "block", "entered")).alias("to"))
        known = best.select("s", "n", F.col("d").alias("known"))
        new = least.join(known, ["s", "n"], "left").where(
            F.col("known").isNull() | (F.col("to.d") < F.col("known"))
        ).select("s", "n", "to.block", "to.d", "to.path", "to.entered").checkpoint()
        if new.isEmpty():
            break
        best = best.join(new.select("s", "n"), ["s", "n"], "left_anti").unionByName(new).checkpoint()
    return wanted.join(best.select("s", F.col("n").alias("t"), "d", "path"), ["s", "t"], "left").select(
        F.col("s").alias(source), F.col("t").alias(target), F.col("d").alias("total_length"), "path")


def shortest_path_lengths(pairs: DataFrame, roads: DataFrame, source: str = "src_node", target: str = "dst_node") -> DataFrame:
    """Least total length for every distinct pair; see :func:`shortest_paths_with_nodes`."""
    return shortest_paths_with_nodes(pairs, roads, source, target).drop("path")
