"""Shortest roads through a stored index of map cells.

Inside a map cell, the distances between its border nodes are worked out once
and stored. A search then goes from cell to cell: one step takes it through a
whole cell and over a road into the next one, so inner roads are not followed
again. Every step is a join and an aggregate over all searches at once.

A cell covers a fixed piece of the map (a fiftieth of a degree), which bounds
the roads that one task holds.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir, ensure_importable

CELLS_PER_DEGREE = 50


def located_roads(roads: DataFrame) -> DataFrame:
    """The shortest road of every ordered node pair, with the map cells of both ends: ``src, dst, length, src_cell, dst_cell``.

    A node listed with several positions has the one with the smallest latitude, then longitude.
    """
    ends = [roads.select(F.col(e).alias("node"), F.struct(F.col(f"{e}_lat").alias("lat"), F.col(f"{e}_lon").alias("lon")).alias("at"))
            for e in ("src", "dst")]
    cell = F.struct(*[F.floor(CELLS_PER_DEGREE * F.col(f"at.{c}")).cast("int").alias(c) for c in ("lat", "lon")])
    nodes = ends[0].unionByName(ends[1]).groupBy("node").agg(F.min("at").alias("at")).select("node", cell.alias("cell"))
    shortest = roads.groupBy("src", "dst").agg(F.min("length").alias("length"))
    return shortest.join(nodes.select(F.col("node").alias("src"), F.col("cell").alias("src_cell")), "src").join(
        nodes.select(F.col("node").alias("dst"), F.col("cell").alias("dst_cell")), "dst")


def border_nodes(located: DataFrame) -> DataFrame:
    """Nodes with a road to or from another cell: ``node``."""
    crossing = located.where("src_cell <> dst_cell")
    return crossing.select(F.col("src").alias("node")).union(crossing.select("dst")).distinct()


def cell_distances(located: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Shortest way inside a cell from each start node to each other end node of the cell: ``cell, from_node, to_node, length_m``.

    ``starts`` and ``ends`` have distinct ``node``. Pairs that no way inside the cell joins have no row.
    """
    ensure_importable(located.sparkSession)
    cells = located.select(F.col("src").alias("node"), F.col("src_cell").alias("cell")).union(
        located.select("dst", "dst_cell")).distinct()
    wanted = cells.join(starts.select("node", F.lit(True).alias("starts")), "node", "left").join(
        ends.select("node", F.lit(True).alias("ends")), "node", "left").where("starts OR ends").select(
        "node", F.coalesce("starts", F.lit(False)).alias("starts"), F.coalesce("ends", F.lit(False)).alias("ends"),
        F.col("cell.lat").alias("lat"), F.col("cell.lon").alias("lon"))
    inner = located.where("src_cell = dst_cell").select("src", "dst", "length", F.col("src_cell.lat").alias("lat"),
                                                        F.col("src_cell.lon").alias("lon"))

    def search(key: tuple, roads: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        ahead = defaultdict(list)
        for src, dst, length in zip(roads["src"].tolist(), roads["dst"].tolist(), roads["length"].tolist(), strict=True):
            ahead[src].append((dst, length))
        goals, out = set(nodes["node"][nodes["ends"]].tolist()), []
        for start in nodes["node"][nodes["starts"]].tolist():
            best, queue, done = {start: 0.0}, [(0.0, start)], set()
            while queue:
                d, node = heapq.heappop(queue)
                if node in done:
                    continue
                done.add(node)
                if node in goals and node != start:
                    out.append((*key, start, node, d))
                for following, length in ahead[node]:
                    if d + length < best.get(following, float("inf")):
                        best[following] = d + length
                        heapq.heappush(queue, (d + length, following))
        return pd.DataFrame(out, columns=["cell_lat", "cell_lon", "from_node", "to_node", "length_m"])

    return inner.groupBy("lat", "lon").cogroup(wanted.groupBy("lat", "lon")).applyInPandas(
        search, "cell_lat int, cell_lon int, from_node bigint, to_node bigint, length_m double")


def distance_index(located: DataFrame) -> DataFrame:
    """The distances between the border nodes of every cell."""
    borders = border_nodes(located)
    return cell_distances(located, borders, borders)


def nearest_starts(located: DataFrame, index: DataFrame, starts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Length of the shortest way from any start of a group to each of the group's targets.

    ``starts`` has ``group, node, tag``, ``wanted`` has ``group, node``, ``index`` is :func:`distance_index`. Returns ``group,
    node, length_m, tag`` for the targets that can be reached; ``tag`` is that of the start, the smallest one of equally
    near starts. A group's search goes on while it can still improve one of its targets.
    """
    ensure_checkpoint_dir(located.sparkSession)
    located, wanted = located.checkpoint(), wanted.distinct().checkpoint()
    borders = border_nodes(located).checkpoint()
    first, last = starts.select("node").distinct(), wanted.select("node").distinct()
    new_starts = first.join(borders, "node", "left_anti")
    way = ["from_node", "to_node", "length_m"]
    stays = F.lit(0.0).alias("length_m")
    inward = cell_distances(located, first.union(borders).distinct(), last).select(*way).union(
        last.select("node", F.col("node").alias("to"), stays)).checkpoint()
    through = index.select(*way).union(cell_distances(located, new_starts, borders).select(*way)).union(
        borders.select("node", F.col("node").alias("to"), stays))
    crossing = located.where("src_cell <> dst_cell").select(F.col("src").alias("to_node"), F.col("dst").alias("next"), "length")
    # Through the cell of a node and over a road into the next cell.
    steps = through.join(crossing, "to_node").groupBy(F.col("from_node").alias("node"), "next").agg(
        F.min(F.col("length_m") + F.col("length")).alias("step")).checkpoint()

    def arrivals(best: DataFrame) -> DataFrame:
        return best.join(inward.withColumnRenamed("from_node", "node"), "node").select(
            "group", F.col("to_node").alias("node"), F.struct((F.col("way.d") + F.col("length_m")).alias("d"), "way.tag").alias("way")
        ).join(wanted, ["group", "node"]).groupBy("group", "node").agg(F.min("way").alias("way"))

    best = starts.groupBy("group", "node").agg(F.min(F.struct(F.lit(0.0).alias("d"), F.col("tag"))).alias("way")).checkpoint()
    new = best
    while True:
        reached = wanted.join(arrivals(best), ["group", "node"], "left").groupBy("group").agg(
            F.when(F.count_if(F.col("way").isNull()) == 0, F.max("way.d")).otherwise(float("inf")).alias("bound"))
        further = new.join(reached, "group").join(steps, "node").where(F.col("way.d") + F.col("step") <= F.col("bound")).groupBy(
            "group", F.col("next").alias("node")).agg(
            F.min(F.struct((F.col("way.d") + F.col("step")).alias("d"), F.col("way.tag").alias("tag"))).alias("way"))
        known = best.select("group", "node", F.col("way").alias("known"))
        new = further.join(known, ["group", "node"], "left").where("known IS NULL OR way < known").drop("known").checkpoint()
        if new.isEmpty():
            break
        best = best.unionByName(new).groupBy("group", "node").agg(F.min("way").alias("way")).checkpoint()
    return arrivals(best).select("group", "node", F.col("way.d").alias("length_m"), "way.tag")
