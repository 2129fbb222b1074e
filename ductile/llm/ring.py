"""Shards by consistent hashing with bounded loads.

Shards own many places on a ring of hash values. A document belongs to the
next place clockwise; a shard that is full passes the rest of its documents
on to the following shard. Every shard has a fixed share of the rows, so
row counts differ by one at most, and most documents keep their shard when
shards are added.

The ring is divided into a fixed number of cells. Who takes which documents
follows from the number of documents per cell alone, so only those counts
reach the driver.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ductile.llm.rows import packed, unpacked

CELL_BITS = 16
PLACES = 256


def ring_order(shards: int, places: int = PLACES) -> tuple[list[int], list[int]]:
    """Cells of all places in ring order, and the shard at each."""
    def cell(shard: int, place: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{place}".encode(), digest_size=8).digest()) >> (64 - CELL_BITS)

    ring = sorted((cell(s, p), s) for s in range(shards) for p in range(places))
    return [c for c, _ in ring], [s for _, s in ring]


def share_out(counts: dict[int, int], shards: int, places: int = PLACES) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Split the documents of every cell among shards.

    Returns ``(cell, [(end, shard, slot), ...])``: documents of the cell up to
    rank ``end`` go to ``shard``, and a document of rank ``r`` gets slot
    ``slot + r``. Cells are served in ring order, first all by their own
    shard, then the rest by the next shard clockwise, and so on.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, cells, owners = [0] * shards, *ring_order(shards, places)
    placed: dict[int, list[tuple[int, int, int]]] = {c: [] for c in counts}
    waiting = [(c, 0, n, bisect.bisect_left(cells, c), frozenset()) for c, n in sorted(counts.items())]
    while waiting:
        later = []
        for cell, done, left, place, tried in waiting:
            shard = owners[place % len(owners)]
            taken = min(left, room[shard] - used[shard])
            if taken:
                placed[cell].append((done + taken, shard, used[shard] - done))
                used[shard] += taken
            if left > taken:
                tried = tried | {shard}
                while owners[place % len(owners)] in tried:
                    place += 1
                later.append((cell, done + taken, left - taken, place, tried))
        waiting = later
    return sorted(placed.items())


def assign_shards(df: DataFrame, keys: Sequence[str], shards: int, places: int = PLACES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to every row.

    ``keys`` decide a row's place on the ring. Rows with equal or null keys
    share a place and are told apart by their other columns; rows equal in
    all columns are interchangeable. Row counts of the shards differ by one
    at most. An input column named ``shard`` or ``slot`` is kept as
    ``shard_input`` or ``slot_input``. ``df`` is read twice: once for its
    keys, once for its rows, which are shuffled by ring cell.
    """
    place = F.xxhash64(*[F.col(k) for k in keys])
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS)
    counts = {r["cell"]: r["n"] for r in df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = df.sparkSession.createDataFrame(
        share_out(counts, shards, places), "_cell bigint, _plan array<struct<end: bigint, shard: int, slot: bigint>>")
    in_cell = Window.partitionBy("_cell").orderBy("_place", *[F.col("_row")[k] for k in keys], F.xxhash64("_row"))
    return (
        df.select(packed(df), place.alias("_place"), cell.alias("_cell"))
        .withColumn("_rank", F.row_number().over(in_cell) - F.lit(1))
        # One row per ring cell, whatever the size of the input.
        .join(F.broadcast(plan), "_cell")
        .withColumn("_part", F.element_at(F.filter("_plan", lambda part: F.col("_rank") < part["end"]), 1))
        .select(*unpacked(df.columns, ["shard", "slot"]), F.col("_part.shard").alias("shard"),
                (F.col("_part.slot") + F.col("_rank")).alias("slot"))
    )
