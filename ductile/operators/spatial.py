"""Exact distance joins on the sphere through grid cells.

Positions are mapped to unit vectors and bucketed into cubic cells of the
3-D space. Two points within ``d`` kilometres are within chord
``2 sin(d / 2R)`` of each other, so with cells at least that wide they lie
in the same or a neighbouring cell (27 cells in all). A join on the cell key
is an ordinary equi-join: it shuffles on the cell and never compares all
pairs. The exact haversine distance then filters the candidates. Unit
vectors have no poles and no 180° seam, unlike latitude/longitude cells.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ductile.functions.scalar import EARTH_RADIUS_KM, haversine_km
from ductile.session import ensure_checkpoint_dir

OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    angle = min(km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def unit_vector(lat: str, lon: str) -> list[Column]:
    phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def _cell_width(km: float) -> float:
    # A hair wider than the chord, so rounding never hides a neighbour.
    return chord_for_km(km) * (1.0 + 1e-9) + 1e-12


def with_cell(df: DataFrame, lat: str, lon: str, width: float, prefix: str = "_c") -> DataFrame:
    """Adds the integer cell coordinates ``{prefix}x``, ``{prefix}y``, ``{prefix}z``."""
    x, y, z = unit_vector(lat, lon)
    return df.withColumns({
        f"{prefix}x": F.floor(x / F.lit(width)),
        f"{prefix}y": F.floor(y / F.lit(width)),
        f"{prefix}z": F.floor(z / F.lit(width)),
    })


def with_probes(df: DataFrame, lat: str, lon: str, width: float, prefix: str = "_c") -> DataFrame:
    """One row per neighbouring cell (27) of each row's own cell."""
    cells = with_cell(df, lat, lon, width, "_own")
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in OFFSETS])
    probed = cells.withColumn("_off", F.explode(offsets))
    return probed.withColumns({
        f"{prefix}x": F.col("_ownx") + F.col("_off")[0],
        f"{prefix}y": F.col("_owny") + F.col("_off")[1],
        f"{prefix}z": F.col("_ownz") + F.col("_off")[2],
    }).drop("_ownx", "_owny", "_ownz", "_off")


CELL = ["_cx", "_cy", "_cz"]


def radius_join(
    points: DataFrame,
    targets: DataFrame,
    km: float,
    point_latlon: tuple[str, str] = ("latitude", "longitude"),
    target_latlon: tuple[str, str] = ("latitude", "longitude"),
    distance: str = "distance_km",
) -> DataFrame:
    """Every (point, target) pair within ``km`` kilometres, inclusive, with the distance.

    Columns of both sides are kept; give them distinct names first. Each
    pair appears once: a point sits in one cell and a target is copied into
    27 distinct cells. Give the larger table as ``points``, which stays as it is.
    """
    width = _cell_width(km)
    plat, plon = point_latlon
    tlat, tlon = target_latlon
    cells = with_cell(points, plat, plon, width)
    probes = with_probes(targets, tlat, tlon, width)
    joined = cells.join(probes, CELL).drop(*CELL)
    d = haversine_km(F.col(plat), F.col(plon), F.col(tlat), F.col(tlon))
    return joined.withColumn(distance, d).where(F.col(distance) <= F.lit(km))


def nearest_join(
    points: DataFrame,
    key: Sequence[str],
    nodes: DataFrame,
    node_id: str = "node_id",
    point_latlon: tuple[str, str] = ("latitude", "longitude"),
    node_latlon: tuple[str, str] = ("node_lat", "node_lon"),
    start_km: float = 0.25,
    growth: float = 4.0,
) -> DataFrame:
    """The nearest node of every point by haversine distance; ties go to the smaller id.

    Rings of cells widen level by level: a point whose best candidate lies
    within the width searched at a level is final, since every node that
    close is inside the 27 probed cells. Only unresolved points go on to the
    next, wider level, and each level's leftovers are checkpointed. Returns
    ``key`` columns, ``node_id`` and ``distance_km``; a point gets nulls
    only when there are no nodes at all.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    key = list(key)
    plat, plon = point_latlon
    nlat, nlon = node_latlon
    pending = points.select(*key, plat, plon).dropDuplicates(key)
    done: list[DataFrame] = []
    km = start_km
    while True:
        width = _cell_width(km)
        final_level = width >= 2.0
        probes = with_probes(pending, plat, plon, width)
        cells = with_cell(nodes.select(node_id, nlat, nlon), nlat, nlon, width)
        cand = probes.join(cells, CELL).withColumn(
            "_d", haversine_km(F.col(plat), F.col(plon), F.col(nlat), F.col(nlon)))
        best = cand.groupBy(*key).agg(F.min(F.struct(F.col("_d"), F.col(node_id))).alias("_b"))
        best = best.select(*key, F.col(f"_b.{node_id}").alias(node_id), F.col("_b._d").alias("distance_km"))
        settled = best if final_level else best.where(F.col("distance_km") <= F.lit(km))
        settled = settled.checkpoint(eager=True)
        done.append(settled)
        pending = pending.join(settled.select(*key), key, "left_anti").checkpoint(eager=True)
        if final_level or pending.isEmpty():
            break
        km *= growth
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    if final_level and not pending.isEmpty():
        out = out.unionByName(pending.select(*key, F.lit(None).cast(nodes.schema[node_id].dataType).alias(node_id),
                                             F.lit(None).cast("double").alias("distance_km")))
    return out
