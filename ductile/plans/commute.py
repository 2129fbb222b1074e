"""School commutes by road: a stored road index, the length of every route leg from it, and for every home
where to board each route, how far to walk there and how long the ride is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ductile.operators.road_index import distance_index, located_roads, nearest_starts
from ductile.operators.spatial import radius_join
from ductile.plans.routes import SERVICE_KM, ordered_stops, snap_points, snapped_legs
from ductile.session import new_output_dir
from ductile.sources.readers import read_table

INDEX_SCHEMA = "cell_lat int, cell_lon int, from_node bigint, to_node bigint, length_m double"


def store_index(roads: DataFrame, path: str) -> DataFrame:
    """Write the distances between the border nodes of every map cell to the new folder ``path``; returns the stored table."""
    distance_index(located_roads(roads)).write.parquet(path)
    return roads.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def leg_lengths(stops: DataFrame, schools: DataFrame, roads: DataFrame, index: DataFrame) -> DataFrame:
    """Road distance of every leg of every route, found through the index: ``path_id, leg_no, src_node, dst_node, total_length``."""
    legs = snapped_legs(stops, schools, roads).select("path_id", F.col("leg_no").cast("int"), "src_node", "dst_node").checkpoint()
    pairs = legs.where("src_node IS NOT NULL AND dst_node IS NOT NULL").select(F.col("src_node").alias("group"), F.col("dst_node").alias("node"))
    starts = pairs.select("group", F.col("group").alias("node"), F.lit(0).alias("tag")).distinct()
    found = nearest_starts(located_roads(roads), index, starts, pairs).select(
        F.col("group").alias("src_node"), F.col("node").alias("dst_node"), F.col("length_m").alias("total_length"))
    return legs.join(found, ["src_node", "dst_node"], "left").select("path_id", "leg_no", "src_node", "dst_node", "total_length")


def rides(legs: DataFrame) -> DataFrame:
    """Length from each stop of a route to its school: ``path_id, i, ride_m``; null if a leg on the way has no road."""
    rest = Window.partitionBy("path_id").orderBy("leg_no").rowsBetween(0, Window.unboundedFollowing)
    broken = F.count_if(F.col("total_length").isNull()).over(rest) > 0
    return legs.select("path_id", F.col("leg_no").alias("i"), F.when(~broken, F.sum("total_length").over(rest)).alias("ride_m"))


def _reversed(roads: DataFrame) -> DataFrame:
    turned = {"src": "dst", "dst": "src"} | {f"{a}_{c}": f"{b}_{c}" for a, b in (("src", "dst"), ("dst", "src")) for c in ("lat", "lon")}
    return roads.select(*[F.col(old).alias(new) for new, old in turned.items()], "length")


def commutes(homes: DataFrame, stops: DataFrame, schools: DataFrame, roads: DataFrame, index: DataFrame, km: float = SERVICE_KM) -> DataFrame:
    """One row per home and route that stops within ``km`` of it: boarding stop, walk and ride in metres.

    The boarding stop is the nearest one by road of the whole route, the latest of equally near ones. One search per route starts from
    all its stops and follows the roads backwards, so homes share it. ``board_seq``, ``walk_m`` and ``ride_m`` are null
    where no stop can be reached, and ``ride_m`` also where the ride has no road or school.
    """
    places = homes.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("house_id", "latitude", "longitude").distinct()
    near = radius_join(places, stops.select("path_id", F.col("latitude").alias("stop_lat"), F.col("longitude").alias("stop_lon")), km,
                       target_latlon=("stop_lat", "stop_lon")).select("house_id", "latitude", "longitude", "path_id").distinct()
    numbered = ordered_stops(stops).select("path_id", "i", "stop_seq", "school_id", "latitude", "longitude").checkpoint()
    snapped = snap_points(near.select("latitude", "longitude").union(numbered.select("latitude", "longitude")).distinct(), roads).select(
        "latitude", "longitude", F.col("node_id").alias("node")).checkpoint()
    served = near.join(snapped, ["latitude", "longitude"]).checkpoint()
    starts = numbered.join(snapped, ["latitude", "longitude"]).select(F.col("path_id").alias("group"), "node", (-F.col("i")).alias("tag"))
    turned = index.select("cell_lat", "cell_lon", F.col("to_node").alias("from_node"), F.col("from_node").alias("to_node"), "length_m")
    walks = nearest_starts(located_roads(_reversed(roads)), turned, starts, served.select(F.col("path_id").alias("group"), "node")).select(
        F.col("group").alias("path_id"), "node", F.col("length_m").alias("walk_m"), (-F.col("tag")).alias("i"))
    last = numbered.groupBy("path_id").agg(F.max_by("school_id", "i").alias("school_id"))
    boarding = numbered.select("path_id", "i", F.col("stop_seq").alias("board_seq")).join(
        rides(leg_lengths(stops, schools, roads, index)), ["path_id", "i"], "left")
    return served.join(walks, ["path_id", "node"], "left").join(boarding, ["path_id", "i"], "left").join(last, "path_id").select(
        "house_id", "latitude", "longitude", "path_id", "school_id", "board_seq", "walk_m", "ride_m")


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def road_distance_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored distances between border nodes of the map cells."""
    return store_index(read_table(spark, folder, "road_segments"), new_output_dir(spark, "road-index"))


def home_school_commute(spark: SparkSession, folder: str) -> DataFrame:
    """Boarding stop, walk and ride of every home and serving route."""
    homes, stops, schools, roads = _tables(spark, folder, "homes", "bus_stops", "schools", "road_segments")
    return commutes(homes, stops, schools, roads, store_index(roads, new_output_dir(spark, "road-index")))
