"""School-bus routes: stops near each home, the routes serving a home, each
route's destination school, stop-to-stop legs, snapping to the road network,
road distances per leg and the road geometry of each route.

Inputs: ``homes`` (listings, some geocoded), ``bus_stops`` (stops in route
order, ``stop_seq`` from 1), ``schools`` and ``road_segments`` (directed
segments with node positions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ductile.functions.scalar import decode_category, haversine_km
from ductile.operators.graph import shortest_path_lengths, shortest_paths_with_nodes
from ductile.operators.spatial import nearest_join, radius_join
from ductile.operators.windows import consecutive_legs
from ductile.sources.readers import read_table

SERVICE_KM = 0.5
# Display colour per route id; any other route is drawn blue.
ROUTE_COLOURS = {1: "blue", 2: "green", 3: "purple"}
DEFAULT_COLOUR = "blue"


def geocoded_homes(homes: DataFrame) -> DataFrame:
    """One row per geocoded house id, as ``(house_id, home_lat, home_lon)``."""
    geo = homes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return geo.select("house_id", F.col("latitude").alias("home_lat"),
                      F.col("longitude").alias("home_lon")).dropDuplicates(["house_id"])


def stops_near_homes(homes: DataFrame, stops: DataFrame, km: float = SERVICE_KM) -> DataFrame:
    """Every (home, stop row) within ``km``, inclusive: ``house_id, path_id, stop_seq, distance_km``."""
    pairs = radius_join(geocoded_homes(homes), stops.select("path_id", "stop_seq", "latitude", "longitude"), km,
                        point_latlon=("home_lat", "home_lon"))
    return pairs.select("house_id", "path_id", "stop_seq", "distance_km")


def routes_serving(homes: DataFrame, stops: DataFrame, km: float = SERVICE_KM) -> DataFrame:
    """All stops, with distances, of every route that has a stop within ``km`` of a home.

    The (home, route) pairs come out of one radius join that keeps the home
    position, so the homes are read and de-duplicated once.
    """
    near = radius_join(geocoded_homes(homes), stops.select("path_id", "latitude", "longitude"), km,
                       point_latlon=("home_lat", "home_lon"))
    serving = near.select("house_id", "home_lat", "home_lon", "path_id").distinct()
    route_stops = stops.select("path_id", "stop_seq", "latitude", "longitude")
    rows = serving.join(route_stops, "path_id")
    return rows.select("house_id", "path_id", "stop_seq",
                       haversine_km("home_lat", "home_lon", "latitude", "longitude").alias("distance_km"))


def route_destinations(stops: DataFrame, schools: DataFrame) -> DataFrame:
    """Each route's school: that of its highest ``stop_seq``; school fields null if unknown."""
    last = stops.groupBy("path_id").agg(F.max_by("school_id", "stop_seq").alias("school_id"))
    return last.join(schools.select("school_id", "name", "latitude", "longitude"), "school_id", "left").select(
        "path_id", "school_id", "name", "latitude", "longitude")


def home_school_routes(homes: DataFrame, stops: DataFrame, schools: DataFrame, km: float = SERVICE_KM) -> DataFrame:
    """Per home and serving route: distance to the nearest stop and the route's school."""
    near = stops_near_homes(homes, stops, km).groupBy("house_id", "path_id").agg(
        F.min("distance_km").alias("nearest_stop_km"))
    dest = route_destinations(stops, schools).select("path_id", "school_id", F.col("name").alias("school_name"))
    return near.join(dest, "path_id").select("house_id", "path_id", "nearest_stop_km", "school_id", "school_name")


def ordered_stops(stops: DataFrame) -> DataFrame:
    """Stops numbered ``i`` = 1.. within each route by ``stop_seq`` (repeated rows are separate stops)."""
    w = Window.partitionBy("path_id").orderBy("stop_seq", "latitude", "longitude")
    return stops.withColumn("i", F.row_number().over(w))


def route_legs(stops: DataFrame) -> DataFrame:
    """Each stop paired with the next stop of its route."""
    legs = consecutive_legs(ordered_stops(stops), "path_id", "i", ["stop_seq", "latitude", "longitude"])
    return legs.select("path_id", F.col("stop_seq").alias("from_seq"), F.col("next_stop_seq").alias("to_seq"),
                       F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lon"),
                       F.col("next_latitude").alias("to_lat"), F.col("next_longitude").alias("to_lon"))


def road_nodes(roads: DataFrame) -> DataFrame:
    """Distinct road node positions ``(node_id, node_lat, node_lon)``.

    A node id listed at two positions keeps both; each is a snapping candidate.
    """
    a = roads.select(F.col("src").alias("node_id"), F.col("src_lat").alias("node_lat"),
                     F.col("src_lon").alias("node_lon"))
    b = roads.select(F.col("dst").alias("node_id"), F.col("dst_lat").alias("node_lat"),
                     F.col("dst_lon").alias("node_lon"))
    return a.unionByName(b).distinct()


def snap_points(points: DataFrame, roads: DataFrame) -> DataFrame:
    """Nearest road node of each distinct ``(latitude, longitude)``."""
    return nearest_join(points.select("latitude", "longitude"), ["latitude", "longitude"], road_nodes(roads))


def leg_endpoints(stops: DataFrame, schools: DataFrame) -> DataFrame:
    """Every leg's two ends: stop to next stop, then the last stop to the route's school.

    Returns ``path_id, leg_no, from_lat, from_lon, to_lat, to_lon``; the
    school leg has null ``to`` positions when the school is unknown.
    """
    numbered = ordered_stops(stops)
    w = Window.partitionBy("path_id").orderBy("i")
    with_next = numbered.select(
        "path_id", "i", "school_id", "stop_seq", "latitude", "longitude",
        F.lead("latitude").over(w).alias("to_lat"), F.lead("longitude").over(w).alias("to_lon"),
        F.lead("i").over(w).alias("next_i"))
    stop_legs = with_next.where(F.col("next_i").isNotNull()).select(
        "path_id", F.col("i").alias("leg_no"), F.col("latitude").alias("from_lat"),
        F.col("longitude").alias("from_lon"), "to_lat", "to_lon")
    last = numbered.groupBy("path_id").agg(F.max_by(F.struct("i", "school_id", "latitude", "longitude"), "i").alias("l"))
    school_pos = schools.select("school_id", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
    school_legs = last.select("path_id", F.col("l.i").alias("leg_no"), F.col("l.school_id").alias("school_id"),
                              F.col("l.latitude").alias("from_lat"), F.col("l.longitude").alias("from_lon")).join(
        school_pos, "school_id", "left").drop("school_id")
    return stop_legs.unionByName(school_legs)


def _by_map_cell(roads: DataFrame) -> DataFrame:
    """Roads with the map cell of their first node, a tenth of a degree wide, as the block of a road search."""
    cell = F.concat_ws(" ", F.floor(F.col("src_lat") * 10), F.floor(F.col("src_lon") * 10))
    return roads.select("src", "dst", "length", cell.alias("block"))


def leg_shortest_paths(stops: DataFrame, schools: DataFrame, roads: DataFrame) -> DataFrame:
    """Road distance of every leg between the snapped nodes of its two ends."""
    with_nodes = snapped_legs(stops, schools, roads)
    lengths = shortest_path_lengths(with_nodes.select("src_node", "dst_node"), _by_map_cell(roads))
    out = with_nodes.join(lengths, ["src_node", "dst_node"], "left")
    return out.select("path_id", F.col("leg_no").cast("int"), "src_node", "dst_node", "total_length")


def snapped_legs(stops: DataFrame, schools: DataFrame, roads: DataFrame) -> DataFrame:
    """Legs with the snapped road node of each end (``src_node``, ``dst_node``)."""
    legs = leg_endpoints(stops, schools)
    ends = legs.select(F.col("from_lat").alias("latitude"), F.col("from_lon").alias("longitude")).unionByName(
        legs.select(F.col("to_lat").alias("latitude"), F.col("to_lon").alias("longitude"))).where(
        F.col("latitude").isNotNull())
    snapped = snap_points(ends, roads).select("latitude", "longitude", "node_id")
    src = snapped.select(F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lon"),
                         F.col("node_id").alias("src_node"))
    dst = snapped.select(F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"),
                         F.col("node_id").alias("dst_node"))
    return legs.join(src, ["from_lat", "from_lon"], "left").join(dst, ["to_lat", "to_lon"], "left")


def route_geometry(stops: DataFrame, schools: DataFrame, roads: DataFrame) -> DataFrame:
    """Road coordinates of every leg in drawing order: one row per path node.

    Equally short paths are settled by the smaller predecessor node id. A
    node listed at more than one position is drawn at the smallest one.
    Legs without a road path (unreachable, or school unknown) give no rows.
    """
    legs = snapped_legs(stops, schools, roads)
    paths = shortest_paths_with_nodes(legs.select("src_node", "dst_node"), _by_map_cell(roads))
    points = legs.join(paths.where(F.col("path").isNotNull()), ["src_node", "dst_node"]).select(
        "path_id", "leg_no", F.posexplode("path").alias("point_no", "node_id"))
    where = road_nodes(roads).groupBy("node_id").agg(F.min(F.struct("node_lat", "node_lon")).alias("p"))
    return points.join(where, "node_id").select(
        "path_id", F.col("leg_no").cast("int"), (F.col("point_no") + 1).cast("int").alias("point_no"), "node_id",
        F.col("p.node_lat").alias("latitude"), F.col("p.node_lon").alias("longitude"))


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def stops_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Bus stops within half a kilometre of every geocoded home."""
    return stops_near_homes(_t(spark, folder, "homes"), _t(spark, folder, "bus_stops"))


def routes_serving_homes(spark: SparkSession, folder: str) -> DataFrame:
    """All stops of every route serving each geocoded home."""
    return routes_serving(_t(spark, folder, "homes"), _t(spark, folder, "bus_stops"))


def route_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's destination school."""
    return route_destinations(_t(spark, folder, "bus_stops"), _t(spark, folder, "schools"))


def route_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-to-stop legs of every route."""
    return route_legs(_t(spark, folder, "bus_stops"))


def route_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Display colour of every route."""
    paths = _t(spark, folder, "bus_stops").select("path_id").distinct()
    return paths.select("path_id", decode_category("path_id", ROUTE_COLOURS, DEFAULT_COLOUR).alias("colour"))


def home_school_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Serving routes of each home with the nearest stop and the school."""
    return home_school_routes(_t(spark, folder, "homes"), _t(spark, folder, "bus_stops"),
                              _t(spark, folder, "schools"))


def nearest_road_node(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest road node of every stop and school position, distance in metres."""
    pts = _t(spark, folder, "bus_stops").select("latitude", "longitude").unionByName(
        _t(spark, folder, "schools").select("latitude", "longitude"))
    snapped = snap_points(pts, _t(spark, folder, "road_segments"))
    return snapped.select("latitude", "longitude", "node_id", (F.col("distance_km") * 1000.0).alias("distance_m"))


def route_geometry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered road coordinates of every route, leg by leg."""
    return route_geometry(_t(spark, folder, "bus_stops"), _t(spark, folder, "schools"),
                          _t(spark, folder, "road_segments"))


def route_leg_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest road distance of every leg of every route, school leg last."""
    return leg_shortest_paths(_t(spark, folder, "bus_stops"), _t(spark, folder, "schools"),
                              _t(spark, folder, "road_segments"))


# ---- Expected results as SQL (DuckDB) -------------------------------------

def _hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"least(greatest(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2), 0), 1)")
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


_HOMES_SQL = ("WITH h AS (SELECT DISTINCT ON (house_id) house_id, latitude AS hl, longitude AS hn FROM homes "
              "WHERE latitude IS NOT NULL AND longitude IS NOT NULL)")

STOPS_WITHIN_RADIUS_SQL = _HOMES_SQL + f"""
SELECT * FROM (SELECT h.house_id, s.path_id, s.stop_seq, {_hav_sql('h.hl', 'h.hn', 's.latitude', 's.longitude')}
  AS distance_km FROM h CROSS JOIN bus_stops s) WHERE distance_km <= 0.5
"""

ROUTES_SERVING_HOMES_SQL = _HOMES_SQL + f"""
, d AS (SELECT h.house_id, s.path_id, s.stop_seq, {_hav_sql('h.hl', 'h.hn', 's.latitude', 's.longitude')}
  AS distance_km FROM h CROSS JOIN bus_stops s),
serving AS (SELECT DISTINCT house_id, path_id FROM d WHERE distance_km <= 0.5)
SELECT d.house_id, d.path_id, d.stop_seq, d.distance_km FROM d JOIN serving USING (house_id, path_id)
"""

ROUTE_DESTINATION_SQL = """
SELECT l.path_id, l.school_id, s.name, s.latitude, s.longitude
FROM (SELECT path_id, arg_max(school_id, stop_seq) AS school_id FROM bus_stops GROUP BY path_id) l
LEFT JOIN schools s USING (school_id)
"""

HOME_SCHOOL_ROUTES_SQL = _HOMES_SQL + f"""
, d AS (SELECT h.house_id, s.path_id, {_hav_sql('h.hl', 'h.hn', 's.latitude', 's.longitude')} AS km
  FROM h CROSS JOIN bus_stops s),
near AS (SELECT house_id, path_id, min(km) AS nearest_stop_km FROM d GROUP BY 1, 2 HAVING min(km) <= 0.5),
dest AS (SELECT path_id, arg_max(school_id, stop_seq) AS school_id FROM bus_stops GROUP BY path_id)
SELECT near.house_id, near.path_id, near.nearest_stop_km, dest.school_id, s.name AS school_name
FROM near JOIN dest USING (path_id) LEFT JOIN schools s ON s.school_id = dest.school_id
"""

ROUTE_LEGS_SQL = """
SELECT * FROM (
  SELECT path_id, stop_seq AS from_seq, lead(stop_seq) OVER w AS to_seq, latitude AS from_lat, longitude AS from_lon,
         lead(latitude) OVER w AS to_lat, lead(longitude) OVER w AS to_lon
  FROM bus_stops WINDOW w AS (PARTITION BY path_id ORDER BY stop_seq, latitude, longitude))
WHERE to_seq IS NOT NULL
"""

ROUTE_COLORS_SQL = """
SELECT path_id, CASE path_id WHEN 1 THEN 'blue' WHEN 2 THEN 'green' WHEN 3 THEN 'purple' ELSE 'blue' END AS colour
FROM (SELECT DISTINCT path_id FROM bus_stops)
"""

NEAREST_ROAD_NODE_SQL = f"""
WITH n AS (SELECT DISTINCT src AS node_id, src_lat AS nl, src_lon AS nn FROM road_segments
           UNION SELECT DISTINCT dst, dst_lat, dst_lon FROM road_segments),
p AS (SELECT latitude, longitude FROM bus_stops UNION SELECT latitude, longitude FROM schools)
SELECT latitude, longitude, arg_min(node_id, (km, node_id)) AS node_id, min(km) * 1000.0 AS distance_m FROM (
  SELECT p.latitude, p.longitude, n.node_id, {_hav_sql('p.latitude', 'p.longitude', 'n.nl', 'n.nn')} AS km
  FROM p CROSS JOIN n) GROUP BY latitude, longitude
"""
