"""Where to live: neighbourhoods compared by price, school-bus access and violent incidents, and areas
where incidents cluster more than chance would explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.operators.spatial import radius_join
from ductile.operators.windows import assign_row_ids
from ductile.plans.routes import SERVICE_KM
from ductile.sources.readers import read_table

INCIDENT_KM = 1.0
CELLS_PER_DEGREE = 2
PLACED = "latitude IS NOT NULL AND longitude IS NOT NULL"


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of each group: ``group, median``; the mean of the middle two for an even number.

    All rows are numbered in the order of group and value, in ranges that also divide a large group, and
    the middle numbers of each group are looked up. Null values are left out.
    """
    numbered = assign_row_ids(rows.where(F.col(value).isNotNull()).select(group, value), [group, value], out="place")
    middle = numbered.groupBy(group).agg((F.min("place") + F.max("place")).alias("both"))
    lower, upper = F.floor(F.col("both") / 2), F.ceil(F.col("both") / 2)
    picked = numbered.join(middle, group).where((F.col("place") == lower) | (F.col("place") == upper))
    return picked.groupBy(group).agg(F.avg(value).alias("median"))


def family_report(homes: DataFrame, stops: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per neighbourhood: ``homes``, ``median_price``, ``bus_homes`` near a school-bus stop, ``schools`` those buses go
    to, and ``incidents`` near its homes.

    A home listed in two neighbourhoods counts in both; repeated rows change nothing. Homes without a place
    count as homes only.
    """
    total = homes.groupBy("neighborhood").agg(F.count_distinct("house_id").alias("homes"))
    prices = group_medians(homes.select("neighborhood", "house_id", "price").distinct(), "neighborhood", "price")
    places = homes.where(PLACED).select("neighborhood", "house_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()
    to_bus = radius_join(places, stops.where(PLACED).select("school_id", "latitude", "longitude").distinct(), SERVICE_KM, ("lat", "lon"))
    bus = to_bus.groupBy("neighborhood").agg(F.count_distinct("house_id").alias("bus_homes"))
    # Two plain distinct counts; one aggregate for both would copy every pair.
    schools = to_bus.groupBy("neighborhood").agg(F.count_distinct("school_id").alias("schools"))
    spots = places.select("neighborhood", "lat", "lon").distinct()
    near = radius_join(incidents.where(PLACED).select("incident_id", "latitude", "longitude").distinct(), spots, INCIDENT_KM,
                       target_latlon=("lat", "lon")).groupBy("neighborhood").agg(F.count_distinct("incident_id").alias("incidents"))
    report = total.join(prices.withColumnRenamed("median", "median_price"), "neighborhood", "left")
    for part in (bus, schools, near):
        report = report.join(part, "neighborhood", "left")
    return report.fillna(0, ["bus_homes", "schools", "incidents"]).select(
        "neighborhood", "homes", "median_price", "bus_homes", "schools", "incidents")


def hotspots(incidents: DataFrame, digits: int = 6) -> DataFrame:
    """Incidents and Getis-Ord Gi* score of every half-degree cell between the outermost incidents: ``cell_lat,
    cell_lon, incidents, z_score``.

    A high score marks a cell that, with its neighbours, has more incidents than chance explains. It is null where
    all cells are alike. Incidents without a valid position are left out. The globe bounds the number of cells.
    """
    valid = incidents.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").dropDuplicates(["incident_id"])
    cells = valid.groupBy(*[F.floor(CELLS_PER_DEGREE * F.col(c)).cast("int").alias(a) for c, a in (
        ("latitude", "cell_lat"), ("longitude", "cell_lon"))]).agg(F.count(F.lit(1)).alias("x"))
    area = cells.agg(*[f(c).alias(f"{n}_{c[5:]}") for c in ("cell_lat", "cell_lon") for n, f in (("min", F.min), ("max", F.max))],
                     F.sum("x").alias("total"), F.sum(F.col("x") * F.col("x")).alias("squares")).where("total IS NOT NULL")
    grid = area.withColumn("cell_lat", F.explode(F.sequence("min_lat", "max_lat"))).withColumn(
        "cell_lon", F.explode(F.sequence("min_lon", "max_lon")))
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    sums = cells.select("cell_lat", "cell_lon", "x", F.explode(around).alias("to")).groupBy(
        (F.col("cell_lat") + F.col("to.a")).alias("cell_lat"), (F.col("cell_lon") + F.col("to.b")).alias("cell_lon")).agg(
        F.sum("x").alias("s"))
    rows = grid.join(cells, ["cell_lat", "cell_lon"], "left").join(sums, ["cell_lat", "cell_lon"], "left").fillna(0, ["x", "s"])

    def span(c: str):
        return 1 + (F.col(f"cell_{c}") > F.col(f"min_{c}")).cast("int") + (F.col(f"cell_{c}") < F.col(f"max_{c}")).cast("int")

    n = ((F.col("max_lat") - F.col("min_lat") + 1) * (F.col("max_lon") - F.col("min_lon") + 1)).cast("double")
    k = (span("lat") * span("lon")).cast("double")
    deviation = F.sqrt(n * F.col("squares") - F.col("total") * F.col("total")) / n
    divisor = F.when(n > 1, deviation * F.sqrt((n * k - k * k) / (n - 1)))
    score = F.when(divisor > 0, F.round((F.col("s") - k * F.col("total") / n) / divisor, digits))
    return rows.select("cell_lat", "cell_lon", F.col("x").alias("incidents"), score.alias("z_score"))


def neighborhood_family_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prices, school-bus access and nearby incidents of every neighbourhood."""
    return family_report(*[read_table(spark, folder, n) for n in ("homes", "bus_stops", "incidents")])


def incident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas where violent incidents cluster."""
    return hotspots(read_table(spark, folder, "incidents"))


# ---- Expected results as SQL (DuckDB) -------------------------------------

def _km(a: str, b: str) -> str:
    h = (f"least(greatest(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude)) * "
         f"cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2), 0), 1)")
    return f"(2 * 6371.0 * atan2(sqrt({h}), sqrt(1 - {h})))"


NEIGHBORHOOD_FAMILY_REPORT_SQL = f"""
WITH placed AS (SELECT * FROM homes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT neighborhood, median(price) AS median_price FROM (SELECT DISTINCT neighborhood, house_id, price FROM homes) GROUP BY 1),
b AS (SELECT neighborhood, count(DISTINCT house_id) AS bus_homes, count(DISTINCT school_id) AS schools
      FROM placed h JOIN bus_stops s ON {_km('h', 's')} <= 0.5 GROUP BY 1),
i AS (SELECT neighborhood, count(DISTINCT incident_id) AS incidents
      FROM (SELECT DISTINCT neighborhood, latitude, longitude FROM placed) h
      JOIN (SELECT DISTINCT incident_id, latitude, longitude FROM incidents
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL) x ON {_km('h', 'x')} <= 1 GROUP BY 1)
SELECT neighborhood, count(DISTINCT house_id) AS homes, any_value(median_price) AS median_price,
       coalesce(any_value(bus_homes), 0) AS bus_homes, coalesce(any_value(schools), 0) AS schools, coalesce(any_value(incidents), 0) AS incidents
FROM homes LEFT JOIN p USING (neighborhood) LEFT JOIN b USING (neighborhood) LEFT JOIN i USING (neighborhood) GROUP BY neighborhood
"""

INCIDENT_HOTSPOTS_SQL = """
WITH v AS (SELECT DISTINCT incident_id, latitude, longitude FROM incidents
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT CAST(floor(2 * latitude) AS INT) AS a, CAST(floor(2 * longitude) AS INT) AS o, count(*) AS x FROM v GROUP BY 1, 2),
lats AS (SELECT unnest(range(min(a), max(a) + 1)) AS a FROM c), lons AS (SELECT unnest(range(min(o), max(o) + 1)) AS o FROM c),
g AS (SELECT lats.a, lons.o, coalesce(x, 0) AS x FROM lats CROSS JOIN lons LEFT JOIN c ON c.a = lats.a AND c.o = lons.o),
t AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS d FROM g),
w AS (SELECT g.a, g.o, any_value(g.x) AS x, count(*) AS k, sum(q.x) AS s FROM g JOIN g q
      ON q.a BETWEEN g.a - 1 AND g.a + 1 AND q.o BETWEEN g.o - 1 AND g.o + 1 GROUP BY 1, 2),
z AS (SELECT *, CASE WHEN n > 1 THEN d * sqrt((n * k - k * k) / (n - 1)) END AS divisor FROM w CROSS JOIN t)
SELECT a AS cell_lat, o AS cell_lon, x AS incidents, CASE WHEN divisor > 0 THEN round((s - k * m) / divisor, 6) END AS z_score FROM z
"""
