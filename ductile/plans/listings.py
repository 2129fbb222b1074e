"""Home listings: neighbourhood slugs and search-page URLs, listings and
geocoded listings per neighbourhood, and coordinates from an address
gazetteer.

Input: ``homes``, listings taken from neighbourhood search pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.functions.scalar import ascii_lower, slugify
from ductile.sources.readers import read_table

# Search pages of the listing site: base URL and the city suffix of a slug.
SEARCH_BASE = "https://homes.example/"
CITY_SUFFIX = "-harbor-city/"


def neighborhood_slugs(homes: DataFrame, base: str = SEARCH_BASE, suffix: str = CITY_SUFFIX) -> DataFrame:
    """Slug and search URL of every distinct neighbourhood name."""
    names = homes.select("neighborhood").distinct()
    slug = slugify("neighborhood")
    return names.select("neighborhood", slug.alias("slug"),
                        F.concat(F.lit(base), slug, F.lit(suffix)).alias("url"))


def listings_per_neighborhood(homes: DataFrame) -> DataFrame:
    """Distinct listings and distinct geocoded listings per neighbourhood.

    Listings are first reduced to one row per (neighbourhood, house), which
    shuffles on both keys and so spreads a neighbourhood holding a large
    share of all listings; the per-neighbourhood counts then aggregate
    those rows with a partial aggregate.
    """
    geo = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    per_house = homes.groupBy("neighborhood", "house_id").agg(F.max(geo).alias("geo"))
    return per_house.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("geo").alias("geocoded"))


def normalized_address(c: str) -> Column:
    """A to Z folded, runs of spaces reduced to one, spaces at the ends trimmed; all else stays as it is."""
    return ascii_lower(F.trim(F.regexp_replace(F.col(c), " +", " ")))


def geocode_join(listings: DataFrame, gazetteer: DataFrame, address: str = "address") -> DataFrame:
    """Coordinates of each listing from the best-ranked gazetteer match.

    ``gazetteer`` has ``(address, rank, latitude, longitude)``; matching is
    on the normalised address, the smallest ``rank`` wins, and a listing
    without a match keeps null coordinates. The gazetteer is reduced to one
    row per address before the join, so listings are never multiplied.
    """
    best = gazetteer.groupBy(normalized_address("address").alias("_addr")).agg(
        F.min_by(F.struct("latitude", "longitude"), F.struct("rank", "latitude", "longitude")).alias("_best"))
    keyed = listings.withColumn("_addr", normalized_address(address))
    joined = keyed.join(best, "_addr", "left")
    return joined.select(*listings.columns, F.col("_best.latitude").alias("latitude"),
                         F.col("_best.longitude").alias("longitude"))


def _homes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "homes")


def neighborhood_slugs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slugs and search URLs of the listing neighbourhoods."""
    return neighborhood_slugs(_homes(spark, folder))


def listings_per_neighborhood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and geocoded listings per neighbourhood."""
    return listings_per_neighborhood(_homes(spark, folder))


NEIGHBORHOOD_SLUGS_SQL = """
SELECT neighborhood, slug, 'https://homes.example/' || slug || '-harbor-city/' AS url FROM (
  SELECT neighborhood, lower(replace(replace(replace(replace(replace(replace(neighborhood,
         '.   ', '-'), '. ', '-'), '.', '-'), ' & ', '-'), ' - ', '-'), ' ', '-')) AS slug
  FROM (SELECT DISTINCT neighborhood FROM homes))
"""

LISTINGS_PER_NEIGHBORHOOD_SQL = """
SELECT neighborhood, count(DISTINCT house_id) AS listings,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN house_id END) AS geocoded
FROM homes GROUP BY neighborhood
"""
