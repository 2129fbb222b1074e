"""Ratings from raw rating lines: mean per movie, count and mean per product
across category files, and how many lines of each file are usable.

Input: ``item_ratings`` with every field as raw text, one row per line of a
per-category rating file (header lines included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.operators.aggregates import mean_rating, rating_count_mean
from ductile.sources.readers import read_table, scan_csv_directory

MOVIES = "Movies"
# Fields of a line in a rating file.
LINE_SCHEMA = "user_id string, item_id string, rating string, ts string"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parsed_rating(rating: str = "rating", ts: str = "ts") -> Column:
    """The rating as a double, or null when the line is not usable.

    A usable line has all four fields (``ts`` present) and a rating that,
    trimmed, is a plain decimal number. Values are not range-checked.
    """
    text = F.regexp_replace(F.col(rating), r"(?U)^\s+|\s+$", "")
    return F.when(F.col(ts).isNotNull() & text.rlike(DECIMAL_TEXT), text.cast("double"))


def with_parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("value", parsed_rating())


def movie_means(lines: DataFrame) -> DataFrame:
    movies = with_parsed(lines.where(F.col("category") == MOVIES)).where(F.col("value").isNotNull())
    return mean_rating(movies, "item_id", "value", digits=1).select("item_id", "mean_rating", "rating_count")


def product_stats(lines: DataFrame) -> DataFrame:
    products = with_parsed(lines.where(F.col("category") != MOVIES)).where(F.col("value").isNotNull())
    return rating_count_mean(products, "item_id", "value").select("item_id", "rating_count", "mean_rating")


def category_summary(lines: DataFrame) -> DataFrame:
    parsed = with_parsed(lines)
    valid = F.col("value").isNotNull()
    return parsed.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("skipped_lines"),
        F.count_distinct(F.when(valid, F.col("item_id"))).alias("distinct_items"),
    )


def product_stats_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Count and mean rating per product over a folder of rating files, one CSV file per category."""
    return product_stats(scan_csv_directory(spark, path, LINE_SCHEMA))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_ratings").select("item_id", "rating", "ts", "category")


def movie_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per movie to one decimal (halves to even) and lines used."""
    return movie_means(_lines(spark, folder))


def product_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and unrounded mean rating per product over all non-movie files."""
    return product_stats(_lines(spark, folder))


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and skipped lines and distinct items per category file."""
    return category_summary(_lines(spark, folder))


_PARSED_SQL = """
WITH p AS (SELECT item_id, category,
  CASE WHEN ts IS NOT NULL AND regexp_full_match(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'),
                                                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN CAST(regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value
  FROM item_ratings)
"""
MOVIE_MEAN_RATINGS_SQL = _PARSED_SQL + """
SELECT item_id, round_even(avg(value), 1) AS mean_rating, count(value) AS rating_count FROM p
WHERE category = 'Movies' AND value IS NOT NULL GROUP BY item_id
"""
PRODUCT_RATING_STATS_SQL = _PARSED_SQL + """
SELECT item_id, count(value) AS rating_count, avg(value) AS mean_rating FROM p
WHERE category <> 'Movies' AND value IS NOT NULL GROUP BY item_id
"""
CATEGORY_RATING_SUMMARY_SQL = _PARSED_SQL + """
SELECT category, count(*) AS lines, count(value) AS valid_lines, count(*) - count(value) AS skipped_lines,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN item_id END) AS distinct_items
FROM p GROUP BY category
"""
