"""Economies by forecast GDP: load hourly snapshots of a ranked table of
economies into a history, tag each economy with its region, and report the
economies of at least 100 billion dollars and the mean of each region's top
five.

Inputs: ``gdp_forecasts(fetched_at, row_pos, country, forecast)`` with the
forecast in millions of US dollars as page text, and
``country_regions(region, country, pos)``, the region lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.functions.scalar import is_digits, rescale, snapshot_stamp
from ductile.operators.aggregates import collect_members
from ductile.operators.clean import at_least, match_values
from ductile.operators.joins import lookup_with_default, upsert_by_key
from ductile.operators.windows import assign_row_ids, top_k_mean
from ductile.session import new_output_dir
from ductile.sources.readers import read_table, sql_over_tables
from ductile.sources.sinks import sink_json_map, sink_jsonl, table_append

OTHER_REGION = "Other"
HISTORY_COLUMNS = ["country", "gdp_usd_billion", "year", "region", "snapshot"]


def region_of_country(regions: DataFrame) -> DataFrame:
    """One region per country text: the smallest region name whose list holds it."""
    return regions.groupBy("country").agg(F.min("region").alias("region"))


def tag_region(df: DataFrame, regions: DataFrame, country: str = "country") -> DataFrame:
    """Exact-text lookup of the region; ``Other`` when no list holds the name."""
    return lookup_with_default(df, regions.select("country", "region"), country, "region", OTHER_REGION,
                               dim_key="country")


def clean_forecasts(raw: DataFrame, regions: DataFrame, latest_only: bool = False) -> DataFrame:
    """Clean rows of any number of snapshots, or of the latest one.

    Keeps forecasts that are digits only, drops the ``World`` row, converts
    millions to billions (two decimals, halves to even), stamps the run time
    as text and tags the region. Repeated rows stay repeated. With
    ``latest_only``, older snapshots go before the region lookup.
    """
    kept = match_values(raw.where(is_digits("forecast")), excludes={"country": "World"})
    if latest_only:
        kept = latest_snapshot(kept, "fetched_at")
    typed = kept.select(
        "country",
        rescale("forecast", 1000.0, 2).alias("gdp_usd_billion"),
        snapshot_stamp("fetched_at").alias("year"),
        F.col("fetched_at").alias("snapshot"),
        "row_pos",
    )
    return tag_region(typed, regions)


def latest_snapshot(df: DataFrame, col: str = "snapshot") -> DataFrame:
    """Rows of the greatest ``col``. The global maximum is one row, so it is broadcast."""
    newest = df.agg(F.max(col).alias("_latest"))
    return df.join(F.broadcast(newest), F.col(col) == F.col("_latest")).drop("_latest")


def over_100b(history: DataFrame, all_snapshots: bool = False) -> DataFrame:
    """Economies of at least 100 billion dollars in the latest snapshot, or in all given ones."""
    rows = history if all_snapshots else latest_snapshot(history)
    return at_least(rows, "gdp_usd_billion", 100.0).select("country", "gdp_usd_billion", "region", "snapshot")


def region_top5_mean(history: DataFrame, all_snapshots: bool = False) -> DataFrame:
    """Mean of each region's five largest values, rank ties admitted.

    By default only the latest snapshot counts; ``all_snapshots=True`` ranks
    all stored snapshots together, as a report over a raw history would.
    """
    rows = history if all_snapshots else latest_snapshot(history)
    return top_k_mean(rows, "region", "gdp_usd_billion", k=5, digits=2)


def ranking(snapshot: DataFrame) -> DataFrame:
    """The economies of one snapshot sorted by GDP descending, then country, with positions.

    Positions are numbered over range buckets, so no single task has to
    hold the whole snapshot.
    """
    rows = snapshot.select("country", "gdp_usd_billion", "region")
    numbered = assign_row_ids(rows, [F.col("gdp_usd_billion").desc(), F.col("country").asc()], out="position")
    return numbered.select(F.col("position").cast("int"), "country", "gdp_usd_billion", "region")


def history_partition(df: DataFrame) -> DataFrame:
    """Adds ``snapshot_id`` (``yyyyMMddHHmmss``), the history's partition column."""
    return df.withColumn("snapshot_id", F.date_format("snapshot", "yyyyMMddHHmmss"))


def load_snapshots(clean: DataFrame, history_path: str, jsonl_path: str) -> DataFrame:
    """Append clean rows to the history (created on first use), partitioned by
    snapshot, write a JSON-lines copy, and return the stored history."""
    rows = clean.select(*HISTORY_COLUMNS)
    # One writer task per snapshot: each partition folder gets one file, not one per input task.
    keyed = history_partition(rows)
    table_append(keyed.repartition("snapshot_id"), history_path, partition_by=["snapshot_id"])
    sink_jsonl(rows, jsonl_path)
    spark = clean.sparkSession
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def merge_region_lists(old: DataFrame, update: DataFrame, out_path: str) -> DataFrame:
    """Regions in ``update`` replace their whole list; new regions are added.

    The merge is written to ``out_path``, a new location, since Spark cannot
    overwrite a table it is reading. Returns the stored merge.
    """
    merged = upsert_by_key(old.select("region", "country", "pos"), update.select("region", "country", "pos"),
                           "region")
    merged.write.mode("errorifexists").parquet(out_path)
    return old.sparkSession.read.parquet(out_path)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "gdp_forecasts"), read_table(spark, folder, "country_regions")


def gdp_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every snapshot into a new history table and JSON-lines copy."""
    raw, regions = _inputs(spark, folder)
    out = new_output_dir(spark, "gdp")
    return load_snapshots(clean_forecasts(raw, regions), f"{out}/history", f"{out}/jsonl")


def gdp_over_100b(spark: SparkSession, folder: str) -> DataFrame:
    """Economies of at least 100 billion dollars in the latest snapshot."""
    return over_100b(clean_forecasts(*_inputs(spark, folder), latest_only=True), all_snapshots=True)


def gdp_region_top5_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean GDP of each region's top five in the latest snapshot."""
    return region_top5_mean(clean_forecasts(*_inputs(spark, folder), latest_only=True), all_snapshots=True)


def gdp_region_top5_mean_all_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Regional top-five mean over all snapshots at once."""
    return region_top5_mean(clean_forecasts(*_inputs(spark, folder)), all_snapshots=True)


def gdp_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All clean economies of the latest snapshot with their position."""
    return ranking(clean_forecasts(*_inputs(spark, folder), latest_only=True))


def country_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Region of every distinct country text of the forecasts (``Other`` if unlisted)."""
    raw, regions = _inputs(spark, folder)
    return tag_region(raw.select("country").distinct(), regions).select("country", "region")


def region_member_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's members in list order, also written as one JSON object."""
    regions = read_table(spark, folder, "country_regions")
    lists = collect_members(regions, "region", "country", "pos", out="countries")
    sink_json_map(lists, "region", "countries", new_output_dir(spark, "region-lists"))
    return lists


def sql_over_history(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run ``statement`` over the views ``gdp_history`` and ``board_posts``."""
    raw, regions = _inputs(spark, folder)
    return sql_over_tables(
        spark, statement,
        {"gdp_history": clean_forecasts(raw, regions).select(*HISTORY_COLUMNS),
         "board_posts": read_table(spark, folder, "board_posts")},
    )


# Economies and total GDP per region and snapshot: the default statement of
# ``sql_over_tables``.
REGION_TOTALS_STATEMENT = """
SELECT region, snapshot, count(*) AS economies, round(sum(gdp_usd_billion), 2) AS total_gdp_usd_billion
FROM gdp_history
GROUP BY region, snapshot
"""


def sql_over_tables_default(spark: SparkSession, folder: str) -> DataFrame:
    """Region totals per snapshot through the SQL entry point."""
    return sql_over_history(spark, folder, REGION_TOTALS_STATEMENT)


# Expected results of the reports as SQL, for DuckDB over the raw tables.
CLEAN_FORECASTS_SQL = """
WITH lookup AS (SELECT country, min(region) AS region FROM country_regions GROUP BY country),
clean AS (
  SELECT f.country, round_even(CAST(f.forecast AS DOUBLE) / 1000 * 100, 0) / 100 AS gdp_usd_billion,
         strftime(f.fetched_at, '%Y-%b-%d %H:%M') AS year, coalesce(l.region, 'Other') AS region,
         f.fetched_at AS snapshot
  FROM gdp_forecasts f LEFT JOIN lookup l ON f.country = l.country
  WHERE regexp_full_match(f.forecast, '[0-9]+') AND f.country <> 'World'
)
"""

GDP_SNAPSHOT_LOAD_SQL = CLEAN_FORECASTS_SQL + "SELECT country, gdp_usd_billion, year, region, snapshot FROM clean"

GDP_OVER_100B_SQL = CLEAN_FORECASTS_SQL + """
SELECT country, gdp_usd_billion, region, snapshot FROM clean
WHERE snapshot = (SELECT max(snapshot) FROM clean) AND gdp_usd_billion >= 100
"""

_TOP5 = """
SELECT region, round(avg(gdp_usd_billion), 2) AS avg_gdp_usd_billion FROM (
  SELECT region, gdp_usd_billion, rank() OVER (PARTITION BY region ORDER BY gdp_usd_billion DESC) AS rk
  FROM {src}) WHERE rk <= 5 GROUP BY region
"""
GDP_REGION_TOP5_MEAN_SQL = CLEAN_FORECASTS_SQL + _TOP5.format(
    src="clean WHERE snapshot = (SELECT max(snapshot) FROM clean)")
GDP_REGION_TOP5_MEAN_ALL_SNAPSHOTS_SQL = CLEAN_FORECASTS_SQL + _TOP5.format(src="clean")

GDP_RANKING_SQL = CLEAN_FORECASTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY gdp_usd_billion DESC, country) AS INTEGER) AS position,
       country, gdp_usd_billion, region
FROM clean WHERE snapshot = (SELECT max(snapshot) FROM clean)
"""

COUNTRY_REGION_LOOKUP_SQL = """
SELECT c.country, coalesce(min(r.region), 'Other') AS region
FROM (SELECT DISTINCT country FROM gdp_forecasts) c LEFT JOIN country_regions r ON c.country = r.country
GROUP BY c.country
"""

REGION_MEMBER_LISTS_SQL = """
SELECT region, list(country ORDER BY pos) AS countries FROM country_regions GROUP BY region
"""
