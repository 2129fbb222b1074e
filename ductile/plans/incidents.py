"""Incident tables: load extracted incident rows into a declared table,
replacing its contents, and append daily batches by column name.

Input: ``incidents``, rows of a daily incident table with the links split out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ductile.operators.generate import date_slices
from ductile.operators.sets import append_by_name
from ductile.session import new_output_dir
from ductile.sources.readers import read_table
from ductile.sources.sinks import table_replace

INCIDENT_SCHEMA = StructType([
    StructField("incident_id", LongType(), False),
    StructField("incident_date", StringType(), True),
    StructField("state", StringType(), True),
    StructField("city_or_county", StringType(), True),
    StructField("address", StringType(), True),
    StructField("victims_killed", LongType(), True),
    StructField("victims_injured", LongType(), True),
    StructField("suspects_killed", LongType(), True),
    StructField("suspects_injured", LongType(), True),
    StructField("suspects_arrested", LongType(), True),
    StructField("incident_url", StringType(), True),
    StructField("source_url", StringType(), True),
    StructField("scraped_at", StringType(), True),
    StructField("latitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
])
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]


def load_incidents(rows: DataFrame, table: str, location: str) -> DataFrame:
    """Replace ``table`` with ``rows`` under the declared schema and report the
    stored row count beside every stored row."""
    stored_count = table_replace(rows, table, INCIDENT_SCHEMA, location)
    return rows.sparkSession.table(table).withColumn("row_count", F.lit(stored_count).cast("bigint"))


def append_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows plus a new batch, matched by column name; columns the batch
    lacks are null and duplicates are kept."""
    return append_by_name(stored, batch).select(*stored.columns)


def incident_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident row in a freshly replaced ``incidents`` table, with the stored count."""
    rows = read_table(spark, folder, "incidents")
    return load_incidents(rows, "incidents", new_output_dir(spark, "incidents-table"))


def scrape_slices(rows: DataFrame) -> DataFrame:
    """Daily search slices covering each state's incident dates, first to last.

    The dates of the table (``December 3, 2031``) give one inclusive range
    per state; the range is cut into one-day slices, the unit in which the
    incident search is re-run.
    """
    dated = rows.select("state", F.try_to_date("incident_date", "MMMM d, yyyy").alias("d")).where(
        F.col("d").isNotNull())
    ranges = dated.groupBy("state").agg(F.date_format(F.min("d"), "yyyy-MM-dd").alias("range_start"),
                                        F.date_format(F.max("d"), "yyyy-MM-dd").alias("range_end"))
    return date_slices(ranges, "range_start", "range_end", 1).select("state", "slice_start", "slice_end")


def incident_date_slices(spark: SparkSession, folder: str) -> DataFrame:
    """One-day search slices over each state's incident date range."""
    return scrape_slices(read_table(spark, folder, "incidents"))


INCIDENT_LOAD_SQL = "SELECT *, count(*) OVER () AS row_count FROM incidents"

INCIDENT_DATE_SLICES_SQL = """
WITH d AS (SELECT state, try_strptime(incident_date, '%B %-d, %Y')::DATE AS d FROM incidents),
r AS (SELECT state, min(d) AS lo, max(d) AS hi FROM d WHERE d IS NOT NULL GROUP BY state)
SELECT state, CAST(s AS DATE) AS slice_start, CAST(s AS DATE) AS slice_end
FROM r, LATERAL (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS s)
"""
