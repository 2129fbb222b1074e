"""Load a landing folder of raw files into typed tables.

===============  ================================================================
``tweets/``      headerless Latin-1 CSV with six fields; code and text are kept
``ratings/``     one CSV file per category without a header, gzipped or plain
``regions.json`` one object from region to its countries
``schools/``     CSV with a header
``documents/``   plain text
===============  ================================================================

Quoted fields may hold commas, quotes and line breaks. Rating lines that cannot be used are
stored beside the name of their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.plans.ratings import LINE_SCHEMA, MOVIES, parsed_rating
from ductile.sources.readers import scan_csv, scan_csv_directory, scan_csv_positional, scan_json_map, scan_text

SCHOOL_SCHEMA = "school_id int, name string, latitude double, longitude double, address string"


def landing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The typed tables of a landing folder by name; ``item_ratings`` has a ``rating`` only in usable lines."""
    lines = scan_csv_directory(spark, f"{folder}/ratings", LINE_SCHEMA, header=False, file_col="file")
    epoch = F.col("ts").try_cast("bigint")
    seconds = F.when(F.col("category") == MOVIES, epoch).otherwise(epoch / 1000)
    return {
        "tweets": scan_csv_positional(spark, f"{folder}/tweets", {0: "target", 5: "text"}).withColumn(
            "target", F.col("target").try_cast("int")),
        "item_ratings": lines.select("user_id", "item_id", parsed_rating().alias("value"), F.timestamp_seconds(seconds).alias(
            "rated_at"), "rating", "ts", "category", "file"),
        "country_regions": scan_json_map(spark, f"{folder}/regions.json", "region", "country").select("region", "country", "pos"),
        "schools": scan_csv(spark, f"{folder}/schools", SCHOOL_SCHEMA),
        "documents": scan_text(spark, f"{folder}/documents").where("value <> ''").withColumnRenamed("value", "line"),
    }


def load_landing(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store every source as a table under the new folder ``out``; returns ``source, loaded_rows, rejected_rows``.

    Rating lines are stored as ``out/rating_lines``; its part ``usable=false`` holds the rejected ones as they were
    read, with the name of their file.
    """
    report = None
    for name, table in landing_tables(spark, folder).items():
        if name == "item_ratings":
            # One pass over the files; the two kinds of lines are folders of one table.
            table.withColumn("usable", F.col("value").isNotNull()).write.partitionBy("usable").parquet(f"{out}/rating_lines")
            stored = spark.read.schema(f"{LINE_SCHEMA}, value double, rated_at timestamp, category string, file string, usable boolean"
                                       ).parquet(f"{out}/rating_lines")
            loaded, rejected = F.count_if("usable"), F.count_if(~F.col("usable"))
        else:
            table.write.parquet(f"{out}/{name}")
            stored = spark.read.schema(table.schema).parquet(f"{out}/{name}")
            loaded, rejected = F.count(F.lit(1)), F.lit(0).cast("bigint")
        counts = stored.agg(loaded.alias("loaded_rows"), rejected.alias("rejected_rows")).select(
            F.lit(name).alias("source"), "loaded_rows", "rejected_rows")
        report = counts if report is None else report.unionByName(counts)
    return report
