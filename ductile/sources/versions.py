"""Tables whose partitions are replaced or extended in one step.

New rows go to a new folder first. Then one small file in the table's list of
commits names the partitions they replace or extend, and from then on readers see them. A
job that stops in between leaves the stored rows as they were, and readers
never see a part of a change. One writer at a time; any number of readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.sources.readers import scan_or_empty

COMMITS = "version bigint, part string, folder string, replaces boolean"


def commit(rows: DataFrame, path: str, part: str, mode: str = "replace", touched: DataFrame | None = None) -> None:
    """Store rows in the partitions that the string column ``part`` names.

    ``mode`` is ``replace`` (their partitions), ``append``, or ``whole`` (the table). ``touched`` has a
    column ``part`` with further partitions to replace; those without rows become empty. ``part`` is never null.
    """
    spark = rows.sparkSession
    folder = uuid.uuid4().hex
    # Evenly sized files, also where one partition holds most rows.
    rows.hint("rebalance", part).write.partitionBy(part).parquet(f"{path}/data/folder={folder}")
    last = scan_or_empty(spark, f"{path}/commits", COMMITS).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    written = spark.read.schema(rows.schema).parquet(f"{path}/data/folder={folder}").select(F.col(part).alias("part")).distinct()
    entries = written.select("part", F.lit(folder).alias("folder"))
    if touched is not None:
        entries = entries.unionByName(touched.select("part").distinct().join(written, "part", "left_anti").withColumn(
            "folder", F.lit(None).cast("string")))
    if mode == "whole":
        entries = entries.unionByName(spark.createDataFrame([(None, None)], "part string, folder string"))
    entries.select(F.lit(last + 1).cast("bigint").alias("version"), "part", "folder", F.lit(mode != "append").alias("replaces")
                   ).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def current(spark: SparkSession, path: str, schema: str, part: str) -> DataFrame:
    """The rows of the last commit of every partition, and those appended since; empty if there is no table yet.

    ``schema`` declares the columns, ``part`` included. Only the list of folders passes through the
    Spark driver, and a filter on ``part`` skips the files of other partitions.
    """
    commits = scan_or_empty(spark, f"{path}/commits", COMMITS)
    emptied = commits.where("part IS NULL").agg(F.coalesce(F.max("version"), F.lit(0)).alias("emptied"))
    since = commits.where("part IS NOT NULL").groupBy("part").agg(
        F.coalesce(F.max(F.when(F.col("replaces"), F.col("version"))), F.lit(0)).alias("since"))
    live = commits.join(since, "part").crossJoin(F.broadcast(emptied)).where(
        "folder IS NOT NULL AND version >= since AND version >= emptied").select("folder", "part").collect()
    if not live:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, folder string").option("basePath", f"{path}/data").parquet(
        *sorted({f"{path}/data/folder={r.folder}" for r in live}))
    valid = F.concat_ws("/", "folder", part).isin([f"{r.folder}/{r.part}" for r in live])
    return stored.where(valid).drop("folder")
