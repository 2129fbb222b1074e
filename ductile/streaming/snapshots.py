"""Hourly economy snapshots as a stream.

Each micro-batch cleans and tags the snapshots that arrived, replaces them in
a history with one partition per snapshot, and writes fresh reports. Progress
is kept in the checkpoint folder, so a stopped job resumes with the next
unprocessed file. A partition changes in one step, so a stop in between loses
no stored row, and running a batch again stores the same rows again.

From the same arrivals, the revision history tells which forecast of a
country held from when to when.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ductile.functions.scalar import is_digits, rescale
from ductile.operators.clean import match_values
from ductile.plans.gdp import clean_forecasts, over_100b, region_top5_mean
from ductile.sources import versions

HISTORY_SCHEMA = ("snapshot timestamp_ntz, row_pos int, country string, gdp_usd_billion double, year string, "
                  "region string, snapshot_id string")
STREAM_COLUMNS = ["snapshot", "row_pos", "country", "gdp_usd_billion", "year", "region"]
VALUES_SCHEMA = "snapshot timestamp_ntz, row_pos int, country string, gdp_usd_billion double, snapshot_id string"
REVISIONS_SCHEMA = "country string, valid_from timestamp_ntz, valid_to timestamp_ntz, gdp_usd_billion double, initial string"
# Row position of the row that every stored snapshot has, also one without a clean forecast.
ARRIVED = -1


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history with its declared types."""
    return versions.current(spark, history_path, HISTORY_SCHEMA, "snapshot_id").select(*STREAM_COLUMNS)


def _replace_snapshots(rows: DataFrame, path: str, schema: str) -> None:
    """Store the snapshots of ``rows`` whole.

    Rows already stored for them are kept unless the batch has their position, so a re-delivered
    snapshot is replaced and a snapshot split over several files is still stored whole.
    """
    rows = rows.dropDuplicates(["snapshot", "row_pos"]).withColumn("snapshot_id", F.date_format("snapshot", "yyyyMMddHHmmssSSSSSS"))
    touched = [r.snapshot_id for r in rows.select("snapshot_id").distinct().collect()]
    stored = versions.current(rows.sparkSession, path, schema, "snapshot_id").where(F.col("snapshot_id").isin(touched))
    kept = stored.join(rows.select("snapshot", "row_pos"), ["snapshot", "row_pos"], "left_anti")
    versions.commit(rows.unionByName(kept), path, "snapshot_id")


def write_snapshot_batch(batch: DataFrame, regions: DataFrame, history_path: str) -> None:
    """Clean one batch and replace the snapshots it holds in the history."""
    _replace_snapshots(clean_forecasts(batch, regions).select(*STREAM_COLUMNS), history_path, HISTORY_SCHEMA)


def snapshot_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType | str,
    regions: DataFrame,
    history_path: str,
    checkpoint: str,
    reports_dir: str | None = None,
    available_now: bool = True,
    interval: str = "1 hour",
) -> StreamingQuery:
    """Start the snapshot loader over Parquet files arriving in ``source_dir``.

    ``available_now=True`` processes what is there and stops (a scheduled
    run); otherwise a batch runs every ``interval``. After each batch the
    reports (economies over 100 billion, regional top-five means) are
    written under ``reports_dir/batch=<id>/<report>/attempt=<uuid>``: a
    re-run batch adds a new attempt folder instead of deleting the old one.
    """
    regions = regions.select("region", "country")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot_batch(batch, regions, history_path)
        if reports_dir is not None:
            hist = read_history(batch.sparkSession, history_path)
            attempt = uuid.uuid4().hex[:12]
            over_100b(hist).write.parquet(f"{reports_dir}/batch={batch_id}/over_100b/attempt={attempt}")
            region_top5_mean(hist).write.parquet(f"{reports_dir}/batch={batch_id}/top5_mean/attempt={attempt}")

    stream = spark.readStream.schema(source_schema).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def revisions(values: DataFrame) -> DataFrame:
    """One row per country and unbroken run of snapshots with the same forecast: ``country, valid_from, valid_to, gdp_usd_billion``.

    ``values`` holds ``snapshot, row_pos, country, gdp_usd_billion``; a snapshot without forecasts still
    needs a row, with a null country, to end the runs before it. A country listed twice in a snapshot has the
    value of its smallest ``row_pos``. ``valid_to`` is the first snapshot after the run, null for the latest.
    """
    in_time = Window.orderBy("snapshot")  # one row per snapshot
    times = values.select("snapshot").distinct().select(
        "snapshot", F.lag("snapshot").over(in_time).alias("before"), F.lead("snapshot").over(in_time).alias("after"))
    value = values.where("country IS NOT NULL").groupBy("country", "snapshot").agg(
        F.min_by("gdp_usd_billion", "row_pos").alias("gdp_usd_billion"))
    of_country = Window.partitionBy("country").orderBy("snapshot")
    goes_on = F.lag("snapshot").over(of_country).eqNullSafe(F.col("before")) & (
        F.lag("gdp_usd_billion").over(of_country) == F.col("gdp_usd_billion"))
    marked = value.join(times, "snapshot").withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    return marked.withColumn("run", F.sum("starts").over(of_country)).groupBy("country", "run").agg(
        F.min("snapshot").alias("valid_from"), F.max_by("after", "snapshot").alias("valid_to"),
        F.first("gdp_usd_billion").alias("gdp_usd_billion")).drop("run")


def write_revision_batch(batch: DataFrame, path: str) -> None:
    """Store the snapshots of one batch and renew the revision history, in which a late snapshot corrects the runs around it."""
    kept = match_values(batch.where(is_digits("forecast")), excludes={"country": "World"}).select(
        F.col("fetched_at").alias("snapshot"), "row_pos", "country", rescale("forecast", 1000.0, 2).alias("gdp_usd_billion"))
    arrived = batch.select(F.col("fetched_at").alias("snapshot"), F.lit(ARRIVED).alias("row_pos"),
                           F.lit(None).cast("string").alias("country"), F.lit(None).cast("double").alias("gdp_usd_billion"))
    _replace_snapshots(kept.unionByName(arrived), f"{path}/values", VALUES_SCHEMA)
    values = versions.current(batch.sparkSession, f"{path}/values", VALUES_SCHEMA, "snapshot_id")
    versions.commit(revisions(values).withColumn("initial", F.hex(F.substring("country", 1, 1))), f"{path}/revisions",
                    "initial", mode="whole")


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """The revision history as of the last finished batch."""
    return versions.current(spark, f"{path}/revisions", REVISIONS_SCHEMA, "initial").drop("initial")


def revision_stream(spark: SparkSession, source_dir: str, source_schema: StructType | str, path: str,
                    checkpoint: str) -> StreamingQuery:
    """Bring the revision history under ``path`` up to date with the snapshot files in ``source_dir``, then stop."""
    stream = spark.readStream.schema(source_schema).parquet(source_dir)
    return stream.writeStream.foreachBatch(lambda batch, _: write_revision_batch(batch, path)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
