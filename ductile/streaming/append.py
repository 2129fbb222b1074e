"""Append-only history fed by arriving files.

Newly landed files are appended to a Parquet history through Spark's file
sink, which records every committed batch in the history's own log: after a
stop and restart each input row is stored exactly as many times as it
arrived, and a trigger that finds no new file writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def append_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType | str,
    history_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 hour",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start appending files that land in ``source_dir`` to ``history_path``."""
    stream = spark.readStream.schema(source_schema).format(fmt).load(source_dir)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", history_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_appended(spark: SparkSession, history_path: str) -> DataFrame:
    """The committed history (files of failed batches are ignored through the sink log)."""
    return spark.read.parquet(history_path)
