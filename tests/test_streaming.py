"""Streams equal their batch forms after a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ductile.streaming.append import append_stream, read_appended
from ductile.streaming.snapshots import read_history, snapshot_stream


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_snapshot_stream_replaces_redelivered_snapshots(spark, tmp_path):
    t1, t2 = dt.datetime(2031, 12, 1, 5, 0), dt.datetime(2031, 12, 1, 6, 0)
    schema = "fetched_at timestamp_ntz, row_pos int, country string, forecast string"
    regions = spark.createDataFrame([("R", "A")], "region string, country string")
    src, hist, ck, rep = (str(tmp_path / n) for n in ("in", "hist", "ck", "rep"))
    snap1 = spark.createDataFrame([(t1, 0, "World", "9"), (t1, 1, "A", "150000"), (t1, 2, "B", "7")], schema)
    snap2 = spark.createDataFrame([(t2, 0, "A", "160000"), (t2, 1, "B", "12.5")], schema)
    snap1.write.mode("append").parquet(src)
    _run(snapshot_stream(spark, src, schema, regions, hist, ck, rep))
    assert read_history(spark, hist).count() == 2
    snap1.unionByName(snap2).write.mode("append").parquet(src)
    _run(snapshot_stream(spark, src, schema, regions, hist, ck, rep))
    rows = sorted((r.snapshot, r.row_pos, r.gdp_usd_billion, r.region) for r in read_history(spark, hist).collect())
    assert rows == [(t1, 1, 150.0, "R"), (t1, 2, 0.01, "Other"), (t2, 0, 160.0, "R")]
    batches = sorted(os.listdir(rep))
    assert batches == ["batch=0", "batch=1"]
    top = spark.read.parquet(f"{rep}/batch=1/top5_mean").drop("attempt").collect()
    assert {r.region: r.avg_gdp_usd_billion for r in top} == {"R": 160.0}


def test_append_stream_exactly_once_across_restarts(spark, small_dir, tmp_path):
    posts = spark.read.parquet(f"{small_dir}/board_posts.parquet")
    src, hist, ck = (str(tmp_path / n) for n in ("in", "hist", "ck"))
    a = posts.where(F.col("board") == "bbs")
    b = posts.where(F.col("board") != "bbs")
    a.write.parquet(src)
    _run(append_stream(spark, src, posts.schema, hist, ck))
    files_before = sorted(f for f in os.listdir(hist) if f.endswith(".parquet"))
    _run(append_stream(spark, src, posts.schema, hist, ck))
    assert sorted(f for f in os.listdir(hist) if f.endswith(".parquet")) == files_before
    assert read_appended(spark, hist).count() == a.count()
    b.write.mode("append").parquet(src)
    _run(append_stream(spark, src, posts.schema, hist, ck))
    assert sorted(map(tuple, read_appended(spark, hist).collect()), key=repr) == sorted(
        map(tuple, posts.collect()), key=repr)


def test_snapshot_split_over_two_files_is_stored_whole(spark, tmp_path):
    t1 = dt.datetime(2031, 12, 1, 5, 0)
    schema = "fetched_at timestamp_ntz, row_pos int, country string, forecast string"
    regions = spark.createDataFrame([("R", "A")], "region string, country string")
    src, hist, ck = (str(tmp_path / n) for n in ("in", "hist", "ck"))
    spark.createDataFrame([(t1, 1, "A", "150000")], schema).write.mode("append").parquet(src)
    _run(snapshot_stream(spark, src, schema, regions, hist, ck))
    spark.createDataFrame([(t1, 2, "B", "250000"), (t1, 1, "A", "150000")], schema).write.mode("append").parquet(src)
    _run(snapshot_stream(spark, src, schema, regions, hist, ck))
    rows = sorted((r.row_pos, r.country) for r in read_history(spark, hist).collect())
    assert rows == [(1, "A"), (2, "B")]
