"""Properties: results do not depend on partitioning, and the grid joins equal
brute-force comparisons of all pairs on small random inputs."""

from __future__ import annotations

import random

from ductile.functions.scalar import haversine_km_py
from ductile.operators.aggregates import word_count
from ductile.operators.spatial import nearest_join, radius_join
from ductile.operators.windows import assign_row_ids, top_k_mean
from ductile.plans import forum


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_ignore_partitioning(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text")
    assert _rows(word_count(docs.coalesce(1), "text")) == _rows(word_count(docs.repartition(7), "text"))
    trips = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet").selectExpr("payment_type AS g", "trip_distance AS v")
    assert _rows(top_k_mean(trips.coalesce(1), "g", "v", 5)) == _rows(top_k_mean(trips.repartition(9), "g", "v", 5))
    posts = forum.with_stamp(spark.read.parquet(f"{sf_dir}/board_posts.parquet"))
    a = assign_row_ids(posts.coalesce(1), ["board", "post_no", "keyword", "crawled_at"], "post_id", buckets=1)
    b = assign_row_ids(posts.repartition(5), ["board", "post_no", "keyword", "crawled_at"], "post_id", buckets=13)
    key = ["post_id", "board", "post_no", "keyword", "crawled_at"]
    assert _rows(a.select(*key)) == _rows(b.select(*key))


def test_row_ids_are_gap_free_and_ordered(spark):
    rnd = random.Random(5)
    vals = [(rnd.randrange(50), rnd.random()) for _ in range(500)] + [(7, 0.5)] * 20
    df = spark.createDataFrame(vals, "a int, b double")
    got = assign_row_ids(df, ["a", "b"], "rid", start=100, buckets=6).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(101, 101 + len(vals)))
    keys = [(r.a, r.b) for r in got]
    assert keys == sorted(keys)


def test_row_ids_dealt_by_leading_columns(spark):
    rows = [(f"u{i % 7}", f"{i * 37 % 100:03d}" * 50) for i in range(100)]
    df = spark.createDataFrame(rows, "url string, body string").repartition(5)
    got = assign_row_ids(df, ["url", "body"], "rid", buckets=4, deal_by=["url"]).orderBy("rid").collect()
    assert [(r.rid, r.url, r.body) for r in got] == [(i, *row) for i, row in enumerate(sorted(rows), 1)]


def test_grid_joins_equal_brute_force(spark):
    rnd = random.Random(11)
    pts = [(i, 35.0 + rnd.random() * 0.05, -97.0 + rnd.random() * 0.05) for i in range(60)]
    tgs = [(j, 35.0 + rnd.random() * 0.05, -97.0 + rnd.random() * 0.05) for j in range(80)]
    p = spark.createDataFrame(pts, "pid int, plat double, plon double")
    t = spark.createDataFrame(tgs, "tid int, latitude double, longitude double")
    got = {(r.pid, r.tid) for r in radius_join(p, t, 0.7, point_latlon=("plat", "plon")).collect()}
    want = {(i, j) for i, a, b in pts for j, c, d in tgs if haversine_km_py(a, b, c, d) <= 0.7}
    assert got == want
    nodes = t.selectExpr("CAST(tid AS BIGINT) AS node_id", "latitude AS node_lat", "longitude AS node_lon")
    near = {r.pid: r.node_id for r in nearest_join(p, ["pid"], nodes, point_latlon=("plat", "plon"),
                                                     start_km=0.05).collect()}
    for i, a, b in pts:
        best = min((haversine_km_py(a, b, c, d), j) for j, c, d in tgs)
        assert near[i] == best[1]
