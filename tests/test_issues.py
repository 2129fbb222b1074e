"""Issue alerts, similar issues, rising terms and revisions against SQL and plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ductile.plans import issues
from ductile.sources import versions
from ductile.streaming.snapshots import read_revisions, revision_stream
from tests.oracle import assert_same_rows


def plain_distance(a, b):
    table = np.full((len(a) + 1, len(b) + 1), np.inf)
    table[0, 0] = 0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = abs(x - y) + min(table[i - 1, j], table[i, j - 1], table[i - 1, j - 1])
    return table[-1, -1]


def test_warped_distance():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = (np.sort(rng.random(rng.integers(1, 12))) for _ in range(2))
        expected = plain_distance(a, b)
        assert issues.warped_distance(a, b) == pytest.approx(expected)
        assert issues.least_distance(a, b) <= expected + 1e-12
        assert issues.warped_distance(a, b, expected + 1e-9) == pytest.approx(expected)
        assert issues.warped_distance(a, b, expected * 0.9 - 1e-9) in (np.inf, pytest.approx(expected))


@pytest.mark.parametrize("block", [256, 3])
def test_similar_curves_equal_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    curves = {("b", f"k{i}"): np.sort(rng.random(rng.integers(1, 30))) for i in range(10)}
    curves["a", "k0"] = curves["b", "k1"]
    df = spark.createDataFrame([(*k, v.tolist()) for k, v in curves.items()], "board string, keyword string, curve array<double>")
    found = {(r.board, r.keyword, r["rank"]): (r.distance, r.other_board, r.other_keyword)
             for r in issues.similar_curves(df, block=block).collect()}
    for key, curve in curves.items():
        near = sorted((round(plain_distance(curve, other), 9), *k) for k, other in curves.items() if k != key)[:3]
        assert [found[*key, i + 1] for i in range(3)] == near
    assert issues.similar_curves(df.limit(1)).count() == 0 == issues.similar_curves(df.limit(0)).count()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_rising_terms_match_expected(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(issues.forum_rising_terms(spark, folder), issues.FORUM_RISING_TERMS_SQL, folder) > 0


def test_alerts_do_not_depend_on_arrival(spark, odd_dir, tmp_path):
    posts = spark.read.parquet(f"{odd_dir}/board_posts.parquet")
    src, table, ck = (str(tmp_path / n) for n in ("in", "table", "ck"))
    for part in (2, 0, 1, 0):  # the first part comes twice
        posts.where(F.pmod(F.xxhash64("post_no"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(src)
        issues.alert_stream(spark, src, posts.schema, table, ck, files_per_batch=1).awaitTermination()
    days = issues.read_issue_days(spark, table)
    assert assert_same_rows(days, issues.FORUM_ISSUE_ALERTS_SQL, odd_dir) > 0
    assert sorted(map(tuple, issues.read_alerts(spark, table).collect())) == sorted(map(tuple, days.where("alert").collect()))


def test_late_snapshot_splits_a_run(spark, tmp_path):
    src, table, ck = (str(tmp_path / n) for n in ("in", "table", "ck"))
    hour = [dt.datetime(2031, 12, 1, h) for h in range(5)]
    schema = "fetched_at timestamp_ntz, row_pos int, country string, forecast string"

    def arrive(*rows):
        spark.createDataFrame(list(rows), schema).write.mode("append").parquet(src)
        revision_stream(spark, src, schema, table, ck).awaitTermination()
        return sorted(tuple(r) for r in read_revisions(spark, table).collect())

    first = arrive((hour[0], 1, "A", "1000"), (hour[2], 1, "A", "1000"), (hour[2], 2, "A", "7"), (hour[4], 1, "A", "1000"))
    assert first == [("A", hour[0], None, 1.0)]
    assert arrive((hour[1], 1, "A", "2000")) == [
        ("A", hour[0], hour[1], 1.0), ("A", hour[1], hour[2], 2.0), ("A", hour[2], None, 1.0)]
    # A snapshot without a clean forecast leaves a gap.
    assert arrive((hour[3], 1, "A", "n/a"))[2:] == [("A", hour[2], hour[3], 1.0), ("A", hour[4], None, 1.0)]


def test_versioned_table(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "n int, part string"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    read = lambda: sorted((r.n, r.part) for r in versions.current(spark, path, schema, "part").collect())
    assert read() == []
    versions.commit(rows((1, "a b"), (2, "é/ü")), path, "part")
    versions.commit(rows((3, "a b")), path, "part", mode="append")
    assert read() == [(1, "a b"), (2, "é/ü"), (3, "a b")]
    # A job that stopped after writing its rows, before its commit.
    rows((9, "a b")).write.partitionBy("part").parquet(f"{path}/data/folder=unfinished")
    assert len(read()) == 3
    versions.commit(rows((4, "a b")), path, "part", touched=rows((0, "é/ü")))
    assert read() == [(4, "a b")]
    versions.commit(rows((5, "c")), path, "part", mode="whole")
    assert read() == [(5, "c")]
    versions.commit(rows(), path, "part", mode="whole")
    assert read() == []
