"""Values on edges and malformed input, with expected rows written by hand."""

from __future__ import annotations

from ductile.functions.scalar import is_digits
from ductile.operators.stats import histograms
from ductile.plans.forum import comment_lines


def test_histogram_counts_equal_the_rows_within_the_reported_bounds(spark):
    values = [i / 10 for i in range(-7, 64)] + [0.7000000000000001, None]
    rows = histograms(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).orderBy("bin").collect()
    present = [v for v in values if v is not None]
    for r in rows:
        assert r["count"] == sum(r.bin_low <= v and (v < r.bin_high or r.bin == 10) for v in present)
    assert sum(r["count"] for r in rows) == len(present)


def test_only_ascii_digits_count_as_digits(spark):
    rows = [("123",), ("123\n",), ("",), ("１２",)]
    df = spark.createDataFrame(rows, "t string")
    assert [r.ok for r in df.select(is_digits("t").alias("ok")).collect()] == [True, False, False, False]


def test_comments_without_a_time_stay(spark):
    df = spark.createDataFrame([("bbs", 1, "k", "12.03 10:00:00: hi: you | no time | "), ("bbs", 2, "k", "")],
                               "board string, post_no long, keyword string, comments string")
    assert sorted(map(tuple, comment_lines(df).select("post_no", "comment_no", "stamp", "text").collect()), key=str) == [
        (1, 1, "12.03 10:00:00", "hi: you"), (1, 2, None, "no time"), (1, 3, None, ""), (2, 1, None, "")]
