"""Tweets, word counts, ratings and custom map/reduce, against DuckDB and by hand."""

from __future__ import annotations

import pandas as pd
import pytest

from pyspark.sql import functions as F

from ductile.operators import mapreduce
from ductile.operators.mapreduce import map_reduce
from ductile.plans import ratings, text
from ductile.sources.readers import scan_csv_directory
from tests.oracle import assert_same_rows

CASES = [
    (text.tweet_label_counts, text.TWEET_LABEL_COUNTS_SQL, 9),
    (text.tweet_top_terms, text.TWEET_TOP_TERMS_SQL, 9),
    (text.word_count_job, text.WORD_COUNT_SQL, 9),
    (text.map_reduce_custom, text.MAP_REDUCE_CUSTOM_SQL, 9),
    (ratings.movie_mean_ratings, ratings.MOVIE_MEAN_RATINGS_SQL, 9),
    (ratings.product_rating_stats, ratings.PRODUCT_RATING_STATS_SQL, 9),
    (ratings.category_rating_summary, ratings.CATEGORY_RATING_SUMMARY_SQL, 9),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql, digits):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, digits=digits)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_class_sample_is_exact_seeded_and_partition_free(spark, request, which):
    folder = request.getfixturevalue(which)
    tweets = spark.read.parquet(f"{folder}/tweets.parquet")
    a = text.class_sample(tweets, 1000, seed=7)
    b = text.class_sample(tweets.repartition(5), 1000, seed=7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    sizes = {r.target: r["count"] for r in tweets.groupBy("target").count().collect()}
    got = {}
    for r in rows_a:
        got[r[0]] = got.get(r[0], 0) + 1
    assert got == {t: min(1000, sizes[t]) for t in (0, 4) if t in sizes}
    other = sorted(tuple(r) for r in text.class_sample(tweets, 1000, seed=8).collect())
    if sizes.get(0, 0) > 1000:
        assert other != rows_a
    texts = {r.target: r for r in text.class_texts(a).collect()}
    assert {t: r.n_texts for t, r in texts.items()} == got


def test_small_class_returned_whole_and_repeats_are_candidates(spark):
    rows = [(0, 1, "x", "p", "u", "q")] * 3 + [(4, 2, "y", "p", "u", "q")]
    df = spark.createDataFrame(rows, "target int, tweet_id bigint, text string, posted string, user_name string, "
                                     "query string")
    got = sorted(tuple(r) for r in text.class_sample(df, 2, seed=1).collect())
    assert got == [(0, 1, "x"), (0, 1, "x"), (4, 2, "y")]


def test_map_reduce_spreads_a_hot_key(spark):
    import pandas as pd
    df = spark.range(0, 20000, numPartitions=7).selectExpr("CAST(id % 3 = 0 AS STRING) AS k", "id")

    def mapper(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": b["k"], "value": b["id"].astype(float)})

    out = {r.key: r.value for r in map_reduce(df, mapper, lambda k, v: float(sum(v))).collect()}
    brute = {}
    for i in range(20000):
        key = "true" if i % 3 == 0 else "false"
        brute[key] = brute.get(key, 0.0) + i
    assert out == brute


def test_category_folder_round_trip(spark, tmp_path):
    import gzip
    (tmp_path / "Movies.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.5,100\n2,10,\"3,5\",101\n3,11,2\n")
    with gzip.open(tmp_path / "Tools.csv.gz", "wt") as fh:
        fh.write("user_id,parent_asin,rating,timestamp\nu,B01,5.0,1\n")
    df = scan_csv_directory(spark, str(tmp_path), "user_id string, item_id string, rating string, ts string",
                            header=False)
    s = {r.category: r for r in ratings.category_summary(df).collect()}
    assert (s["Movies"].lines, s["Movies"].valid_lines, s["Movies"].distinct_items) == (4, 1, 1)
    assert (s["Tools"].lines, s["Tools"].valid_lines) == (2, 1)


def test_map_reduce_with_a_mean(spark):
    rows = [("hot", float(i)) for i in range(25_000)] + [(f"k{i % 500}", float(i)) for i in range(3000)] + [(None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "key string, value double").repartition(7)

    def mean(key, values):
        total = n = 0
        for value in values:
            total, n = total + value, n + 1
        return total / n

    expected = {r.key: r.m for r in df.groupBy("key").agg(F.avg("value").alias("m")).collect()}
    found = map_reduce(df, lambda batch: batch, mean).collect()
    assert len(found) == len(expected) and all(abs(r.value - expected[r.key]) < 1e-9 for r in found)
    largest = {r.key: r.value for r in map_reduce(df, lambda batch: batch, "max").collect()}
    assert largest == {r.key: r.m for r in df.groupBy("key").agg(F.max("value").alias("m")).collect()}


def test_combiner_passes_pairs_on_before_too_many_gather(monkeypatch):
    monkeypatch.setattr(mapreduce, "HELD_PAIRS", 10)
    mapped = (pd.DataFrame({"key": ["hot", f"k{i}", None], "value": [1.0, 2.0, 3.0]}) for i in range(100))
    parts = list(mapreduce._combined(mapped, "sum"))
    assert len(parts) > 10 and max(map(len, parts)) <= 12
    total = mapreduce.combine_pairs(pd.concat(parts, ignore_index=True), "sum")
    found = {None if pd.isna(k) else k: v for k, v in zip(total["key"], total["value"], strict=True)}
    assert found == {"hot": 100.0, None: 300.0} | {f"k{i}": 2.0 for i in range(100)}
