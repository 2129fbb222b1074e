"""Learned jobs: what their rows promise, and quality beside a plain guess."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ductile.plans import recommend, sentiment


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_recommendations(spark, request, which):
    ratings = recommend.user_ratings(spark.read.parquet(f"{request.getfixturevalue(which)}/item_ratings.parquet")).cache()
    seen, items = defaultdict(set), set()
    for r in ratings.collect():
        seen[r.user_id].add(r.item_id)
        items.add(r.item_id)
    found = defaultdict(list)
    for r in recommend.recommend(ratings).collect():
        found[r.user_id].append((r["rank"], r.item_id, r.predicted_rating))
    for user, rated in seen.items():
        rows = sorted(found[user])
        assert [r[0] for r in rows] == list(range(1, min(10, len(items - rated)) + 1))
        assert not {r[1] for r in rows} & rated and len({r[1] for r in rows}) == len(rows)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:], strict=False))


def test_recommendations_follow_taste(spark):
    # Made-up ratings: two groups of users who like opposite halves of the items.
    rows = [(f"u{u}", f"i{i}", 5.0 if u % 2 == i % 2 else 1.0) for u in range(40) for i in range(30) if (u * 7 + i * 3) % 5]
    ratings = spark.createDataFrame(rows, "user_id string, item_id string, value double")
    first = recommend.recommend(ratings, 2).collect()
    assert all(int(r.user_id[1:]) % 2 == int(r.item_id[1:]) % 2 and r.predicted_rating > 3.5 for r in first)
    error = recommend.held_out_error(ratings).first()
    assert error.ratings > 0 and error.model_error < 0.5 * error.mean_error
    assert recommend.recommend(ratings.limit(0)).count() == 0


def test_sentiment(spark, sf_dir):
    tweets = spark.read.parquet(f"{sf_dir}/tweets.parquet")
    later = tweets.where(sentiment.is_later())
    scored = sentiment.score(sentiment.learn(tweets.where(~sentiment.is_later())), later).cache()
    assert scored.count() == later.count() > 0
    assert scored.where("positive_probability IS NULL OR NOT positive_probability BETWEEN 0 AND 1").isEmpty()
    report = sentiment.accuracy(scored).first()
    assert report.tweets == later.where("target IN (0, 4)").count() and report.commoner_label_accuracy >= 0.5


def test_sentiment_is_learned(spark):
    # Made-up tweets: one word in five tells the mood, and one label in ten is wrong.
    rng = random.Random(3)
    words, moods = ["bus", "rain", "home", "song", "work", "tea"], {0: ["awful", "sad", "ugh"], 4: ["great", "happy", "yay"]}
    rows = []
    for i in range(1500):
        mood = rng.choice([0, 4])
        text = " ".join([*rng.choices(words, k=4), rng.choice(moods[mood])])
        rows.append((i, mood if rng.random() < 0.9 else 4 - mood, text))
    df = spark.createDataFrame(rows, "tweet_id bigint, target int, text string")
    report = sentiment.accuracy(sentiment.score(sentiment.learn(df.where("tweet_id < 1000")), df.where("tweet_id >= 1000"))).first()
    assert report.model_accuracy > 0.85 > 0.6 > report.commoner_label_accuracy


def test_sentiment_without_examples(spark):
    tweets = spark.createDataFrame([(1, 4, "good"), (2, 9, None)], "tweet_id bigint, target int, text string")
    assert [r.positive_probability for r in sentiment.score(sentiment.learn(tweets.where("target = 0")), tweets).collect()] == [0.5] * 2
    one_class = sentiment.score(sentiment.learn(tweets), tweets)
    assert one_class.where(F.col("predicted_target") == 4).count() == 2


def test_tweet_times(spark):
    stamps = ["Tue Dec 02 04:11:09 UTC 2031", "Sun Feb 01 00:00:00 UTC 2032", "2032-02-02", "Sun Feb 30 00:00:00 UTC 2032", None]
    df = spark.createDataFrame([(s,) for s in stamps], "posted string")
    assert [r[0] for r in df.select(sentiment.is_later()).collect()] == [False, True, False, False, False]
