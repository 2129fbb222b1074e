"""Sentiment of tweets, learned from labelled ones: hashed words and word pairs, and a linear classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.session import new_output_dir
from ductile.sources.readers import read_table

NEGATIVE, POSITIVE = 0, 4
LEARN_BEFORE = "2032-02-01"
STAMP = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2}) UTC (\d{4})$"
FEATURES = 1 << 16
REGULARISATION = 0.01


def tweet_time(posted: str = "posted") -> Column:
    """Time of a stamp like ``Tue Dec 02 04:11:09 UTC 2031``; null for any other text."""
    text = F.concat_ws(" ", F.regexp_extract(posted, STAMP, 2), F.regexp_extract(posted, STAMP, 1))
    return F.try_to_timestamp(text, F.lit("yyyy MMM dd HH:mm:ss")).cast("timestamp_ntz")


def is_later(posted: str = "posted", day: str = LEARN_BEFORE) -> Column:
    """Whether a tweet was posted on ``day`` or later; a tweet without a readable time was not."""
    return F.coalesce(tweet_time(posted) >= F.lit(day).cast("timestamp_ntz"), F.lit(False))


def learn(tweets: DataFrame) -> PipelineModel | None:
    """A classifier of ``text``, learned from tweets with ``target`` 0 or 4; none without any."""
    labelled = tweets.where(F.col("target").isin(NEGATIVE, POSITIVE)).select(
        F.coalesce("text", F.lit("")).alias("text"), (F.col("target") == POSITIVE).cast("double").alias("label"))
    if labelled.isEmpty():
        return None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}:;()=']+"),
        NGram(inputCol="words", outputCol="pairs", n=2),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=FEATURES),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=FEATURES),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, maxIter=50),
    ]).fit(labelled)


def score(model: PipelineModel | None, tweets: DataFrame) -> DataFrame:
    """``tweet_id, target, predicted_target, positive_probability`` of every tweet, from its text alone.

    Null texts count as empty. Without a model every probability is one half.
    """
    rows = tweets.select("tweet_id", "target", F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        scored = rows.withColumn("positive_probability", F.lit(0.5))
    else:
        shares = vector_to_array("probability")
        # A class that was never seen has no place in the vector.
        scored = model.transform(rows).withColumn("positive_probability", F.coalesce(F.get(shares, F.lit(1)), F.lit(0.0)))
    return scored.select("tweet_id", "target", F.when(F.col("positive_probability") >= 0.5, POSITIVE).otherwise(NEGATIVE).alias(
        "predicted_target"), "positive_probability")


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: ``tweets`` with target 0 or 4, the share the model gets right, and that of always guessing the commoner label."""
    known = scored.where(F.col("target").isin(NEGATIVE, POSITIVE))
    positive = F.avg((F.col("target") == POSITIVE).cast("double"))
    return known.agg(
        F.count(F.lit(1)).alias("tweets"), F.avg((F.col("target") == F.col("predicted_target")).cast("double")).alias("model_accuracy"),
        F.greatest(positive, 1 - positive).alias("commoner_label_accuracy"))


def tweet_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all tweets since February, learned from those before; the accuracy is written as a JSON report."""
    tweets = read_table(spark, folder, "tweets").select("tweet_id", "target", "posted", "text")
    scored = score(learn(tweets.where(~is_later())), tweets.where(is_later()))
    accuracy(scored).coalesce(1).write.json(new_output_dir(spark, "sentiment-accuracy"))
    return scored
