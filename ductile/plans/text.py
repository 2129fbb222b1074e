"""Text jobs: sentiment label counts, seeded class samples, term weights
per class, whole-corpus word counts, and word counts through caller code.

Inputs: ``tweets`` (positional fields of a headerless sentiment file:
``target`` code and ``text`` are the ones used) and ``documents``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.functions.scalar import label_by_code
from ductile.operators.aggregates import concat_ordered, label_counts, top_terms, word_count
from ductile.operators.clean import sample_per_class
from ductile.operators.mapreduce import map_reduce
from ductile.session import new_output_dir
from ductile.sources.readers import read_table
from ductile.sources.sinks import sink_text

# Sentiment codes of the tweet file; any other code counts as positive.
SENTIMENT_LABELS = {0: "negative", 2: "neutral"}
NEGATIVE, POSITIVE = 0, 4
# Words left out of the term weights.
STOP_WORDS = ["the", "a", "to", "and", "of", "in", "on", "for", "with", "is", "my", "it", "im", "i"]
DEFAULT_SEED = 20240709


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def tweet_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per sentiment label; only the code and text fields are read."""
    fields = _tweets(spark, folder).select("target", "text")
    labelled = fields.select(label_by_code("target", SENTIMENT_LABELS, "positive").alias("label"))
    return label_counts(labelled, "label", "tweet_count")


def class_sample(tweets: DataFrame, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of ``min(n, class size)`` tweets from each of the negative
    and positive classes, without replacement."""
    picked = sample_per_class(
        tweets, "target", n, seed, ["tweet_id", "text", "posted", "user_name", "query"], labels=[NEGATIVE, POSITIVE])
    return picked.select("target", "tweet_id", "text")


def tweet_class_sample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """1,000 tweets from each of the negative and positive classes."""
    return class_sample(_tweets(spark, folder), 1000, seed)


def class_texts(sample: DataFrame) -> DataFrame:
    """Each class's sampled texts as one document, ordered by tweet id then text."""
    return concat_ordered(sample, ["target"], "text", ["tweet_id", "text"], " ", out="texts").select(
        "target", "n_texts", "texts")


def tweet_class_texts(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One document per sampled class, for term weighting."""
    return class_texts(tweet_class_sample(spark, folder, seed))


def tweet_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent terms of negative and of positive tweets, weighted."""
    tweets = _tweets(spark, folder).select("target", "text").where(F.col("target").isin(NEGATIVE, POSITIVE))
    return top_terms(tweets, "target", "text", STOP_WORDS, k=200).withColumn("rank", F.col("rank").cast("int"))


def corpus_word_count(docs: DataFrame, out_path: str) -> DataFrame:
    """Token counts of ``docs.text`` written as ``word<TAB>count`` lines sorted by word.

    Returns the written lines parsed back into ``(word, word_count)``.
    """
    counts = word_count(docs, "text")
    sink_text(counts, out_path, "word", "word_count")
    lines = docs.sparkSession.read.text(out_path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("word_count"),
    )


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every whitespace-separated token of the documents."""
    return corpus_word_count(read_table(spark, folder, "documents"), new_output_dir(spark, "word-count"))


def split_words(batch: pd.DataFrame) -> pd.DataFrame:
    """Mapper: one ``(token, 1.0)`` pair per whitespace-separated token."""
    tokens = batch["text"].dropna().str.split().explode().dropna()
    return pd.DataFrame({"key": tokens.astype(str), "value": 1.0})


def map_reduce_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of document and tweet texts through caller-supplied map and
    reduce code (Python's own white-space split), the way a streaming
    map/reduce job would compute them."""
    texts = read_table(spark, folder, "documents").select("text").unionByName(
        _tweets(spark, folder).select("text"))
    out = map_reduce(texts, split_words, "sum", "string", "double")
    return out.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("word_count"))


# ---- Expected results as SQL (DuckDB) -------------------------------------

TWEET_LABEL_COUNTS_SQL = """
SELECT CASE target WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' ELSE 'positive' END AS label, count(*) AS tweet_count
FROM tweets GROUP BY 1
"""

TWEET_TOP_TERMS_SQL = """
WITH t AS (SELECT target, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}][\\p{L}\\p{Nd}'']+')) AS term
           FROM tweets WHERE target IN (0, 4)),
c AS (SELECT target, term, count(*) AS term_count FROM t
      WHERE term NOT IN ('the', 'a', 'to', 'and', 'of', 'in', 'on', 'for', 'with', 'is', 'my', 'it', 'im', 'i')
      GROUP BY 1, 2),
r AS (SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY term_count DESC, term) AS INTEGER) AS rank,
             term, term_count FROM c)
SELECT target, rank, term, term_count, term_count / max(term_count) OVER (PARTITION BY target) AS weight
FROM r WHERE rank <= 200
"""

# Python's str.split() white space, spelled out for RE2.
_WS = "[\\t\\n\\x0b\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS word_count FROM (
  SELECT unnest(regexp_split_to_array(text, '{_WS}')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

MAP_REDUCE_CUSTOM_SQL = f"""
SELECT word, count(*) AS word_count FROM (
  SELECT unnest(regexp_split_to_array(text, '{_WS}')) AS word
  FROM (SELECT text FROM documents UNION ALL SELECT text FROM tweets) WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
