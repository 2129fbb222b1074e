"""From raw documents to training tokens, stage by stage.

Documents that fail the quality rules go; one document of every group of near
duplicates stays; sources are brought to their target weights; the result is
tokenized. Each stage is written as Parquet and the next one reads it, so a
lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ductile.llm import jobs, near, quality
from ductile.session import new_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that satisfy the current quality policy."""
    return quality.accepted(docs, jobs.POLICY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate class, with its token count, which the mixture reads several times."""
    return jobs.with_token_counts(near.one_per_class(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mixture; a document used in several epochs has several rows."""
    return jobs.mix_documents(docs).drop("epoch", "n_tokens")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids to train on (little-endian unsigned 32-bit integers), with their count and digests.

    A document that the mixture uses several times has as many rows.
    """
    return jobs.token_digests(docs, "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
