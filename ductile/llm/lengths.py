"""Token totals for every context limit from one exact length histogram.

Documents are counted by their encoded length. Sums over all longer lengths
then answer, for any limit, how many tokens remain when longer documents are
cut there, how many documents are cut, and which share of them fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir

# Lengths added up together before the sums over all lengths are formed.
SPAN = 1024


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per occurring length with the sums that answer every limit.

    Returns ``n_tokens``, ``n_docs`` (of that length), ``docs_longer``,
    ``tokens_longer`` (in documents longer than that), ``total_at_limit``
    (tokens left when every document is cut to ``n_tokens``) and
    ``share_fitting`` (documents no longer than that). Between two rows
    ``total_at_limit`` grows by ``docs_longer`` per token, so the table is
    exact for limits that no document has; :func:`at_limits` reads it.

    Rows without a length take no part; an empty table gives no rows. Counts
    are aggregated in each task before the shuffle. Only spans of lengths
    meet in one task, so neither hot lengths nor many lengths matter. The
    counts are checkpointed: the lengths, which may come from a tokenizer,
    are computed once.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    counts = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("bigint").alias("n_tokens"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
        .withColumn("_span", F.floor(F.col("n_tokens") / SPAN))
        .checkpoint()
    )
    later = Window.orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = counts.groupBy("_span").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t")).select(
        "_span",
        F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_later_docs"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_later_tokens"),
        F.sum("_d").over(whole).alias("_docs"),
        F.sum("_t").over(whole).alias("_all"),
    )
    longer = Window.partitionBy("_span").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.join(spans, "_span")
        .withColumn("docs_longer", F.col("_later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.col("_later_tokens") + F.coalesce(F.sum("_tokens").over(longer), F.lit(0)))
        .select(
            "n_tokens", "n_docs", "docs_longer", "tokens_longer",
            (F.col("_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("total_at_limit"),
            (1 - F.col("docs_longer") / F.col("_docs")).alias("share_fitting"),
        )
    )


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Documents cut and tokens left for each context limit: ``limit``, ``docs_cut``, ``total_tokens``.

    A limit below the shortest document cuts them all.
    """
    shortest = F.min(F.struct("n_tokens", (F.col("n_docs") + F.col("docs_longer")).alias("docs")))
    found = [
        F.struct(
            F.lit(limit).cast("bigint").alias("limit"),
            F.max(F.when(F.col("n_tokens") <= limit, F.struct("n_tokens", "docs_longer", "total_at_limit"))).alias("row"),
            shortest.alias("first"),
        )
        for limit in limits
    ]
    row, limit = F.col("_.row"), F.col("_.limit")
    return histogram.agg(F.array(*found).alias("_")).select(F.explode("_").alias("_")).select(
        limit.alias("limit"),
        F.coalesce(row["docs_longer"], F.col("_.first.docs"), F.lit(0)).alias("docs_cut"),
        F.coalesce(row["total_at_limit"] + (limit - row["n_tokens"]) * row["docs_longer"],
                   limit * F.col("_.first.docs"), F.lit(0)).alias("total_tokens"),
    )


def length_quantile(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """The shortest length that at least each share of the documents fits: ``share``, ``n_tokens``."""
    found = [F.struct(F.lit(float(s)).alias("share"),
                      F.min(F.when(F.col("share_fitting") >= s, F.col("n_tokens"))).alias("n_tokens")) for s in shares]
    return histogram.agg(F.array(*found).alias("_")).select(F.explode("_").alias("_")).select("_.share", "_.n_tokens")
