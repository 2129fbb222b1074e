"""Grouped aggregates. All use native aggregate functions, so Spark runs a
partial aggregate before the shuffle and a final one after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Unicode white space plus the file, group, record and unit separators
# U+001C-U+001F, which Python's str.split() also treats as white space.
WHITESPACE_SPLIT = r"(?U)[\s\x1c-\x1f]+"


def word_count(df: DataFrame, text: str, word: str = "word", count: str = "word_count") -> DataFrame:
    """Token frequencies: split on Unicode white space, keep case and punctuation."""
    tokens = df.select(F.explode(F.split(F.col(text), WHITESPACE_SPLIT)).alias(word)).where(
        F.col(word) != ""
    )
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias(count))


def label_counts(df: DataFrame, label: str, out: str = "count") -> DataFrame:
    """Rows per label; labels that do not occur give no row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(out))


def mean_rating(df: DataFrame, item: str, rating: str, digits: int = 1) -> DataFrame:
    """Mean per item rounded half to even to ``digits``, and the count used."""
    return df.groupBy(item).agg(
        F.bround(F.avg(rating), digits).alias("mean_rating"),
        F.count(rating).alias("rating_count"),
    )


def rating_count_mean(df: DataFrame, item: str, rating: str) -> DataFrame:
    """Count and unrounded mean per item."""
    return df.groupBy(item).agg(
        F.count(rating).alias("rating_count"), F.avg(rating).alias("mean_rating")
    )


def trip_averages(df: DataFrame, duration: str, distance: str) -> DataFrame:
    """Overall means, in one pass over the data."""
    return df.agg(
        F.avg(duration).alias("avg_trip_duration"), F.avg(distance).alias("avg_trip_distance")
    )


def hourly_counts(df: DataFrame, hour: str, out: str = "trip_count") -> DataFrame:
    """Rows per hour of day, in hour order; empty hours give no row."""
    return df.groupBy(hour).agg(F.count(F.lit(1)).alias(out)).orderBy(hour)


def peak_hour(hourly: DataFrame, hour: str = "hour", count: str = "trip_count") -> DataFrame:
    """The busiest hour; the earliest hour wins a tie."""
    return hourly.orderBy(F.col(count).desc(), F.col(hour).asc()).limit(1)


def period_totals(df: DataFrame, group: str, period: str, periods: Sequence[str]) -> DataFrame:
    """Rows per group and period, one count column per period (0 when none).

    The periods are given, so this is one hash aggregate with a conditional
    count per period: no pivot pass to discover values, no second aggregate.
    """
    return df.groupBy(group).agg(*[F.count_if(F.col(period) == F.lit(p)).alias(p) for p in periods])


def collect_members(df: DataFrame, group: str, member: str, order: str, out: str = "members") -> DataFrame:
    """Members of each group as one list in ``order``.

    The list is built per group, so a group must fit in one task; use for
    dimension-like groupings only.
    """
    return df.groupBy(group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(member).alias("m")))),
            lambda s: s["m"],
        ).alias(out)
    )


def concat_ordered(
    df: DataFrame, keys: Sequence[str], text: str, order: Sequence[str], sep: str, out: str = "texts"
) -> DataFrame:
    """Join each group's texts with ``sep`` in ``order`` (``listagg`` semantics).

    Each group becomes one value in one task: use it for bounded groups
    (a post's comments, a fixed-size sample per class), never for raw data.
    """
    sort_struct = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], F.col(text).alias("t"))
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(sort_struct)), lambda s: s["t"]), sep).alias(out),
        F.count(F.lit(1)).alias("n_texts"),
    )


# A letter or digit, then one or more letters, digits or apostrophes.
TERM_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{Nd}']+"


def top_terms(
    df: DataFrame, label: str, text: str, stop_words: Sequence[str], k: int = 200
) -> DataFrame:
    """The ``k`` most frequent terms per class, weighted by the top count.

    Terms are maximal matches of ``TERM_PATTERN`` in the lower-cased text.
    Counting is a native partial aggregate; the per-class top-k is a window
    group limit, so only ``k`` candidates per class and task reach the final
    ranking, however large a class is.
    """
    terms = df.select(
        F.col(label), F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM_PATTERN), 0)).alias("term")
    )
    stop = F.array(*[F.lit(w) for w in stop_words])
    counted = (
        terms.where(~F.array_contains(stop, F.col("term")))
        .groupBy(label, "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )
    w = Window.partitionBy(label).orderBy(F.col("term_count").desc(), F.col("term").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = Window.partitionBy(label)
    return ranked.withColumn(
        "weight", F.col("term_count") / F.max("term_count").over(top)
    ).select(label, "rank", "term", "term_count", "weight")
