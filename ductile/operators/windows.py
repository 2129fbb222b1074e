"""Window operators: per-group top-k, first row per key, running totals,
gap-free row ids and next-row pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ductile.session import ensure_checkpoint_dir


def top_k_mean(df: DataFrame, group: str, value: str, k: int = 5, digits: int = 2) -> DataFrame:
    """Mean of each group's ``k`` largest values, rank ties admitted.

    ``rank() <= k`` keeps every row tied at rank ``k``, so a group may
    average more than ``k`` rows. Spark plans the rank filter as a window
    group limit: every task keeps only its own top ``k`` (with ties) per
    group before the shuffle, so a huge group shuffles a handful of rows.
    The mean is rounded half away from zero.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    top = df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
    return top.groupBy(group).agg(F.round(F.avg(value), digits).alias(f"avg_{value}"))


def first_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (give a unique tiebreak last)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def cumulative_daily_counts(df: DataFrame, date: str, daily: str = "daily_posts", total: str = "cumulative_posts") -> DataFrame:
    """Rows per date and the running total over dates.

    The running sum is one ordered window over the per-date counts, which
    has one row per day, not over the raw rows.
    """
    per_day = df.where(F.col(date).isNotNull()).groupBy(date).agg(F.count(F.lit(1)).alias(daily))
    w = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn(total, F.sum(daily).over(w))


def assign_row_ids(df: DataFrame, order: Sequence[str | Column], out: str = "row_id", start: int = 0,
                   buckets: int | None = None, deal_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Gap-free ids ``start + 1 .. start + N`` in ``order``, without one global window.

    ``order`` holds column names (ascending) or sort expressions such as
    ``F.col("x").desc()``.

    Spark draws the ranges from sampled keys that it sends to the driver. Where
    ``order`` ends in wide columns such as page bodies, give its leading columns
    as ``deal_by``: rows are dealt into buckets by these alone, and the others
    only sort within a bucket. Rows equal in ``deal_by`` share a bucket.

    Rows are range-partitioned on these columns and the bucketed data is
    checkpointed, so counting and numbering read the same rows. Each bucket
    is numbered on its own, then shifted by the number of rows in the
    buckets before it (a table with one row per bucket).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(n, *(deal_by or cols))
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(*cols)
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    # One row per bucket: the offsets table is bounded by the bucket count.
    joined = numbered.join(F.broadcast(offsets), "_bucket")
    return joined.withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint")).drop(
        "_bucket", "_offset", "_rn"
    )


def consecutive_legs(stops: DataFrame, route: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Pair each row with the next one of its route; the last row has no pair.

    Adds ``next_<c>`` for each of ``cols`` and drops rows without a successor.
    """
    w = Window.partitionBy(route).orderBy(order)
    out = stops
    for c in [order, *cols]:
        out = out.withColumn(f"next_{c}", F.lead(c).over(w))
    return out.where(F.col(f"next_{order}").isNotNull())
