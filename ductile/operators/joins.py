"""Equi-joins with lookup, upsert and pairing semantics.

Dimension lookups are plain joins: Spark's adaptive execution measures the
reduced dimension at run time and broadcasts it only when it is under
``spark.sql.autoBroadcastJoinThreshold``, falling back to a shuffle join
when it is not. No join here hints a broadcast of unbounded data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_with_default(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    default: str,
    dim_key: str | None = None,
    pick: str = "min",
    order: str | None = None,
) -> DataFrame:
    """Add ``value`` from ``dim`` by exact match on ``key``; ``default`` if none.

    ``dim`` may list a key more than once; it is reduced to one value per
    key first (``pick='min'`` takes the smallest value, ``pick='first'`` the
    one with the smallest ``order``), so the join never multiplies rows.
    """
    dk = dim_key or key
    if pick == "first":
        if order is None:
            raise ValueError("pick='first' needs an order column")
        reduced = dim.groupBy(F.col(dk).alias("_lk")).agg(F.min_by(value, order).alias("_lv"))
    else:
        reduced = dim.groupBy(F.col(dk).alias("_lk")).agg(F.min(value).alias("_lv"))
    joined = df.join(reduced, df[key] == reduced["_lk"], "left")
    return joined.withColumn(value, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")


def upsert_by_key(old: DataFrame, new: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keys present in ``new`` are replaced whole; other keys of ``old`` stay."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = old.join(new.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new)


def join_daily_readings(weather: DataFrame, counts: DataFrame, on: str, fill_cols: Sequence[str]) -> DataFrame:
    """Left join per-day counts onto weather days; days without trips get 0."""
    return weather.join(counts, on, "left").fillna(0, subset=list(fill_cols))
