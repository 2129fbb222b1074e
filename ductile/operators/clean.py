"""Projections, filters and predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ductile.functions.scalar import ascii_lower, is_digits


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Select, rename and drop columns (an unnamed CSV column is ``_c0``)."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    drop = list(drop)
    return out.drop(*drop) if drop else out


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any column, or in ``subset``."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def valid_trips(df: DataFrame, start: str, end: str, distance: str) -> DataFrame:
    """Trips with positive distance that end strictly after they start."""
    return df.where((F.col(distance) > 0) & (F.col(end) > F.col(start)))


def valid_fares(df: DataFrame, ts: str, miles: str, fare: str) -> DataFrame:
    """Rows with a timestamp, positive miles and a positive fare.

    Spark orders NaN above every number, so NaN passes ``> 0`` and counts as
    present: a NaN fare passes this check.
    """
    return df.where(
        F.col(ts).isNotNull()
        & F.col(miles).isNotNull()
        & F.col(fare).isNotNull()
        & (F.col(miles) > 0)
        & (F.col(fare) > 0)
    )


def numeric_text_only(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Keep rows whose ``col`` is all ASCII digits, cast to double into ``out``."""
    out = out or col
    return df.where(is_digits(col)).withColumn(out, F.col(col).cast("double"))


def match_values(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    excludes: Mapping[str, object] | None = None,
) -> DataFrame:
    """Equality filters, and exclusions that keep nulls (``NOT a <=> v``)."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (excludes or {}).items():
        cond = cond & ~F.col(c).eqNullSafe(F.lit(v))
    return df.where(cond)


def at_least(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Whole rows with ``col >= threshold``."""
    return df.where(F.col(col) >= F.lit(threshold))


def sample_per_class(
    df: DataFrame, label: str, n: int, seed: int, row_key: Sequence[str], labels: Sequence[object] | None = None
) -> DataFrame:
    """Exactly ``min(n, class size)`` rows per class, without replacement.

    Each row gets a seeded hash of its key columns, so the choice depends
    only on the seed and the data, never on partitioning. The per-class limit runs as a window group limit: each
    task keeps at most ``n`` candidates per class before the shuffle, so a
    huge class costs no more than ``n`` rows of shuffle per task.
    """
    src = df.where(F.col(label).isin(list(labels))) if labels is not None else df
    keys = [F.col(k) for k in row_key]
    # Identical rows get identical scores; either copy gives the same output
    # row, so repeated rows stay separate candidates without numbering them.
    score = F.xxhash64(F.lit(seed), *keys)
    w = Window.partitionBy(label).orderBy(score, *keys)
    picked = src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return picked.drop("_rn")


def keyword_search(df: DataFrame, cols: Sequence[str], keywords: Sequence[str]) -> DataFrame:
    """Rows where any keyword occurs in any of ``cols`` (A-Z folded on both sides)."""
    cond = F.lit(False)
    for kw in keywords:
        folded_kw = F.lit(kw.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        for c in cols:
            cond = cond | F.coalesce(F.contains(ascii_lower(c), folded_kw), F.lit(False))
    return df.where(cond)


def keyword_hits(df: DataFrame, cols: Sequence[str], keywords: Sequence[str], out: str = "keyword") -> DataFrame:
    """One row per input row and keyword it contains (A-Z folded), in ``out``.

    The keyword list is a literal array, so the match runs as one
    ``filter`` over the array inside the scan's codegen stage.
    """
    folded = {c: ascii_lower(c) for c in cols}
    kw = F.array(*[F.lit(k) for k in keywords])

    def hit(k):
        fk = ascii_lower(k)
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.coalesce(F.contains(folded[c], fk), F.lit(False))
        return cond

    return df.withColumn(out, F.explode(F.filter(kw, hit)))
