"""Sorts and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global sort; give explicit null ordering in ``keys``."""
    return df.orderBy(*keys)


def head_tail(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """First and last ``n`` rows under ``order`` with ``end`` and ``pos``.

    Ascending uses nulls first; the tail is the same order reversed (nulls
    last, descending), with ``pos`` 1 for the very last row. Each side is a
    top-``n`` per task followed by a merge, never a full sort.
    """
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    head = df.orderBy(*asc).limit(n)
    tail = df.orderBy(*desc).limit(n)
    # Numbering n rows per side: the windows run over the limited rows only.
    hw = Window.orderBy(*asc)
    tw = Window.orderBy(*desc)
    head = head.select(F.lit("head").alias("end"), F.row_number().over(hw).cast("int").alias("pos"), *order)
    tail = tail.select(F.lit("tail").alias("end"), F.row_number().over(tw).cast("int").alias("pos"), *order)
    return head.unionByName(tail)
