"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` matching columns by position."""
    return reduce(DataFrame.union, dfs)


def append_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Append by column name; duplicates stay, missing columns become null."""
    return old.unionByName(new, allowMissingColumns=True)


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()
