"""Whole rows carried through an operator beside its own columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, name: str = "_row") -> Column:
    """All columns of ``df`` as one struct, out of the way of the names an operator uses."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)


def unpacked(columns: Sequence[str], added: Sequence[str], name: str = "_row") -> list[Column]:
    """The columns of a packed row; one named like an ``added`` column is kept with ``_input`` after its name."""
    taken = {c.lower() for c in [*columns, *added]}
    out = []
    for c in columns:
        new = c
        if c.lower() in {a.lower() for a in added}:
            while new.lower() in taken:
                new += "_input"
            taken.add(new.lower())
        out.append(F.col(name)[c].alias(new))
    return out
