"""Caller-supplied map and reduce code, run as Spark stages.

The mapper turns a pandas batch of input rows into ``(key, value)`` rows
(zero or more per record). The reducer sees every key once, with all its
values, and may be any function of them, a mean or a median too.

Values of a key reach the reducer as an iterator over sorted input, so a
task holds one batch of rows however many keys or values it owns. Where
partial results can be merged (sums, smallest values, counts), a combiner
does so inside each map task, which passes its pairs on whenever too many
different keys have gathered; a hot key then reaches its reduce task as a few
values per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.session import ensure_importable

Mapper = Callable[[pd.DataFrame], pd.DataFrame]
Reducer = Callable[[object, Iterator], object] | str

# Pairs that a map task gathers before it merges them.
HELD_PAIRS = 400_000


def combine_pairs(pairs: pd.DataFrame, how: str) -> pd.DataFrame:
    """One ``(key, value)`` row per key of ``pairs``, values merged by a pandas aggregation."""
    merged = pairs.groupby("key", sort=False, dropna=False)["value"].agg(how)
    return pd.DataFrame({"key": merged.index, "value": merged.to_numpy()})


def _combined(mapped: Iterator[pd.DataFrame], how: str) -> Iterator[pd.DataFrame]:
    """Merge mapped pairs in any order, never holding many more than ``HELD_PAIRS``."""
    held: list[pd.DataFrame] = []
    rows = 0
    for pairs in mapped:
        held.append(combine_pairs(pairs, how))
        rows += len(held[-1])
        if rows >= HELD_PAIRS:
            held = [combine_pairs(pd.concat(held, ignore_index=True), how)]
            rows = len(held[0])
            if rows > HELD_PAIRS // 2:
                yield held.pop()
                rows = 0
    if held:
        yield combine_pairs(pd.concat(held, ignore_index=True), how)


def _merged_runs(batches: Iterator[pd.DataFrame], how: str) -> Iterator[pd.DataFrame]:
    """Merge sorted pairs batch by batch; a batch's last key waits for the next batch."""
    last: pd.DataFrame | None = None
    for batch in batches:
        if len(batch):
            merged = combine_pairs(batch if last is None else pd.concat([last, batch], ignore_index=True), how)
            yield merged.iloc[:-1]
            last = merged.iloc[-1:]
    if last is not None:
        yield last


def _reduced_runs(batches: Iterator[pd.DataFrame], reducer: Callable, rows_out: int = 10_000) -> Iterator[pd.DataFrame]:
    """Call the reducer for every run of equal keys in sorted pairs."""
    pairs = ((None if pd.isna(k) else k, v) for batch in batches for k, v in zip(batch["key"], batch["value"], strict=True))
    out = []
    for key, run in groupby(pairs, key=lambda pair: pair[0]):
        out.append((key, reducer(key, (value for _, value in run))))
        if len(out) == rows_out:
            yield pd.DataFrame(out, columns=["key", "value"])
            out = []
    if out:
        yield pd.DataFrame(out, columns=["key", "value"])


def map_reduce(
    df: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    key_type: str = "string",
    value_type: str = "double",
    combiner: str | None = None,
    result_type: str | None = None,
    chunk_rows: int = 200,
) -> DataFrame:
    """Run ``mapper`` over ``df`` and ``reducer`` over all values of each key.

    Returns ``(key, value)``, one row per key; a null key is a key. The
    reducer is called as ``reducer(key, values)`` with an iterator, in no
    particular order of values, or is the name of a pandas aggregation that
    merges its own results (``"sum"``, ``"min"``, ``"max"``), which also
    combines. ``combiner`` names such an aggregation to run on the mapped
    pairs before a reducer function. ``result_type`` is the reducer's type
    where it differs from the values'.

    Select only the columns the mapper needs before calling, so the scan
    stays pruned. The mapper sees at most ``chunk_rows`` records at a time.
    """
    ensure_importable(df.sparkSession)
    merge = reducer if isinstance(reducer, str) else combiner

    def map_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapped = (mapper(batch.iloc[i:i + chunk_rows])[["key", "value"]] for batch in batches for i in range(0, len(batch), chunk_rows))
        yield from _combined(mapped, merge) if merge else mapped

    def reduce_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _merged_runs(batches, reducer) if isinstance(reducer, str) else _reduced_runs(batches, reducer)

    mapped = df.mapInPandas(map_side, f"key {key_type}, value {value_type}")
    return mapped.repartition(F.col("key")).sortWithinPartitions("key").mapInPandas(
        reduce_side, f"key {key_type}, value {result_type or value_type}")
