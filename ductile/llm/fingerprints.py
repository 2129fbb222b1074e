"""Document fingerprints that stay comparable between texts of very different size.

A fingerprint holds every shingle hash below a fixed share of the hash range.
The same hashes are kept whatever the text, so fingerprints can be united, and
a paragraph can be found in a book: the share of its hashes that the book's
fingerprint has estimates how much of it the book contains. A text with no
hash that low keeps its smallest one, so that short texts can be told apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ductile.llm.shingles import shingles
from ductile.session import ensure_importable

# One in KEEP_ONE_IN of the 48-bit shingle hashes is kept.
KEEP_ONE_IN = 8
HASH_BITS = 48
LIMIT = (1 << HASH_BITS) // KEEP_ONE_IN
# Texts fingerprinted at once.
ROWS_AT_ONCE = 500


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sorted, distinct kept hashes of every text; wordless and null texts have none."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for rows, hashes, offsets in shingles(texts):
        hashes = hashes >> np.uint64(64 - HASH_BITS)
        low = np.flatnonzero(hashes < LIMIT)
        ends = np.searchsorted(low, offsets)
        for i, row in enumerate(rows):
            kept = hashes[low[ends[i]:ends[i + 1]]]
            if not len(kept) and offsets[i + 1] > offsets[i]:
                kept = hashes[offsets[i]:offsets[i + 1]].min(keepdims=True)
            found[row].append(kept)
    return [unite(parts) for parts in found]


def unite(parts: list[np.ndarray]) -> np.ndarray:
    """The fingerprint of several texts together, from their fingerprints."""
    if not parts:
        return np.zeros(0, np.uint64)
    every = np.unique(np.concatenate(parts))
    low = np.searchsorted(every, LIMIT)
    return every[:max(low, 1)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of two texts that both have; 1 for two wordless texts."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def with_fingerprint(df: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """All columns of ``df`` and the fingerprint of its whole texts, an ascending ``array<bigint>``.

    A null or wordless text has an empty one. ``out`` must be a new name.
    """
    if out in df.columns:
        raise ValueError(f"column {out} exists already")
    ensure_importable(df.sparkSession)

    @F.pandas_udf("array<bigint>")
    def fingerprint(texts):
        return type(texts)([s.astype(np.int64) for s in sketches(pa.array(texts, pa.large_string(), from_pandas=True))],
                           index=texts.index, dtype=object)

    return df.withColumn(out, fingerprint(F.col(f"`{text_col}`").cast("string")))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of one text's shingles that another, usually longer text has; null if it has none."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def groups_contained(parts: DataFrame, whole: DataFrame, group: str, fingerprint: str = "fingerprint") -> DataFrame:
    """Estimated share of each group's text that a corpus has, from the fingerprints of both: ``group, containment``.

    The fingerprints of a group, and those of the corpus, are united as rows of hashes, so neither's size
    matters. Groups without a hash have no row; a null group is one group.
    """
    def hashes(df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(*columns, F.explode(f"`{fingerprint}`").alias("hash")).where(F.col("hash") < LIMIT).distinct()

    known = hashes(whole).withColumn("known", F.lit(1))
    return hashes(parts, F.col(f"`{group}`").alias("group")).join(known, "hash", "left").groupBy("group").agg(
        (F.count("known") / F.count(F.lit(1))).alias("containment"))


def compare_texts(df: DataFrame, text_col: str, others: Sequence[str]) -> DataFrame:
    """The fingerprint of a text column and of other text columns, and how like the first each other one is.

    Every text column is replaced by its fingerprint; ``near_<other>`` is the estimated share of
    shingles that ``text_col`` and that column have in common. All other columns of ``df`` stay. Null texts are empty. A
    task works on a few megabytes of text at a time.
    """
    ensure_importable(df.sparkSession)
    texts = [text_col, *others]
    near = [f"near_{c}" for c in others]
    if taken := {*near} & {*df.columns}:
        raise ValueError(f"columns exist already: {sorted(taken)}")
    kept = [c for c in df.columns if c not in texts]
    row = F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(True)])
    packed = df.select(row.alias("row"), *[F.col(f"`{c}`").cast("string").alias(f"t{i}") for i, c in enumerate(texts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [sketches(part.column(i + 1)) for i in range(len(texts))]
                likenesses = [pa.array([likeness(a, b) for a, b in zip(found[0], other, strict=True)], pa.float64())
                              for other in found[1:]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(f, pa.list_(pa.int64())) for f in found], *likenesses],
                    names=["row", *[f"t{i}" for i in range(len(texts))], *[f"n{i}" for i in range(len(near))]])

    schema = ", ".join([f"row {packed.schema['row'].dataType.simpleString()}", *[f"t{i} array<bigint>" for i in range(len(texts))],
                        *[f"n{i} double" for i in range(len(near))]])
    found = packed.mapInArrow(run, schema)
    return found.select(*[F.col("row")[c].alias(c) for c in kept], *[F.col(f"t{i}").alias(c) for i, c in enumerate(texts)],
                        *[F.col(f"n{i}").alias(c) for i, c in enumerate(near)])
