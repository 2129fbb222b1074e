"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

Documents whose shingle sets have a Jaccard similarity of at least 0.8 are
linked. Equal texts are one text first. Texts that share a band of MinHash
values meet in a candidate group (at similarity 0.8 a pair is missed with
probability 5e-8). Inside a group, pairs are dropped as soon as the MinHash
values compared so far make the threshold improbable, and the rest are
checked on the shingle sets themselves.

Pairs never become rows. Each task returns, for every document, how many
links it found and one member of its class; large groups are split into
blocks that meet block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.llm.components import components
from ductile.llm.shingles import HASHES, minhashes, mix, shingles
from ductile.session import ensure_checkpoint_dir, ensure_importable

THRESHOLD = 0.8
# A pair is dropped when similarity THRESHOLD is less probable than this.
TOLERANCE = 1e-9
# MinHash values per band, and values compared between two decisions.
BAND = 4
STEP = 16
# Most texts of a group that one task compares with each other.
BLOCK = 1024


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed after each step for a pair to stay.

    With a uniform prior on the similarity, ``m`` matches among ``n`` values
    leave it a Beta(m + 1, n - m + 1) posterior; its mass above the
    threshold equals the chance of at most ``m`` successes in ``n + 1`` trials.
    """
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _bands(df: DataFrame) -> DataFrame:
    """(id, copy, bands) of every text; a band hash stands for its values and its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.full((batch.num_rows, HASHES), np.iinfo(np.uint32).max, np.uint32)
            for rows, hashes, offsets in shingles(batch.column(2)):
                values[rows] = np.minimum(values[rows], minhashes(hashes, offsets))
            bands = np.arange(HASHES // BAND, dtype=np.uint64) * np.ones((batch.num_rows, 1), np.uint64)
            for k in range(BAND):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND])
            flat = pa.array(bands.astype(np.int64).ravel())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (HASHES // BAND))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, flat)], names=["id", "copy", "bands"])

    return df.mapInArrow(run, "id bigint, copy string, bands array<bigint>")


def _links(texts: pa.Array, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of positions. ``side`` (0 or 1) tells blocks apart: with both there, only pairs across count."""
    n = len(texts)
    sets: list[list[np.ndarray]] = [[] for _ in range(n)]
    values = np.full((n, HASHES), np.iinfo(np.uint32).max, np.uint32)
    for rows, hashes, offsets in shingles(texts):
        values[rows] = np.minimum(values[rows], minhashes(hashes, offsets))
        for row, a, b in zip(rows, offsets[:-1], offsets[1:], strict=True):
            sets[row].append(hashes[a:b])
    unique = [np.unique(np.concatenate(s)) for s in sets]
    size = np.array([len(u) for u in unique])
    if side.any() and not side.all():
        left, right = (x.ravel() for x in np.meshgrid(np.flatnonzero(side == 0), np.flatnonzero(side), indexing="ij"))
    else:
        left, right = np.triu_indices(n, 1)
    small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
    stay = (small >= THRESHOLD * large) & (small > 0)
    left, right = left[stay], right[stay]
    matches = np.zeros(len(left), np.int64)
    for step, needed in enumerate(least_matches()):
        part = values[:, step * STEP:(step + 1) * STEP]
        matches += (part[left] == part[right]).sum(axis=1)
        stay = matches >= needed
        left, right, matches = left[stay], right[stay], matches[stay]
    common = _common(unique, left, right)
    linked = common >= THRESHOLD * (size[left] + size[right] - common)
    return left[linked], right[linked]


def _common(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact number of shingles that each pair shares, counted on bit rows of the shared shingles."""
    common = np.zeros(len(left), np.int64)
    if not len(left):
        return common
    used = np.unique(np.concatenate([left, right]))
    row = np.repeat(np.arange(len(used)), [len(sets[i]) for i in used])
    _, column, count = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    place = np.searchsorted(used, left), np.searchsorted(used, right)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        grid = np.zeros((len(used), width), bool)
        grid[row[a:b], column[a:b] - start] = True
        bits = np.packbits(grid, axis=1).view(np.uint64)
        for i in range(0, len(left), 16384):
            pair = slice(i, i + 16384)
            common[pair] += np.bitwise_count(bits[place[0][pair]] & bits[place[1][pair]]).sum(axis=1, dtype=np.int64)
    return common


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the groups in one block pair: a member of the class and a number of links for each text."""
    out = []
    for _, group in rows.groupby("root", sort=False):
        ids = group["id"].to_numpy()
        left, right = _links(pa.array(group["text"], pa.string()), (group["block"] == group["b"]).to_numpy()
                             & (group["a"] != group["b"]).to_numpy())
        label = ids.copy()
        while True:
            least = np.minimum(label[left], label[right])
            if not ((label[left] > least) | (label[right] > least)).any():
                break
            np.minimum.at(label, left, least)
            np.minimum.at(label, right, least)
        counts = np.bincount(np.concatenate([left, right]), minlength=len(ids))
        out.append(pd.DataFrame({"id": ids, "member": label, "n_links": counts}))
    return pd.concat(out)


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and links of every document.

    Returns the id column, ``class_id`` (the smallest id among all documents
    connected through links or equal texts), ``n_links`` (other texts with a
    shingle similarity of at least 0.8) and ``n_copies`` (documents with this
    very text, itself included).

    Words are separated by ASCII white space; a text of fewer than five words
    is one shingle. Wordless texts have no links. A null text is a class of
    its own. ``id_col`` holds integers; rows with a null id get a null class.
    Rows with the same id and text count as copies. Other columns are left out.
    """
    spark = df.sparkSession
    ensure_importable(spark)
    ensure_checkpoint_dir(spark)
    docs = df.select(F.col(id_col).cast("bigint").alias("id"), F.sha2(text_col, 256).alias("copy"),
                     F.col(text_col).alias("text"))
    known = docs.where("id is not null and copy is not null")
    # One row per text: equal texts have equal bands, so the least row is that of the smallest id.
    texts = (
        _bands(known).groupBy("copy")
        .agg(F.min(F.struct("id", "bands")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
        .select("copy", "first.id", "first.bands", "n_copies").checkpoint()
    )
    places = texts.select("id", F.explode("bands").alias("band"))
    meeting = places.groupBy("band").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(places.join(meeting, "band").select("id", "lead"), "id", "lead").checkpoint()

    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    packs = groups.count() // BLOCK + 1
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = (
        groups.join(sizes, "root").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        # Small groups share a task; each large one has a task for every pair of its blocks.
        .withColumn("pack", F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("root"), F.lit(packs))).otherwise(F.col("root")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(F.col("node").alias("id"), "root", "pack", "block", F.least("block", "other").alias("a"),
                F.greatest("block", "other").alias("b"))
    )
    first = known.join(texts.select("id", "copy"), ["id", "copy"], "left_semi").dropDuplicates(["id"])
    found = (
        placed.join(first.select("id", "text"), "id").groupBy("pack", "a", "b")
        .applyInPandas(_compare, "id bigint, member bigint, n_links bigint").checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = components(found.select("id", "member"), "id", "member")
    per_text = (
        texts.select("copy", "id", "n_copies").join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("copy", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                "n_copies")
    )
    return docs.select("id", "copy").join(per_text, "copy", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def one_per_class(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` without near duplicates: of each class, the document with the smallest id stays.

    Rows with a null id stay. Repeated rows of a kept document are one row.
    """
    kept = near_duplicates(df, id_col, text_col).where(F.col(id_col) == F.col("class_id")).select(id_col).distinct()
    return df.join(kept, id_col, "left_semi").dropDuplicates([id_col]).union(df.where(F.col(id_col).isNull()))
