"""Line up the tokens of two tokenizers over the same documents.

Both tokenizers encode every whole text. Places where a token ends in both,
just before tokens that begin with a space, are anchors: they cut a document
into windows of a word or a few. Natural text repeats its windows, so each
distinct window, known by its token ids, is aligned once and reused.

How often two tokens are linked in the whole corpus needs all documents. They
are therefore kept in blocks: the documents of a few megabytes of text, their
distinct windows, and the distinct token pairs of those. Only the pairs, far
fewer than the tokens, are counted across the corpus; then each block gets the
counts of its own pairs back.

A block is stored as one row per document, since writing and reading a table
holds many rows in memory at once: whole blocks as rows would fill an executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.llm.vocabularies import Vocabulary, load
from ductile.session import ensure_importable, new_output_dir

# Characters of text per block; every document counts for at least this many.
BLOCK_CHARS = 4_000_000
LEAST_CHARS = 64
# Marks the ids of the second tokenizer where ids of both stand together.
SECOND = np.uint32(1 << 31)

# One row per document. The first of each block also has what the block's documents share: the links of its
# distinct windows, and its token pairs.
_DOC = ("block bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, windows binary, "
        "links binary, link_counts binary, pairs array<struct<a:int,b:int,n:bigint>>")


def _marks(ends: np.ndarray, size: int) -> np.ndarray:
    at = np.zeros(size + 1, bool)
    at[ends] = True
    return at


def _joined(texts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """The texts up to each end, joined."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends), pa.int64()), texts)
    return pc.binary_join(lists, pa.scalar(separator, pa.large_string()))


class Windows:
    """The distinct windows of some documents, aligned, and the windows of every document.

    ``a`` and ``b`` hold the ids of both tokenizers, all documents end to end, ``last_a`` marks the last
    token of each document. Both must stand for the same bytes, document by document.

    ``order`` lists the window numbers of the documents, ``per_doc`` how many each has. ``text`` shows
    every distinct window as ``a1,a2|b1;a3|b2``. Its links are token pairs whose bytes overlap:
    ``link_a``, ``link_b``, and ``n_links`` per window.
    """

    def __init__(self, va: Vocabulary, vb: Vocabulary, a: np.ndarray, b: np.ndarray, last_a: np.ndarray) -> None:
        ends_a, ends_b = np.cumsum(va.size[a]), np.cumsum(vb.size[b])
        total = int(ends_a[-1]) if len(a) else 0
        shared_a = np.flatnonzero(_marks(ends_b, total)[ends_a])
        shared_b = np.flatnonzero(_marks(ends_a, total)[ends_b])
        self.shared = shared_a
        next_a, next_b = np.append(va.spaced[a][1:], True), np.append(vb.spaced[b][1:], True)
        anchor = (next_a[shared_a] & next_b[shared_b]) | last_a[shared_a]
        to_a, to_b = shared_a[anchor] + 1, shared_b[anchor] + 1
        self.per_doc = np.diff(np.append(0, np.flatnonzero(last_a[to_a - 1]) + 1)) if len(a) else np.zeros(0, np.int64)
        # The ids of each window side by side, first those of a, then those of b.
        both = np.empty(len(a) + len(b), "<u4")
        both[np.arange(len(a)) + np.repeat(np.append(0, to_b)[:-1], np.diff(to_a, prepend=0))] = a
        both[np.arange(len(b)) + np.repeat(to_a, np.diff(to_b, prepend=0))] = b | SECOND
        cuts = np.append(0, (to_a + to_b) * 4)
        known = pa.Array.from_buffers(pa.large_binary(), len(to_a), [None, pa.py_buffer(cuts), pa.py_buffer(both)]
                                      ).dictionary_encode()
        self.order = known.indices.to_numpy()
        self._align(va, vb, known.dictionary)

    def _align(self, va: Vocabulary, vb: Vocabulary, distinct: pa.Array) -> None:
        """Groups and links of every distinct window, all at once."""
        ids = np.frombuffer(b"".join(distinct.to_pylist()), "<u4")
        second = ids >= SECOND
        a, b = ids[~second], ids[second] - SECOND
        upto = np.cumsum(pc.binary_length(distinct).to_numpy()) // 4
        window_a = np.append(0, np.cumsum(~second))[upto]
        ends_a, ends_b = np.cumsum(va.size[a]), np.cumsum(vb.size[b])
        total = int(ends_a[-1]) if len(a) else 0
        at_a, at_b = _marks(ends_a, total), _marks(ends_b, total)
        group_a, group_b = np.flatnonzero(at_b[ends_a]) + 1, np.flatnonzero(at_a[ends_b]) + 1
        sides = [_joined(pc.cast(pa.array(x), pa.large_string()), ends, ",") for ends, x in ((group_a, a), (group_b, b))]
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        self.text = _joined(groups, np.searchsorted(group_a, window_a, "right"), ";")
        # Between two neighbouring token ends lie the bytes that one pair of tokens shares.
        ends = np.flatnonzero(at_a | at_b)
        self.link_a = a[(np.cumsum(at_a) - at_a)[ends]]
        self.link_b = b[(np.cumsum(at_b) - at_b)[ends]]
        self.n_links = np.diff(np.searchsorted(ends, ends_a[window_a - 1], "right"), prepend=0)


def _block(number: int, ids: list[int | None], texts: list[str], va: Vocabulary, vb: Vocabulary) -> pa.RecordBatch:
    """The rows of one block: documents with their counts and windows, and the token pairs of the windows."""
    tokens = []
    for text in texts:
        plain = (" " + text).encode()
        pair = (va.encode(text), vb.encode(text)) if text else (np.zeros(0, np.uint32),) * 2
        same = text and all(v.joined(x) == plain for v, x in zip((va, vb), pair, strict=True))
        tokens.append(pair if same else (pair[0][:0], pair[1][:0]))
    n_a, n_b = (np.array([len(t[k]) for t in tokens], np.int64) for k in (0, 1))
    a, b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
    last = np.zeros(len(a), bool)
    last[np.cumsum(n_a)[n_a > 0] - 1] = True
    windows = Windows(va, vb, a, b, last)
    n_windows, n_groups = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    n_windows[n_a > 0] = windows.per_doc
    n_groups[n_a > 0] = np.diff(np.searchsorted(windows.shared, np.flatnonzero(last), "right"), prepend=0)
    shown = _joined(windows.text.take(pa.array(windows.order)), np.cumsum(n_windows), ";").cast(pa.large_binary())
    hashes = [hashlib.sha256(s.as_buffer()).hexdigest() if n else "" for s, n in zip(shown, n_a, strict=True)]
    pairs, link = np.unique(windows.link_a.astype(np.int64) << 32 | windows.link_b, return_inverse=True)
    uses = np.bincount(windows.order, minlength=len(windows.n_links))
    counts = np.bincount(link, np.repeat(uses, windows.n_links), len(pairs)).astype(np.int64)
    found = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                                        pa.array(counts)], ["a", "b", "n"])
    cuts = np.append(0, np.cumsum(n_windows) * 4).astype(np.int32)
    of_docs = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(windows.order.astype("<i4"))])
    shared = [pa.array([x.astype("<i4").tobytes()], pa.binary()) for x in (link, windows.n_links)]
    shared.append(pa.ListArray.from_arrays([0, len(found)], found))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(texts), number)), pa.array(ids, pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)),
         pa.array(hashes, pa.string()), of_docs, *(pa.concat_arrays([x, pa.nulls(len(texts) - 1, x.type)]) for x in shared)],
        [c.split()[0] for c in _DOC.split(", ")])


def aligned_blocks(df: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and align every whole text, and store the blocks; returns the stored table, a row per document.

    ``first`` and ``second`` are the paths of two vocabulary files. ``pairs``, in the first row of a block, are its
    distinct linked token pairs with their number of links.
    """
    spark = df.sparkSession
    ensure_importable(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        va, vb = load(first), load(second)
        ids: list[int | None] = []
        texts: list[str] = []
        size, number = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, value in zip(*batch.columns, strict=True):
                ids.append(key.as_py())
                texts.append(value.as_py() or "")
                size += max(len(texts[-1]), LEAST_CHARS)
                if size >= BLOCK_CHARS:
                    yield _block(number, ids, texts, va, vb)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield _block(number, ids, texts, va, vb)

    path = new_output_dir(spark, "token-alignment")
    df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")
              ).mapInArrow(run, _DOC).write.parquet(path)
    return spark.read.schema(_DOC).parquet(path)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often each token pair is linked in all documents: ``a, b, count``, and whether no other ``a`` of
    that ``b`` has more (``best``). The best pairs translate one vocabulary into the other."""
    pairs = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_scores(df: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its token pairs are.

    ``first`` is a byte-level BPE file, ``second`` a sentencepiece model (either may be of the other
    kind); texts are encoded with a space in front. Returns ``id_col``; ``n_a`` and ``n_b``, the tokens of both;
    ``n_groups``, the stretches between shared token ends; ``groups_sha256``, the digest of their ids
    (``a1,a2|b1;a3|b2``); ``n_links``, the token pairs that overlap; ``n_best``, those whose pair is
    the most frequent one of its second token in all documents; ``count_sum``, the sum of the links'
    frequencies.

    One row per row of ``df``. Null and empty texts, and texts that a tokenizer changes, have zeros and an
    empty digest. Repeated rows count each time; other columns are left out.
    """
    blocks = aligned_blocks(df, first, second, id_col, text_col)
    counted = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair")).select(
        "of", "place", F.col("pair.a").alias("a"), F.col("pair.b").alias("b")).join(pair_counts(blocks), ["a", "b"]).select(
        "of", "place", "count", "best")

    def score(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        windows = docs.column("windows")
        order = np.frombuffer(b"".join(windows.to_pylist()), "<i4")
        upto = np.cumsum(pc.binary_length(windows).to_numpy() // 4)
        links, n_links = (np.frombuffer(docs.column(c).drop_null()[0].as_buffer(), "<i4") for c in ("links", "link_counts"))
        place = pairs.column("place").to_numpy()
        for source, name in (("best", "n_best"), ("count", "count_sum")):
            value = np.zeros(len(place), np.int64)
            value[place] = pairs.column(source).to_numpy()
            # Sums per window, then per document, as differences of running sums.
            per_window = np.diff(np.append(0, np.cumsum(value[links]))[np.append(0, np.cumsum(n_links))])
            per_doc = np.diff(np.append(0, np.cumsum(per_window[order]))[np.append(0, upto)])
            docs = docs.append_column(name, pa.array(per_doc))
        return docs.select(["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    schema = ("id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
              "groups_sha256 string")
    return blocks.drop("pairs").groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(score, schema).withColumnRenamed("id", id_col)
