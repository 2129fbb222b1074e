"""Token-id files with keyed access.

A store is a folder of shards in ascending document order. Each shard is a
file of raw token ids (unsigned 16-bit integers where the vocabulary fits,
else 32-bit), an index, and a file of its keys for reading in order. The index maps every document key to its place
through a minimal perfect hash: one slot per key, no empty slots, and a
stored fingerprint that tells keys of the shard from others. Finding a
document takes the same few steps however many there are.

A task writes its shard under a new name and reports it; only shards named in
the store's list count. A task that is run again after a lost executor leaves
at most an unused file behind.
"""

from __future__ import annotations

import bisect
import io
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ductile.llm.pieces import PieceMemo, gather, per_text, stretches
from ductile.session import ensure_importable

# A capital and a mark can have a combined form in lower case only, so their order of steps matters.
MARKED_CAPITAL = r"[\p{Lu}\p{Lt}]\p{M}"
# Characters that composition may change; all others stay as they are.
COMPOSED = r"[^\x00-\x{2ff}\x{2002}-\x{20cf}]"
# Bits per key of a level of the perfect hash; more bits, fewer levels.
BITS_PER_KEY = 2
# Documents and token ids that are read together at most; a longer document is read alone.
READ_DOCS, READ_IDS = 512, 1 << 22
# Shards that a reader keeps open.
OPEN_SHARDS = 64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of every key."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps ``n`` distinct integer keys to ``0 .. n - 1`` without storing them.

    Keys alone in their bit of a level are done; the others go to the next,
    smaller level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray) -> None:
        self.bits, self.sizes = bits, sizes
        self.starts = np.cumsum(sizes) - sizes
        counts = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        bits, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = -(-BITS_PER_KEY * len(keys) // 64) * 64
            slots = (_mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[slots]]
        return cls(np.concatenate(bits), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key; -1 for keys that reach no bit. A foreign key may get any slot."""
        out = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes, strict=True)):
            at = start + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = (self.before[at // 64] + np.bitwise_count(lower))[hit]
            open_ = open_[~hit]
        return out


class LibraryTokenizer:
    """Batches of texts through a ``tokenizers`` file whose words end at white space.

    Lower-casing, and setting commas and full stops apart from the word before
    them, change no token of such a tokenizer and let more words repeat. Texts
    for which this does not hold go through the library whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = PieceMemo(lambda words: [self._whole(w).tobytes() for w in words])
        # Marks of texts that go through the library whole: special tokens, and letters whose lower case is longer.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + ["İ"]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    @staticmethod
    def _cut(text: str, position: int) -> int:
        found = text.find(" ", position)
        return found if found >= 0 else len(text)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, token ids) of every text in order; a very long text comes in several parts."""
        for rows, part in stretches(texts, self._cut):
            whole = pc.match_substring_regex(part, MARKED_CAPITAL)
            for mark in self.marks:
                whole = pc.or_(whole, pc.match_substring(part, mark))
            # The library composes characters first, which takes some letters apart.
            composed = pc.if_else(whole, "", part)
            changing = pc.match_substring_regex(composed, COMPOSED)
            if pc.any(changing).as_py():
                composed = pc.if_else(changing, pc.utf8_normalize(pc.if_else(changing, composed, ""), "NFC"), composed)
            plain = pc.replace_substring_regex(pc.utf8_lower(composed), r"(\p{L})([.,])", r"\1 \2")
            split = pc.ascii_split_whitespace(plain)
            words = split.flatten().dictionary_encode()
            ids, counts = gather(words.indices.to_numpy().astype(np.int64), self.memo.ids(words.dictionary.to_pylist()))
            by_text = per_text(split.offsets.to_numpy(), ids, counts)
            for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
                by_text[i] = self._whole(part[int(i)].as_py())
            yield from zip(rows, by_text, strict=True)


@lru_cache(maxsize=2)
def load(path: str) -> LibraryTokenizer:
    """The tokenizer of a file, kept by the worker process."""
    return LibraryTokenizer(path)


def write_store(df: DataFrame, tokenizer: str, folder: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text", shards: int | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the store; returns its list of shards.

    ``folder`` must be new and reachable from every executor; ``id_col``
    holds integers. Null texts are empty and get their end id. Documents
    without a key come first and can only be read in order. Repeated keys
    stay side by side. Other columns are left out. Ids are streamed to the
    file, so a task holds a few megabytes of text and one index entry per
    document of its shard.
    """
    spark = df.sparkSession
    ensure_importable(spark)
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    wide = Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 16 or end_id >= 1 << 16
    width = np.dtype("<u4" if wide else "<u2")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = uuid.uuid4().hex
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        keys, counts = [], []
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                total = np.ones(batch.num_rows, np.int64)
                row = 0
                for at, ids in load(tokenizer).encode(batch.column(1)):
                    if at != row:
                        out.write(np.array([end_id], width).tobytes())
                        row = at
                    out.write(ids.astype(width).tobytes())
                    total[at] += len(ids)
                if batch.num_rows:
                    out.write(np.array([end_id], width).tobytes())
                keys.append(batch.column(0))
                counts.append(total)
        column = pa.chunked_array(keys, pa.int64())
        if len(column):
            present = column.drop_null().to_numpy()
            with files.open_output_stream(f"{path}/{name}.keys") as out:
                out.write(present.tobytes())
            with files.open_output_stream(f"{path}/{name}.index") as out:
                out.write(_index(present, column.null_count, np.concatenate(counts), width))
            ends = present[[0, -1]] if len(present) else [None, None]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "name": [name],
                "n_docs": pa.array([len(column)], pa.int64()),
                "n_tokens": pa.array([int(sum(c.sum() for c in counts))], pa.int64()),
                "first_key": pa.array([ends[0]], pa.int64()), "last_key": pa.array([ends[1]], pa.int64()),
            })

    rows = df.select(F.col(id_col).cast("bigint").alias("key"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(n, "key").sortWithinPartitions("key")
    listed = "shard int, name string, n_docs bigint, n_tokens bigint, first_key bigint, last_key bigint"
    ordered.mapInArrow(write, listed).write.parquet(f"{folder}/shards")
    return shard_list(spark, folder)


def _index(keys: np.ndarray, missing: int, counts: np.ndarray, width: np.dtype) -> bytes:
    """A shard's index: document ends, and slots with a fingerprint and the first document of the key.

    ``keys`` are in order, after ``missing`` documents without one.
    """
    unique, first = np.unique(keys, return_index=True)
    hashed = PerfectHash.build(unique)
    slots = hashed.slots(unique)
    prints, places = np.zeros(len(unique), np.uint32), np.zeros(len(unique), np.int64)
    prints[slots], places[slots] = _fingerprint(unique), first + missing
    out = io.BytesIO()
    np.savez(out, missing=missing, ends=np.cumsum(counts), width=width.itemsize,
             bits=hashed.bits, sizes=hashed.sizes, prints=prints, places=places)
    return out.getvalue()


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard opened for reading."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{path}/{name}.index") as file:
            index = dict(np.load(io.BytesIO(file.read())))
        self.missing, self.ends = int(index["missing"]), np.concatenate([[0], index["ends"]])
        self.width = np.dtype(f"<u{index['width']}")
        self.hash = PerfectHash(index["bits"], index["sizes"])
        self.prints, self.places = index["prints"], index["places"]
        self.payload = files.open_input_file(f"{path}/{name}.ids")
        self._keys = (files, f"{path}/{name}.keys")

    def keys(self) -> np.ndarray:
        """Keys of all documents that have one, in order."""
        files, path = self._keys
        with files.open_input_file(path) as file:
            return np.frombuffer(file.read(), np.int64)

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Position in the shard of the first document of each key; -1 for keys that are not in it."""
        slots = self.hash.slots(keys)
        if not len(self.places):
            return slots
        return np.where((slots >= 0) & (self.prints[slots] == _fingerprint(keys)), self.places[slots], -1)

    def read(self, place: int, stop: int | None = None) -> np.ndarray:
        """Token ids of the document at a position, or of all up to before ``stop``, with their end ids."""
        start, end = int(self.ends[place]), int(self.ends[place + 1 if stop is None else stop])
        size = self.width.itemsize
        return np.frombuffer(self.payload.read_at((end - start) * size, start * size), self.width).astype("<u4")

    def stretches(self) -> Iterator[tuple[int, int]]:
        """Positions of neighbouring documents to read together, as (first, stop)."""
        first, n = 0, len(self.ends) - 1
        while first < n:
            fits = int(np.searchsorted(self.ends, self.ends[first] + READ_IDS, side="right")) - 1
            stop = min(max(fits, first + 1), first + READ_DOCS, n)
            yield first, stop
            first = stop


def shard_list(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a store in order: ``shard``, ``name``, ``n_docs``, ``n_tokens``, ``start`` (ids before it)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/shards").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_store(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of a store: the key, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Each document is found
    through its shard's index, and neighbours are read together. One task
    reads one shard at a time.
    """
    ensure_importable(spark)
    shards = shard_list(spark, folder)
    n = max(1, spark.read.parquet(f"{folder}/shards").count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["name"])
                present = shard.keys()
                places = shard.place(present) + np.arange(len(present)) - np.searchsorted(present, present)
                if (places != np.arange(len(present)) + shard.missing).any():
                    raise ValueError(f"the index of shard {row['name']} does not fit its keys")
                keys = pa.concat_arrays([pa.nulls(shard.missing, pa.int64()), pa.array(present, pa.int64())])
                for first, stop in shard.stretches():
                    ends = shard.ends[first:stop + 1]
                    offsets = ((ends - ends[0]) * 4).astype(np.int32)
                    ids = pa.Array.from_buffers(
                        pa.binary(), stop - first, [None, pa.py_buffer(offsets), pa.py_buffer(shard.read(first, stop))])
                    yield pa.RecordBatch.from_arrays(
                        [keys[first:stop], pa.array(ends[:-1] + row["start"]), ids], names=[id_col, "start", "ids"])

    spread = shards.repartitionByRange(n, "shard")
    return spread.select("name", "start").mapInArrow(read, f"`{id_col}` bigint, start bigint, ids binary")


class Reader:
    """Token ids of single documents by key, without Spark.

    ``shards`` are the rows of the store's list. A key leads to the one shard
    whose keys enclose it; shards stay open, so a further look-up there costs a
    few steps in the index and one read.
    """

    def __init__(self, folder: str, shards: Iterable[Row]) -> None:
        ordered = sorted((s["first_key"], s["last_key"], s["name"]) for s in shards if s["first_key"] is not None)
        self.firsts = [first for first, _, _ in ordered]
        self.shards = ordered
        self.open = lru_cache(maxsize=OPEN_SHARDS)(lambda name: Shard(folder, name))

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the first document with a key, its end id included; none if the store lacks the key."""
        at = bisect.bisect_right(self.firsts, key) - 1
        if at < 0 or key > self.shards[at][1]:
            return None
        shard = self.open(self.shards[at][2])
        place = int(shard.place(np.array([key], np.int64))[0])
        return shard.read(place) if place >= 0 else None
