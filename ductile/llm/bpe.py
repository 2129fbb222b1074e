"""Byte-level BPE as a streaming transducer, with an incremental decoder.

The encoder reads a word's bytes in order and emits a token as soon as no
later byte can change it. How far later bytes reach is a property of the
merge list, worked out once when the tokenizer is loaded
(:func:`sufficient_lookahead`), so the buffer holds a fixed number of bytes
however long the word is. The decoder turns token bytes back into text
with a UTF-8 state machine that keeps at most one unfinished character.

Ids equal those of the ``tokenizers`` library for a byte-level BPE file
without added special tokens around the text; a special token's own string
inside a text becomes that token, as there.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.llm.pieces import PieceMemo, gather, per_text, stretches
from ductile.session import ensure_importable

# Word pattern of byte-level BPE tokenizers.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A single space between two other characters always starts a new word.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Texts where a space touches other white space or an end need WORD_START; the rest split at every space.
UNEVEN_SPACES = r"^ | $| [\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}] "

# Words up to this many bytes are merged many at a time.
SHORT_WORD = 64
NO_MERGE = 1 << 40
# Tokens decoded at once.
STRETCH_TOKENS = 1_000_000
# Rows per result batch.
ROWS_OUT = 500


def byte_symbols() -> dict[str, int]:
    """The printable stand-in character of every byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], size: dict[int, int]) -> int:
    """Bytes after a position that can still change the tokens before it.

    ``merges`` lists (left, right, merged) in order of priority; ``size`` is
    each symbol's length in bytes. A merge is prevented from the right only
    if an earlier merge takes the end of its right part away, which in turn
    may be prevented by a still earlier one. Priorities fall along such a
    chain, so one pass over the merge list finds the longest.
    """
    ending: dict[int, int] = {}  # symbol -> the symbol at its right end
    reach: dict[int, int] = {}  # symbol -> bytes to the right that decide whether it is taken
    for left, right, merged in merges:
        end, further = right, 0
        while end is not None:
            further = max(further, reach.get(end, 0))
            end = ending.get(end)
        reach[left] = max(reach.get(left, 0), size[right] + further)
        ending.setdefault(merged, right)
    # A token may also be taken away through any symbol at its right end; those are all in reach.
    return max(reach.values(), default=0)


class Transducer:
    """Merges byte symbols into tokens, emitting each token once it is stable."""

    def __init__(self, merges: list[tuple[int, int, int]], size: dict[int, int]) -> None:
        self.rank = {(a, b): (i, c) for i, (a, b, c) in reversed(list(enumerate(merges)))}
        self.size = size
        self.lookahead = sufficient_lookahead(merges, size)
        self.window = max(SHORT_WORD, 4 * self.lookahead) + 1
        self.table = _PairTable(self.rank)

    def merge(self, symbols: list[int]) -> list[int]:
        """Tokens of a complete stretch: always the earliest merge of the list, leftmost first."""
        rank, symbols, n = self.rank, list(symbols), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*found, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                 if (found := rank.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j >= n or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] < n and (found := rank.get((symbols[at], symbols[after[at]]))):
                    heapq.heappush(queue, (*found, at, symbols[at], symbols[after[at]]))
        return [s for s in symbols if s >= 0]

    def run(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a stream of byte symbols, holding at most ``window`` bytes."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) >= self.window:
                stable = 0
                for token in self.merge(held):
                    if stable + self.size[token] > len(held) - self.lookahead:
                        break
                    stable += self.size[token]
                    yield token
                held = held[stable:]
        yield from self.merge(held)

    def merge_short(self, words: list[list[int]]) -> list[list[int]]:
        """Tokens of many complete short words at once, one merge of every word per step."""
        out: list[list[int]] = [[]] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for start in range(0, len(order), 8192):
            part = order[start:start + 8192]
            width = max(len(words[part[-1]]), 1)
            grid = np.full((len(part), width + 1), -1, np.int64)
            lengths = np.array([len(words[i]) for i in part])
            grid[np.arange(width + 1) < lengths[:, None]] = np.concatenate([words[i] for i in part]).astype(np.int64)
            live, columns = np.arange(len(part)), np.arange(width)
            while len(live):
                now = grid[live]
                ranks, merged = self.table.find(now[:, :-1], now[:, 1:])
                best = ranks.argmin(axis=1)[:, None]
                some = np.take_along_axis(ranks, best, 1)[:, 0] < NO_MERGE
                live, now, best, merged = live[some], now[some], best[some], merged[some]
                joined = np.take_along_axis(merged, best, 1)
                shifted = np.take_along_axis(now, columns + (columns > best), 1)
                np.put_along_axis(shifted, best, joined, 1)
                grid[live, :-1] = shifted
            tokens = grid.tolist()
            for i, row, left in zip(part, tokens, (grid >= 0).sum(axis=1).tolist(), strict=True):
                out[i] = row[:left]
        return out


class _PairTable:
    """The merge list as arrays, looked up for whole grids of symbol pairs."""

    def __init__(self, rank: dict[tuple[int, int], tuple[int, int]]) -> None:
        keys = np.array([a << 32 | b for a, b in rank], np.int64)
        found = np.array(list(rank.values()), np.int64).reshape(-1, 2)
        self.bits = max(4, len(keys).bit_length() + 2)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full((1 << self.bits, 2), NO_MERGE, np.int64)
        slots = self._slot(keys)
        self.probes = 1
        while len(keys):  # keys whose slot is taken move on to the next one
            free = self.keys[slots] < 0
            first = np.zeros(len(keys), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            placed = free & first
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], found[placed]
            keys, found, slots = keys[~placed], found[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)
            self.probes += bool(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged symbol) of every pair; ``NO_MERGE`` where the list has none."""
        keys = left << 32 | right
        slots = self._slot(keys)
        ranks = np.full(keys.shape, NO_MERGE)
        merged = np.full(keys.shape, NO_MERGE)
        wanted = np.nonzero(right >= 0)
        key, slot = keys[wanted], slots[wanted]
        value = np.full((len(key), 2), NO_MERGE)
        open_ = np.arange(len(key))
        for _ in range(self.probes):
            at = slot[open_]
            held = self.keys[at]
            hit = held == key[open_]
            value[open_[hit]] = self.values[at[hit]]
            more = ~hit & (held >= 0)
            open_ = open_[more]
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            if not len(open_):
                break
        ranks[wanted], merged[wanted] = value[:, 0], value[:, 1]
        return ranks, merged


class ByteBPE:
    """A byte-level BPE tokenizer read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, byte_of = spec["model"]["vocab"], byte_symbols()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, number in vocab.items():
            if token not in special:
                self.bytes_of[number] = bytes(byte_of[c] for c in token)
        for token, number in special.items():
            self.bytes_of[number] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.symbol = [0] * 256
        for shown, byte in byte_of.items():
            self.symbol[byte] = vocab[shown]
        self.transducer = Transducer(merges, {i: len(b) for i, b in enumerate(self.bytes_of)})
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.memo = PieceMemo(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words: dict[str, list[int]] = {}
        split = [[p] if p in self.special else WORD.findall(p) for p in pieces]
        for word in {w for parts in split for w in parts}:
            if word in self.special:
                words[word] = [self.special[word]]
            else:
                words[word] = [self.symbol[b] for b in word.encode()]
        plain = [w for w in words if w not in self.special]
        short = [w for w in plain if len(words[w]) <= SHORT_WORD]
        for word in plain:
            if len(words[word]) > SHORT_WORD:
                words[word] = list(self.transducer.run(words[word]))
        words.update(zip(short, self.transducer.merge_short([words[w] for w in short]), strict=True))
        return [array("I", [i for w in parts for i in words[w]]).tobytes() for parts in split]

    def _cut(self, text: str, position: int) -> int:
        found = WORD_START.search(text, position)
        while found and self.special_split and any(s.startswith(text[found.start():][:1]) for s in self.special):
            found = WORD_START.search(text, found.start() + 1)
        return found.start() if found else len(text)

    def _uneven_pieces(self, text: str) -> list[str]:
        parts = self.special_split.split(text) if self.special_split else [text]
        return [p for part in parts for p in ([part] if part in self.special else WORD_START.split(part)) if p]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, token ids) of every text in order; a very long text comes in several parts.

        Null texts are empty.
        """
        for rows, part in stretches(texts, self._cut):
            uneven = pc.match_substring_regex(part, UNEVEN_SPACES)
            for token in self.special:
                uneven = pc.or_(uneven, pc.match_substring(part, token))
            split = pc.split_pattern(pc.if_else(uneven, "", part), " ")
            offsets = split.offsets.to_numpy()
            words = split.flatten().dictionary_encode()
            index = words.indices.to_numpy().astype(np.int64)
            pieces = [" " + w for w in words.dictionary.to_pylist()]
            # A text's first word has no space before it.
            index[offsets[:-1]] = np.arange(len(rows)) + len(pieces)
            pieces += [w.as_py() for w in split.flatten().take(pa.array(offsets[:-1]))]
            used = np.bincount(index, minlength=len(pieces)) > 0
            ids, counts = gather((np.cumsum(used) - 1)[index], self.memo.ids(list(compress(pieces, used))))
            by_text = per_text(offsets, ids, counts)
            for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
                found = self.memo.ids(self._uneven_pieces(part[int(i)].as_py()))
                by_text[i] = np.frombuffer(b"".join(found), dtype="<u4")
            yield from zip(rows, by_text, strict=True)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included.

        The ids pass in stretches through a UTF-8 state machine that keeps
        an unfinished character until its last byte comes.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[i:i + STRETCH_TOKENS].tolist())))
                 for i in range(0, len(ids), STRETCH_TOKENS)]
        return "".join([*parts, machine.decode(b"", final=True)])


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The tokenizer of a file, kept by the worker process."""
    return ByteBPE(path)


def map_texts(df: DataFrame, id_col: str, column: str, out: dict[str, str],
              values: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """(id, columns ``out`` by type) with the columns ``values(column)``, worked out in Python tasks.

    Results leave in small batches, so a task holds few of them.
    """
    ensure_importable(df.sparkSession)
    names = [id_col, *out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                yield pa.RecordBatch.from_arrays([part.column(0), *values(part.column(1))], names=names)

    schema = ", ".join([f"`{id_col}` {df.schema[id_col].dataType.simpleString()}", *(f"`{c}` {t}" for c, t in out.items())])
    return df.select(F.col(id_col).alias("id"), F.col(column).alias("value")).mapInArrow(run, schema)


def encode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``, little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE JSON file that every
    executor can read. ``decoded`` adds the text that the ids stand for.
    Null and empty texts have no tokens (empty ``ids``); repeated rows give
    repeated results; other columns are left out. The plan is one scan
    without a shuffle.
    """
    def values(texts: pa.Array) -> list[pa.Array]:
        bpe = load(tokenizer)
        parts: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        for row, ids in bpe.encode(texts):
            parts[row].append(ids)
        whole = [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]
        columns = [pa.array([ids.tobytes() for ids in whole], pa.binary())]
        return [*columns, pa.array(map(bpe.decode, whole), pa.string())] if decoded else columns

    return map_texts(df, id_col, text_col, {"ids": "binary"} | ({"decoded": "string"} if decoded else {}), values)


def decode(df: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every row's token ids, special tokens included: the id column and ``text``.

    Bytes that form no character become U+FFFD. Null ids give a null text.
    """
    def values(rows: pa.Array) -> list[pa.Array]:
        bpe = load(tokenizer)
        return [pa.array([bpe.decode(np.frombuffer(ids.as_buffer(), "<u4")) if ids.is_valid else None for ids in rows],
                         pa.string())]

    return map_texts(df, id_col, ids_col, {"text": "string"}, values)
