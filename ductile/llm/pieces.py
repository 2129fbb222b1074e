"""Column-at-a-time tokenization: split texts into pieces, encode each
distinct piece once, and gather the token ids of every text.

A piece is a stretch of text that no token crosses. Natural text repeats its
pieces, so a worker keeps the ids of the pieces it has seen and the encoder
runs only for new ones. The memo forgets pieces not used for long, so a
worker's memory does not grow with its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Pieces per generation of the memo, the longest piece it keeps, and characters of text handled at once.
MEMO_PIECES = 250_000
MEMO_CHARS = 64
STRETCH_CHARS = 1_000_000


class PieceMemo:
    """Token ids of pieces, encoding only pieces not seen lately.

    ``encode`` maps a list of pieces to one little-endian uint32 byte string
    each. Pieces are kept in two generations; when the younger is full, the
    older is forgotten, and pieces still in use have moved on by then. Long
    pieces, which seldom come again, are not kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = MEMO_PIECES) -> None:
        self.encode, self.limit = encode, limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def ids(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.young.get, pieces))
        absent = [i for i, ids in enumerate(found) if ids is None]
        if absent:
            recalled = [self.old.get(pieces[i]) for i in absent]
            new = [pieces[i] for i, ids in zip(absent, recalled, strict=True) if ids is None]
            encoded = iter(self.encode(new))
            if len(self.young) + len(absent) > self.limit:
                self.old, self.young = self.young, {}
            for i, ids in zip(absent, recalled, strict=True):
                found[i] = next(encoded) if ids is None else ids
                if len(pieces[i]) <= MEMO_CHARS:
                    self.young[pieces[i]] = found[i]
        return found


def gather(index: np.ndarray, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``ids[i] for i in index`` end to end, and the token count of each."""
    pool = np.frombuffer(b"".join(ids), dtype="<u4")
    lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
    starts = np.cumsum(lengths) - lengths
    counts = lengths[index]
    before = np.cumsum(counts) - counts
    return pool[np.repeat(starts[index] - before, counts) + np.arange(counts.sum())], counts


def stretches(texts: pa.Array, cut: Callable[[str, int], int]) -> Iterator[tuple[list[int], pa.Array]]:
    """Texts in bounded amounts: row numbers and their text, in order.

    A text longer than ``STRETCH_CHARS`` comes in several stretches, ended
    where ``cut(text, position)`` finds a place that no token crosses. Null
    texts are empty.
    """
    rows: list[int] = []
    held: list[str] = []
    size = 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        while len(text) > STRETCH_CHARS:
            end = cut(text, STRETCH_CHARS)
            if end >= len(text):
                break
            if rows:
                yield rows, pa.array(held, pa.large_string())
            yield [row], pa.array([text[:end]], pa.large_string())
            text, rows, held, size = text[end:], [], [], 0
        rows.append(row)
        held.append(text)
        size += len(text)
        if size >= STRETCH_CHARS:
            yield rows, pa.array(held, pa.large_string())
            rows, held, size = [], [], 0
    if rows:
        yield rows, pa.array(held, pa.large_string())


def per_text(offsets: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split ``ids`` by text; ``offsets`` are the piece boundaries of the texts."""
    ends = np.concatenate([[0], np.cumsum(counts)])[offsets]
    return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
