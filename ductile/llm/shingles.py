"""Hashed word shingles and MinHash values of whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words per shingle, MinHash values per text, and bytes of text hashed at once.
WORDS = 5
HASHES = 128
STRETCH_BYTES = 1_000_000

_RANDOM = np.random.Generator(np.random.PCG64(20_240_501))
_PLACE = _RANDOM.integers(0, 2**64, WORDS, np.uint64) | np.uint64(1)
_FACTOR = _RANDOM.integers(0, 2**64, HASHES, np.uint64) | np.uint64(1)
_SHIFT = _RANDOM.integers(0, 2**64, HASHES, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _stretches(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Rows and their bytes in bounded amounts; parts of a long text overlap by one word less than a shingle."""
    rows: list[int] = []
    held: list[bytes] = []
    size = 0
    for row, value in enumerate(texts.cast(pa.large_binary())):
        text = value.as_py() or b""
        while len(text) > STRETCH_BYTES and (end := text.find(b" ", STRETCH_BYTES)) >= 0:
            yield [row], [text[:end]]
            text = b" ".join(text[:end].rsplit(None, WORDS - 1)[1:]) + text[end:]
        rows.append(row)
        held.append(text)
        size += len(text)
        if size >= STRETCH_BYTES:
            yield rows, held
            rows, held, size = [], [], 0
    if rows:
        yield rows, held


def _hash_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of its first byte."""
    letter = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    opening = text_starts[text_starts < len(data)]
    first[opening] = letter[opening]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    value = mix((data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)) * _PLACE[0])
    value[~letter] = 0
    return mix(np.add.reduceat(value, starts)), starts


def shingles(texts: pa.Array) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """(rows, hashes, offsets): the shingle hashes of each row, repeats included.

    Words are separated by ASCII white space. A text of fewer words than a
    shingle has one, made of all its words; null and wordless texts have
    none. A very long text comes in several parts.
    """
    for rows, held in _stretches(texts):
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in held])])
        words, starts = _hash_words(np.frombuffer(b"".join(held), np.uint8), bounds[:-1])
        ends = np.searchsorted(starts, bounds)  # first word of each text, and the end
        counts = np.diff(ends)
        kept = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
        offsets = np.concatenate([[0], np.cumsum(kept)])
        at = np.repeat(ends[:-1] - offsets[:-1], kept) + np.arange(offsets[-1])
        limit = np.repeat(ends[1:], kept)
        padded = np.append(words, np.zeros(WORDS, np.uint64))
        total = np.zeros(len(at), np.uint64)
        for k in range(WORDS):
            total += np.where(at + k < limit, padded[at + k], np.uint64(0)) * _PLACE[k]
        yield rows, mix(total), offsets


def minhashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(rows, ``HASHES``) 32-bit MinHash values; rows without shingles hold the largest value."""
    out = np.full((len(offsets) - 1, HASHES), np.iinfo(np.uint32).max, np.uint32)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        starts = offsets[some]
        for k in range(HASHES):
            values = ((hashes * _FACTOR[k] + _SHIFT[k]) >> np.uint64(32)).astype(np.uint32)
            out[some, k] = np.minimum.reduceat(values, starts)
    return out
