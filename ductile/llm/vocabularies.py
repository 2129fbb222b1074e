"""Two kinds of subword vocabularies behind one face: encode a text, and tell each token's bytes."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame

from ductile.llm.bpe import byte_symbols, map_texts

# Word pattern of byte-level BPE tokenizers, as their libraries write it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts longer than this are encoded in parts; a lone space never lies inside a token.
PART_CHARS = 1_000_000
LONE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Vocabulary:
    """Encodes texts with a space in front; special tokens in a text are plain text.

    ``size[i]`` is the number of bytes of token ``i``, ``spaced[i]`` tells whether it begins with a space.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.start = np.cumsum(self.size) - self.size

    def encode(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def joined(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens end to end."""
        size = self.size[ids]
        before = np.cumsum(size) - size
        return self.pool[np.repeat(self.start[ids] - before, size) + np.arange(size.sum())].tobytes()


class ByteVocabulary(Vocabulary):
    """A byte-level BPE vocabulary from its JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = byte_symbols()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
        super().__init__([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.encoder = tiktoken.Encoding(
            "file", pat_str=WORDS, mergeable_ranks={t: i for i, t in tokens.items()},
            special_tokens={t["content"]: t["id"] for t in spec.get("added_tokens", [])})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoder.encode_ordinary(" " + text), np.uint32)

    def count(self, text: str) -> int:
        """Number of tokens of a text without a space in front, in which special tokens count as one."""
        return len(self.encoder.encode(text, allowed_special="all"))


class PieceVocabulary(Vocabulary):
    """A sentencepiece vocabulary, which puts the space in front by itself."""

    def __init__(self, path: str) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self.encoder.id_to_piece(list(range(self.encoder.get_piece_size())))
        super().__init__([bytes.fromhex(b[1]) if (b := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                          for p in pieces])

    def encode(self, text: str) -> np.ndarray:
        parts = []
        while len(text) > PART_CHARS and (space := LONE_SPACE.search(text, PART_CHARS)):
            parts.append(text[:space.start()])
            text = text[space.end():]  # the next part gets its space back
        return np.concatenate([np.array(self.encoder.encode(p), np.uint32) for p in [*parts, text]])


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    """The vocabulary of a file (``.json``: byte-level BPE, else sentencepiece), kept by the worker process."""
    return ByteVocabulary(path) if path.endswith(".json") else PieceVocabulary(path)


def token_counts(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text: the id column and ``n_tokens``; none for null and empty texts.

    ``tokenizer`` is the path of a byte-level BPE JSON file that every executor can read.
    """
    def values(texts: pa.Array) -> list[pa.Array]:
        count = load(tokenizer).count
        return [pa.array([count(t.as_py() or "") for t in texts], pa.int64())]

    return map_texts(df, id_col, text_col, {"n_tokens": "bigint"}, values)
