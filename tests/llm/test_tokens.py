"""Tokenization against the tokenizers library, merges against a plain loop, and token files."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ductile.llm import bpe, lengths, pieces, token_store, vocabularies
from ductile.session import new_output_dir

# Made-up texts with unusual spacing, letters and markers.
ODD = ["", None, " ", "a  b", " a", "a ", "\n a\n", "foo \n bar", "foo\n  bar x", "x\u00a0 y\u3000z  q", "a\x1cb \x1c c",
       "<|endoftext|>", "x <|endoftext|> y", "it's we'll 'S", "日本語 中文 — ok", "e\u0301 a\u0301 K Å", "1234 ½² a1b2",
       "x" * 5000, "ab" * 3000 + " q", "😀😀 x", "İstanbul ΣΑΣ", "foo.bar,baz.,x ..,a", "same text", "same text",
       "a J\u030c", "बड़, क़. ख़, फ़.", "中文" * 200, "中文" * 200 + " 中文", "T\u0308 b", "H\u0331", "xW\u030a", "Y\u030a.", "J\u0323\u030c"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined(found, n):
    out = [[] for _ in range(n)]
    for row, ids in found:
        out[row].extend(ids.tolist())
    return out


@pytest.mark.parametrize("stretch", [7, 1_000_000])
def test_ids_equal_the_library(monkeypatch, stretch):
    monkeypatch.setattr(pieces, "STRETCH_CHARS", stretch)
    for encoder, name in ((bpe.ByteBPE, "byte_bpe_50k.json"), (token_store.LibraryTokenizer, "word_bpe_49k.json")):
        library = Tokenizer.from_file(tokenizer(name))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
        assert joined(encoder(tokenizer(name)).encode(pa.array(ODD)), len(ODD)) == expected


def test_decoding_equals_the_library():
    path = tokenizer("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.ByteBPE(path)
    for ids in ([], [50256, 1, 2], list(range(180, 260)), [47249, 100]):
        assert own.decode(np.array(ids, "<u4")) == library.decode(ids, skip_special_tokens=False)


def plain_merge(symbols, merges):
    symbols = list(symbols)
    while True:
        found = [(r, i) for i in range(len(symbols) - 1) for r, (a, b, _) in enumerate(merges)
                 if (symbols[i], symbols[i + 1]) == (a, b)]
        if not found:
            return symbols
        r, i = min(found)
        symbols[i:i + 2] = [merges[r][2]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=12),
       st.lists(st.integers(0, 2), min_size=1, max_size=300))
def test_stream_equals_plain_merging(pairs, symbols):
    size, merges, seen = {0: 1, 1: 1, 2: 1}, [], {(0,), (1,), (2,)}
    content = {0: (0,), 1: (1,), 2: (2,)}
    for a, b in pairs:
        a, b = a % len(size), b % len(size)
        if content[a] + content[b] in seen or size[a] + size[b] > 8:
            continue  # every token is made by one merge
        new = len(size)
        merges.append((a, b, new))
        size[new], content[new] = size[a] + size[b], content[a] + content[b]
        seen.add(content[new])
    machine = bpe.Transducer(merges, size)
    machine.window = max(2, machine.lookahead + 8)  # so that short input leaves in several steps
    expected = plain_merge(symbols, merges)
    assert list(machine.run(symbols)) == expected == machine.merge(symbols)
    assert machine.merge_short([symbols, symbols[:1], []]) == [expected, symbols[:1], []]


def test_encode_and_decode_tables(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = tokenizer("byte_bpe_50k.json")
    ids = bpe.encode(df, path)
    assert {r.doc_id: r.text for r in bpe.decode(ids, path).collect()} == {i: t or "" for i, t, _ in rows}
    assert bpe.encode(df.limit(0), path).count() == 0
    library = Tokenizer.from_file(path)
    counts = {r.doc_id: r.n_tokens for r in vocabularies.token_counts(df, path).collect()}
    assert counts == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows}


def test_store_round_trip_and_keyed_access(spark):
    rows = [(i * 7 - 20, t) for i, t in enumerate(ODD)] + [(1, "twice"), (1, "again"), (None, "no key")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = new_output_dir(spark, "test-tokens")
    shards = token_store.write_store(df, tokenizer("word_bpe_49k.json"), folder, 2, shards=4).collect()
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    ids = {(k, np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for k, t in rows}
    found = token_store.read_store(spark, folder).orderBy("start").collect()
    assert {(r.doc_id, bytes(r.ids)) for r in found} == ids and len(found) == len(rows)
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert [r.start for r in found] == [sum(len(x.ids) // 4 for x in found[:i]) for i in range(len(found))]
    reader = token_store.Reader(folder, shards)
    for key in {k for k, _ in rows if k is not None}:
        assert (key, reader.get(key).tobytes()) in ids
    assert reader.open.cache_info().misses == len(shards) > 1  # every shard is opened once
    assert [reader.get(key) for key in (-10**12, -19, 10**12)] == [None] * 3


def test_neighbours_are_read_in_bounded_stretches(monkeypatch):
    monkeypatch.setattr(token_store, "READ_DOCS", 3)
    monkeypatch.setattr(token_store, "READ_IDS", 10)
    shard = token_store.Shard.__new__(token_store.Shard)
    shard.ends = np.cumsum([0, 1, 1, 1, 1, 30, 4, 6, 1])
    assert list(shard.stretches()) == [(0, 3), (3, 4), (4, 5), (5, 7), (7, 8)]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(3).integers(-2**62, 2**62, 20_000))
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    assert len(token_store.PerfectHash.build(keys[:0]).slots(keys[:5])) == 5


def test_length_histogram(spark):
    sizes = [0, 5, 5, 1030, 2048, 5000, 5000, None]
    table = lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes], "n_tokens int")).cache()
    known = [s for s in sizes if s is not None]
    for r in table.collect():
        assert r.n_docs == known.count(r.n_tokens) and r.docs_longer == sum(s > r.n_tokens for s in known)
        assert r.total_at_limit == sum(min(s, r.n_tokens) for s in known)
    for r in lengths.at_limits(table, [3, 5, 1500, 9000]).collect():
        assert (r.docs_cut, r.total_tokens) == (sum(s > r["limit"] for s in known), sum(min(s, r["limit"]) for s in known))
    assert [r.n_tokens for r in lengths.length_quantile(table, [0.5, 1.0]).collect()] == [1030, 5000]
    assert lengths.length_histogram(table.limit(0)).count() == 0


def test_memo_forgets_long_pieces():
    memo = pieces.PieceMemo(lambda words: [w.encode() for w in words])
    assert memo.ids(["ab", "x" * 1000]) == [b"ab", b"x" * 1000] and list(memo.young) == ["ab"]
