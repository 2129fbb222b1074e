"""Spelling variants against a comparison of all word pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ductile.llm import variants


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


@settings(max_examples=80, deadline=None)
@given(st.sets(st.text("abé", min_size=4, max_size=7), min_size=1, max_size=60), st.integers(1, 3))
def test_index_finds_all_words_with_one_error(words, exact):
    words = sorted(words)
    index = variants.WordIndex(words)
    query, near = index.near(words, np.full(len(words), exact))
    expected = {(a, b) for a in words for b in words if a[-exact:] == b[-exact:] and one_apart(a[:-exact], b[:-exact])}
    assert {(words[q], words[w]) for q, w in zip(query, near, strict=True)} == expected and len(query) == len(expected)


@pytest.mark.parametrize("index_words", [50_000, 40])
def test_groups_equal_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(variants, "INDEX_WORDS", index_words)
    rng = random.Random(2)
    vocabulary = {"".join(rng.choices("abç", k=rng.randint(5, 8))): rng.choice([1, 4, 5, 6, 30, 160, 900]) for _ in range(250)}
    vocabulary |= {"z" * 3000: 6, "z" * 3001: 40, "chainaa": 5, "chainab": 25, "chainbb": 125, "chaincb": 700}
    df = spark.createDataFrame(list(vocabulary.items()), "w string, k int")
    rows = df.selectExpr("explode(array_repeat(w, k)) AS word", "k AS n").union(df.limit(3).selectExpr("NULL", "k"))
    words = {w: n for w, n in vocabulary.items() if len(w) >= 6 and n >= 5}
    forms, expected = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_apart(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        expected[w] = (forms[w], n, len(near), words.get(forms[w]))
    found = {r.word: r for r in variants.group_variants(rows).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == expected
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root
    assert found["chainaa"].root == "chaincb"
    assert variants.group_variants(rows.limit(0)).count() == 0


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "Été, ABC-def1x\n"), (2, None), (3, "")], "doc_id int, text string")
    found = variants.words_of(df, "text", "A-Za-zÀ-ÿ", "doc_id").collect()
    assert [tuple(r) for r in found] == [(1, "Été"), (1, "abc"), (1, "def"), (1, "x")]
