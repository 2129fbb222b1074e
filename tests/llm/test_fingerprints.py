"""Fingerprints against plain sets of shingles."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ductile.llm import fingerprints as fp
from ductile.llm import shingles

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=5)) for _ in range(3000)]


def made_up(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def test_estimates_are_close():
    base = made_up(4000)
    half = " ".join(base.split()[:2000])
    a, b = fp.sketches(pa.array([base, half]))
    assert fp.likeness(a, b) == pytest.approx(0.5, abs=0.06)
    assert len(np.intersect1d(a, b)) == len(b)  # the shorter one is contained whole
    assert len(a) == pytest.approx(4000 / fp.KEEP_ONE_IN, rel=0.2)
    other = fp.sketches(pa.array([made_up(300)]))[0]
    whole = fp.sketches(pa.array([base + " " + base]))[0]
    assert set(a) <= set(whole) and set(fp.unite([a, other])) == set(a) | set(other)


def test_parts_of_long_texts_are_united(monkeypatch):
    text = made_up(3000)
    expected = fp.sketches(pa.array([text]))[0]
    monkeypatch.setattr(shingles, "STRETCH_BYTES", 700)
    assert fp.sketches(pa.array([text]))[0].tolist() == expected.tolist()


def test_comparison_equals_plain_sets(spark, monkeypatch):
    monkeypatch.setattr(fp, "ROWS_AT_ONCE", 2)
    text = made_up(400)
    rows = [(1, text, text + " " + made_up(100), "k"), (2, None, "", "k"), (3, "a b", None, None), (3, "a b", None, None),
            (None, "é 日本", "é 日本", "k")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, other string, row string")
    found = fp.compare_texts(df, "text", ["other"])
    assert found.columns == ["doc_id", "row", "text", "other", "near_other"]
    for (key, a, b, kept), r in zip(rows, found.collect(), strict=True):
        own, other = (set(s.tolist()) for s in fp.sketches(pa.array([a, b], pa.string())))
        assert (r.doc_id, r.row, set(r.text), set(r.other)) == (key, kept, own, other)
        assert r.near_other == pytest.approx(len(own & other) / len(own | other) if own | other else 1.0)
    assert fp.compare_texts(df.limit(0), "text", ["other"]).count() == 0


def test_columns_and_groups(spark):
    common, own = made_up(900), made_up(900)
    df = spark.createDataFrame([("a", common), ("a", own), ("b", common), (None, common), ("c", None)],
                               "source string, text string")
    marked = fp.with_fingerprint(df).cache()
    a, b = marked.where("source = 'a'"), marked.where("source <> 'a'")
    assert {r.group: r.containment for r in fp.groups_contained(b, a, "source").collect()} == {"b": 1.0}
    assert fp.groups_contained(a, b, "source").first().containment == pytest.approx(0.5, abs=0.1)
    with pytest.raises(ValueError, match="exists"):
        fp.with_fingerprint(marked)
    both = marked.where("source = 'b'").crossJoin(marked.where("source = 'c'").selectExpr("fingerprint AS other"))
    assert both.select(fp.containment(both.fingerprint, both.other), fp.containment(both.other, both.fingerprint)).first() == (0.0, None)
