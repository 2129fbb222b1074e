"""Token alignment against a plain version that compares all token pairs of a text."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ductile.llm import alignment, vocabularies
from ductile.llm.bpe import byte_symbols

# Made-up texts with unusual spacing, letters and markers.
TEXTS = ["", None, " ", "a", "Hello there, general words", "Hello there", "a  b   c", "\n\ttab and\r\nlines ", "x <|endoftext|> y",
         "</s> <0x41> <s>", "mark ▁ of a space", "日本語 テスト 😀", "naïve café é", "1234567 89", "z" * 300, "\x00 nul", "  two",
         "Hello there", "internationalization's unfathomable consequences, reconsidered"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    end = 0
    for number, data in tokens:
        yield number, end, end + len(data)
        end += len(data)


def plain_version(texts):
    first, second = files()
    library = Tokenizer.from_file(first)
    library.encode_special_tokens = True
    names = {i: t for t, i in json.load(open(first, encoding="utf-8"))["model"]["vocab"].items()}
    byte_of = byte_symbols()
    pieces = sentencepiece.SentencePieceProcessor(model_file=second)
    found = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in names[i])) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(d for _, d in a) != whole or b"".join(d for _, d in b) != whole:
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        found.append((len(a), len(b), groups, links))
    count = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    return [(na, nb, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for na, nb, groups, links in found]


def test_scores_equal_the_plain_version(spark, monkeypatch):
    expected = plain_version(TEXTS)
    assert sum(e[0] > 0 for e in expected) >= 14
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, block string").repartition(3)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 200)
    found = alignment.alignment_scores(df, *files()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected
    assert alignment.alignment_scores(df.limit(0), *files()).count() == 0


def test_long_texts_in_parts(monkeypatch):
    vocabulary = vocabularies.load(files()[1])
    text = "Some words  and more,\n ▁ words of a text " * 20
    expected = vocabulary.encode(text).tolist()
    monkeypatch.setattr(vocabularies, "PART_CHARS", 10)
    assert vocabulary.encode(text).tolist() == expected == vocabulary.encoder.encode(text)


def test_stored_blocks_have_a_row_per_document(spark):
    df = spark.createDataFrame([(i, f"word {i} of a text") for i in range(50)], "doc_id bigint, text string").coalesce(1)
    rows = alignment.aligned_blocks(df, *files()).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(50)) and len({r.block for r in rows}) == 1
    assert [r.id for r in rows if r.links is not None or r.pairs is not None] == [0]
    assert max(len(r.windows) for r in rows) <= 4 * 5
