"""Quality rules, near duplicates, mixtures, shards, search, chat and URL filters against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ductile.llm import chat, jobs, mixture, mtree, near, quality, reputation, ring


def test_measurements_equal_plain_counts():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) + rng.choice(["", "\n\n", "\n# x\n# x\n"]) for _ in range(200)]
    for text in [*texts, "a b c d e f g h a b c d e f g h", "\u00a0 x\x1cy", "", "x " * 30]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert quality.measure(text)[:5:4] == (len(words), len(covered)) and quality.measure(text)[1] == sum(map(len, words))


def test_ledger_policies_and_ablation(spark):
    # Made-up documents: one clean, one of symbols, one short, one missing.
    clean = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, clean, 9), (2, "$$$ " * 3 + clean.replace(" ", "# "), 9), (3, "short", 9), (4, None, 9), (1, clean, 9)],
                                 "doc_id long, text string, n_words int")
    rows = quality.ledger(docs).cache()
    assert {r.doc_id for r in rows.where(quality.passes(2)).collect()} == {1}
    assert {r.doc_id for r in rows.where(quality.passes(1)).collect()} == {1, 2}
    cost = {r.rule: (r.n_failed, r.n_only, r.n_docs) for r in quality.ablation(rows, 2).collect()}
    assert cost["few_words"] == (2, 2, 5) and cost["symbols"] == (1, 1, 5)
    kept = quality.accepted(docs, 2)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 16)  # so that the large family meets block by block
    rng = random.Random(7)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = {}
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(900)}"
        texts[i] = " ".join(words)
    texts |= {100 + i: " ".join(f"u{rng.randrange(5000)}" for _ in range(50)) for i in range(10)}
    texts |= {200: texts[100], 201: texts[100], 202: "", 203: "", 204: None, 205: None, 206: "two words", 207: "two  words"}
    df = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, root int")
    found = {r.doc_id: r for r in near.near_duplicates(df).collect()}

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {t: grams(t) for t in set(texts.values())}
    like = {t: {u for u in sets if u != t and sets[t] and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])} for t in sets}
    least = {t: min(k for k, v in texts.items() if v == t) for t in sets}
    for _ in texts:
        least = {t: min([least[t], *(least[u] for u in like[t])]) for t in sets}
    for key, text in texts.items():
        expected = (key, 0, 1) if text is None else (least[text], len(like[text]), list(texts.values()).count(text))
        assert (found[key].class_id, found[key].n_links, found[key].n_copies) == expected
    kept = near.one_per_class(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}


def test_shards_are_level_and_steady(spark):
    df = spark.range(3001).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot_note"))
    before, after = (ring.assign_shards(df, ["doc_id"], n).collect() for n in (7, 8))
    for rows, shards in ((before, 7), (after, 8)):
        slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(shards)}
        assert all(v == list(range(len(v))) for v in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    old = {r.doc_id: r.shard for r in before}
    assert sum(old[r.doc_id] != r.shard for r in after) < 0.35 * len(after)  # a plain remainder moves seven eighths
    same = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (1, None)], "doc_id long, text string")
    assert len(ring.assign_shards(same, ["doc_id"], 3).collect()) == 4
    assert ring.assign_shards(same.limit(0), ["doc_id"], 3).count() == 0


def test_search_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(mtree, "PAGE", 4)
    monkeypatch.setattr(mtree, "SHARD_ROWS", 100)
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(300, 6)) * 4)
    points[100:180] = points[0]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0]), (None, [1.0] * 6), (904, []), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in mtree.top_k(df, df.where("vec_id % 10 = 0 or vec_id > 899"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == {q: sorted((-float(points[i] @ points[q]), i) for i in range(300) if i != q)[:5] for q in range(0, 300, 10)}


def test_every_speaker_gets_a_view(spark):
    # Made-up dialogue.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?"), (1, 1, "ann", "Hi"), (2, 0, "system", "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 8 and {r.perspective for r in rows} == {"ann", "bob"}
    for r in rows:
        learned = r.segment[r.learn_from:r.learn_to]
        assert learned == ({1: "Hi<|im_end|>", 2: "<|im_end|>"}[r.turn] if r.role == "assistant" else "")
    assert {(r.role, r.name) for r in rows if r.perspective == "ann"} == {
        ("system", None), ("assistant", None), ("user", "bob"), ("user", "unknown")}


def test_views_equal_plain_rendering(spark):
    # Made-up dialogues of up to four speakers, some turns repeated, some without speaker, text or conversation.
    rng = random.Random(6)
    turns = [(rng.choice([None, *range(12)]), i % 9, rng.choice(["system", "ann", "bob", "eve", "kim", None]),
              rng.choice([None, "", "hi", "two\nlines", "caf\u00e9 \U0001f600"])) for i in range(150)]
    turns += turns[:20]
    expected = Counter()
    for conv in {t[0] for t in turns}:
        own = {(turn, who, text or "") for c, turn, who, text in turns if c == conv}
        for view in {who for _, who, _ in own} - {None, "system"}:
            for turn, who, text in own:
                role = "system" if who == "system" else "assistant" if who == view else "user"
                head = f"<|im_start|>{role}" + (f" name={who or 'unknown'}" if role == "user" else "") + "\n"
                learned = (len(head), len(head + text + "<|im_end|>")) if role == "assistant" else (0, 0)
                expected[conv, view, turn, role, head + text + "<|im_end|>\n", *learned] += 1
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.rotate_perspectives(df).collect()
    assert expected == Counter((r.conv_id, r.perspective, r.turn, r.role, r.segment, r.learn_from, r.learn_to) for r in found)


def test_urls(spark):
    urls = {"http://WWW.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
            "x://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com": ("notexample.com", "", None, "allow"), None: ("", "", None, "allow"), "no": ("", "", None, "allow")}
    urls |= {f"http://bad.org/{i}": ("bad.org", f"/{i}", None, "block") for i in range(60)}
    urls |= {f"http://good{i}.org/": (f"good{i}.org", "/", None, "allow") for i in range(60)}
    pages = spark.createDataFrame([(u, u.startswith("http://bad.org") if u else None) for u in urls], "url string, bad boolean")
    for r in reputation.judge_urls(pages, ["com/x", "www.example.com/en/"], ["example.com/en/"]).collect():
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]


def test_reputation_equals_plain_posterior(spark):
    # Made-up outcomes: hosts of two domains under one suffix, one host under another, one without any outcome.
    counts = {"a.one.org": (40, 30), "b.one.org": (3, 1), "c.two.org": (50, 2), "x.net": (20, 5), "d.two.org": (0, 0)}
    rows = [(h, i < bad) for h, (n, bad) in counts.items() for i in range(n)] + [("d.two.org", None)]
    found = {r.host: r for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}

    def strength(groups):
        excess = sum((k - n * p) ** 2 - n * p * (1 - p) for n, k, p in groups)
        scale = sum(n * (n - 1) * p * (1 - p) for n, k, p in groups)
        return 1 / min(max(excess / scale, 0.001), 0.5) - 1

    def total(end):
        return tuple(sum(c[i] for h, c in counts.items() if h.endswith(end)) for i in (0, 1))

    n, k = total("")
    above = dict.fromkeys(["org", "net"], (k + 0.5) / (n + 1))
    for names in (["org", "net"], ["one.org", "two.org", "x.net"], list(counts)):
        prior = {name: above[name if name in above else name.partition(".")[2]] for name in names}
        m = strength([(*total(name), prior[name]) for name in names])
        above = {name: (total(name)[1] + m * prior[name]) / (total(name)[0] + m) for name in names}
    for host, (n, k) in counts.items():
        share, weight = above[host], n + m
        low = max(0.0, share - 1.645 * (share * (1 - share) / (weight + 1)) ** 0.5)
        assert (found[host].n_labelled, found[host].n_bad) == (n, k)
        assert np.allclose((found[host].bad_share, found[host].bad_at_least), (share, low))


def test_ring_equals_placing_one_by_one():
    counts = {int(c): int(n) for c, n in zip(range(0, 65536, 1311), np.random.default_rng(1).integers(1, 90, 50), strict=True)}
    cells, owners = ring.ring_order(5)
    total = sum(counts.values())
    room = [total // 5 + (s < total % 5) for s in range(5)]
    waiting = [(c, r, next((i for i, at in enumerate(cells) if at >= c), 0), set()) for c in sorted(counts) for r in range(counts[c])]
    expected, slots = {}, [0] * 5
    while waiting:
        later = []
        for cell, rank, place, full in waiting:
            shard = owners[place % len(owners)]
            if slots[shard] < room[shard]:
                expected[cell, rank] = (shard, slots[shard])
                slots[shard] += 1
                continue
            full = full | {shard}
            while owners[place % len(owners)] in full:
                place += 1
            later.append((cell, rank, place, full))
        waiting = later
    found = {}
    for cell, parts in ring.share_out(counts, 5):
        for rank in range(counts[cell]):
            _, shard, slot = next(p for p in parts if rank < p[0])
            found[cell, rank] = (shard, slot + rank)
    assert found == expected


def test_columns_named_like_results_are_kept(spark):
    df = spark.createDataFrame([(1, "http://a.org/x", False, "h", "s", 7, 8)],
                               "doc_id long, url string, bad boolean, Host string, _cell string, slot int, epoch int")
    row = ring.assign_shards(df, ["doc_id", "slot"], 1).first()
    assert (row.slot_input, row["_cell"], row.shard, row.slot) == (7, "s", 0, 0)
    row = reputation.judge_urls(df, [], []).first()
    assert (row.Host_input, row.host, row.path, row.verdict) == ("h", "a.org", "/x", "allow")
    row = mixture.mix_sources(df, {"source": F.lit("a")}, {}, 1.0, F.lit(3)).first()
    assert (row.epoch_input, row.epoch) == (8, 1)


def test_accepted_documents_are_chosen_by_the_failed_bits(spark, monkeypatch):
    docs = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(40))), (2, "short")], "doc_id long, text string")
    monkeypatch.setattr(quality, "passes", lambda policy: F.col("failed") == quality.mask(["few_words"]))
    assert [r.doc_id for r in quality.accepted(docs, 2).collect()] == [2]


def test_budgets_fill_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "z", 100.0)], "d string, l string, capacity double")
    found = {r.l: r.budget for r in mixture.budgets(leaves, ["d", "l"], {("b",): 1.0}, 100.0).collect()}
    assert found == {"x": 10.0, "y": 40.0, "z": 50.0}
    found = {r.l: r.budget for r in mixture.budgets(leaves, ["d", "l"], {("b",): 0.25}, 150.0).collect()}
    assert found == {"x": 10.0, "y": 100.0, "z": 40.0}


def test_mixture_prefixes_and_epochs(spark, monkeypatch):
    monkeypatch.setattr(mixture, "STRETCH", 20)
    rows = [(i, "a b c d", "big" if i < 200 else "small") for i in range(210)] + [(500, None, None), (501, "", "big")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(df, {"source": F.col("source")}, {}, 0.2, mixture.word_count("text"), epochs=3).collect()
    uses = Counter(r.doc_id for r in mixed)
    assert all(uses[i] in (2, 3) for i in range(200, 210)) or sum(uses[i] for i in range(200, 210)) == 21
    assert 4 * sum(uses[i] for i in range(200)) in range(80, 92) and max(uses.values()) <= 3
    assert {r.epoch for r in mixed} == {1, 2, 3}


def test_mixture_budgets_count_tokens(spark, tmp_path):
    # Made-up texts: one language without spaces, one with.
    texts = {"zh": "今天天气很好我们去公园散步" * 4, "sv": "one two three four five six seven eight " * 3}
    rows = [(i, texts[lang], lang, "src1") for i, lang in enumerate(["zh"] * 60 + ["sv"] * 60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(jobs.tokenizer(jobs.BYTE_BPE))
    size = {lang: len(library.encode(text).ids) for lang, text in texts.items()}
    uses = Counter(r.lang for r in jobs.source_mixture(spark, str(tmp_path)).collect())
    for lang in texts:  # equal weights: half of all tokens each, up to the last document
        assert 0 <= uses[lang] * size[lang] - 30 * sum(size.values()) < size[lang]
