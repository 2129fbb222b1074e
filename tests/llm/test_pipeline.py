"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ductile.llm import jobs


def test_documents_become_token_ids(spark, tmp_path):
    # Made-up documents: 30 clean ones, a near copy of each of the first ten, a short one, and one without text.
    rng = random.Random(8)
    clean = [[f"word{rng.randrange(10**6)}" for _ in range(80)] for _ in range(30)]
    texts = {i: " ".join(words) for i, words in enumerate(clean)}
    texts |= {100 + i: " ".join([*clean[i][:-1], "changed"]) for i in range(10)} | {200: "too short", 201: None}
    rows = [(i, text, "en", "src1") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id % 100 for r in found} == set(range(30)) and not {r.doc_id for r in found} & {200, 201}
    assert len({r.doc_id for r in found}) == 30  # one of each pair
    library = Tokenizer.from_file(jobs.tokenizer(jobs.BYTE_BPE))
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert library.decode(ids, skip_special_tokens=False) == texts[r.doc_id] and len(ids) == r.n_tokens
