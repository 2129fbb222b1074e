"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the
measurements and one bit per failed rule, so a policy (a set of rules that
must hold) is a bit mask: applying another version, or asking what a single
rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ductile.session import ensure_importable

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutters"]
WINDOW = 8

# Rules by bit: a document fails a rule where its condition holds.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "long_words": "word_chars > 40 * n_words",
    "stutters": "100 * n_stutters > 20 * n_words",
}
# Versions of the acceptance policy. Published versions stay as they are; changes get a new number.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "long_words", "stutters"),
}


def mask(rules: tuple[str, ...] | list[str]) -> int:
    """Bit mask of rule names."""
    return sum(1 << list(RULES).index(r) for r in rules)


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words (a power of two) that occur twice or more in the text.

    Windows are numbered by doubling: two windows are equal if both their
    halves have equal numbers, so no text is compared or hashed twice.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) > len(words) - window:
        return 0  # a repeated window needs as many repeated words
    half = 1
    while half < window:
        _, ids = np.unique(ids[:-half] * len(words) + ids[half:], return_inverse=True)
        half *= 2
    repeated = np.bincount(ids)[ids] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += repeated
    covered[window:] -= repeated
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text. Words are separated by ASCII white space; null is an empty text."""
    text = text or ""
    data = text.encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(data.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        sum(map(eq, words, words[1:])),
    )


def failed_bits() -> Column:
    """The bits of all rules that a row of ``MEASURES`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit).cast("bigint")).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed: Column = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return failed


def ledger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, every measurement, and ``failed``, the bits of the failed rules.

    Null and empty texts measure zero and fail ``few_words``. Repeated rows
    give repeated rows. Other columns are left out. The plan is one scan
    without a shuffle; a text is measured whole, in memory that grows with
    its own length only.
    """
    ensure_importable(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], names=[id_col, *MEASURES])

    kind = df.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{m} bigint" for m in MEASURES)])
    measured = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return measured.withColumn("failed", failed_bits())


def passes(policy: int) -> Column:
    """Whether a ledger row satisfies a version of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy rejects: ``rule``, ``n_failed``, ``n_only`` (rejected by no other rule), ``n_docs``.

    The ledger is first reduced to one count per combination of bits, in
    each task before the shuffle, so this costs the same for any number of rules.
    """
    used = mask(POLICIES[policy])
    combined = rows.groupBy(F.col("failed").bitwiseAND(F.lit(used)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    counts = [F.struct(
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask([rule]))) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == mask([rule]), F.col("n"))), F.lit(0)).alias("n_only"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_docs"),
    ) for rule in POLICIES[policy]]
    return combined.agg(F.array(*counts).alias("_")).select(F.explode("_").alias("_")).select("_.*")


def accepted(df: DataFrame, policy: int, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text satisfies a version of the policy, with all their columns.

    The measurements are taken beside each row, so no join brings rows and verdicts together.
    """
    ensure_importable(df.sparkSession)

    @F.pandas_udf("array<bigint>")
    def measures(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(measure(text)))

    # Not deterministic to the planner, or it would measure again for every rule.
    held = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"),
                     measures.asNondeterministic()(F.col(f"`{text_col}`")).alias("_m"))
    measured = held.select("_row", *[F.col("_m")[i].alias(m) for i, m in enumerate(MEASURES)])
    return measured.withColumn("failed", failed_bits()).where(passes(policy)).select("_row.*")
