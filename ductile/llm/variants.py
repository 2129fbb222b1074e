"""Group spelling variants: words one letter apart, each led to its usual form.

Candidates come from FM-indexes over the vocabulary, with a delimiter around
every word. Two words one edit apart share the first or the last half of the
shorter one. So a search matches that half exactly and goes on through the
other half, in either direction, allowing one error. Its state is a range of
suffix ranks, and a letter narrows the range in one step.

The vocabulary is dealt to indexes of bounded size by length and half, so
words that can be near meet and an index never holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir, ensure_importable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Entries per index, and queries searched at once.
INDEX_WORDS = 50_000
QUERIES = 10_000


class WordIndex:
    """An FM-index over distinct words given in ascending order, for matching them from the end."""

    def __init__(self, words: list[str]) -> None:
        text = np.array(["\0" + "\0".join(words) + "\0"]).view(np.uint32)
        self.letters, self.text = np.unique(text, return_inverse=True)  # code 0 is the delimiter
        n = len(self.text)
        order = self._suffix_order()
        before = self.text[order - 1]
        real = order > 0
        self.before, self.n = np.where(real, before, 0), n
        # (letter, rank) of all letters before a suffix, sorted: a place in this list is a rank one letter further.
        self.steps = np.sort((before * n + np.arange(n))[real])
        self.delimiters = len(words) + 1

    def _suffix_order(self) -> np.ndarray:
        """Suffixes by their letters up to the next delimiter, then by place, sorting twice as many letters each time."""
        n = len(self.text)
        ends = np.flatnonzero(self.text == 0)
        left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        rank, width, longest = self.text.astype(np.int64), 1, int(left.max())
        while width <= longest:
            further = np.where(left >= width, rank[np.minimum(np.arange(n) + width, n - 1)], 0)
            rank = np.unique(rank * n + further, return_inverse=True)[1]
            width *= 2
        return np.argsort(rank, kind="stable")

    def step(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Rank one letter further to the left; of a range, apply it to both ends."""
        return np.searchsorted(self.steps, letter * self.n + rank) + (letter > 0)

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letter codes of all words end to end, and where each word starts. All letters must be in the index."""
        flat = np.array(["".join(words)]).view(np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        return np.searchsorted(self.letters, flat), np.cumsum(size) - size

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word): the indexed words that share the last ``exact`` letters and have one error before them."""
        flat, start = self.codes(words)
        query, left = np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words))
        stop = left - exact
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.delimiters)
        while (going := np.flatnonzero(left > stop)).size:
            letter = flat[start[going] + left[going] - 1]
            low[going], high[going] = self.step(letter, low[going]), self.step(letter, high[going])
            left[going] -= 1
        found = []
        wrong = [np.zeros(0, np.int64)] * 4  # query, letters left, range: states with their error behind them
        while len(query) or len(wrong[0]):
            if len(query):
                wrong = [np.concatenate(x) for x in zip(wrong, *self._errors(flat, start, query, left, low, high), strict=True)]
            done = wrong[1] == 0
            ended = [x[done] for x in wrong]
            first, last = (self.step(np.zeros(len(ended[0]), np.int64), r) for r in ended[2:])
            hit = last > first
            found.append((ended[0][hit], first[hit]))
            wrong = self._follow(flat, start, *[x[~done] for x in wrong])
            more = left > 0
            query, left, low, high = self._follow(flat, start, *[x[more] for x in (query, left, low, high)])
        pairs = np.unique(np.concatenate([q * self.n + w for q, w in found])) if found else np.zeros(0, np.int64)
        return pairs // self.n, pairs % self.n

    def _follow(self, flat, start, query, left, low, high) -> list[np.ndarray]:
        """Match one more letter of every state; states without a match end."""
        letter = flat[start[query] + left - 1]
        low, high = self.step(letter, low), self.step(letter, high)
        return [x[high > low] for x in (query, left - 1, low, high)]

    def _errors(self, flat, start, query, left, low, high) -> Iterator[list[np.ndarray]]:
        """States after one error here: a letter of the query left out, another one put in, or one replaced."""
        some = left > 0
        yield [query[some], left[some] - 1, low[some], high[some]]
        state, letter = self._letters(low, high)
        low, high = self.step(letter, low[state]), self.step(letter, high[state])
        query, left = query[state], left[state]
        yield [query, left, low, high]
        other = left > 0
        other[other] = flat[start[query[other]] + left[other] - 1] != letter[other]
        yield [query[other], left[other] - 1, low[other], high[other]]

    def _letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(state, letter) for every letter that stands before a range: read from short ranges, tried on long ones."""
        n = len(self.letters)
        size = high - low
        short = np.flatnonzero(size <= n)
        state = np.repeat(short, size[short])
        at = np.repeat(low[short] - np.cumsum(size[short]) + size[short], size[short]) + np.arange(len(state))
        long = np.flatnonzero(size > n)
        tried, letter = np.repeat(long, n), np.tile(np.arange(n), len(long))
        there = self.step(letter, high[tried]) > self.step(letter, low[tried])
        every = np.concatenate([np.unique(state * n + self.before[at]), tried[there] * n + letter[there]])
        every = every[every % n > 0]
        return every // n, every % n


def words_of(df: DataFrame, text_col: str, pattern: str, keep: str | None = None) -> DataFrame:
    """One row per word of every whole text: the runs of characters in ``pattern``, a set like ``A-Za-z``.

    A to Z become lower case. ``keep`` names a column to keep beside ``word``. Null texts have no words.
    """
    kept = [F.col(f"`{keep}`")] if keep else []
    runs = df.select(*kept, F.explode(F.split(F.col(f"`{text_col}`"), f"[^{pattern}]+")).alias("word")).where("word <> ''")
    return runs.withColumn("word", F.translate("word", UPPER, LOWER))


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """All ordered pairs of words exactly one inserted, deleted or replaced letter apart: ``word, near, near_n``.

    ``words`` has distinct ``word`` of at least ``least_length`` (2 or more) letters, and ``n``.
    """
    ensure_importable(words.sparkSession)
    indexes = max(1, 4 * words.count() // INDEX_WORDS)
    size = F.char_length("word")
    # ``shorter`` is the length of the shorter word of a pair.
    both = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("shorter")).where(F.col("shorter") >= least_length)
    front = F.floor(F.col("shorter") / 2).cast("int")
    dealt = both.select("word", "n", "shorter", F.explode(F.array(
        F.struct(F.lit(True).alias("start"), F.substring("word", F.lit(1), front).alias("half")),
        F.struct(F.lit(False).alias("start"), F.right("word", F.col("shorter") - front).alias("half")))).alias("side"))
    dealt = dealt.select("word", "n", "shorter", "side.start", F.pmod(F.xxhash64("side", "shorter"), F.lit(indexes)).alias("index"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        start = bool(rows["start"].iloc[0])
        turned = rows["word"].str[::-1] if start else rows["word"]
        n_of = dict(zip(turned, rows["n"], strict=True))
        listed = sorted(n_of)
        index = WordIndex(listed)
        shorter = rows["shorter"].to_numpy().astype(np.int64)
        exact = shorter // 2 if start else shorter - shorter // 2
        queries, out = turned.tolist(), []
        for i in range(0, len(queries), QUERIES):
            for q, w in zip(*index.near(queries[i:i + QUERIES], exact[i:i + QUERIES]), strict=True):
                word, near, m = queries[i + q], listed[w], shorter[i + q]
                # Each pair counts once: for its shorter length, and from the end only if the starts differ.
                if min(len(word), len(near)) == m and (start or word[:m // 2] != near[:m // 2]):
                    out.append((word[::-1], near[::-1], n_of[near]) if start else (word, near, n_of[near]))
        return pd.DataFrame(out, columns=["word", "near", "near_n"])

    return dealt.groupBy("start", "index").applyInPandas(search, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every frequent word, from a table with one row per occurrence in column ``word``.

    Words of at least ``least_length`` letters and ``least_count`` occurrences take part. A word's ``form`` is the
    most frequent word one letter apart (ties: the first in code-point order), if it occurs at least
    ``ratio`` (2 or more) times as often; else null. ``root`` is where the forms lead in the end, the word itself if it
    has none. Also returns ``n``, the occurrences; ``n_near``, the words one letter apart; and ``form_n``.
    Null words are left out; other columns too.
    """
    ensure_checkpoint_dir(words.sparkSession)
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least_count).checkpoint()
    near = near_words(counted, least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("top"))
    joined = counted.join(near, "word", "left")
    usual = -F.col("top.minus") >= ratio * F.col("n")
    found = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("top.near")).alias("form"),
                          F.when(usual, -F.col("top.minus")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """The end of every chain of forms. Each round doubles the steps taken, and every step multiplies the frequency."""
    ahead = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = ahead.join(further, "root", "left").checkpoint()
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return ahead
