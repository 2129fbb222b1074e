"""Defects in the talk of car owners: alerts when a keyword is mentioned much
more than the week before, issues whose discussion grows alike, and words that
suddenly turn up in more posts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ductile.operators.clean import ascii_lower, keyword_hits
from ductile.plans.forum import FORUM_KEYWORD_DAILY_HITS_SQL, STAMP_SQL, TRACKED_KEYWORDS, with_stamp
from ductile.session import ensure_checkpoint_dir, ensure_importable
from ductile.sources import versions
from ductile.sources.readers import read_table

MENTIONS_SCHEMA = "keyword string, post_date date, board string, post_no bigint, month string"
DAILY_SCHEMA = "keyword string, post_date date, posts bigint, month string"
ALERTS_SCHEMA = ("keyword string, post_date date, posts bigint, week_posts bigint, prior_week_posts bigint, alert boolean, "
                 "month string")


def mentions(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Every dated post that mentions a keyword, once per day it is dated: ``keyword, post_date, board, post_no``."""
    dated = with_stamp(posts).where("post_date IS NOT NULL")
    return keyword_hits(dated.drop("keyword"), ["title", "body"], keywords).select(
        "keyword", "post_date", "board", "post_no").distinct()


# ---- Alerts ---------------------------------------------------------------

def weekly_alerts(daily: DataFrame) -> DataFrame:
    """Every day from a keyword's first to its last post, with the posts of the week up to it and of the week before.

    ``daily`` holds ``keyword, post_date, posts``. ``alert`` marks days on which the week has more than
    twice the posts of the week before. The windows run over days, not over posts.
    """
    span = daily.groupBy("keyword").agg(F.explode(F.sequence(F.min("post_date"), F.max("post_date"))).alias("post_date"))
    days = span.join(daily.select("keyword", "post_date", "posts"), ["keyword", "post_date"], "left").fillna(0, ["posts"])
    w = Window.partitionBy("keyword").orderBy("post_date")
    return days.select(
        "keyword", "post_date", "posts", F.sum("posts").over(w.rowsBetween(-6, 0)).alias("week_posts"),
        F.coalesce(F.sum("posts").over(w.rowsBetween(-13, -7)), F.lit(0)).alias("prior_week_posts"),
    ).withColumn("alert", F.col("week_posts") > 2 * F.col("prior_week_posts"))


def write_alert_batch(batch: DataFrame, path: str, keywords: Sequence[str]) -> None:
    """Add a batch of posts to the stored mentions, recount the months it touches, and renew the alerts.

    A mention is stored once however often its post arrives, so running a batch again changes nothing,
    and a late post corrects its own days.
    """
    spark = batch.sparkSession
    found = mentions(batch, keywords).withColumn("month", F.date_format("post_date", "yyyy-MM"))
    months = [r.month for r in found.select("month").distinct().collect()]
    if not months:
        return
    stored = versions.current(spark, f"{path}/mentions", MENTIONS_SCHEMA, "month").where(F.col("month").isin(months))
    new = found.join(stored, ["month", "keyword", "post_date", "board", "post_no"], "left_anti")
    versions.commit(new, f"{path}/mentions", "month", mode="append")
    counted = versions.current(spark, f"{path}/mentions", MENTIONS_SCHEMA, "month").where(F.col("month").isin(months)).groupBy(
        "keyword", "post_date", "month").agg(F.count(F.lit(1)).alias("posts"))
    versions.commit(counted, f"{path}/daily", "month")
    alerts = read_issue_days(spark, path).where("alert").withColumn("month", F.date_format("post_date", "yyyy-MM"))
    versions.commit(alerts, f"{path}/alerts", "month", mode="whole")


def read_issue_days(spark: SparkSession, path: str) -> DataFrame:
    """Every day of every keyword with its weekly posts, from the stored daily counts."""
    return weekly_alerts(versions.current(spark, f"{path}/daily", DAILY_SCHEMA, "month"))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The stored days with an alert."""
    return versions.current(spark, f"{path}/alerts", ALERTS_SCHEMA, "month").drop("month")


def alert_stream(spark: SparkSession, source_dir: str, source_schema: StructType | str, path: str, checkpoint: str,
                 keywords: Sequence[str] = tuple(TRACKED_KEYWORDS), files_per_batch: int | None = None) -> StreamingQuery:
    """Take the post files that are new in ``source_dir`` into the issue tables under ``path``, then stop.

    Run it whenever posts have arrived; the checkpoint tells it where to go on.
    """
    reader = spark.readStream.schema(source_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).writeStream.foreachBatch(
        lambda batch, _: write_alert_batch(batch, path, keywords)
    ).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# ---- Issues that grow alike -------------------------------------------------

def warped_distance(a: np.ndarray, b: np.ndarray, limit: float = np.inf) -> float:
    """Dynamic time warping distance of two curves; infinite as soon as it must exceed ``limit``.

    The table of partial distances is filled along its diagonals, a whole diagonal at a time.
    """
    n, m = len(a), len(b)
    older, last = np.full(n + 1, np.inf), np.full(n + 1, np.inf)  # the two diagonals before, by place in ``a``
    older[0] = 0.0
    for d in range(2, n + m + 1):
        low, high = max(1, d - m), min(n, d - 1)
        i = np.arange(low, high + 1)
        now = np.full(n + 1, np.inf)
        now[i] = np.abs(a[i - 1] - b[d - i - 1]) + np.minimum(np.minimum(last[i - 1], last[i]), older[i - 1])
        if d > 2 and min(now[i].min(), last.min()) > limit:
            return np.inf  # every way crosses one of two neighbouring diagonals
        older, last = last, now
    return float(last[n])


def least_distance(a: np.ndarray, b: np.ndarray) -> float:
    """A quick lower bound of the distance of two rising curves: each value of one lies at least so far from all of the other."""
    def outside(x: np.ndarray, y: np.ndarray) -> float:
        return float(np.maximum(np.maximum(y[0] - x, x - y[-1]), 0).sum())

    return max(outside(a, b), outside(b, a))


def growth_curves(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """The share of its posts that each issue (board and keyword) has had up to each day: ``board, keyword, curve``.

    A curve has one value per day from the first to the last post.
    """
    daily = mentions(posts, keywords).groupBy("board", "keyword", "post_date").agg(F.count(F.lit(1)).alias("posts"))
    span = daily.groupBy("board", "keyword").agg(
        F.sum("posts").alias("total"), F.explode(F.sequence(F.min("post_date"), F.max("post_date"))).alias("post_date"))
    w = Window.partitionBy("board", "keyword").orderBy("post_date")
    days = span.join(daily, ["board", "keyword", "post_date"], "left").select(
        "board", "keyword", "post_date", (F.sum(F.coalesce("posts", F.lit(0))).over(w) / F.col("total")).alias("share"))
    return days.groupBy("board", "keyword").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("post_date", "share"))), lambda d: d["share"]).alias("curve"))


def similar_curves(curves: DataFrame, k: int = 3, digits: int = 9, block: int = 256) -> DataFrame:
    """The ``k`` nearest other issues of each issue by time-warped distance, nearest first.

    Issues are dealt to blocks, and every task compares one block with another: it starts with the most
    promising pairs and skips those whose lower bound is worse than the ``k`` distances that it has. Its ``k`` best per
    issue go on to the final ranking. Ties go to the smaller board, then keyword.
    """
    spark = curves.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_importable(spark)
    stored = curves.checkpoint()
    blocks = -(-stored.count() // block) or 1
    dealt = stored.withColumn("at", F.pmod(F.xxhash64("board", "keyword"), F.lit(blocks)))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    left = dealt.select("board", "keyword", "curve", F.col("at").alias("own"), others.alias("other"))
    right = dealt.select("board", "keyword", "curve", others.alias("own"), F.col("at").alias("other"))

    def compare(issues: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        names = list(zip(candidates["board"], candidates["keyword"], strict=True))
        for board, keyword, curve in zip(issues["board"], issues["keyword"], issues["curve"], strict=True):
            bounds = [least_distance(curve, other) for other in candidates["curve"]]
            best: list[tuple[float, str, str]] = []
            for i in np.argsort(bounds, kind="stable"):
                if names[i] == (board, keyword):
                    continue
                limit = best[-1][0] + 10.0 ** -digits if len(best) == k else np.inf
                if bounds[i] > limit:
                    break
                distance = warped_distance(curve, candidates["curve"].iloc[i], limit)
                if distance < np.inf:
                    best = sorted([*best, (round(distance, digits), *names[i])])[:k]
            out += [(board, keyword, *b) for b in best]
        return pd.DataFrame(out, columns=["board", "keyword", "distance", "other_board", "other_keyword"])

    found = left.groupBy("own", "other").cogroup(right.groupBy("own", "other")).applyInPandas(
        compare, "board string, keyword string, distance double, other_board string, other_keyword string")
    w = Window.partitionBy("board", "keyword").orderBy("distance", "other_board", "other_keyword")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "board", "keyword", "rank", "other_board", "other_keyword", "distance")


# ---- Rising terms -----------------------------------------------------------

WHITE_SPACE = r"(?U)\s+"


def rising_terms(posts: DataFrame, k: int = 20, digits: int = 6) -> DataFrame:
    """The terms of each week whose share of posts rose most against the week before, by a two-proportion z-score.

    Terms are the white-space separated pieces of title and body, A to Z folded. A post counts once per week. Weeks start on
    Monday; a week after one without posts has no rows.
    """
    week = F.to_date(F.date_trunc("week", "post_date"))
    rows = with_stamp(posts).where("post_date IS NOT NULL").withColumn("week_start", week)
    total = rows.groupBy("week_start").agg(F.count_distinct("board", "post_no").alias("n"))
    words = F.array_distinct(F.split(ascii_lower(F.concat_ws(" ", "title", "body")), WHITE_SPACE))
    terms = rows.select("week_start", "board", "post_no", F.explode(words).alias("term")).where("term <> ''").distinct()
    counts = terms.groupBy("week_start", "term").agg(F.count(F.lit(1)).alias("posts"))
    before = counts.select(F.date_add("week_start", 7).alias("week_start"), "term", F.col("posts").alias("prior_posts"))
    total_before = total.select(F.date_add("week_start", 7).alias("week_start"), F.col("n").alias("m"))
    both = counts.join(before, ["week_start", "term"], "left").fillna(0, ["prior_posts"]).join(
        total.join(total_before, "week_start"), "week_start")
    c, b, n, m = (F.col(x).cast("double") for x in ("posts", "prior_posts", "n", "m"))
    p = (b + c) / (n + m)
    scored = both.where(F.col("posts") * F.col("m") > F.col("prior_posts") * F.col("n")).withColumn(
        "score", F.round((c / n - b / m) / F.sqrt(p * (1 - p) * (1 / n + 1 / m)), digits))
    w = Window.partitionBy("week_start").orderBy(F.col("score").desc(), "term")
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "week_start", "rank", "term", "posts", "prior_posts", "score")


def forum_similar_issues(spark: SparkSession, folder: str) -> DataFrame:
    """For each defect keyword on each board, the three issues whose discussion grew most alike."""
    return similar_curves(growth_curves(read_table(spark, folder, "board_posts"), TRACKED_KEYWORDS))


def forum_rising_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 terms of each week that turn up in a larger share of posts than the week before."""
    return rising_terms(read_table(spark, folder, "board_posts"))


# ---- Expected results as SQL (DuckDB) -------------------------------------

FORUM_ISSUE_ALERTS_SQL = f"""
WITH daily AS ({FORUM_KEYWORD_DAILY_HITS_SQL}),
days AS (SELECT keyword, CAST(unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY)) AS DATE) AS post_date
         FROM daily GROUP BY keyword),
filled AS (SELECT keyword, post_date, coalesce(post_count, 0) AS posts FROM days LEFT JOIN daily USING (keyword, post_date)),
weeks AS (SELECT *, sum(posts) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS week_posts,
                 coalesce(sum(posts) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS prior_week_posts
          FROM filled WINDOW w AS (PARTITION BY keyword ORDER BY post_date))
SELECT *, week_posts > 2 * prior_week_posts AS alert FROM weeks
"""

FORUM_RISING_TERMS_SQL = STAMP_SQL + r"""
, r AS (SELECT date_trunc('week', post_date)::DATE AS w, board, post_no,
               translate(title || ' ' || body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
        FROM p WHERE post_date IS NOT NULL),
n AS (SELECT w, count(DISTINCT (board, post_no)) AS n FROM r GROUP BY w),
c AS (SELECT w, term, count(DISTINCT (board, post_no)) AS c FROM (
        SELECT w, board, post_no, unnest(regexp_split_to_array(t, '[\s\x0B\x{85}\p{Z}]+')) AS term FROM r)
      WHERE term <> '' GROUP BY w, term),
b AS (SELECT c.w, c.term, c.c, coalesce(q.c, 0) AS b, n.n, m.n AS m
      FROM c JOIN n ON c.w = n.w JOIN n m ON m.w = c.w - 7 LEFT JOIN c q ON q.w = c.w - 7 AND q.term = c.term),
shares AS (SELECT *, (b + c) / (n + m) AS p FROM b WHERE c * m > b * n),
z AS (SELECT *, round((c / n - b / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)), 6) AS score FROM shares)
SELECT w AS week_start, CAST(row_number() OVER (PARTITION BY w ORDER BY score DESC, term) AS INTEGER) AS rank, term,
       c AS posts, b AS prior_posts, score
FROM z QUALIFY rank <= 20
"""
