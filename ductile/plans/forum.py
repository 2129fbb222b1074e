"""Car-owner forum posts: split raw post stamps into date and time, save and
load posts with gap-free ids, search them for keywords, count posts per day,
split threaded comments, and pair listing links with fetched details.

Input: ``board_posts``, posts extracted from three boards by keyword search.
Each board shows its post time in its own format:

* ``autoboard``: ``yyyy.MM.dd (weekday) HH:mm``
* ``gallery``: ``yyyy-MM-dd HH:mm:ss``
* ``bbs``: ``yyyy.MM.dd HH:mm:ss``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ductile.operators.clean import keyword_hits, keyword_search
from ductile.operators.generate import request_grid
from ductile.operators.windows import assign_row_ids, cumulative_daily_counts, first_per_key
from ductile.session import new_output_dir
from ductile.sources.readers import read_table, scan_csv_multiline, scan_or_empty
from ductile.sources.sinks import enforce_schema, sink_csv, table_append

# Stamp pattern per board: group 1 is the date text, group 2 the time HH:mm.
STAMP_FORMATS = {
    "autoboard": (r"(?U)^(\d{4}\.\d{2}\.\d{2}) \(\w+\) ((?:[01]\d|2[0-3]):[0-5]\d)$", "yyyy.MM.dd"),
    "gallery": (r"^(\d{4}-\d{2}-\d{2}) ((?:[01]\d|2[0-3]):[0-5]\d):[0-5]\d$", "yyyy-MM-dd"),
    "bbs": (r"^(\d{4}\.\d{2}\.\d{2}) ((?:[01]\d|2[0-3]):[0-5]\d):[0-5]\d$", "yyyy.MM.dd"),
}
# Keywords tracked in the daily hit counts; the first-post report uses the first.
TRACKED_KEYWORDS = ["누수", "배터리", "리콜", "EV", "소음"]
FIRST_POST_KEYWORD = "누수"

POST_TABLE_SCHEMA = StructType([
    StructField("post_id", LongType(), False),
    StructField("board", StringType(), False),
    StructField("post_no", LongType(), False),
    StructField("post_date", DateType(), True),
    StructField("post_time", StringType(), True),
    StructField("title", StringType(), True),
    StructField("body", StringType(), True),
    StructField("comments", StringType(), True),
])
TRANSFORMED_COLUMNS = ["board", "post_no", "keyword", "title", "post_date", "post_time", "body", "comments"]
TRANSFORMED_SCHEMA = ("board string, post_no bigint, keyword string, title string, post_date date, "
                      "post_time string, body string, comments string")


def post_stamp(board: str = "board", posted: str = "posted") -> tuple[Column, Column]:
    """``(post_date, post_time)`` from a board's raw stamp; both null when it does not parse."""
    date_expr, time_expr = F.lit(None).cast("date"), F.lit(None).cast("string")
    for name, (pattern, fmt) in STAMP_FORMATS.items():
        is_board = F.col(board) == F.lit(name)
        d = F.try_to_date(F.regexp_extract(F.col(posted), pattern, 1), fmt)
        date_expr = F.when(is_board, d).otherwise(date_expr)
        time_expr = F.when(is_board & d.isNotNull(), F.regexp_extract(F.col(posted), pattern, 2)).otherwise(time_expr)
    return date_expr, time_expr


def with_stamp(posts: DataFrame) -> DataFrame:
    d, t = post_stamp()
    return posts.withColumns({"post_date": d, "post_time": t})


def transform_posts(posts: DataFrame) -> DataFrame:
    """Posts with the raw stamp replaced by ``post_date`` and ``post_time``."""
    return with_stamp(posts).select(*TRANSFORMED_COLUMNS)


def save_posts_csv(transformed: DataFrame, path: str) -> DataFrame:
    """Write posts as CSV part files (header, newlines quoted) and read them back."""
    sink_csv(transformed, path)
    return scan_csv_multiline(transformed.sparkSession, path, TRANSFORMED_SCHEMA)


def load_posts(transformed: DataFrame, table_path: str) -> DataFrame:
    """Append posts to the post table with ids continuing after the stored maximum.

    Ids are gap-free and follow ``(board, post_no, keyword, crawled_at)``
    when that column is present. The declared schema is enforced before the
    write. Returns the stored table.
    """
    spark = transformed.sparkSession
    stored = scan_or_empty(spark, table_path, POST_TABLE_SCHEMA)
    start = stored.agg(F.coalesce(F.max("post_id"), F.lit(0))).first()[0]
    order = [c for c in ["board", "post_no", "keyword", "crawled_at"] if c in transformed.columns]
    numbered = assign_row_ids(transformed, order, out="post_id", start=int(start))
    table_append(enforce_schema(numbered, POST_TABLE_SCHEMA), table_path)
    return spark.read.schema(POST_TABLE_SCHEMA).parquet(table_path)


def first_posts(posts: DataFrame, keywords: list[str]) -> DataFrame:
    """Posts mentioning a keyword, the earliest per title, with positions by date.

    The keyword filter runs first, then one post per exact title is kept
    (earliest date and time, nulls first, then board and post number).
    Positions follow the date (nulls first), ties by title; they are
    numbered without a single-partition window.
    """
    hits = keyword_search(with_stamp(posts), ["title", "body"], keywords)
    first = first_per_key(hits, "title", [
        F.col("post_date").asc_nulls_first(), F.col("post_time").asc_nulls_first(),
        F.col("board").asc(), F.col("post_no").asc()])
    cols = ["title", "post_date", "post_time", "board", "post_no", "body"]
    numbered = assign_row_ids(first.select(*cols), ["post_date", "title"], out="position")
    return numbered.select(F.col("position").cast("int"), *cols)


def keyword_daily_hits(posts: DataFrame, keywords: list[str]) -> DataFrame:
    """Distinct posts ``(board, post_no)`` per tracked keyword and day."""
    hits = keyword_hits(with_stamp(posts).where(F.col("post_date").isNotNull()), ["title", "body"], keywords)
    return hits.groupBy("keyword", "post_date").agg(F.count_distinct("board", "post_no").alias("post_count"))


def comment_lines(posts: DataFrame) -> DataFrame:
    """One row per comment of ``bbs`` posts: ``MM.dd HH:mm:ss: text`` pieces
    joined by `` | ``. A piece without ``': '`` is a comment without a time."""
    bbs = posts.where((F.col("board") == "bbs") & F.col("comments").isNotNull())
    pieces = bbs.select("post_no", "keyword", F.posexplode(F.split("comments", r" \| ")).alias("i", "piece"))
    at = F.instr("piece", ": ")
    return pieces.select(
        "post_no", "keyword", (F.col("i") + 1).cast("int").alias("comment_no"),
        F.when(at > 0, F.substring_index("piece", ": ", 1)).alias("stamp"),
        F.when(at > 0, F.expr("substr(piece, instr(piece, ': ') + 2)")).otherwise(F.col("piece")).alias("text"),
    )


def listing_details(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Each listing link (``board, keyword, title, post_url``) with its fetched detail page, if any.

    ``pages`` holds ``post_url, crawled_at, posted, body, comments``. A page fetched more than once counts as it was
    first; of equal times, the smallest texts count. ``fetched`` is false for links
    still waiting for their page. Repeated links stay repeated.
    """
    first = pages.groupBy("post_url").agg(F.min(F.struct("crawled_at", "posted", "body", "comments")).alias("page"))
    return links.join(first, "post_url", "left").select(
        "board", "keyword", "title", "post_url", F.col("page").isNotNull().alias("fetched"),
        "page.posted", "page.body", "page.comments")


def next_fetch_list(paired: DataFrame) -> DataFrame:
    """The links without a page, each URL once."""
    return paired.where("NOT fetched").select("post_url").distinct()


# Search URL pattern per board: keyword, page number.
SEARCH_TEMPLATES = {
    "autoboard": "https://autoboard.example/search?keyword=%s&page=%d",
    "gallery": "https://gallery.example/search?s_keyword=%s&page=%d",
    "bbs": "https://bbs.example/search?q=%s&page=%d",
}


NO_TEMPLATE = "no search URL pattern for this board"


def search_requests(posts: DataFrame) -> DataFrame:
    """Search request URLs for every board and keyword seen, with as many pages as it has stored posts.

    How many posts a board shows per page is not stored. Every result page
    shows at least one, so these pages reach all stored posts whatever that
    number is; a crawler stops at the first page without posts. A board
    without a URL pattern gives one row per keyword, with a null page and
    URL and the ``reason``.
    """
    found = posts.groupBy("board", "keyword").agg(
        F.greatest(F.count_distinct("post_no"), F.lit(1)).cast("int").alias("pages"))
    known = F.coalesce(F.col("board").isin(*SEARCH_TEMPLATES), F.lit(False))
    out = found.where(~known).select(
        "board", "keyword", F.lit(None).cast("int").alias("page"), F.lit(None).cast("string").alias("url"),
        F.lit(NO_TEMPLATE).alias("reason"))
    for b, t in SEARCH_TEMPLATES.items():
        grid = request_grid(found.where(F.col("board") == b), "keyword", t, F.col("pages"))
        out = out.unionByName(grid.select(F.lit(b).alias("board"), "keyword", "page", "url",
                                          F.lit(None).cast("string").alias("reason")))
    return out


def forum_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Search URLs to re-crawl every board for every keyword it was searched with."""
    return search_requests(_posts(spark, folder))


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "board_posts")


def forum_post_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with date and time split out, saved as CSV and read back."""
    return save_posts_csv(transform_posts(_posts(spark, folder)), new_output_dir(spark, "posts-csv"))


def forum_post_load(spark: SparkSession, folder: str) -> DataFrame:
    """Posts loaded into a new post table with ids from 1."""
    posts = _posts(spark, folder)
    return load_posts(with_stamp(posts), new_output_dir(spark, "post-table"))


def forum_keyword_first_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest post per title mentioning the leak keyword, by date."""
    return first_posts(_posts(spark, folder), [FIRST_POST_KEYWORD])


def forum_keyword_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matching posts per tracked keyword and day."""
    return keyword_daily_hits(_posts(spark, folder), TRACKED_KEYWORDS)


def forum_cumulative_daily_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per day with a running total."""
    return cumulative_daily_counts(with_stamp(_posts(spark, folder)), "post_date")


def forum_comment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per timed comment of threaded-board posts."""
    return comment_lines(_posts(spark, folder))


# ---- Expected results as SQL (DuckDB) -------------------------------------

STAMP_SQL = """
WITH s AS (
  SELECT *,
    CASE board
      WHEN 'autoboard' THEN try_strptime(regexp_extract(posted, '^(\\d{4}\\.\\d{2}\\.\\d{2}) \\([\\p{L}\\p{N}_]+\\) ((?:[01]\\d|2[0-3]):[0-5]\\d)$', 1), '%Y.%m.%d')
      WHEN 'gallery' THEN try_strptime(regexp_extract(posted, '^(\\d{4}-\\d{2}-\\d{2}) ((?:[01]\\d|2[0-3]):[0-5]\\d):[0-5]\\d$', 1), '%Y-%m-%d')
      WHEN 'bbs' THEN try_strptime(regexp_extract(posted, '^(\\d{4}\\.\\d{2}\\.\\d{2}) ((?:[01]\\d|2[0-3]):[0-5]\\d):[0-5]\\d$', 1), '%Y.%m.%d')
    END::DATE AS post_date,
    CASE board
      WHEN 'autoboard' THEN regexp_extract(posted, '^(\\d{4}\\.\\d{2}\\.\\d{2}) \\([\\p{L}\\p{N}_]+\\) ((?:[01]\\d|2[0-3]):[0-5]\\d)$', 2)
      WHEN 'gallery' THEN regexp_extract(posted, '^(\\d{4}-\\d{2}-\\d{2}) ((?:[01]\\d|2[0-3]):[0-5]\\d):[0-5]\\d$', 2)
      WHEN 'bbs' THEN regexp_extract(posted, '^(\\d{4}\\.\\d{2}\\.\\d{2}) ((?:[01]\\d|2[0-3]):[0-5]\\d):[0-5]\\d$', 2)
    END AS raw_time
  FROM board_posts),
p AS (SELECT * EXCLUDE (raw_time), CASE WHEN post_date IS NOT NULL THEN raw_time END AS post_time FROM s)
"""

FORUM_POST_TRANSFORM_SQL = STAMP_SQL + (
    "SELECT board, post_no, keyword, title, post_date, post_time, body, comments FROM p")

FORUM_POST_LOAD_SQL = STAMP_SQL + """
SELECT row_number() OVER (ORDER BY board, post_no, keyword, crawled_at) AS post_id, board, post_no, post_date,
       post_time, title, body, comments FROM p
"""


def _fold_sql(c: str) -> str:
    return f"translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


FORUM_KEYWORD_FIRST_POSTS_SQL = STAMP_SQL + f"""
, hits AS (SELECT * FROM p WHERE contains({_fold_sql('title')}, '누수') OR contains({_fold_sql('body')}, '누수')),
firsts AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY title
           ORDER BY post_date ASC NULLS FIRST, post_time ASC NULLS FIRST, board, post_no) = 1)
SELECT CAST(row_number() OVER (ORDER BY post_date ASC NULLS FIRST, title) AS INTEGER) AS position,
       title, post_date, post_time, board, post_no, body FROM firsts
"""

FORUM_KEYWORD_DAILY_HITS_SQL = STAMP_SQL + f"""
, kw AS (SELECT unnest(['누수', '배터리', '리콜', 'EV', '소음']) AS keyword)
SELECT kw.keyword, p.post_date, count(DISTINCT (p.board, p.post_no)) AS post_count
FROM p JOIN kw ON contains({_fold_sql('p.title')}, {_fold_sql('kw.keyword')})
               OR contains({_fold_sql('p.body')}, {_fold_sql('kw.keyword')})
WHERE p.post_date IS NOT NULL GROUP BY 1, 2
"""

FORUM_CUMULATIVE_DAILY_POSTS_SQL = STAMP_SQL + """
SELECT post_date, daily_posts, sum(daily_posts) OVER (ORDER BY post_date) AS cumulative_posts
FROM (SELECT post_date, count(*) AS daily_posts FROM p WHERE post_date IS NOT NULL GROUP BY 1)
"""

FORUM_SEARCH_REQUESTS_SQL = f"""
WITH k AS (SELECT board, keyword, count(DISTINCT post_no) AS pages,
                  coalesce(board IN ('autoboard', 'gallery', 'bbs'), false) AS known FROM board_posts GROUP BY ALL),
p AS (SELECT board, keyword, CAST(unnest(range(1, greatest(pages, 1) + 1)) AS INTEGER) AS page FROM k WHERE known)
SELECT board, keyword, page,
  CASE board WHEN 'autoboard' THEN 'https://autoboard.example/search?keyword='
             WHEN 'gallery' THEN 'https://gallery.example/search?s_keyword='
             ELSE 'https://bbs.example/search?q=' END || url_encode(keyword) || '&page=' || page AS url,
  NULL AS reason
FROM p
UNION ALL SELECT board, keyword, NULL, NULL, '{NO_TEMPLATE}' FROM k WHERE NOT known
"""

FORUM_COMMENT_LINES_SQL = """
WITH pieces AS (
  SELECT post_no, keyword, unnest(string_split(comments, ' | ')) AS piece,
         unnest(range(1, len(string_split(comments, ' | ')) + 1)) AS comment_no
  FROM board_posts WHERE board = 'bbs' AND comments IS NOT NULL)
SELECT post_no, keyword, CAST(comment_no AS INTEGER) AS comment_no,
       CASE WHEN strpos(piece, ': ') > 0 THEN substr(piece, 1, strpos(piece, ': ') - 1) END AS stamp,
       CASE WHEN strpos(piece, ': ') > 0 THEN substr(piece, strpos(piece, ': ') + 2) ELSE piece END AS text
FROM pieces
"""
