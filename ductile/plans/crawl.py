"""Turn crawled pages of car-owner boards into a post table, keeping every page without a post as a reject."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.operators.html import Page
from ductile.plans.forum import post_stamp
from ductile.session import ensure_importable

# Where each board's pages show their parts: tag and class. A page belongs to the first board whose body it has.
# ``stamp`` may name an attribute that holds the text.
PROFILES = {
    "autoboard": {"body": ("div", "bodyCont"), "title": ("h1", "articleTitle"), "stamp": ("span", "countGroup", None),
                  "comment": ("dd", "comment")},
    "gallery": {"body": ("div", "write_div"), "title": ("h1", "title_headtext"), "stamp": ("span", "gall_date", "title"),
                "comment": ("div", "comment_txt")},
    "bbs": {"body": ("div", "view_content"), "title": ("span", "title_subject"), "stamp": ("span", "gall_date", None),
            "comment": ("li", "ub-content")},
}
PARSED = "url string, board string, title string, posted string, body string, comments array<string>, reject_reason string"


def read_post(html: str | None) -> tuple:
    """(board, title, posted, body, comments) of a post page; raises ``ValueError`` for any other page."""
    if not html or not html.strip():
        raise ValueError("empty page")
    page = Page(html)
    for board, parts in PROFILES.items():
        body = page.select(*parts["body"])
        if not body:
            continue
        tag, cls, attribute = parts["stamp"]
        title, stamp = page.select(*parts["title"]), page.select(tag, cls)
        posted = None
        if stamp:
            posted = page.nodes[stamp[0]].attrs.get(attribute) if attribute else page.text(stamp[0], skip_raw=False)
        comments = [page.text(c).strip() for c in page.select(*parts["comment"])]
        return (board, page.text(title[0]).strip() if title else None, posted, page.text(body[0]).strip(),
                [c for c in comments if c])
    raise ValueError("no post of a known board")


def parse_crawl(pages: DataFrame) -> DataFrame:
    """One row per page of ``url`` and ``html``: the post on it, or the reason why there is none.

    Returns ``url, title, post_date, post_time, body, comments, reject_reason``. Texts come without white space at their
    ends, comments without empty ones. No page, however malformed, is lost or stops the job.
    """
    ensure_importable(pages.sparkSession)
    names = [c.split()[0] for c in PARSED.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url, html in zip(batch["url"], batch["html"], strict=True):
                try:
                    out.append((url, *read_post(html), None))
                except Exception as problem:  # noted with the page, whatever it is
                    out.append((url, None, None, None, None, None, str(problem) or type(problem).__name__))
            yield pd.DataFrame(out, columns=names)

    date, time = post_stamp()
    return pages.select("url", "html").mapInPandas(run, PARSED).select(
        "url", "title", date.alias("post_date"), time.alias("post_time"), "body", "comments", "reject_reason")


def load_crawl(pages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the pages once and store two tables under the new folder ``path``; returns posts and rejects."""
    spark = pages.sparkSession
    parsed = parse_crawl(pages)
    kind = F.when(F.col("reject_reason").isNull(), "posts").otherwise("rejects")
    parsed.withColumn("table", kind).write.partitionBy("table").parquet(path)
    stored = spark.read.schema(parsed.withColumn("table", kind).schema).parquet(path)
    return tuple(stored.where(F.col("table") == t).drop("table") for t in ("posts", "rejects"))
