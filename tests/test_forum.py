"""Forum post jobs against DuckDB, plus edge cases for stamps, ids and keywords."""

from __future__ import annotations

import datetime as dt
import pytest

from ductile.plans import forum
from tests.oracle import assert_same_rows

CASES = [
    (forum.forum_post_transform, forum.FORUM_POST_TRANSFORM_SQL),
    (forum.forum_post_load, forum.FORUM_POST_LOAD_SQL),
    (forum.forum_keyword_first_posts, forum.FORUM_KEYWORD_FIRST_POSTS_SQL),
    (forum.forum_keyword_daily_hits, forum.FORUM_KEYWORD_DAILY_HITS_SQL),
    (forum.forum_cumulative_daily_posts, forum.FORUM_CUMULATIVE_DAILY_POSTS_SQL),
    (forum.forum_comment_lines, forum.FORUM_COMMENT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "board string, post_no bigint, keyword string, title string, posted string, "
                                       "body string, comments string")


def test_stamps_per_board(spark):
    # Made-up posts for the test.
    df = _posts(spark, [
        ("autoboard", 1, "k", "t", "2031.12.03 (수) 14:22", "b", None),
        ("gallery", 2, "k", "t", "2031-12-03 14:22:10", "b", None),
        ("bbs", 3, "k", "t", "2031.12.03 14:22:10", "b", None),
        ("bbs", 4, "k", "t", "No date_time", "b", None),
        ("autoboard", 5, "k", "t", "2031-12-03 14:22:10", "b", None),
        ("gallery", 6, "k", "t", "", "b", None),
    ])
    got = {r.post_no: (str(r.post_date), r.post_time) for r in forum.with_stamp(df).collect()}
    assert got[1] == got[2] == got[3] == ("2031-12-03", "14:22")
    assert got[4] == got[5] == got[6] == ("None", None)


def test_ids_continue_after_stored_maximum(spark, tmp_path):
    df = forum.with_stamp(_posts(spark, [("bbs", i, "k", "t", "", "b", None) for i in range(5)]))
    path = str(tmp_path / "posts")
    first = forum.load_posts(df, path)
    assert sorted(r.post_id for r in first.collect()) == [1, 2, 3, 4, 5]
    second = forum.load_posts(df, path)
    assert sorted(r.post_id for r in second.collect()) == list(range(1, 11))


def test_keyword_folding_is_ascii_only(spark):
    df = _posts(spark, [("bbs", 1, "k", "new ev", "", "", None), ("bbs", 2, "k", "Ev", "", "", None),
                        ("bbs", 3, "k", "ÉV", "", "", None)])
    hits = forum.keyword_search(df, ["title", "body"], ["EV"]) if hasattr(forum, "keyword_search") else None
    assert sorted(r.post_no for r in hits.collect()) == [1, 2]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_search_requests_match_expected(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(forum.forum_search_requests(spark, folder), forum.FORUM_SEARCH_REQUESTS_SQL, folder)


def test_search_requests_reach_every_hit_and_board(spark):
    # Made-up posts: one search with more than five hits, one of them stored twice, and a board without a URL pattern.
    df = _posts(spark, [("bbs", i % 12, "k", "t", "", "", None) for i in range(13)] + [("club", 1, "k", "t", "", "", None)])
    rows = forum.search_requests(df).collect()
    assert sorted(r.page for r in rows if r.board == "bbs") == list(range(1, 13))
    assert [(r.keyword, r.url, bool(r.reason)) for r in rows if r.board == "club"] == [("k", None, True)]


def test_listing_details_ties_and_fetch_list(spark):
    # Made-up links and pages: a page fetched twice, two pages of the same time, a link without a page, found twice.
    links = spark.createDataFrame([("b", "k", "t", u) for u in ("u1", "u1", "u2", "u3", "u3")],
                                  "board string, keyword string, title string, post_url string")
    day = [dt.datetime(2032, 1, d) for d in (1, 2)]
    pages = spark.createDataFrame(
        [("u1", day[1], "p", "late", "c"), ("u1", day[0], "q", "early", None), ("u2", day[0], "p", "b", "c"),
         ("u2", day[0], None, "z", "c"), ("u9", day[0], "p", "unlinked", "c")],
        "post_url string, crawled_at timestamp_ntz, posted string, body string, comments string")
    paired = forum.listing_details(links, pages)
    assert sorted((r.post_url, r.fetched, r.posted, r.body) for r in paired.collect()) == [
        ("u1", True, "q", "early"), ("u1", True, "q", "early"), ("u2", True, None, "z"),
        ("u3", False, None, None), ("u3", False, None, None)]
    assert [r.post_url for r in forum.next_fetch_list(paired).collect()] == ["u3"]
