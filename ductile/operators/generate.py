"""Row generators: search-request grids and date slices, expanded with
``sequence`` + ``explode`` on the executors (no loops on the Spark driver)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def request_grid(
    keywords: DataFrame,
    keyword: str,
    template: str,
    pages: int | Column,
    cursor_start: int | None = None,
    cursor_stop: int | None = None,
    cursor_step: int = -10000,
) -> DataFrame:
    """One search request per keyword, page number and (optionally) cursor.

    ``pages`` is the number of pages, the same for all keywords or a column of ``keywords``.
    ``template`` is a ``format_string`` pattern receiving the URL-encoded
    keyword, the page number and, when cursors are given, the cursor, e.g.
    ``"https://board.example/search?q=%s&page=%d&search_pos=%d"``. Cursors run
    from ``cursor_start`` towards ``cursor_stop`` by ``cursor_step``.
    """
    out = keywords.select(F.col(keyword).alias("keyword"), F.lit(pages).alias("_pages")).distinct().withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.col("_pages")))).drop("_pages")
    args = [F.url_encode("keyword"), F.col("page")]
    if cursor_start is not None:
        if cursor_stop is None or (cursor_stop - cursor_start) * cursor_step < 0:
            raise ValueError("the cursor range does not run in the direction of its step")
        out = out.withColumn("cursor", F.explode(F.sequence(F.lit(cursor_start), F.lit(cursor_stop),
                                                            F.lit(cursor_step))))
        args.append(F.col("cursor"))
    return out.withColumn("url", F.format_string(template, *args))


def date_slices(ranges: DataFrame, start: str, end: str, step_days: int = 1) -> DataFrame:
    """Cut inclusive date ranges into slices of ``step_days`` days.

    ``start`` and ``end`` are text columns holding ``yyyy-MM-dd`` dates or
    ``MM-yyyy`` months (a month means its first or last day). A range whose
    start is after its end is an error, since ``sequence`` would count down.
    Returns the range columns plus ``slice_start`` and ``slice_end``.
    """
    def as_date(c: str, last: bool):
        month = F.try_to_date(F.concat(F.lit("01-"), F.col(c)), "dd-MM-yyyy")
        day = F.try_to_date(F.col(c), "yyyy-MM-dd")
        return F.coalesce(day, F.last_day(month) if last else month)

    lo, hi = as_date(start, False), as_date(end, True)
    checked = ranges.withColumns({"_lo": lo, "_hi": hi}).withColumn(
        "_lo", F.when(F.col("_lo") <= F.col("_hi"), F.col("_lo")).otherwise(
            F.raise_error(F.concat(F.lit("date range runs backwards or does not parse: "),
                                   F.coalesce(F.col(start), F.lit("null")), F.lit(" .. "),
                                   F.coalesce(F.col(end), F.lit("null"))))))
    sliced = checked.withColumn("slice_start", F.explode(F.sequence(
        F.col("_lo"), F.col("_hi"), F.expr(f"INTERVAL {int(step_days)} DAYS"))))
    return sliced.withColumn("slice_end", F.least(F.date_add("slice_start", step_days - 1), F.col("_hi"))).drop(
        "_lo", "_hi")
