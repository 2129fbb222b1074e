"""Readers and writers: round trips in fresh temporary folders, and generators."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest

from ductile.operators.generate import date_slices, request_grid
from ductile.operators.sets import distinct_keys, union_by_position
from ductile.operators.sorting import sort_rows
from ductile.sources import readers, sinks


def test_positional_latin1_keeps_first_line(spark, tmp_path):
    # Made-up tweet lines for the test; the first line is data, not a header.
    raw = '"0","1","Mon","NO_QUERY","u1","caf\xe9, ok"\n"4","2","Tue","NO_QUERY","u2","fine"\n'
    (tmp_path / "t.csv").write_bytes(raw.encode("latin-1"))
    df = readers.scan_csv_positional(spark, str(tmp_path / "t.csv"), {0: "target", 5: "text"})
    assert [tuple(r) for r in df.collect()] == [("0", "café, ok"), ("4", "fine")]


def test_multiline_csv_with_bom_round_trip(spark, tmp_path):
    (tmp_path / "bom.csv").write_text('﻿a,b\n1,"x\ny"\n2,""\n3,\n', encoding="utf-8")
    df = readers.scan_csv_multiline(spark, str(tmp_path / "bom.csv"), "a int, b string")
    assert df.columns == ["a", "b"]
    assert [tuple(r) for r in df.orderBy("a").collect()] == [(1, "x\ny"), (2, ""), (3, None)]
    out = str(tmp_path / "out")
    sinks.sink_csv(df, out)
    back = readers.scan_csv_multiline(spark, out, "a int, b string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(Exception):
        sinks.sink_csv(df, out)


def test_scan_or_empty_only_forgives_missing_paths(spark, tmp_path):
    df = readers.scan_or_empty(spark, str(tmp_path / "nope"), readers_schema())
    assert df.count() == 0 and df.columns == ["k", "v"]


def readers_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    return StructType([StructField("k", LongType()), StructField("v", StringType())])


def test_text_and_sorted_tsv(spark, tmp_path):
    (tmp_path / "book.txt").write_text("b a\n\nc　a\tb\n")
    from ductile.operators.aggregates import word_count
    counts = word_count(readers.scan_text(spark, str(tmp_path / "book.txt")), "value")
    out = str(tmp_path / "wc")
    sinks.sink_text(counts, out, "word", "word_count")
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["a\t2", "b\t2", "c\t1"]


def test_json_map_keeps_key_and_list_order(spark, tmp_path):
    (tmp_path / "m.json").write_text(json.dumps({"Zeta": ["b", "a"], "Alpha": ["c"]}))
    rows = [tuple(r) for r in readers.scan_json_map(spark, str(tmp_path / "m.json"), "region", "country").collect()]
    assert rows == [("Zeta", 0, "b", 0), ("Zeta", 0, "a", 1), ("Alpha", 1, "c", 0)]
    lists = spark.createDataFrame([("Zeta", ["b", "a"])], "region string, countries array<string>")
    out = str(tmp_path / "jm")
    sinks.sink_json_map(lists, "region", "countries", out)
    assert json.loads(spark.read.text(out).first().value) == {"Zeta": ["b", "a"]}


def test_csv_header_and_folder_of_gz(spark, tmp_path):
    (tmp_path / "cars.csv").write_text(',mpg,cyl\n"Mazda, RX4",21.0,6\nValiant,18.1,6\n')
    df = readers.scan_csv(spark, str(tmp_path / "cars.csv"))
    assert df.columns == ["_c0", "mpg", "cyl"] and df.count() == 2
    d = tmp_path / "cats"
    d.mkdir()
    with gzip.open(d / "Tools.csv.gz", "wt") as fh:
        fh.write("u,i,r,t\nu1,B1,5.0,1\n")
    (d / "Toys.csv").write_text("u,i,r,t\nu2,B2,4.0,2\n")
    got = readers.scan_csv_directory(spark, str(d), "u string, i string, r string, t string")
    assert sorted((r.i, r.category) for r in got.collect()) == [("B1", "Tools"), ("B2", "Toys")]


def test_category_of_files_that_spark_wrote(spark, tmp_path):
    lines = spark.createDataFrame([("u1", "B1", " 4.0 ", None), ("u2", "B,2", "4,5", "2")], "u string, i string, r string, t string")
    names = ["Toys + Games", "Pets & 50% off"]
    for name in names:
        lines.repartition(2).write.csv(str(tmp_path / f"{name}.csv.gz"), header=True, escape='"', compression="gzip",
                                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = readers.scan_csv_directory(spark, str(tmp_path), "u string, i string, r string, t string").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(*row, name) for row in lines.collect() for name in names], key=repr)


def test_request_grid_and_date_slices(spark):
    kws = spark.createDataFrame([("누수",), ("EV",), ("EV",)], "keyword string")
    grid = request_grid(kws, "keyword", "https://b.example/s?q=%s&page=%d&pos=%d", pages=2,
                        cursor_start=-10000, cursor_stop=-30000)
    assert grid.count() == 2 * 2 * 3
    assert grid.where("keyword = 'EV' AND page = 2 AND cursor = -30000").first().url == \
        "https://b.example/s?q=EV&page=2&pos=-30000"
    ranges = spark.createDataFrame([("2031-12-30", "2032-01-02"), ("02-2032", "02-2032")], "a string, b string")
    sl = date_slices(ranges, "a", "b").collect()
    assert len(sl) == 4 + 29
    assert min(r.slice_start for r in sl) == dt.date(2031, 12, 30)
    bad = spark.createDataFrame([("2032-01-02", "2031-12-30")], "a string, b string")
    with pytest.raises(Exception, match="backwards"):
        date_slices(bad, "a", "b").collect()


def test_set_and_sort_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y")], "n int, w string")
    assert union_by_position([a, b]).count() == 2
    assert distinct_keys(union_by_position([a, a]), ["k"]).count() == 1
    from pyspark.sql import functions as F
    rows = sort_rows(spark.createDataFrame([(None,), (2,), (1,)], "k int"), [F.col("k").asc_nulls_last()]).collect()
    assert [r.k for r in rows] == [1, 2, None]


def test_command_line_runner_writes_a_job_result(spark, small_dir, tmp_path):
    from ductile.__main__ import main
    out = str(tmp_path / "peak")
    main(["plans.trips:taxi_peak_hour", small_dir, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and 0 <= rows[0].hour <= 23


def test_package_is_shipped_once_per_session(spark):
    from ductile import session
    session.ensure_importable(spark)
    app = spark.sparkContext.applicationId
    assert app in session._SHIPPED
    before = set(session._SHIPPED)
    session.ensure_importable(spark)
    assert session._SHIPPED == before
