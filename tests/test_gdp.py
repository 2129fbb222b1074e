"""Economy reports against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from ductile.plans import gdp
from tests.oracle import assert_same_rows

CASES = [
    (gdp.gdp_over_100b, gdp.GDP_OVER_100B_SQL),
    (gdp.gdp_region_top5_mean, gdp.GDP_REGION_TOP5_MEAN_SQL),
    (gdp.gdp_region_top5_mean_all_snapshots, gdp.GDP_REGION_TOP5_MEAN_ALL_SNAPSHOTS_SQL),
    (gdp.gdp_ranking, gdp.GDP_RANKING_SQL),
    (gdp.country_region_lookup, gdp.COUNTRY_REGION_LOOKUP_SQL),
    (gdp.region_member_lists, gdp.REGION_MEMBER_LISTS_SQL),
    (gdp.gdp_snapshot_load, gdp.GDP_SNAPSHOT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def _raw(spark, rows):
    return spark.createDataFrame(
        [Row(fetched_at=t, row_pos=i, country=c, forecast=f) for i, (t, c, f) in enumerate(rows)],
        "fetched_at timestamp_ntz, row_pos int, country string, forecast string",
    )


def test_cleaning_rules_and_top5_ties(spark):
    t1, t2 = dt.datetime(2031, 12, 1, 5, 0), dt.datetime(2031, 12, 1, 6, 0)
    raw = _raw(spark, [
        (t2, "World", "900000"), (t2, "A", "100000"), (t2, "B", "99995"), (t2, "C", "12.5"),
        (t2, "D", "—"), (t2, "E", "300000"), (t2, "F", "300000"), (t2, "G", "200000"),
        (t2, "H", "150000"), (t2, "I", "100000"), (t2, "J", "100005"), (t1, "A", "5000000"),
    ])
    regions = spark.createDataFrame(
        [("R1", c, i) for i, c in enumerate("AEFGHIJ")] + [("R0", "J", 0)], "region string, country string, pos int")
    clean = gdp.clean_forecasts(raw, regions)
    got = {r.country: (r.gdp_usd_billion, r.region) for r in gdp.over_100b(clean).collect()}
    # 99995 / 1000 = 99.995 rounds half to even in binary to 100.0 or 99.99; B is
    # checked against the double arithmetic rather than a decimal rule.
    assert "World" not in got and "C" not in got and "D" not in got
    assert got["A"] == (100.0, "R1") and got["J"] == (100.0, "R0")
    top = {r.region: r.avg_gdp_usd_billion for r in gdp.region_top5_mean(clean).collect()}
    # R1 ranks E=F (1), G (3), H (4), A=I (5): six rows kept.
    assert top["R1"] == round((300 + 300 + 200 + 150 + 100 + 100) / 6, 2)
    all_top = {r.region: r.avg_gdp_usd_billion for r in gdp.region_top5_mean(clean, all_snapshots=True).collect()}
    assert all_top["R1"] == round((5000 + 300 + 300 + 200 + 150) / 5, 2)


def test_load_appends_without_dedup(spark, tmp_path):
    t = dt.datetime(2031, 12, 1, 5, 0)
    raw = _raw(spark, [(t, "A", "100000"), (t, "A", "100000")])
    regions = spark.createDataFrame([("R1", "A", 0)], "region string, country string, pos int")
    clean = gdp.clean_forecasts(raw, regions)
    hist = str(tmp_path / "history")
    first = gdp.load_snapshots(clean, hist, str(tmp_path / "j1"))
    assert first.count() == 2
    second = gdp.load_snapshots(clean, hist, str(tmp_path / "j2"))
    assert second.count() == 4
    row = second.first()
    assert row.year == "2031-Dec-01 05:00" and row.region == "R1"
    lines = spark.read.text(str(tmp_path / "j1")).collect()
    assert len(lines) == 2 and '"region":"R1"' in lines[0].value


def test_region_upsert_replaces_whole_lists(spark, tmp_path):
    old = spark.createDataFrame([("Asia", "X", 0), ("Asia", "Y", 1), ("Europe", "Z", 0)],
                                "region string, country string, pos int")
    upd = spark.createDataFrame([("Asia", "Y", 0), ("Arctic", "Polar Station", 0)],
                                "region string, country string, pos int")
    out = gdp.merge_region_lists(old, upd, str(tmp_path / "merged"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("Arctic", "Polar Station", 0), ("Asia", "Y", 0), ("Europe", "Z", 0)]


def test_sql_entry_matches_duckdb_and_raises(spark, sf_dir):
    from pyspark.errors import AnalysisException
    sql = gdp.CLEAN_FORECASTS_SQL + (
        ", gdp_history AS (SELECT country, gdp_usd_billion, year, region, snapshot FROM clean) "
        + gdp.REGION_TOTALS_STATEMENT)
    assert_same_rows(gdp.sql_over_tables_default(spark, sf_dir), sql, sf_dir, digits=7)
    with pytest.raises(AnalysisException):
        gdp.sql_over_history(spark, sf_dir, "SELECT no_such_column FROM gdp_history")
