"""Incident loads and listing jobs against DuckDB, plus edge cases."""

from __future__ import annotations

import pytest

from ductile.plans import incidents, listings
from tests.oracle import assert_same_rows

CASES = [
    (listings.neighborhood_slugs_job, listings.NEIGHBORHOOD_SLUGS_SQL),
    (listings.listings_per_neighborhood_job, listings.LISTINGS_PER_NEIGHBORHOOD_SQL),
    (incidents.incident_load, incidents.INCIDENT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_slug_rules(spark):
    df = spark.createDataFrame([("Mt.   Lorkaul",), ("St. Roch",), ("Finosal & Nelru",), ("A - B",), ("X.Y Z",)],
                               "neighborhood string")
    got = {r.neighborhood: r.slug for r in listings.neighborhood_slugs(df).collect()}
    assert got == {"Mt.   Lorkaul": "mt-lorkaul", "St. Roch": "st-roch", "Finosal & Nelru": "finosal-nelru",
                   "A - B": "a-b", "X.Y Z": "x-y-z"}


def test_replace_discards_previous_contents(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/incidents.parquet")
    first = incidents.load_incidents(rows, "incidents_replace_test", str(tmp_path / "t1"))
    assert first.count() == rows.count()
    few = rows.limit(3)
    second = incidents.load_incidents(few, "incidents_replace_test", str(tmp_path / "t2"))
    assert second.count() == 3 and {r.row_count for r in second.collect()} == {3}
    assert dict(second.dtypes)["incident_id"] == "bigint"


def test_declared_schema_is_enforced(spark, tmp_path):
    from ductile.sources.sinks import table_replace
    bad = spark.createDataFrame([(None, "x")], "incident_id bigint, state string")
    with pytest.raises(Exception):
        table_replace(bad, "incidents_bad_test", incidents.INCIDENT_SCHEMA, str(tmp_path / "bad"))


def test_geocode_best_rank_and_missing(spark):
    lst = spark.createDataFrame([(1, " 12 Main  St "), (2, "9 Nowhere Rd"), (3, "12 Main\tSt"), (4, "É Rd"), (5, "é rd")], "house_id bigint, address string")
    gaz = spark.createDataFrame([("12 MAIN ST", 2, 1.0, 1.0), ("12 main st", 1, 2.0, 2.0), ("É rd", 1, 3.0, 3.0)],
                                "address string, rank int, latitude double, longitude double")
    got = {r.house_id: (r.latitude, r.longitude) for r in listings.geocode_join(lst, gaz).collect()}
    assert got == {1: (2.0, 2.0), 2: (None, None), 3: (None, None), 4: (3.0, 3.0), 5: (None, None)}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_date_slices_match_expected(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(incidents.incident_date_slices(spark, folder), incidents.INCIDENT_DATE_SLICES_SQL, folder)
