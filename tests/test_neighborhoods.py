"""Neighbourhood report and incident hotspots against SQL."""

from __future__ import annotations

import statistics

import pytest

from ductile.plans import neighborhoods as nb
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize(("job", "sql"), [(nb.neighborhood_family_report, nb.NEIGHBORHOOD_FAMILY_REPORT_SQL),
                                          (nb.incident_hotspots, nb.INCIDENT_HOTSPOTS_SQL)])
def test_jobs_match_expected(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder, digits=5) > 0


def test_medians_of_a_large_group(spark):
    # Most rows are in one group, which several ranges share.
    values = {"a": [(i * 37) % 1001 for i in range(3000)], "b": [5], "c": [4, 1], "d": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v int")
    assert {r.g: r.median for r in nb.group_medians(df, "g", "v").collect()} == {g: statistics.median(values[g]) for g in "abc"}


def test_one_cell_has_no_score(spark):
    df = spark.createDataFrame([(1, 10.1, 20.1), (1, 10.1, 20.1), (2, None, 1.0), (3, 99.0, 1.0)], "incident_id int, latitude double, longitude double")
    assert [tuple(r) for r in nb.hotspots(df).collect()] == [(20, 40, 1, None)]
    assert nb.hotspots(df.limit(0)).count() == 0
