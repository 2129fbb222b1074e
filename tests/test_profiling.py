"""Profiling statistics against DuckDB, plus edge cases."""

from __future__ import annotations

import math

import pytest

from ductile.operators import stats
from ductile.plans import profiling as pr
from tests.oracle import assert_same_rows

CASES = [
    (pr.table_profile, pr.TABLE_PROFILE_SQL, 9),
    (pr.describe_numeric, pr.DESCRIBE_NUMERIC_SQL, 7),
    (pr.distinct_counts, pr.DISTINCT_COUNTS_SQL, 9),
    (pr.group_sizes, pr.GROUP_SIZES_SQL, 9),
    (pr.payment_vendor_crosstab, pr.PAYMENT_VENDOR_CROSSTAB_SQL, 9),
    (pr.grid_distinct_counts, pr.GRID_DISTINCT_COUNTS_SQL, 9),
    (pr.stacked_crosstab, pr.STACKED_CROSSTAB_SQL, 9),
    (pr.histograms, pr.HISTOGRAMS_SQL, 9),
    (pr.correlation_matrix, pr.CORRELATION_MATRIX_SQL, 7),
    (pr.correlated_pairs, pr.CORRELATED_PAIRS_SQL, 7),
    (pr.strong_pairs, pr.STRONG_PAIRS_SQL, 7),
    (pr.correlation_of_correlations, pr.CORRELATION_OF_CORRELATIONS_SQL, 6),
    (pr.pair_regressions, pr.PAIR_REGRESSIONS_SQL, 6),
    (pr.head_tail_rows, pr.HEAD_TAIL_ROWS_SQL, 9),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql, digits):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, digits=digits)


def test_approx_quartiles_within_one_percent_rank(spark, sf_dir):
    exact = {r.column_name: r for r in pr.describe_numeric(spark, sf_dir).collect()}
    approx = {r.column_name: r for r in pr.describe_numeric_approx(spark, sf_dir).collect()}
    trips = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet")
    for c in pr.PROFILED:
        vals = sorted(v for (v,) in trips.select(c).collect() if v is not None and not math.isnan(v))
        n = len(vals)
        for p, name in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]:
            got = getattr(approx[c], name)
            lo = next(i for i, v in enumerate(vals) if v >= got)
            hi = max(i for i, v in enumerate(vals) if v <= got)
            target = p * n
            # The value's ranks span [lo, hi] when it repeats.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (c, name)
        assert approx[c]["count"] == exact[c]["count"] and approx[c]["min"] == exact[c]["min"]


def test_exact_quartiles_of_hot_and_many_values(spark):
    # "hot" repeats one value for half of its rows, "many" never repeats, "none" has no value.
    rows = [(5.0 if i % 2 else float(i), float(i * 7919 % 10007), None) for i in range(4001)]
    df = spark.createDataFrame(rows, "hot double, many double, none double")
    summary = stats.describe_numeric(df, ["hot", "many", "none"])
    found = {r.column_name: (r.q25, r.median, r.q75) for r in summary.collect()}
    for k, name in enumerate(["hot", "many"]):
        ordered = sorted(r[k] for r in rows)
        assert found[name] == tuple(ordered[n] for n in (1000, 2000, 3000))
    assert found["none"] == (None, None, None)
    assert "percentile" not in summary._jdf.queryExecution().toString()
    short = stats.describe_numeric(spark.createDataFrame([(1.0,), (2.0,)], "a double"), ["a"]).first()
    assert (short.q25, short.median, short.q75) == (1.25, 1.5, 1.75)


def test_constant_and_short_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, float("nan")), (3.0, 5.0, 1.0)], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m == {(r.col_a, r.col_b): r.r for r in stats.correlation_of_few_rows(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")] is None and m[("a", "c")] is None and abs(m[("a", "a")] - 1) < 1e-12
    h = stats.histograms(df, ["b"], bins=10).orderBy("bin").collect()
    assert len(h) == 10 and h[0].bin_low == 4.5 and abs(h[-1].bin_high - 5.5) < 1e-12
    assert sum(r["count"] for r in h) == 3 and h[5]["count"] == 3
    d = {r.column_name: r for r in stats.describe_numeric(df, ["c"]).collect()}
    assert d["c"]["count"] == 1 and d["c"]["std"] is None and d["c"]["median"] == 1.0
