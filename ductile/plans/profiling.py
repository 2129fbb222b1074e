"""Profiling the trip table: types and completeness, numeric summaries,
distinct values, group sizes, crosstabs, histograms, correlations and
regression lines between strongly correlated columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ductile.functions.scalar import decode_category
from ductile.operators import stats
from ductile.operators.sorting import head_tail
from ductile.sources.readers import read_table

# Numeric trip columns that are profiled, in report order.
PROFILED = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]
VENDORS = [1, 2, 6]
# Payment type codes and their labels.
PAYMENT_LABELS = {0: "unknown", 1: "card", 2: "cash", 3: "no charge", 4: "dispute"}


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_trips")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, non-null count and row count for every trip column."""
    return stats.table_profile(_trips(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the profiled columns."""
    return stats.describe_numeric(_trips(spark, folder), PROFILED, exact=True)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles (rank error 1/10000)."""
    return stats.describe_numeric(_trips(spark, folder), PROFILED, exact=False)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct present values of every trip column."""
    return stats.distinct_counts(_trips(spark, folder))


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per observed (payment type, rate code)."""
    return stats.group_sizes(_trips(spark, folder), ["payment_type", "ratecode_id"])


def payment_vendor_table(trips: DataFrame) -> DataFrame:
    return stats.crosstab(trips, "payment_type", "vendor_id", VENDORS, prefix="vendor_")


def payment_vendor_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Payment type against vendor, zero cells filled."""
    return payment_vendor_table(_trips(spark, folder))


def grid_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup zones for every vendor and payment type pair."""
    return stats.grid_distinct_counts(_trips(spark, folder), "payment_type", "vendor_id", "pu_location_id",
                                      "distinct_zones")


def stacked_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """The payment-by-vendor table relabelled and back in long form."""
    wide = payment_vendor_table(_trips(spark, folder))
    long = stats.stack_crosstab(wide, "payment_type", {f"vendor_{v}": v for v in VENDORS}, "vendor_id", "trip_count")
    return long.select(
        "payment_type",
        decode_category("payment_type", PAYMENT_LABELS, "other").alias("payment_label"),
        long["vendor_id"].cast("int").alias("vendor_id"),
        "trip_count",
    )


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins per profiled column."""
    return stats.histograms(_trips(spark, folder), PROFILED, bins=10)


def trip_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(_trips(spark, folder), PROFILED)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of profiled columns."""
    return trip_correlations(spark, folder).select("col_a", "col_b", "r")


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with ``|r| >= 0.7``, each pair once."""
    return stats.correlated_pairs(trip_correlations(spark, folder))


def strong_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with ``0.7 <= |r| < 1`` in both orientations."""
    return stats.strong_pairs(trip_correlations(spark, folder))


def correlation_of_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations between the columns of the correlation matrix."""
    return stats.correlation_of_correlations(trip_correlations(spark, folder))


def pair_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line for each strongly correlated ordered pair."""
    return stats.pair_regressions(_trips(spark, folder), PROFILED)


def head_tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First and last five trips, ordered by all columns."""
    trips = _trips(spark, folder)
    return head_tail(trips, trips.columns, n=5)


# ---- Expected results as SQL (DuckDB) -------------------------------------

TRIP_COLUMNS = [
    ("vendor_id", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("ratecode_id", "bigint"),
    ("store_and_fwd_flag", "string"), ("pu_location_id", "int"), ("do_location_id", "int"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
]


def _present_sql(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count({c}) AS non_null_count, count(*) AS row_count FROM taxi_trips"
    for i, (c, t) in enumerate(TRIP_COLUMNS)
)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {_present_sql(c)} AS v FROM taxi_trips)"
    for c in PROFILED
)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM taxi_trips" for c, _ in TRIP_COLUMNS
)

GROUP_SIZES_SQL = """
SELECT payment_type, ratecode_id, count(*) AS row_count FROM taxi_trips
WHERE payment_type IS NOT NULL AND ratecode_id IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_VENDOR_CROSSTAB_SQL = """
SELECT payment_type, count(*) FILTER (WHERE vendor_id = 1) AS vendor_1, count(*) FILTER (WHERE vendor_id = 2) AS vendor_2,
       count(*) FILTER (WHERE vendor_id = 6) AS vendor_6
FROM taxi_trips GROUP BY payment_type
"""

GRID_DISTINCT_COUNTS_SQL = """
SELECT v.vendor_id, p.payment_type, count(DISTINCT t.pu_location_id) AS distinct_zones
FROM (SELECT DISTINCT vendor_id FROM taxi_trips) v CROSS JOIN (SELECT DISTINCT payment_type FROM taxi_trips) p
LEFT JOIN taxi_trips t ON t.vendor_id = v.vendor_id AND t.payment_type = p.payment_type
GROUP BY 1, 2
"""

STACKED_CROSSTAB_SQL = """
SELECT p.payment_type,
       CASE p.payment_type WHEN 0 THEN 'unknown' WHEN 1 THEN 'card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no charge'
            WHEN 4 THEN 'dispute' ELSE 'other' END AS payment_label,
       v.vendor_id, count(t.payment_type) AS trip_count
FROM (SELECT DISTINCT payment_type FROM taxi_trips) p
CROSS JOIN (SELECT CAST(unnest([1, 2, 6]) AS INTEGER) AS vendor_id) v
LEFT JOIN taxi_trips t ON t.payment_type = p.payment_type AND t.vendor_id = v.vendor_id
GROUP BY 1, 2, 3
"""

_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_present_sql(c)} AS v FROM taxi_trips" for c in PROFILED
)

HISTOGRAMS_SQL = f"""
WITH vals AS ({_VALUES_SQL}),
b0 AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM vals GROUP BY 1 HAVING count(v) > 0),
b AS (SELECT column_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
bw AS (SELECT column_name, lo, (hi - lo) / 10.0 AS w FROM b),
g AS (SELECT column_name, lo, w, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM bw),
c AS (SELECT g.column_name, g.bin, count(*) AS n FROM vals JOIN g ON vals.column_name = g.column_name
      AND v >= lo + (bin - 1) * w AND (v < lo + bin * w OR bin = 10) GROUP BY 1, 2)
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * g.w AS bin_low, g.lo + g.bin * g.w AS bin_high,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)
"""


def _pearson_sql(y: str, x: str) -> str:
    den = f"regr_sxx({y}, {x}) * regr_syy({y}, {x})"
    return f"CASE WHEN {den} > 0 THEN regr_sxy({y}, {x}) / sqrt({den}) END"


_PRESENT_TRIPS = "SELECT " + ", ".join(f"{_present_sql(c)} AS {c}" for c in PROFILED) + " FROM taxi_trips"

MATRIX_SQL = "WITH p AS (" + _PRESENT_TRIPS + "), m AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(b, a)} AS r, {i} AS pos_a, {j} AS pos_b FROM p"
    for i, a in enumerate(PROFILED) for j, b in enumerate(PROFILED)
) + ")"

CORRELATION_MATRIX_SQL = MATRIX_SQL + " SELECT col_a, col_b, r FROM m"
CORRELATED_PAIRS_SQL = MATRIX_SQL + " SELECT col_a, col_b, r FROM m WHERE pos_a < pos_b AND abs(r) >= 0.7"
STRONG_PAIRS_SQL = MATRIX_SQL + " SELECT col_a, col_b, r FROM m WHERE col_a <> col_b AND abs(r) >= 0.7 AND abs(r) < 1"
CORRELATION_OF_CORRELATIONS_SQL = MATRIX_SQL + f"""
SELECT l.col_b AS col_a, r.col_b AS col_b, {_pearson_sql('r.r', 'l.r')} AS r
FROM m l JOIN m r ON l.col_a = r.col_a GROUP BY l.col_b, r.col_b
"""
PAIR_REGRESSIONS_SQL = MATRIX_SQL + ", lines AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_slope({b}, {a}) AS slope, regr_intercept({b}, {a}) AS intercept FROM p"
    for a in PROFILED for b in PROFILED if a != b
) + """)
SELECT l.col_a, l.col_b, l.slope, l.intercept FROM lines l
JOIN m ON m.col_a = l.col_a AND m.col_b = l.col_b WHERE abs(m.r) >= 0.7 AND abs(m.r) < 1
"""

_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c, _ in TRIP_COLUMNS)
_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c, _ in TRIP_COLUMNS)
_COLS = ", ".join(c for c, _ in TRIP_COLUMNS)
HEAD_TAIL_ROWS_SQL = f"""
SELECT * FROM (SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY {_ORDER_ASC}) AS INTEGER) AS pos, {_COLS}
               FROM taxi_trips ORDER BY {_ORDER_ASC} LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY {_ORDER_DESC}) AS INTEGER) AS pos, {_COLS}
               FROM taxi_trips ORDER BY {_ORDER_DESC} LIMIT 5)
"""
