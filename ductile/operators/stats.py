"""Profiling statistics: table profile, numeric summaries, distinct counts,
crosstabs, histograms, correlation matrices and least-squares lines.

Every summary is one aggregate over the table (a single scan with partial
aggregation), turned into long rows afterwards with ``stack``. Null and
NaN are both missing values for the numeric summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir


def present(c: str) -> Column:
    """The column with NaN turned into null, so both count as missing."""
    col = F.col(c).cast("double")
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def _stack(row: DataFrame, names: Sequence[str], fields: Sequence[str], key: str) -> DataFrame:
    """Turn one wide row with fields ``{i}__{field}`` into one row per name."""
    parts = []
    for i, n in enumerate(names):
        parts.append(F.struct(F.lit(n).alias(key), *[F.col(f"c{i}__{f}").alias(f) for f in fields]))
    return row.select(F.inline(F.array(*parts)))


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-null count of every column, and the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    parts = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"c{i}").alias("non_null_count"),
            F.col("_rows").alias("row_count"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return row.select(F.inline(F.array(*parts)))


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def exact_quantiles(df: DataFrame, cols: Sequence[str], shares: Mapping[str, float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, one column per name in ``shares``.

    One row per column that has a present value. Equal values are counted
    first; the distinct ones are range-partitioned and numbered inside their
    range, so no task holds all values of a column. The counts are
    checkpointed, so range sizes and positions come from the same rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c).alias("v")) for c in cols
    ]))).where(F.col("v").isNotNull())
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(ranges, "column_name", "v")
        .withColumn("range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    column = Window.partitionBy("column_name")
    before = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("column_name", "range").agg(F.sum("n").alias("size")).select(
        "column_name", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
        F.sum("size").over(column).alias("total"))
    upto = Window.partitionBy("column_name", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    # One row per column and range.
    placed = counts.withColumn("upto", F.sum("n").over(upto)).join(F.broadcast(starts), ["column_name", "range"])
    end = F.col("start") + F.col("upto")

    def value_at(place: Column) -> Column:
        return F.max(F.when((end - F.col("n") <= place) & (place < end), F.col("v")))

    aggs = []
    for name, share in shares.items():
        position = (F.col("total") - 1) * F.lit(float(share))
        aggs += [value_at(F.floor(position)).alias(f"{name}_low"), value_at(F.ceil(position)).alias(f"{name}_high"),
                 F.max(position - F.floor(position)).alias(f"{name}_part")]
    found = placed.groupBy("column_name").agg(*aggs)
    return found.select("column_name", *[
        F.when(F.col(f"{n}_low") == F.col(f"{n}_high"), F.col(f"{n}_low"))
        .otherwise((1 - F.col(f"{n}_part")) * F.col(f"{n}_low") + F.col(f"{n}_part") * F.col(f"{n}_high")).alias(n)
        for n in shares
    ])


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    ``exact=True`` interpolates quartiles between order statistics
    (``exact_quantiles``, one shuffle of the distinct values); ``exact=False``
    uses ``percentile_approx`` with relative rank error ``1 / accuracy``, a
    fixed-size sketch per column within the same single scan.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = present(c)
        aggs += [
            F.count(v).alias(f"c{i}__count"),
            F.avg(v).alias(f"c{i}__mean"),
            F.stddev_samp(v).alias(f"c{i}__std"),
            F.min(v).alias(f"c{i}__min"),
            F.max(v).alias(f"c{i}__max"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, list(QUARTILES.values()), accuracy).cast("array<double>").alias(f"c{i}__q"))
    moments = ["count", "mean", "std", "min", "max"]
    row = df.agg(*aggs)
    if exact:
        summary = _stack(row, cols, moments, "column_name").join(
            exact_quantiles(df, cols, QUARTILES), "column_name", "left")
    else:
        summary = _stack(row, cols, [*moments, "q"], "column_name").withColumns(
            {name: F.col("q")[k] for k, name in enumerate(QUARTILES)})
    return summary.select("column_name", "count", "mean", "std", "min", *QUARTILES, "max")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values per column (NaN is one value).

    One small aggregate per column, combined with a union: each scans only
    its own column and de-duplicates it with a partial aggregate, instead of
    one aggregate that expands every row once per column.
    """
    cols = list(cols or df.columns)
    parts = [df.agg(F.count_distinct(F.col(c)).alias("distinct_count")).select(
        F.lit(c).alias("column_name"), "distinct_count") for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_sizes(df: DataFrame, keys: Sequence[str], out: str = "row_count") -> DataFrame:
    """Rows per observed key combination; rows with a null key are left out."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[object], prefix: str) -> DataFrame:
    """Contingency table with one count column per value of ``col``, zeros filled.

    The column values are given, so the table is one hash aggregate of
    conditional counts.
    """
    return df.groupBy(row).agg(
        *[F.count_if(F.col(col) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    )


def stack_crosstab(
    wide: DataFrame, row: str, columns: Mapping[str, object], name: str, value: str
) -> DataFrame:
    """Back to long form: one row per row key and column, zero cells kept.

    ``columns`` maps each wide column to the value it stands for.
    """
    parts = [F.struct(F.lit(v).alias(name), F.col(c).alias(value)) for c, v in columns.items()]
    return wide.select(row, F.inline(F.array(*parts)))


def grid_distinct_counts(df: DataFrame, row: str, col: str, target: str, out: str) -> DataFrame:
    """Distinct ``target`` values for every pair of the ``row`` and ``col``
    domains, 0 for pairs without rows.

    A pivot on ``col`` gives every ``row`` value a cell for every ``col``
    value (Spark looks up the distinct ``col`` values first); stacking it back
    yields all pairs, empty ones included, without a cross join.
    """
    wide = df.groupBy(row).pivot(col).agg(F.count_distinct(target))
    cells = [c for c in wide.columns if c != row]
    col_type = dict(df.dtypes)[col]
    parts = [
        F.struct(F.lit(c).cast(col_type).alias(col), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(out))
        for c in cells
    ]
    return wide.select(F.col(row), F.inline(F.array(*parts))).select(col, row, out)


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per column with counts, empty bins kept.

    Bin ``k`` covers ``[lo + (k-1)w, lo + kw)``; the last also holds the
    maximum. A constant column is widened by 0.5 each way. Values are
    unpivoted and binned against a per-column bounds table (one row per
    column), then counted with a partial aggregate. A value whose division
    rounds across a bin's edge goes to the bin whose reported bounds hold it.
    """
    bounds_row = df.agg(*[F.min(present(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                        *[F.max(present(c)).alias(f"hi{i}") for i, c in enumerate(cols)])
    bounds = bounds_row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(cols)
    ]))).where(F.col("lo").isNotNull())
    bounds = bounds.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c).alias("v")) for c in cols
    ]))).where(F.col("v").isNotNull())
    # The bounds table has one row per profiled column.
    near = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    binned = values.join(F.broadcast(bounds), "column_name").withColumn("near", near).select(
        "column_name",
        F.when(F.col("v") < F.col("lo") + (F.col("near") - 1) * F.col("w"), F.col("near") - 1)
        .when((F.col("near") < bins) & (F.col("v") >= F.col("lo") + F.col("near") * F.col("w")), F.col("near") + 1)
        .otherwise(F.col("near")).alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _paired(y: Column, x: Column) -> tuple[Column, Column]:
    """Both values, only on rows where both are present."""
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, y), F.when(both, x)


def _pearson(y: Column, x: Column) -> Column:
    """Pearson r over pairs where both are present; null for < 2 pairs or zero variance.

    Built from ``covar_pop`` and ``var_pop`` (single-pass, numerically
    stable updates that codegen compiles compactly, even for dozens of pairs).
    """
    yy, xx = _paired(y, x)
    return F.try_divide(F.covar_pop(xx, yy), F.sqrt(F.var_pop(xx) * F.var_pop(yy)))


# Aggregate buffer fields per wide aggregate: whole-stage codegen is switched
# off above spark.sql.codegen.maxFields (100 by default), so the column pairs
# are split into aggregates that each stay under this budget.
FIELD_BUDGET = 96


def pair_moments(df: DataFrame, cols: Sequence[str], with_means: bool = False) -> DataFrame:
    """Population covariance and variances (and optionally means) of every
    column pair ``i <= j`` over the rows where both values are present.

    Each aggregate is a single-pass, numerically stable update. The pairs
    are computed in a few wide aggregates (one scan each, pruned to the
    profiled columns) sized to keep whole-stage codegen on; every aggregate
    returns one row, stacked into one row per pair.
    """
    vals = {c: present(c) for c in cols}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    per_pair = 10 + (4 if with_means else 0)
    size = max(1, FIELD_BUDGET // per_pair)
    parts = []
    for start in range(0, len(pairs), size):
        chunk = pairs[start:start + size]
        aggs, rows = [], []
        for i, j in chunk:
            a, b = cols[i], cols[j]
            yy, xx = _paired(vals[b], vals[a])
            k = f"{i}_{j}"
            aggs += [F.covar_pop(xx, yy).alias(f"cov_{k}"), F.var_pop(xx).alias(f"va_{k}"),
                     F.var_pop(yy).alias(f"vb_{k}")]
            fields = [F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.lit(i).alias("pos_a"),
                      F.lit(j).alias("pos_b"), F.col(f"cov_{k}").alias("cov"), F.col(f"va_{k}").alias("var_a"),
                      F.col(f"vb_{k}").alias("var_b")]
            if with_means:
                aggs += [F.avg(xx).alias(f"ma_{k}"), F.avg(yy).alias(f"mb_{k}")]
                fields += [F.col(f"ma_{k}").alias("mean_a"), F.col(f"mb_{k}").alias("mean_b")]
            rows.append(F.struct(*fields))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def matrix_from_moments(m: DataFrame) -> DataFrame:
    """Both orientations of every pair's Pearson r from ``pair_moments`` rows."""
    m = m.withColumn("r", F.try_divide(F.col("cov"), F.sqrt(F.col("var_a") * F.col("var_b"))))
    upper = m.select("col_a", "col_b", "r", "pos_a", "pos_b")
    lower = m.where(F.col("pos_a") < F.col("pos_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r",
        F.col("pos_b").alias("pos_a"), F.col("pos_a").alias("pos_b"))
    return upper.unionByName(lower)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` (diagonal included).

    Null when fewer than two rows have both values or either side has zero
    variance. Adds ``pos_a`` and ``pos_b``, the 0-based places of the columns.
    """
    return matrix_from_moments(pair_moments(df, cols))


def correlation_of_few_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The correlation matrix of a table of few rows, such as one row per day.

    Every row gives one row per ordered column pair, and a single grouped
    aggregate follows: little code to compile and one pass, where
    :func:`correlation_matrix` saves work per row on large tables. A table
    without rows gives no pairs.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), present(a).alias("x"), present(b).alias("y"))
        for a in cols for b in cols
    ])))
    return pairs.groupBy("col_a", "col_b").agg(_pearson(F.col("y"), F.col("x")).alias("r"))


def correlated_pairs(matrix: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of different columns with ``|r| >= threshold``, each pair once (earlier column first)."""
    return matrix.where((F.col("pos_a") < F.col("pos_b")) & (F.abs(F.col("r")) >= threshold)).select(
        "col_a", "col_b", "r")


def strong_pairs(matrix: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Ordered pairs of different columns with ``threshold <= |r| < 1``, both orientations."""
    return matrix.where(
        (F.col("col_a") != F.col("col_b")) & (F.abs(F.col("r")) >= threshold) & (F.abs(F.col("r")) < 1)
    ).select("col_a", "col_b", "r")


def correlation_of_correlations(matrix: DataFrame) -> DataFrame:
    """Pearson r between the columns of a correlation matrix, over its rows.

    The matrix has one row per column pair, so the self-join on ``col_a``
    is bounded by the square of the number of profiled columns. It is
    checkpointed first so both sides read it instead of recomputing it.
    """
    ensure_checkpoint_dir(matrix.sparkSession)
    matrix = matrix.checkpoint(eager=True)
    left = matrix.select(F.col("col_a").alias("a"), F.col("col_b").alias("x"), F.col("r").alias("rx"),
                         F.col("pos_b").alias("px"))
    right = matrix.select(F.col("col_a").alias("a"), F.col("col_b").alias("y"), F.col("r").alias("ry"),
                          F.col("pos_b").alias("py"))
    joined = left.join(right, "a")
    return joined.groupBy(F.col("x").alias("col_a"), F.col("y").alias("col_b")).agg(
        _pearson(F.col("ry"), F.col("rx")).alias("r"))


def pair_regressions(df: DataFrame, cols: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Least-squares ``col_b = intercept + slope * col_a`` for every strong pair
    (``threshold <= |r| < 1``), both orientations.

    Correlations and fits come from one set of pair moments (one row per
    pair), checkpointed so the table is scanned once for both.
    """
    ensure_checkpoint_dir(df.sparkSession)
    moments = pair_moments(df, cols, with_means=True).checkpoint(eager=True)
    pairs = strong_pairs(matrix_from_moments(moments), threshold)
    m = moments.where(F.col("pos_a") < F.col("pos_b"))

    def fit(x: str, y: str, mx: str, my: str, vx: str) -> DataFrame:
        slope = F.try_divide(F.col("cov"), F.col(vx))
        return m.select(F.col(x).alias("col_a"), F.col(y).alias("col_b"), slope.alias("slope"),
                        (F.col(my) - slope * F.col(mx)).alias("intercept"))

    lines = fit("col_a", "col_b", "mean_a", "mean_b", "var_a").unionByName(
        fit("col_b", "col_a", "mean_b", "mean_a", "var_b"))
    return pairs.select("col_a", "col_b").join(lines, ["col_a", "col_b"])
