"""Mix sources to target weights along a tree such as domain, language, source.

A token budget is handed down the tree by weight. Where a branch cannot use
its share, even when its texts are repeated as often as allowed, the rest
goes to its siblings, and only what all siblings together cannot use goes to
their parent's siblings. Each leaf then fills its budget with whole epochs
and a prefix of one more, every epoch in its own seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ductile.llm.rows import packed, unpacked
from ductile.session import ensure_checkpoint_dir

# Documents of a leaf whose running total is formed together.
STRETCH = 10_000
# Most rows of a plan that are sent to every executor; longer plans are joined by shuffling.
BROADCAST_ROWS = 100_000


def word_count(text: str | Column) -> Column:
    """Number of white-space separated words of a text; none for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda word: word != "")), F.lit(0)).cast("bigint")


def _small(plan: DataFrame) -> DataFrame:
    """The plan written down, with a broadcast hint if its row count allows one."""
    plan = plan.checkpoint()
    return F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float) -> DataFrame:
    """Add ``budget`` to every leaf.

    ``leaves`` has the level columns and ``capacity``, the most tokens a leaf
    can give. ``weights`` maps paths from the root, such as ``("web", "en")``,
    to weights among siblings; other paths have weight 1.
    """
    given = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, own = list(levels[:depth]), list(levels[:depth + 1])
        known = [F.when(F.concat_ws("\0", *own) == "\0".join(path), F.lit(float(w)))
                 for path, w in weights.items() if len(path) == len(own)]
        nodes = given.groupBy(*own).agg(F.sum("capacity").alias("_most"), F.first("budget").alias("_share"))
        nodes = nodes.withColumn("_weight", F.coalesce(*known, F.lit(1.0)))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        # Siblings in order of how soon they are full; those before a node are full when it is looked at.
        order = siblings.orderBy(F.when(F.col("_weight") > 0, F.col("_most") / F.col("_weight")).asc_nulls_last(), level)
        left = F.col("_share") - F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        rate = F.when(weight > 0, left / weight)
        nodes = nodes.withColumn("_rate", rate).withColumn("_full", F.col("_most") <= F.col("_rate") * F.col("_weight"))
        level_rate = F.max(F.when(~F.col("_full"), F.col("_rate"))).over(siblings)
        nodes = nodes.withColumn("_given", F.when(F.col("_full"), F.col("_most")).otherwise(
            F.greatest(F.lit(0.0), F.coalesce(level_rate * F.col("_weight"), F.lit(0.0)))))
        given = given.drop("budget").join(nodes.select(*own, F.col("_given").alias("budget")), own)
    return given


def mix_sources(df: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], budget_share: float,
                tokens: Column, key: str = "doc_id", epochs: int = 4, seed: int = 0) -> DataFrame:
    """Rows of ``df`` in the target mixture, with ``epoch`` (from 1) added.

    ``levels`` names the levels from the root down, each with its expression;
    a null value is a branch named "unknown". The budget is ``budget_share``
    of all tokens. No document is used more than ``epochs`` times. The last
    document of a leaf may pass its budget; a leaf without budget gives
    nothing. Rows without tokens follow their place in the order. Rows with
    equal ``key`` keep together in the order, told apart by their columns.
    An input column named ``epoch`` is kept as ``epoch_input``.

    Leaves are counted in each task before the shuffle. Running totals are
    formed over stretches of a leaf, and only the stretch in which a budget
    ends is sorted, so a source with a third of all rows is no hot spot.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = [f"_{name}" for name in levels]
    rows = df.select(packed(df),
                     *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(f"_{n}") for n, c in levels.items()],
                     tokens.alias("_tokens"), F.col(key).alias("_key"), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_tie"))
    leaves = rows.groupBy(*names).agg(F.sum("_tokens").alias("_total"), F.count(F.lit(1)).alias("_n")).checkpoint()
    total = leaves.agg(F.sum("_total")).first()[0] or 0
    capacity = leaves.withColumn("capacity", F.col("_total") * F.lit(float(epochs)))
    plan = _small(
        budgets(capacity, names, {tuple(p): w for p, w in weights.items()}, total * budget_share)
        .withColumn("_whole", F.when(F.col("_total") > 0, F.floor(F.col("budget") / F.col("_total"))).otherwise(0))
        .withColumn("_rest", F.col("budget") - F.col("_whole") * F.col("_total"))
        .select(*names, "_whole", "_rest", F.ceil(F.col("_n") / STRETCH).alias("_stretches")))
    unit = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_key")), 33)
    ordered = (
        rows.join(plan, names).withColumn("_order", unit)
        .withColumn("_stretch", F.shiftright(F.col("_order") * F.col("_stretches"), 31))
    )
    before = Window.partitionBy(*names).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = _small(
        ordered.groupBy(*names, "_stretch").agg(F.sum("_tokens").alias("_sum"))
        .select(*names, "_stretch", "_sum", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    placed = ordered.join(stretches, [*names, "_stretch"])
    ends_here = (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_sum") > F.col("_rest"))
    inside = Window.partitionBy(*names).orderBy("_order", "_key", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    last = placed.where(ends_here).withColumn(
        "_before", F.col("_before") + F.coalesce(F.sum("_tokens").over(inside), F.lit(0)))
    used = placed.where(~ends_here).unionByName(last).withColumn(
        "_uses", F.col("_whole") + F.when(F.col("_before") < F.col("_rest"), 1).otherwise(0))
    return used.where("_uses > 0").select(*unpacked(df.columns, ["epoch"]), F.explode(F.sequence(F.lit(1), F.col("_uses").cast("int"))).alias("epoch"))
