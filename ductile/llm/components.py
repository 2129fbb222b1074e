"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductile.session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest of them.

    ``larger`` moves the neighbours above a node, otherwise those below it and the node itself.
    """
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.where("b > a")
        return moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``root``) for every linked node; ``root`` is the smallest node of its component.

    Links are integer pairs in either order; self-links, nulls and repeated
    links change nothing. Every round joins the links to one row per node and
    writes them to the checkpoint folder, so nothing passes through the
    driver and a lost executor costs one round at most. The number of
    rounds grows with the logarithm of the component size.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    seen = None
    while True:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
