"""Movies that users would probably rate highest, learned from everyone's ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ductile.operators.windows import assign_row_ids
from ductile.plans.ratings import MOVIES, with_parsed
from ductile.session import ensure_checkpoint_dir, new_output_dir
from ductile.sources.readers import read_table

TOP = 10
RANK, REGULARISATION, ROUNDS, SEED = 12, 0.15, 8, 7
# One in so many ratings is held out to measure the error.
HELD_OUT = 10


def user_ratings(lines: DataFrame) -> DataFrame:
    """Each user's mean rating of each movie, from raw rating lines: ``user_id, item_id, value``."""
    movies = with_parsed(lines.where(F.col("category") == MOVIES)).where("value IS NOT NULL")
    return movies.groupBy("user_id", "item_id").agg(F.avg("value").alias("value"))


def _numbered(ratings: DataFrame) -> DataFrame:
    """Ratings with the whole numbers for users and items that the learner needs; ids may be any text."""
    ensure_checkpoint_dir(ratings.sparkSession)
    for name in ("user", "item"):
        ids = assign_row_ids(ratings.select(f"{name}_id").distinct(), [f"{name}_id"], out=name)
        ratings = ratings.join(ids.withColumn(name, F.col(name).cast("int")), f"{name}_id")
    return ratings.checkpoint()


def _fit(numbered: DataFrame):
    """Factors for the distance of a rating from the mean of all, and that mean."""
    mean = numbered.agg(F.avg("value")).first()[0]
    learner = ALS(userCol="user", itemCol="item", ratingCol="above", rank=RANK, regParam=REGULARISATION, maxIter=ROUNDS,
                  seed=SEED, coldStartStrategy="nan")
    return learner.fit(numbered.withColumn("above", F.col("value") - mean)), mean


def recommend(ratings: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` items with the highest predicted rating among those that a user has not rated.

    ``ratings`` holds one ``value`` per ``user_id`` and ``item_id``. Returns ``user_id, rank, item_id,
    predicted_rating``. A user who has rated ``r`` items gets their best ``k + r`` items first, from
    which the rated ones go. Users are taken together by the size of ``r``, so a few busy ones do not
    lengthen everyone's list.
    """
    numbered = _numbered(ratings)
    if numbered.isEmpty():
        return ratings.sparkSession.createDataFrame([], "user_id string, rank int, item_id string, predicted_rating double")
    model, mean = _fit(numbered)
    rated = numbered.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size")).checkpoint()
    found = None
    for size in sorted(r["size"] for r in rated.select("size").distinct().collect()):
        best = model.recommendForUserSubset(rated.where(F.col("size") == size), k + 2**size)
        found = best if found is None else found.unionByName(best)
    unseen = found.select("user", F.inline("recommendations")).join(numbered.select("user", "item"), ["user", "item"], "left_anti")
    named = unseen.join(numbered.select("item", "item_id").distinct(), "item").join(
        numbered.select("user", "user_id").distinct(), "user")
    w = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), "item_id")
    return named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "user_id", "rank", "item_id", (F.col("rating").cast("double") + mean).alias("predicted_rating"))


def held_out_error(ratings: DataFrame) -> DataFrame:
    """Root mean square error on held-out ratings: of the model, and of always predicting the mean.

    One row: ``ratings`` (held out), ``model_error``, ``mean_error``. Users and items known from no
    other rating get the mean.
    """
    numbered = _numbered(ratings)
    held = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(HELD_OUT)) == 0
    rest = numbered.where(~held)
    if rest.isEmpty():
        return ratings.sparkSession.createDataFrame([(0, None, None)], "ratings bigint, model_error double, mean_error double")
    model, mean = _fit(rest)
    scored = model.transform(numbered.where(held))
    off = F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)) + mean - F.col("value")
    return scored.agg(F.count(F.lit(1)).alias("ratings"), F.sqrt(F.avg(off * off)).alias("model_error"),
                      F.sqrt(F.avg(F.pow(F.col("value") - mean, 2))).alias("mean_error"))


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten movies for every user; the error on held-out ratings is written as a JSON report."""
    ratings = user_ratings(read_table(spark, folder, "item_ratings"))
    held_out_error(ratings).coalesce(1).write.json(new_output_dir(spark, "recommendation-error"))
    return recommend(ratings)
