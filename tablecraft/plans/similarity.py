"""Titles that are alike by the ratings of the users who rated both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ranking import top_k_per_key
from tablecraft.plans.ratings import load_current, load_titles

#: Items of one user that are paired in one place; a longer history is dealt over several.
ITEMS_AT_ONCE = 500


def co_rated_items(current: DataFrame) -> DataFrame:
    """Every pair of items that some user rated both: ``a < b, n_common, product``, the sum of the two ratings' products.

    A user's items are dealt over pieces of about ``ITEMS_AT_ONCE`` and every two
    pieces meet under a key of their own, so the pairs of a user who rated
    everything are formed by many tasks.  Each task adds up its pairs before the
    shuffle, which therefore carries a pair of items at most once per task.
    """
    pieces = current.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / ITEMS_AT_ONCE).alias("pieces"))
    dealt = current.join(pieces, "user").withColumn("piece", F.pmod(F.xxhash64("item"), "pieces"))
    first = dealt.select(
        "user", F.col("item").alias("a"), F.col("rating").alias("rating_a"),
        F.col("piece").alias("p"), F.explode(F.sequence("piece", F.col("pieces") - 1)).alias("q"),
    )
    second = dealt.select(
        "user", F.col("item").alias("b"), F.col("rating").alias("rating_b"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), "piece")).alias("p"), F.col("piece").alias("q"),
    )
    pairs = first.join(second, ["user", "p", "q"]).where("p < q OR a < b")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(F.col("rating_a") * F.col("rating_b")).alias("product")
    )


def similar_items(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items most alike each item: ``item, rank, similar_item, n_common, similarity``.

    The similarity is the cosine of the items' ratings over all users, rounded to
    nine decimals; equal ones go to the smaller item.
    """
    size = current.groupBy("item").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("size"))
    pairs = (
        co_rated_items(current)
        .join(size.select(F.col("item").alias("a"), F.col("size").alias("size_a")), "a")
        .join(size.select(F.col("item").alias("b"), F.col("size").alias("size_b")), "b")
        .withColumn("similarity", F.round(F.col("product") / (F.col("size_a") * F.col("size_b")), 9))
    )
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("similar_item")),
                             F.struct(F.col("b").alias("item"), F.col("a").alias("similar_item"))))
    both = pairs.select(ways.alias("way"), "n_common", "similarity").select("way.*", "n_common", "similarity")
    return top_k_per_key(both, ["item"], [F.col("similarity").desc(), F.col("similar_item").asc()], k)


def similar_titles_job(spark, base_dir):
    """For every title, the ten titles most alike by the ratings of the users who rated both."""
    titles = load_titles(spark, base_dir)
    others = titles.select(F.col("item").alias("similar_item"), F.col("title").alias("similar_title"))
    return (
        similar_items(load_current(spark, base_dir), 10)
        .join(titles, "item", "left")
        .join(others, "similar_item", "left")
        .select("item", "title", "rank", "similar_item", "similar_title", "n_common", "similarity")
    )
