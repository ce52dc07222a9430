"""Grouping customers by what they buy.

The profile of a group holds, for each item, the share of the group's baskets with that item. Customers are
placed in the group whose profile their basket resembles most (cosine), and profiles are taken anew, until
hardly anyone would move. The scale of a profile does not matter to the cosine, so counts stand for shares.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.baskets import CUSTOMER, ITEM, ITEMS
from cartwise.operators.materialize import materialize, release


def first_groups(baskets: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """``customer_id, items, group_id`` with up to ``k`` groups by MLlib's k-means on the directions of the baskets."""
    vectors = CountVectorizer(inputCol=ITEMS, outputCol="features", binary=True).fit(baskets).transform(baskets)
    model = KMeans(k=k, distanceMeasure="cosine", seed=seed, predictionCol="group_id").fit(vectors)
    return model.transform(vectors).select(CUSTOMER, ITEMS, "group_id")


def profile_weights(grouped: DataFrame, k: int) -> DataFrame:
    """One row per item with a column ``w0`` to ``w<k-1>`` for its weight in each group's profile of length 1."""
    counts = grouped.select("group_id", F.explode(ITEMS).alias(ITEM)).groupBy("group_id", ITEM).agg(F.count(F.lit(1)).alias("n"))
    length = counts.groupBy("group_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))
    shares = counts.join(length, "group_id").withColumn("w", F.col("n") / F.col("length"))
    return shares.groupBy(ITEM).agg(*[
        F.sum(F.when(F.col("group_id") == g, F.col("w")).otherwise(0.0)).alias(f"w{g}") for g in range(k)])


def compare_with_profiles(grouped: DataFrame, k: int) -> DataFrame:
    """``grouped`` with ``similarity`` to the customer's own group and ``nearest``, the group most similar.

    A customer's rows are summed up where they are made, so that one row per customer is shuffled. Ties go to
    the customer's own group, then to the lowest number.
    """
    items = grouped.select(CUSTOMER, "group_id", F.explode(ITEMS).alias(ITEM)).join(profile_weights(grouped, k), ITEM)
    sums = items.groupBy(CUSTOMER, "group_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"w{g}").alias(f"w{g}") for g in range(k)])
    scores = sums.select(CUSTOMER, F.array(*[F.col(f"w{g}") / F.sqrt("n") for g in range(k)]).alias("scores"))
    own = F.col("scores")[F.col("group_id")]
    best = F.array_max("scores")
    return grouped.join(scores, CUSTOMER).select(
        CUSTOMER, ITEMS, "group_id", own.alias("similarity"),
        # sums of the same numbers in another order may differ in their last places
        F.when(best <= own + 1e-12, F.col("group_id")).otherwise((F.array_position("scores", best) - 1).cast("int")).alias("nearest"))


def purchase_groups(baskets: DataFrame, k: int, restless: float = 0.03, max_rounds: int = 50) -> DataFrame:
    """Put the customers of ``baskets (customer_id, items)`` into ``k`` groups; ``customer_id, group_id, similarity``.

    Ends when at most the share ``restless`` of the customers resembles another group's profile more than that
    of their own, and raises ``RuntimeError`` if that takes more than ``max_rounds``. With fewer different
    baskets than groups some groups stay empty.
    """
    baskets = materialize(baskets.select(CUSTOMER, ITEMS).where(F.size(ITEMS) > 0))
    if k < 2 or baskets.isEmpty():
        grouped = baskets.withColumn("group_id", F.lit(0))
        return compare_with_profiles(grouped, 1).select(CUSTOMER, "group_id", "similarity")
    grouped = first_groups(baskets, k)
    last = baskets
    for _ in range(max_rounds):
        compared = materialize(compare_with_profiles(grouped, k))
        release(last)
        last = compared
        moved = compared.agg(F.avg((F.col("nearest") != F.col("group_id")).cast("double"))).first()[0]
        if moved <= restless:
            return compared.select(CUSTOMER, "group_id", "similarity")
        grouped = compared.select(CUSTOMER, ITEMS, F.col("nearest").alias("group_id"))
    raise RuntimeError(f"{moved:.1%} of the customers still change groups after {max_rounds} rounds")
