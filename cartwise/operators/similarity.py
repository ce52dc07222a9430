"""Items bought by the same customers, with each item's most similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.baskets import CUSTOMER, ITEM

#: Items of a customer that are paired at a time.
BLOCK = 128


def shared_customers(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows ``a, b, shared`` for each two items of ``bought (customer_id, item)`` with a customer in common, a < b.

    A customer's items are cut into blocks, and each two blocks are a row of their own that is dealt out
    before its pairs are made. A customer who bought very many items so becomes work for many tasks. Pairs
    are counted where they are made before they are shuffled.
    """
    items = bought.groupBy(CUSTOMER).agg(F.array_sort(F.collect_set(ITEM)).alias("items")).where(F.size("items") > 1)
    blocks = items.withColumn("n", F.ceil(F.size("items") / block).cast("int")).select(
        CUSTOMER, "items", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    spots = blocks.select(CUSTOMER, "i", F.expr(f"slice(items, i * {block} + 1, {block})").alias("own"), "items",
                          F.explode(F.sequence("i", F.col("n") - 1)).alias("j"))
    spots = spots.select("own", F.expr(f"slice(items, j * {block} + 1, {block})").alias("other"), F.xxhash64(CUSTOMER, "i", "j").alias("spot"))
    return (
        spots.repartition("spot").select(F.explode("own").alias("a"), "other")
        .select("a", F.explode(F.filter("other", lambda x: x > F.col("a"))).alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    )


def most_similar(bought: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items most similar to each item of ``bought (customer_id, item)``.

    The similarity of two items is the number of their shared customers over the square root of the product of
    their customer numbers. For one item it orders the others as ``shared * shared / customers`` does, which
    decimals of 19 places tell apart exactly for up to 10^9 customers. Ties go by item.
    """
    bought = bought.select(CUSTOMER, ITEM).distinct()
    customers = bought.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        shared_customers(bought)
        .join(customers.select(F.col(ITEM).alias("a"), F.col("n").alias("n_a")), "a")
        .join(customers.select(F.col(ITEM).alias("b"), F.col("n").alias("n_b")), "b")
    )
    both = pairs.select("shared", (F.col("shared") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similarity"), F.explode(F.array(
        F.struct(F.col("a").alias(ITEM), F.col("b").alias("similar"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias(ITEM), F.col("a").alias("similar"), F.col("n_a").alias("n")))).alias("p"))
    exact = F.expr("CAST(shared * shared AS DECIMAL(28, 9)) / CAST(n AS DECIMAL(10, 0))")
    order = Window.partitionBy(ITEM).orderBy(F.desc("exact"), "similar")
    return (
        both.select("p.*", "shared", "similarity").withColumn("exact", exact)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop("exact", "n")
    )
