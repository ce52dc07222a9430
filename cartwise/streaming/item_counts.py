"""Customers per segment and item, maintained as purchase lines stream in.

The stream is reduced to (segment, item, customer) pairs not seen before, so a
repeated line, a later purchase of the same item or a re-run batch adds
nothing.  The counts are an aggregate over the stored pairs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.baskets import CUSTOMER, ITEM, SEGMENT
from cartwise.plans.common import store_root, tables
from cartwise.streaming.common import read_batches, run_until_caught_up, table_stream, write_batch

PAIR = [SEGMENT, ITEM, CUSTOMER]


def coded_purchases(stream: DataFrame, products: DataFrame, groups: DataFrame) -> DataFrame:
    """Streamed purchase lines (quantity >= 1) with segment and item codes."""
    return (
        stream.where(F.col("quantity") >= 1)
        .join(groups.select("segment_id", SEGMENT), "segment_id")
        .join(products.select("item_id", F.col("item_code").alias(ITEM)), "item_id")
    )


def store_new_pairs(spark: SparkSession, purchases: DataFrame, root: str) -> DataFrame:
    """Store each pair of the streamed ``purchases`` when it is first seen; return all stored pairs."""
    pairs_root, pairs = os.path.join(root, "pairs"), purchases.select(*PAIR).dropDuplicates()
    run_until_caught_up(pairs, lambda batch, batch_id: write_batch(batch, pairs_root, batch_id),
                        os.path.join(root, "_checkpoint"))
    stored = read_batches(spark, pairs_root)
    return spark.createDataFrame([], pairs.schema) if stored is None else stored.select(*PAIR)


def counts_from_pairs(pairs: DataFrame) -> DataFrame:
    baskets = pairs.groupBy(SEGMENT, ITEM).agg(F.count(F.lit(1)).alias("baskets"))
    sizes = pairs.groupBy(SEGMENT).agg(F.countDistinct(CUSTOMER).alias("segment_baskets"))
    return baskets.join(sizes, SEGMENT).select(
        SEGMENT, F.col(ITEM).alias("item_code"), "baskets", "segment_baskets",
        (F.col("baskets") / F.col("segment_baskets")).alias("support"))


def stream_item_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase lines and keep per-segment item basket counts current."""
    products, groups = tables(spark, data_dir, "products", "shopper_groups")
    stream = coded_purchases(table_stream(spark, data_dir, "purchase_facts"), products, groups)
    return counts_from_pairs(store_new_pairs(spark, stream, store_root(spark, data_dir, "item_pair_stream")))
