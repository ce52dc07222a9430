"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table to the session's checkpoint folder and read it from there.

    Unlike ``checkpoint()``, a table is read by the columns that are needed, and joins that use it on both
    sides shuffle it once. A session without such a folder gets a temporary one, which only suits a single
    machine.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    path = f"{context.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``node, component`` for each node of ``edges (a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps, each a minimum per node and a join, so that a node with
    very many neighbours is never gathered; the number of steps grows with the logarithm of the size.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = checkpointed(links), None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = size
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select("v", "m").union(lowest.select("u", "m"))
        links = checkpointed(small.toDF("u", "v").distinct())
