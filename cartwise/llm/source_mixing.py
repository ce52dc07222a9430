"""Mix sources to target weights by systematic sampling, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the documents of one source and size class are numbered in, so that no task numbers them all.
PARTS = 64


def _targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size of each source: by weight, but no more than ``most`` times its size.

    A source is held at that limit if the level at which it fills up can be paid from the total; what the
    full ones leave is shared by the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "source_key")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit, zero = F.col("source_size") * F.lit(float(most)), F.lit(0.0)
    return (
        sources.withColumn("weight", weight).withColumn("level", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("full", F.coalesce(F.sum(limit).over(before), zero) + F.col("level") * (
            F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)) <= F.col("total"))
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("full"), limit).otherwise(0.0)).over(everything))
        .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("left") * F.col("weight") / F.col("open")))
        .select("source_key", "source_size", "target")
    )


def _unit(*parts: Column | str) -> Column:
    """A number from 0 to 1, below 1, that only depends on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to each row of ``docs``.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all words,
    none more than ``most`` times its own. Each document of a source expects ``target / source_size``
    copies. Their running sum, in order of size and shifted by one random offset per source, yields a copy
    for each whole number it passes. Reruns agree. Null and empty texts have size 0 and are mixed like
    others; a source without words has target 0. Columns named like an added one are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*(c for c in docs.columns if c.lower() in added))
    sized = (
        docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long")))
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("size_class", F.floor(F.log1p("size") * 32))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("part", F.pmod("draw", F.lit(PARTS)))
    )
    group = ["source_key", "size_class", "part"]
    groups = sized.groupBy(*group).agg(F.count("*").alias("n"), F.sum("size").alias("words"), F.first("source").alias("source"))
    sources = groups.groupBy("source_key").agg(F.sum("words").alias("source_size"), F.first("source").alias("source"))
    in_source = Window.partitionBy("source_key").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(*group, F.coalesce(F.sum("n").over(in_source), F.lit(0)).alias("passed"))
    groups = groups.join(_targets(sources, weights, share, most), "source_key")

    place = F.col("passed") + F.row_number().over(Window.partitionBy(*group).orderBy("size", "draw"))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = _unit(F.lit(seed), "source_key")
    copies = F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset)
    return sized.join(groups, group).withColumn("place", place).withColumn("copies", copies).select(*docs.columns, *added)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
