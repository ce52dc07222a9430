"""Uniform random shuffle into shards of exact sizes, with DataFrame functions only.

How many rows each partition sends to each shard is drawn first, as a matrix with the joint distribution
that a shuffle of all rows would give. Rows are then permuted within their partition, dealt out by the
matrix, and permuted again within their shard.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def parts_for(rows: int) -> int:
    """Parts that a table is permuted in.

    Both the parts and the rows of a part grow with the square root of the table: 20 billion rows make
    32,000 parts of 630,000 rows, whose matrix for 24 shards takes some megabytes.
    """
    return max(1, math.isqrt(rows // 20))


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Good ones among ``taken`` of ``good + bad``: a hypergeometric draw that works for counts of any size.

    Chances are built up from those of neighbouring counts around the likeliest one. Counts left out are
    over 12 standard deviations away, beyond what a random double can tell from 0.
    """
    low, high, total = max(0, taken - bad), min(good, taken), good + bad
    if low == high:
        return low
    likeliest = (taken + 1) * (good + 1) // (total + 2)
    reach = 20 + int(12 * math.sqrt(taken * (good / total) * (bad / total) * ((total - taken) / (total - 1))))
    low, high = max(low, likeliest - reach), min(high, likeliest + reach)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, with the given sums on both sides."""
    rng, left = np.random.default_rng(seed), list(shards)
    matrix = []
    for rows in partitions:
        sent, rest = [], sum(left)
        for room in left:
            rest -= room
            sent.append(_draw(rng, room, rest, rows) if rows else 0)
            rows -= sent[-1]
        left = [room - n for room, n in zip(left, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11, key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps) to each row of ``docs``.

    Shard sizes differ by one row at most, and every order of the rows is equally likely over the seeds.
    The columns of ``key`` tell rows apart; nulls, empty texts and repeated rows are rows like any
    other, and equal rows may swap places between runs. Columns named like an added one are replaced.
    Rows travel whole, once to be dealt out and once to their shard. The driver sees one count for each
    of ``parts_for`` parts.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("shard", "slot")))
    parts = parts_for(docs.count())
    keyed = docs.withColumn("draw", F.xxhash64(F.lit(seed), *key)).withColumn("part", F.pmod("draw", F.lit(parts)))
    rows = {r["part"]: r["count"] for r in keyed.groupBy("part").count().collect()}
    total = sum(rows.values())
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([rows.get(p, 0) for p in range(parts)], sizes, seed)
    bounds = json.dumps([{"part": p, "bounds": np.cumsum(sent).tolist()} for p, sent in enumerate(matrix)])
    sends = spark.range(1).select(F.inline(F.from_json(F.lit(bounds), "array<struct<part: long, bounds: array<long>>>")))

    place = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("draw", F.lit(1)), *key))
    dealt = keyed.withColumn("place", place).join(F.broadcast(sends), "part").withColumn(
        "shard", F.size(F.filter("bounds", lambda b: b < F.col("place")))).withColumn(
        "again", F.xxhash64("draw", F.lit(2))).withColumn("piece", F.pmod("again", F.lit(-(-parts // shards))))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = dealt.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("passed"))
    slot = F.col("passed") + F.row_number().over(Window.partitionBy("shard", "piece").orderBy("again", *key)) - 1
    return dealt.join(pieces, ["shard", "piece"]).withColumn("slot", slot).select(*docs.columns, "shard", "slot")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffle into 24 shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return shuffle_into_shards(docs, 24).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
