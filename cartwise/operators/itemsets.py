"""Frequent item sets per segment.

Input is a baskets DataFrame ``(segment_code, customer_id, items)``; empty
baskets count towards the segment's total ``n``.  An item set ``S`` is
frequent in a segment when ``f(S) >= min_support * n`` compared exactly on
integers, where ``f(S)`` is the number of the segment's baskets containing
``S``.  Segments with fewer than ``min_baskets`` baskets are not mined.

Two miners give the same answer:

* ``apriori`` grows sets level by level, keeps their baskets as bits and mines every
  segment in the same plan, each against its own minimum count;
* ``fpgrowth`` runs MLlib's parallel FP-Growth.  MLlib mines one dataset at
  one threshold, so items are tagged with their segment (sets never mix
  segments), segments with similar minimum counts share one fit, and each
  segment's sets are then held to its own count.

Output columns: ``segment_code, items (sorted), freq, support, n``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import min_count
from cartwise.operators.baskets import CUSTOMER, ITEM, ITEMS, SEGMENT
from cartwise.operators.materialize import materialize, release

_TAG = "\u0001"


def segment_thresholds(baskets: DataFrame, min_support, min_baskets: int = 20) -> DataFrame:
    """Per mined segment: basket total ``n``, largest basket and minimum count.

    One row per segment, so it is small enough to collect and broadcast.
    """
    return (
        baskets.groupBy(SEGMENT)
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.size(ITEMS)).alias("largest"))
        .where(F.col("n") >= F.lit(min_baskets))
        .withColumn("min_count", F.greatest(min_count(min_support, F.col("n")), F.lit(1)))
    )


def frequent_itemsets(baskets: DataFrame, min_support, *, algorithm: str = "apriori",
                      max_len: int | None = None, min_baskets: int = 20,
                      partitions: int | None = None) -> DataFrame:
    """Frequent item sets of every segment with at least ``min_baskets`` baskets.

    ``partitions`` is the number of item groups that FP-Growth mines in
    parallel; left out, it is that of the input's partitions.

    The baskets are materialised once, since both miners read them several
    times, and so is the result; the per-segment thresholds (one row per
    segment) are collected to plan the run and sent back as a broadcast table.
    """
    spark = baskets.sparkSession
    kept = materialize(baskets.select(SEGMENT, CUSTOMER, ITEMS))
    rows = segment_thresholds(kept, min_support, min_baskets).collect()
    limits = spark.createDataFrame(
        [(r[SEGMENT], r["n"], r["min_count"]) for r in rows],
        "segment_code bigint, n bigint, min_count bigint")
    if algorithm == "apriori":
        sets = apriori(kept, limits, max_len=max_len)
    elif algorithm == "fpgrowth":
        whole, kept = kept, materialize(with_frequent_items(kept, limits))
        release(whole)
        sets = fpgrowth(kept, limits, partitions=partitions)
        if max_len is not None:
            sets = sets.where(F.size(ITEMS) <= max_len)
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    # rules read the sets several times (splits and both sides' counts)
    sets = materialize(sets)
    release(kept)
    return sets


def with_frequent_items(baskets: DataFrame, limits: DataFrame) -> DataFrame:
    """Baskets of the segments in ``limits`` without items that are too rare in their segment to be in a frequent set.

    FP-Growth reads the baskets twice for every fit, so rare items are dropped
    once before all of them.  Every basket stays, even if it ends up empty.  A
    segment has at most as many frequent items as its mean basket size divided
    by the minimum support, so their lists are small enough to broadcast.
    """
    frequent = (
        baskets.select(SEGMENT, F.explode(F.array_distinct(ITEMS)).alias(ITEM)).where(F.col(ITEM).isNotNull())
        .groupBy(SEGMENT, ITEM).agg(F.count(F.lit(1)).alias("freq"))
        .join(F.broadcast(limits), SEGMENT).where(F.col("freq") >= F.col("min_count"))
        .groupBy(SEGMENT).agg(F.collect_list(ITEM).alias("frequent"))
    )
    lists = limits.select(SEGMENT).join(frequent, SEGMENT, "left")
    return baskets.join(F.broadcast(lists), SEGMENT).select(
        SEGMENT, F.array_intersect(ITEMS, F.coalesce("frequent", F.array())).alias(ITEMS))


def _with_support(sets: DataFrame) -> DataFrame:
    return sets.select(
        SEGMENT, ITEMS, F.col("freq").cast("long").alias("freq"),
        (F.col("freq").cast("double") / F.col("n").cast("double")).alias("support"),
        F.col("n").cast("long").alias("n"),
    )


def apriori(baskets: DataFrame, limits: DataFrame, *, max_len: int | None = None) -> DataFrame:
    """Level-wise mining on the baskets of each set, kept as bits.

    Baskets are numbered within ranges of (segment, customer), and 64 of them
    share a block.  A set has one row per block with a bit for each basket
    that contains it.  Two frequent sets that differ in their last item only
    give a candidate, whose baskets are the bits that both have; counting set
    bits gives its frequency.  A basket's size never decides how many rows one
    key has, and no row stands for a single basket and candidate.  The loop
    stops at the first empty level or at ``max_len``.
    """
    limits = F.broadcast(limits)
    numbered = materialize(
        baskets.join(limits.select(SEGMENT), SEGMENT, "left_semi")
        .repartitionByRange(SEGMENT, CUSTOMER).sortWithinPartitions(SEGMENT, CUSTOMER)
        .select(SEGMENT, ITEMS, F.monotonically_increasing_id().alias("number"))
    )
    members = (
        numbered.select(SEGMENT, F.expr("number div 64").alias("block"),
                        F.expr("shiftleft(1L, int(number % 64))").alias("bit"),
                        F.explode(F.array_distinct(ITEMS)).alias(ITEM))
        .where(F.col(ITEM).isNotNull())
        .groupBy(SEGMENT, "block", F.array(ITEM).alias(ITEMS)).agg(F.bit_or("bit").alias("bits"))
    )
    levels: list[DataFrame] = []
    stored = numbered
    while True:
        # read twice: counted, then filtered to the frequent sets
        members = materialize(members)
        release(stored)
        stored = members
        level = materialize(
            members.groupBy(SEGMENT, ITEMS).agg(F.sum(F.bit_count("bits")).alias("freq"))
            .join(limits, SEGMENT).where(F.col("freq") >= F.col("min_count"))
            .select(SEGMENT, ITEMS, "freq", "n")
        )
        levels.append(level)
        if level.isEmpty() or len(levels) == max_len:
            break
        members = _joined(members.join(level.select(SEGMENT, ITEMS), [SEGMENT, ITEMS], "left_semi"))
    release(stored)
    return _with_support(reduce(DataFrame.unionByName, levels))


def _joined(members: DataFrame) -> DataFrame:
    """Bits of all sets made of two that share everything but their last item."""
    keyed = members.select(
        SEGMENT, "block", F.slice(ITEMS, F.lit(1), F.size(ITEMS) - 1).alias("prefix"),
        F.element_at(ITEMS, -1).alias("last"), "bits")
    other = keyed.withColumnsRenamed({"last": "next", "bits": "more"})
    return (
        keyed.join(other, [SEGMENT, "block", "prefix"]).where("last < next AND bits & more <> 0")
        .select(SEGMENT, "block", F.concat("prefix", F.array("last", "next")).alias(ITEMS),
                F.expr("bits & more").alias("bits"))
    )


def fpgrowth(baskets: DataFrame, limits: DataFrame, *, batch_ratio: float = 1.2,
             parallel: int = 4, partitions: int | None = None) -> DataFrame:
    """MLlib FP-Growth over segment-tagged items, batching similar segments.

    Segments are sorted by minimum count and grouped while the largest count
    in a group is at most ``batch_ratio`` times the smallest, so no segment is
    mined far below its own threshold.  Each group is one MLlib fit at the
    group's smallest count; MLlib's threshold ``ceil(minSupport * rows)`` is
    given ``(count - 0.5) / rows`` so that it lands on that exact count.
    Only the per-segment thresholds (one row per segment) reach the driver.
    """
    rows = sorted((r[SEGMENT], r["n"], r["min_count"]) for r in limits.collect())
    rows.sort(key=lambda r: r[2])
    batches: list[list[tuple[int, int, int]]] = []
    for row in rows:
        if batches and row[2] <= batch_ratio * batches[-1][0][2]:
            batches[-1].append(row)
        else:
            batches.append([row])
    limits = F.broadcast(limits)

    def fit(batch: list[tuple[int, int, int]]) -> DataFrame:
        codes = [r[0] for r in batch]
        total = sum(r[1] for r in batch)
        floor = min(r[2] for r in batch)
        tagged = baskets.where(F.col(SEGMENT).isin(codes)).select(
            F.transform(
                F.filter(F.array_distinct(ITEMS), lambda x: x.isNotNull()),
                lambda x: F.concat(F.col(SEGMENT).cast("string"), F.lit(_TAG), x),
            ).alias(ITEMS)
        )
        miner = FPGrowth(itemsCol=ITEMS, minSupport=(floor - 0.5) / total, minConfidence=1.0)
        model = (miner.setNumPartitions(partitions) if partitions else miner).fit(tagged)
        return model.freqItemsets.select(
            F.split(F.element_at(ITEMS, 1), _TAG).getItem(0).cast("long").alias(SEGMENT),
            F.array_sort(F.transform(ITEMS, lambda x: F.split(x, _TAG).getItem(1))).alias(ITEMS),
            "freq",
        )

    # each fit first counts its items in a job of its own; the batches are
    # independent, so those jobs are submitted together
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(batches)))) as pool:
        found = list(pool.map(fit, batches))
    out = None
    for part in found:
        out = part if out is None else out.unionByName(part)
    if out is None:
        schema = "segment_code bigint, items array<string>, freq bigint, n bigint"
        return _with_support(baskets.sparkSession.createDataFrame([], schema))
    sets = out.join(limits, SEGMENT).where(F.col("freq") >= F.col("min_count"))
    return _with_support(sets)

