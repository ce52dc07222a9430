"""Mining jobs: frequent item sets and association rules per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import at_least
from cartwise.operators import baskets as B
from cartwise.operators import itemsets as I
from cartwise.operators import rules as R
from cartwise.operators.materialize import materialize
from cartwise.plans.common import (CHOSEN_SEGMENTS, MIN_BASKETS, MIN_CONFIDENCE, MIN_SUPPORT,
                                   code_lines, tables)

SEGMENT, ITEMS = B.SEGMENT, B.ITEMS
SET_COLUMNS = [SEGMENT, ITEMS, "freq", "support"]
RULE_COLUMNS = [SEGMENT, "antecedent", "consequent", "confidence", "lift", "support"]
SPLIT_COLUMNS = [SEGMENT, "antecedent", "consequent", "antecedent_support", "consequent_support",
                 "support", "confidence", "lift", "leverage", "conviction"]


def code_baskets(spark: SparkSession, data_dir: str, segments=None, since=None,
                 until=None) -> DataFrame:
    """Line baskets of item codes (quantity >= 1, unknown items dropped)."""
    return B.line_baskets(code_lines(spark, data_dir, segments=segments, since=since,
                                     until=until, purchases_only=True))


def name_baskets(spark: SparkSession, data_dir: str, policy: str = "net",
                 segments=CHOSEN_SEGMENTS) -> DataFrame:
    """Baskets keyed by item description; codes sharing a description merge."""
    lines = code_lines(spark, data_dir, item="item_name", segments=segments)
    if policy == "net":
        return B.net_baskets(lines)
    return B.line_baskets(lines)


def fpgrowth_itemsets(spark: SparkSession, data_dir: str, min_support=MIN_SUPPORT) -> DataFrame:
    """Frequent sets of line baskets in every segment with MLlib FP-Growth."""
    sets = I.frequent_itemsets(code_baskets(spark, data_dir), min_support,
                               algorithm="fpgrowth", min_baskets=MIN_BASKETS)
    return sets.select(*SET_COLUMNS)


def apriori_itemsets(spark: SparkSession, data_dir: str, min_support="0.3") -> DataFrame:
    """Frequent sets of line baskets in every segment, grown level by level."""
    sets = I.frequent_itemsets(code_baskets(spark, data_dir), min_support,
                               algorithm="apriori", min_baskets=MIN_BASKETS)
    return sets.select(*SET_COLUMNS)


def capped_itemsets(spark: SparkSession, data_dir: str, min_support="0.1",
                    max_len: int = 3) -> DataFrame:
    """Frequent sets of at most ``max_len`` items at a low support.

    Apriori stops after level ``max_len``, so the cap saves mining work
    rather than filtering a full result.
    """
    sets = I.frequent_itemsets(code_baskets(spark, data_dir), min_support,
                               algorithm="apriori", max_len=max_len, min_baskets=MIN_BASKETS)
    return sets.select(*SET_COLUMNS)


def segment_rules(spark: SparkSession, data_dir: str, min_support=MIN_SUPPORT,
                  min_confidence=MIN_CONFIDENCE, segments=None, until=None) -> DataFrame:
    """One-consequent rules of line baskets with all counts kept."""
    sets = I.frequent_itemsets(code_baskets(spark, data_dir, segments=segments, until=until),
                               min_support, algorithm="fpgrowth", min_baskets=MIN_BASKETS)
    return R.confidence_rules(sets, min_confidence)


def confidence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules X => y with confidence >= 0.6 from every segment's sets at 0.2."""
    return segment_rules(spark, data_dir).select(*RULE_COLUMNS)


def lift_rules(spark: SparkSession, data_dir: str, min_support="0.3", min_lift="1") -> DataFrame:
    """Rules from every split of every frequent set, kept when lift >= 1."""
    sets = I.frequent_itemsets(code_baskets(spark, data_dir), min_support,
                               algorithm="fpgrowth", min_baskets=MIN_BASKETS)
    return R.split_rules(sets, min_lift=min_lift).select(*SPLIT_COLUMNS)


def rule_lift_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each confidence rule raises, leaves or lowers its consequent's odds."""
    rules = segment_rules(spark, data_dir)
    return rules.select(SEGMENT, "antecedent", "consequent", R.lift_effect().alias("effect"))


def rank_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's confidence rules ranked by confidence, then lift."""
    ranked = R.rank_rules(segment_rules(spark, data_dir))
    return ranked.select(SEGMENT, "antecedent", "consequent", "confidence", "lift", "rank")


def labelled_top_rules(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Each segment's ten strongest rules with item descriptions, for review."""
    products, groups = tables(spark, data_dir, "products", "shopper_groups")
    ranked = R.top_rules(segment_rules(spark, data_dir), top)
    names = products.select(F.col("item_code").alias("code"), "item_name")
    parts = ranked.select(SEGMENT, "rank", F.posexplode("antecedent").alias("pos", "code"))
    labelled = (
        parts.join(names, "code", "left")
        .groupBy(SEGMENT, "rank")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "item_name"))).alias("named"))
        .select(SEGMENT, "rank", F.transform("named", lambda s: s["item_name"]).alias("antecedent_names"))
    )
    consequent = names.withColumnRenamed("code", "y").withColumnRenamed("item_name", "consequent_name")
    return (
        ranked.withColumn("y", F.element_at("consequent", 1))
        .join(labelled, [SEGMENT, "rank"])
        .join(consequent, "y", "left")
        .join(groups.select(SEGMENT, F.col("region_name").alias("segment_name")), SEGMENT, "left")
        .select(SEGMENT, "segment_name", "rank", "antecedent", "consequent", "antecedent_names",
                "consequent_name", "confidence", "lift")
    )


def net_basket_itemsets(spark: SparkSession, data_dir: str, min_support=MIN_SUPPORT) -> DataFrame:
    """Frequent description sets of net baskets in the modelled segments."""
    sets = I.frequent_itemsets(name_baskets(spark, data_dir, "net"), min_support,
                               algorithm="fpgrowth", min_baskets=MIN_BASKETS)
    return sets.select(*SET_COLUMNS)


def apriori_description_rules(spark: SparkSession, data_dir: str, min_support=MIN_SUPPORT,
                              min_lift="1") -> DataFrame:
    """Apriori on net description baskets, then all-splits rules with lift >= 1."""
    sets = I.frequent_itemsets(name_baskets(spark, data_dir, "net"), min_support,
                               algorithm="apriori", min_baskets=MIN_BASKETS)
    return R.split_rules(sets, min_lift=min_lift).select(*SPLIT_COLUMNS)


def approx_frequent_items(spark: SparkSession, data_dir: str, min_support=MIN_SUPPORT,
                          log_size: int = 16) -> DataFrame:
    """Frequent single items per segment from theta sketches of their customers.

    One pass over the lines makes a sketch per item; those of a segment merge
    into the sketch of all its baskets.  A sketch keeps up to ``2 ** log_size``
    hashed customers: smaller segments are counted exactly, and the support of
    an item in a larger one has a standard error below
    ``2 ** (-log_size / 2) / 2`` (0.002).
    """
    lines = code_lines(spark, data_dir, purchases_only=True)
    items = materialize(lines.groupBy(SEGMENT, B.ITEM).agg(
        F.theta_sketch_agg(B.CUSTOMER, log_size).alias("buyers")))
    everyone = items.groupBy(SEGMENT).agg(F.theta_union_agg("buyers", log_size).alias("everyone")).withColumn(
        "n", F.theta_sketch_estimate("everyone"))
    # the intersection has the hashes of the item's buyers among those kept for the segment
    baskets = F.theta_sketch_estimate(F.theta_intersection("buyers", "everyone"))
    may_be = F.theta_sketch_estimate("buyers") >= F.col("n") * F.lit(float(min_support) / 2)
    return (
        items.join(everyone, SEGMENT).where(may_be)
        .select(SEGMENT, F.col(B.ITEM).alias("item_code"), baskets.alias("baskets"), "n")
        .where(at_least(F.col("baskets"), min_support, F.col("n")))
        .select(SEGMENT, "item_code", (F.col("baskets") / F.col("n")).alias("support"))
    )


def sampled_segment_rules(spark: SparkSession, data_dir: str, min_support=MIN_SUPPORT,
                          min_confidence=MIN_CONFIDENCE, sample_baskets: int = 2_000,
                          seed: int = 17) -> DataFrame:
    """Confidence rules mined from a basket sample of each large segment.

    Segments with more than ``sample_baskets`` baskets are mined from a
    deterministic hash sample of about that many baskets; smaller segments
    are mined whole.  Support, confidence and lift are estimates from the
    sample; ``sampled`` and ``baskets`` give the sample and segment sizes.
    """
    lines = code_lines(spark, data_dir, purchases_only=True)
    baskets = B.line_baskets(lines)
    sizes = baskets.groupBy(SEGMENT).agg(F.count(F.lit(1)).alias("baskets"))
    rate = F.least(F.lit(1.0), F.lit(float(sample_baskets)) / F.col("baskets"))
    bucket = (F.abs(F.xxhash64(SEGMENT, B.CUSTOMER, F.lit(seed))) % F.lit(1_000_000)).cast("double")
    sample = (
        baskets.join(F.broadcast(sizes), SEGMENT)
        .where(bucket < rate * F.lit(1_000_000.0))
        .select(SEGMENT, B.CUSTOMER, ITEMS)
    )
    sets = I.frequent_itemsets(sample, min_support, algorithm="fpgrowth", min_baskets=MIN_BASKETS)
    rules = R.confidence_rules(sets, min_confidence)
    return rules.join(F.broadcast(sizes), SEGMENT).select(
        *RULE_COLUMNS, F.col("n").alias("sampled"), "baskets")
