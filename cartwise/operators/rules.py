"""Association rules from frequent item sets, computed with joins.

With ``n`` the segment's basket total and ``f(S)`` the count of its baskets
containing ``S``:

* support ``f(XY) / n``; confidence ``f(XY) / f(X)``;
* lift ``n * f(XY) / (f(X) * f(Y))``;
* leverage ``support(XY) - support(X) * support(Y)``;
* conviction ``(1 - support(Y)) / (1 - confidence)``, null at confidence 1.

Thresholds are compared exactly on the integer counts.  Every count a rule
needs is the frequency of a subset of a frequent set, and subsets of frequent
sets are frequent, so the counts come from joins with the item sets
themselves; no basket is scanned again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import at_least
from cartwise.operators.baskets import ITEMS, SEGMENT
from cartwise.operators.ordinals import with_ordinal


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def _lift(n: Column, fxy: Column, fx: Column, fy: Column) -> Column:
    return _ratio(n * fxy, fx * fy)


def confidence_rules(itemsets: DataFrame, min_confidence) -> DataFrame:
    """Rules ``X => y`` with a one-item consequent and confidence >= the floor.

    Columns: segment_code, antecedent, consequent, confidence, lift, support
    and the counts ``freq`` (f(Xy)), ``antecedent_freq``, ``consequent_freq``
    and ``n``.  The floor is inclusive, as in MLlib; lift may be below 1.
    """
    sets = itemsets.select(SEGMENT, ITEMS, "freq", "n")
    splits = sets.where(F.size(ITEMS) >= 2).select(
        SEGMENT, "freq", "n", ITEMS, F.explode(ITEMS).alias("y"),
    ).select(
        SEGMENT, "freq", "n", F.array_remove(ITEMS, F.col("y")).alias("antecedent"), "y",
    )
    x = sets.select(SEGMENT, F.col(ITEMS).alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    y = sets.where(F.size(ITEMS) == 1).select(
        SEGMENT, F.element_at(ITEMS, 1).alias("y"), F.col("freq").alias("consequent_freq"))
    rules = (
        splits.join(x, [SEGMENT, "antecedent"])
        .where(at_least(F.col("freq"), min_confidence, F.col("antecedent_freq")))
        .join(y, [SEGMENT, "y"])
    )
    return rules.select(
        SEGMENT, "antecedent", F.array("y").alias("consequent"),
        _ratio(F.col("freq"), F.col("antecedent_freq")).alias("confidence"),
        _lift(F.col("n"), F.col("freq"), F.col("antecedent_freq"), F.col("consequent_freq")).alias("lift"),
        _ratio(F.col("freq"), F.col("n")).alias("support"),
        "freq", "antecedent_freq", "consequent_freq", "n",
    )


def split_rules(itemsets: DataFrame, min_lift=None, min_confidence=None) -> DataFrame:
    """Rules from every split ``X => Y`` of every frequent set of 2+ items.

    A set of ``k`` items has ``2^k - 2`` splits, enumerated as bit masks.
    ``min_lift`` keeps ``n * f(XY) >= min_lift * f(X) * f(Y)`` and
    ``min_confidence`` keeps ``f(XY) >= min_confidence * f(X)``, both exact.
    """
    sets = itemsets.select(SEGMENT, ITEMS, "freq", "n")
    multi = sets.where(F.size(ITEMS) >= 2)
    masks = multi.select(
        SEGMENT, ITEMS, "freq", "n",
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size(ITEMS)).cast("long") - 2)).alias("mask"),
    )

    def bit(i: Column) -> Column:
        return F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0

    splits = masks.select(
        SEGMENT, "freq", "n",
        F.filter(ITEMS, lambda v, i: bit(i)).alias("antecedent"),
        F.filter(ITEMS, lambda v, i: ~bit(i)).alias("consequent"),
    )
    x = sets.select(SEGMENT, F.col(ITEMS).alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    y = sets.select(SEGMENT, F.col(ITEMS).alias("consequent"), F.col("freq").alias("consequent_freq"))
    rules = splits.join(x, [SEGMENT, "antecedent"])
    if min_confidence is not None:
        rules = rules.where(at_least(F.col("freq"), min_confidence, F.col("antecedent_freq")))
    rules = rules.join(y, [SEGMENT, "consequent"])
    if min_lift is not None:
        rules = rules.where(at_least(F.col("n") * F.col("freq"), min_lift,
                                     F.col("antecedent_freq") * F.col("consequent_freq")))
    n, fxy, fx, fy = (F.col(c) for c in ("n", "freq", "antecedent_freq", "consequent_freq"))
    support, sx, sy = _ratio(fxy, n), _ratio(fx, n), _ratio(fy, n)
    confidence = _ratio(fxy, fx)
    return rules.select(
        SEGMENT, "antecedent", "consequent",
        sx.alias("antecedent_support"), sy.alias("consequent_support"),
        support.alias("support"), confidence.alias("confidence"),
        _lift(n, fxy, fx, fy).alias("lift"),
        (support - sx * sy).alias("leverage"),
        F.when(fxy == fx, F.lit(None).cast("double"))
        .otherwise((F.lit(1.0) - sy) / (F.lit(1.0) - confidence)).alias("conviction"),
        "freq", "antecedent_freq", "consequent_freq", "n",
    )


def lift_effect() -> Column:
    """'raises', 'none' or 'lowers' by comparing ``n f(XY)`` with ``f(X) f(Y)``."""
    lhs = F.col("n").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)")
    rhs = F.col("antecedent_freq").cast("decimal(38,0)") * F.col("consequent_freq").cast("decimal(38,0)")
    return F.when(lhs > rhs, "raises").when(lhs == rhs, "none").otherwise("lowers")


def _by_strength() -> list[Column]:
    return [F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]


def rank_rules(rules: DataFrame) -> DataFrame:
    """Number each segment's rules 1, 2, ... by confidence then lift, descending.

    Ties are broken by antecedent and then consequent ascending, so ranks are
    dense and unique.  Confidence and lift are correctly rounded quotients of
    integer counts: two different quotients of counts below 2^26 never round
    to the same double, and equal quotients always do, so ordering the doubles
    orders the exact ratios.  All rules are numbered over ranges of the sort
    order and each segment's first number is taken off, so that the rules of a
    large segment are sorted by many tasks.
    """
    numbered = with_ordinal(rules, [F.col(SEGMENT), *_by_strength()], "_place")
    starts = numbered.groupBy(SEGMENT).agg(F.min("_place").alias("_start"))
    return (
        numbered.join(starts, SEGMENT)
        .withColumn("rank", F.col("_place") - F.col("_start") + 1)
        .drop("_place", "_start")
    )


def top_rules(rules: DataFrame, top: int) -> DataFrame:
    """The ``top`` first rules of each segment with their ``rank``; Spark cuts them before the shuffle."""
    w = Window.partitionBy(SEGMENT).orderBy(*_by_strength())
    return rules.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= top)


def compare_rules(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every rule of either model with both models' figures.

    ``change`` is ``new`` or ``gone`` for a rule that only one of them has, else ``kept``.
    """
    key = [SEGMENT, "antecedent", "consequent"]
    figures = ["confidence", "lift", "support"]

    def side(rules, name):
        return rules.select(*key, *[F.col(c).alias(f"{name}_{c}") for c in figures], F.lit(True).alias(f"in_{name}"))

    change = F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "gone").otherwise("kept")
    return side(old, "old").join(side(new, "new"), key, "full").select(
        *key, change.alias("change"), *[f"{name}_{c}" for c in figures for name in ("old", "new")])
