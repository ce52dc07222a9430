"""Purchase groups, rule changes between two models and the clean-up of dated reports."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from cartwise.operators import grouping, rules

RULES = "segment_code bigint, antecedent array<string>, consequent array<string>, confidence double, lift double, support double"


def test_rules_of_two_models_are_new_gone_or_kept(spark):
    old = spark.createDataFrame([(1, ["a"], ["b"], .7, 1.1, .3), (1, ["a", "b"], ["c"], .8, 1.2, .2)], RULES)
    new = spark.createDataFrame([(1, ["a"], ["b"], .9, 1.3, .4), (2, ["a", "b"], ["c"], .6, 1.0, .2)], RULES)

    def changes(a, b):
        return {(r.segment_code, *r.antecedent, *r.consequent): (r.change, r.old_confidence, r.new_confidence)
                for r in rules.compare_rules(a, b).collect()}

    assert changes(old, new) == {(1, "a", "b"): ("kept", .7, .9), (1, "a", "b", "c"): ("gone", .8, None), (2, "a", "b", "c"): ("new", None, .6)}
    assert changes(new, old) == {(1, "a", "b"): ("kept", .9, .7), (1, "a", "b", "c"): ("new", None, .8), (2, "a", "b", "c"): ("gone", .6, None)}
    assert {c[0] for c in changes(old, old.limit(0)).values()} == {"gone"}


def test_customers_with_like_baskets_share_a_group(spark):
    # made-up customers: three tastes, each with items of its own and one that everybody buys
    rows = [(i, sorted({"all", *(f"{'xyz'[i % 3]}{(i // 3 + j) % 5}" for j in range(4))})) for i in range(60)]
    baskets = spark.createDataFrame([*rows, (99, [])], "customer_id bigint, items array<string>")
    got = {r.customer_id: r for r in grouping.purchase_groups(baskets, 3).collect()}
    assert set(got) == set(range(60))
    assert len({(i % 3, r.group_id) for i, r in got.items()}) == 3
    for g in range(3):
        members = [items for i, items in rows if got[i].group_id == g]
        counts = Counter(x for items in members for x in items)
        length = math.sqrt(sum(n * n for n in counts.values()))
        for i, items in rows:
            if got[i].group_id == g:
                assert got[i].similarity == pytest.approx(sum(counts[x] for x in items) / length / math.sqrt(len(items)))


def test_few_or_no_customers_can_be_grouped(spark):
    schema = "customer_id bigint, items array<string>"
    assert grouping.purchase_groups(spark.createDataFrame([], schema), 4).count() == 0
    twins = grouping.purchase_groups(spark.createDataFrame([(1, ["a"]), (2, ["a"])], schema), 4).collect()
    assert len({r.group_id for r in twins}) == 1 and all(r.similarity == pytest.approx(1) for r in twins)
