"""Small hand-checked cases for mining, rules, scoring and preparation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.functions.columns import round_money, segment_slug
from cartwise.operators import baskets as B
from cartwise.operators import itemsets as I
from cartwise.operators import prepare as P
from cartwise.operators import rules as R

ALGORITHMS = ["apriori", "fpgrowth"]


def basket_frame(spark, baskets, segment=1):
    rows = [(segment, i, b) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "segment_code bigint, customer_id bigint, items array<string>")


@pytest.fixture(scope="module")
def five(spark):
    return basket_frame(spark, [list("ABC"), list("ABC"), list("AB"), list("AD"), list("D")])


def as_sets(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_itemsets_of_five_baskets(five, algorithm):
    sets = I.frequent_itemsets(five, "0.4", algorithm=algorithm, min_baskets=1)
    assert as_sets(sets) == {("A",): 4, ("B",): 3, ("C",): 2, ("D",): 2, ("A", "B"): 3,
                             ("A", "C"): 2, ("B", "C"): 2, ("A", "B", "C"): 2}


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_support_threshold_is_exact(spark, algorithm):
    # 7 of 100 baskets meets support 0.07, which a floating-point ceiling misses
    df = basket_frame(spark, [["a"]] * 7 + [["b"]] * 93)
    assert as_sets(I.frequent_itemsets(df, "0.07", algorithm=algorithm, min_baskets=1)) == {
        ("a",): 7, ("b",): 93}


def test_small_segments_are_not_mined(spark):
    df = basket_frame(spark, [["a", "b"]] * 19)
    assert I.frequent_itemsets(df, "0.2", min_baskets=20).count() == 0


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_minimum_count_of_one_keeps_every_subset(spark, algorithm):
    df = basket_frame(spark, [["a", "b", "c", "d"]] + [["x"]] * 20)
    found = as_sets(I.frequent_itemsets(df, "0.01", algorithm=algorithm, min_baskets=20))
    assert len(found) == 2 ** 4 - 1 + 1 and found[("a", "b", "c", "d")] == 1


def test_rare_items_are_dropped_before_sets_are_grown(spark):
    df = basket_frame(spark, [["a", "b", "b", None], ["a", "x"], ["b"], ["y"], []]).union(
        basket_frame(spark, [["x"], ["x", "a"]], segment=2)).union(basket_frame(spark, [["a"]], segment=3))
    limits = spark.createDataFrame([(1, 5, 2), (2, 2, 2)], "segment_code bigint, n bigint, min_count bigint")
    left = sorted((r["segment_code"], r["items"]) for r in I.with_frequent_items(df, limits).collect())
    assert left == [(1, []), (1, []), (1, ["a"]), (1, ["a", "b"]), (1, ["b"]), (2, ["x"]), (2, ["x"])]


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_repeated_null_and_missing_items(spark, algorithm):
    df = basket_frame(spark, [["a", "b", "b", None], ["b", "a"], [None], []]).union(
        basket_frame(spark, [["c"], ["d"], []], segment=2))
    found = I.frequent_itemsets(df, "0.5", algorithm=algorithm, min_baskets=1)
    assert {(r["segment_code"], *r["items"]): r["freq"] for r in found.collect()} == {
        (1, "a"): 2, (1, "b"): 2, (1, "a", "b"): 2}


EXPECTED_SPLITS = {
    # (antecedent, consequent): support, confidence, lift, leverage, conviction
    ("A", "B"): (0.6, 0.75, 1.25, 0.12, 1.6),
    ("B", "A"): (0.6, 1.0, 1.25, 0.12, None),
    ("A", "C"): (0.4, 0.5, 1.25, 0.08, 1.2),
    ("C", "A"): (0.4, 1.0, 1.25, 0.08, None),
    ("B", "C"): (0.4, 2 / 3, 5 / 3, 0.16, 1.8),
    ("C", "B"): (0.4, 1.0, 5 / 3, 0.16, None),
    ("A", "BC"): (0.4, 0.5, 1.25, 0.08, 1.2),
    ("B", "AC"): (0.4, 2 / 3, 5 / 3, 0.16, 1.8),
    ("C", "AB"): (0.4, 1.0, 5 / 3, 0.16, None),
    ("AB", "C"): (0.4, 2 / 3, 5 / 3, 0.16, 1.8),
    ("AC", "B"): (0.4, 1.0, 5 / 3, 0.16, None),
    ("BC", "A"): (0.4, 1.0, 1.25, 0.08, None),
}


def test_all_split_rules_and_metrics(five):
    sets = I.frequent_itemsets(five, "0.4", min_baskets=1)
    got = {("".join(r["antecedent"]), "".join(r["consequent"])): r
           for r in R.split_rules(sets, min_lift="1").collect()}
    assert set(got) == set(EXPECTED_SPLITS)
    for key, (support, confidence, lift, leverage, conviction) in EXPECTED_SPLITS.items():
        r = got[key]
        assert r["support"] == pytest.approx(support)
        assert r["confidence"] == pytest.approx(confidence)
        assert r["lift"] == pytest.approx(lift)
        assert r["leverage"] == pytest.approx(leverage)
        if conviction is None:
            assert r["conviction"] is None
        else:
            assert r["conviction"] == pytest.approx(conviction)


def test_confidence_rules_keep_one_item_consequents(five):
    sets = I.frequent_itemsets(five, "0.4", min_baskets=1)
    rules = {("".join(r["antecedent"]), "".join(r["consequent"]))
             for r in R.confidence_rules(sets, "0.6").collect()}
    assert rules == {("A", "B"), ("B", "A"), ("C", "A"), ("B", "C"), ("C", "B"), ("AB", "C"),
                     ("AC", "B"), ("BC", "A")}
    # the floor is inclusive: A => B has confidence exactly 0.75
    assert ("A", "B") in {("".join(r["antecedent"]), "".join(r["consequent"]))
                          for r in R.confidence_rules(sets, "0.75").collect()}


def test_rank_rules_orders_by_confidence_then_lift(five):
    sets = I.frequent_itemsets(five, "0.4", min_baskets=1)
    ranked = R.rank_rules(R.confidence_rules(sets, "0.6")).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 9))
    keys = [(-r["confidence"], -r["lift"], r["antecedent"], r["consequent"]) for r in ranked]
    assert keys == sorted(keys)


def test_round_money_is_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_money(F.col("x"))).collect()] == [0.12, 1.01, 0.55, 2.5]


def test_segment_slug(spark):
    df = spark.createDataFrame([("Alpha, City of",), ("Beta-on-Sea",), ("Gamma City",), ("Évora Sul",)], "n string")
    assert [r[0] for r in df.select(segment_slug(F.col("n"))).collect()] == [
        "alpha", "beta_on_sea", "gamma_city", "évora_sul"]


# made-up export lines; row position is the list index
EXPORT = [
    ("1001", "A", "Mug", 2, dt.datetime(2010, 9, 30, 23, 59), 1.25, 30.0, "United Kingdom"),
    ("1001", "B", "Tea", 1, dt.datetime(2010, 9, 30, 23, 59), 0.125, 30.0, "United Kingdom"),
    ("1002", "A", "Mug", 1, dt.datetime(2010, 10, 1), 1.25, None, "Spain"),
    ("1003", "A", "Mug, blue", 3, dt.datetime(2010, 10, 1), 1.25, 20.0, "France"),
    ("C1004", "A", "Mug", -3, dt.datetime(2010, 10, 2, 9), 1.25, 20.0, "France"),
    ("1005", "C", "Tea", 1, dt.datetime(2010, 10, 3, 9), 1.015, 10.0, "United Kingdom"),
    ("1006", "B", "Tea", 1, dt.datetime(2010, 10, 4, 9), 0.545, 10.0, "France"),
    ("1007", "D", None, 1, dt.datetime(2010, 10, 5, 9), 3.00, 20.0, "Germany"),
    ("C1008", "B", "Tea", -1, dt.datetime(2010, 10, 6, 9), 2.00, 40.0, "France"),
]


@pytest.fixture(scope="module")
def export(spark):
    from cartwise.sources.tables import SCHEMAS
    rows = [(*r, "export_201010_a.xlsx", "Sheet1", i) for i, r in enumerate(EXPORT)]
    return spark.createDataFrame(rows, SCHEMAS["export_lines"])


def test_preparation_of_a_small_export(spark, export):
    codes = {r["country"]: r["country_code"] for r in P.first_seen_country_codes(export).collect()}
    assert codes == {"United Kingdom": 0, "France": 1, "Germany": 2}
    blocks = P.block_segments(export, ((0, 1, 0), (1, 2, 40)), country="United Kingdom")
    assert {r["customer_code"]: r["block_code"] for r in blocks.collect()} == {30: 0, 10: 40}
    seg = P.segment_override(export, blocks=blocks)
    assert {r["row_no"]: r["segment_code"] for r in seg.collect()} == {
        0: 0, 1: 0, 3: 1, 4: 1, 8: 1, 7: 2, 5: 40, 6: 40}
    names = spark.createDataFrame([("Ana", "F", 9, 0.9)], "name string, gender string, name_count bigint, probability double")
    customers = {r["customer_code"]: (r["customer_id"], r["customer_name"])
                 for r in P.customer_dimension(seg, names).collect()}
    assert customers == {30: (0, "Ana"), 20: (1, None), 40: (2, None), 10: (3, None)}
    items = {r["item_code"]: (r["item_id"], r["item_name"]) for r in P.item_dimension(export).collect()}
    assert items == {"A": (0, "Mug"), "B": (1, "Tea"), "C": (2, "Tea"), "D": (3, None)}
    cities = spark.createDataFrame([], "country string, iso2 string, admin_name string, population bigint")
    segments = P.segment_dimension(seg, P.top_regions(cities, spark.createDataFrame([("x",)], "country string")))
    assert {r["segment_code"]: r["segment_id"] for r in segments.collect()} == {0: 0, 1: 1, 2: 2, 40: 3}
    prices = {r["row_no"]: r["unit_price"] for r in P.standardize(export).collect()}
    assert (prices[1], prices[5], prices[6]) == (0.12, 1.01, 0.55)


def test_line_and_net_baskets(spark):
    # (segment, customer, item, quantity) after preparation of the export above
    lines = spark.createDataFrame(
        [(0, 30, "A", 2), (0, 30, "B", 1), (1, 20, "A", 3), (1, 20, "A", -3), (40, 10, "C", 1),
         (40, 10, "B", 1), (2, 20, "D", 1), (1, 40, "B", -1)],
        "segment_code bigint, customer_id bigint, item string, quantity bigint")
    line = {(r[0], r[1]): r[2] for r in B.line_baskets(lines).collect()}
    assert line == {(0, 30): ["A", "B"], (1, 20): ["A"], (40, 10): ["B", "C"], (2, 20): ["D"]}
    net = {(r[0], r[1]): r[2] for r in B.net_baskets(lines).collect()}
    assert net == {(0, 30): ["A", "B"], (1, 20): [], (40, 10): ["B", "C"], (2, 20): ["D"], (1, 40): []}


def test_country_codes_equal_to_block_codes_are_reported(spark, export):
    # a made-up block code 2 is also Germany's country code
    blocks = P.block_segments(export, ((0, 1, 0), (1, 2, 2)), country="United Kingdom")
    main = spark.createDataFrame([("United Kingdom",)], "country string")
    shared = P.shared_segment_codes(P.first_seen_country_codes(export), blocks, main).collect()
    assert [tuple(r) for r in shared] == [(2, "Germany", 1)]
    assert P.segment_override(export, blocks=blocks).count() == P.with_customer(export).count()
