"""Jobs without reference SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwise.operators import itemsets as I
from cartwise.operators.materialize import materialize
from cartwise.plans import mining, prepare, purchases
from cartwise.sources.tables import read_table


def brute_force_itemsets(baskets, num, den, min_baskets=1):
    """Every frequent set by enumerating each basket's subsets (small inputs only)."""
    n = len(baskets)
    if n < min_baskets:
        return {}
    counts = Counter()
    for basket in baskets:
        items = sorted(set(basket))
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    return {s: c for s, c in counts.items() if c * den >= num * n}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miners_equal_brute_force_on_random_baskets(spark, seed):
    rng = random.Random(seed)
    segments = {1: 40, 2: 25, 3: 60}
    rows, expected = [], {}
    for segment, size in segments.items():
        # made-up baskets over a small alphabet with a few popular items
        baskets = [rng.sample("abcdefgh", rng.randint(0, 6)) + (["a"] if rng.random() < 0.5 else [])
                   for _ in range(size)]
        rows += [(segment, i, b) for i, b in enumerate(baskets)]
        expected.update({(segment, s): c for s, c in brute_force_itemsets(baskets, 3, 10).items()})
    df = spark.createDataFrame(rows, "segment_code bigint, customer_id bigint, items array<string>")
    for algorithm in ("apriori", "fpgrowth"):
        got = {(r["segment_code"], tuple(r["items"])): r["freq"]
               for r in I.frequent_itemsets(df, "0.3", algorithm=algorithm, min_baskets=1).collect()}
        assert got == expected, algorithm


def test_partitioning_does_not_change_itemsets(spark):
    rng = random.Random(7)
    rows = [(1, i, rng.sample("abcdef", rng.randint(1, 5))) for i in range(80)]
    df = spark.createDataFrame(rows, "segment_code bigint, customer_id bigint, items array<string>")
    one = I.frequent_itemsets(df.coalesce(1), "0.25", min_baskets=1).collect()
    many = I.frequent_itemsets(df.repartition(13), "0.25", min_baskets=1).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_approx_distinct_customers_within_error(spark, small_dir):
    exact = {r[0]: r[1] for r in prepare.distinct_customers_by_country(spark, small_dir).collect()}
    approx = {r[0]: r[1] for r in prepare.approx_distinct_customers_by_country(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        if n <= 100:
            assert approx[country] == n
        else:
            assert abs(approx[country] - n) <= 0.05 * n


def test_approx_frequent_items_within_error(spark, small_dir):
    exact = {(r["segment_code"], r["item_code"]): r["support"]
             for r in purchases.item_support_by_segment(spark, small_dir).collect()}
    approx = {(r["segment_code"], r["item_code"]): r["support"]
              for r in mining.approx_frequent_items(spark, small_dir).collect()}
    for key, support in exact.items():
        if support >= 0.21:
            assert key in approx
        if support < 0.19:
            assert key not in approx
    for key, estimate in approx.items():
        assert abs(estimate - exact[key]) <= 0.01


def test_small_sketches_estimate_the_support_of_large_segments(spark, small_dir):
    exact = {(r["segment_code"], r["item_code"]): r["support"]
             for r in purchases.item_support_by_segment(spark, small_dir).collect()}
    # 64 baskets a sketch, so that all but the smallest segments are estimated
    rows = mining.approx_frequent_items(spark, small_dir, log_size=6).collect()
    off = [abs(r["support"] - exact[r["segment_code"], r["item_code"]]) for r in rows]
    assert max(off) > 0
    assert sum(off) / len(off) < 0.0625


def test_basket_size_quantiles_within_rank_error(spark, small_dir):
    items = (purchases.line_baskets(spark, small_dir)
             .select("segment_code", F.size("items").alias("size")).collect())
    sizes = {}
    for r in items:
        sizes.setdefault(r["segment_code"], []).append(r["size"])
    for r in purchases.basket_size_quantiles(spark, small_dir).collect():
        ordered = sorted(sizes[r["segment_code"]])
        n = len(ordered)
        assert r["baskets"] == n
        slack = max(1, int(0.01 * n))
        for value, q in ((r["median"], 0.5), (r["p90"], 0.9)):
            ranks = [i for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1


def test_sampled_rules_equal_exact_rules_when_the_sample_is_whole(spark, small_dir):
    sampled = mining.sampled_segment_rules(spark, small_dir, sample_baskets=10**9)
    exact = mining.confidence_rules(spark, small_dir)
    cols = ["segment_code", "antecedent", "consequent", "confidence", "lift", "support"]
    assert sorted(map(tuple, sampled.select(*cols).collect())) == sorted(map(tuple, exact.collect()))


def test_basket_matrix_agrees_with_basket_flags(spark, small_dir):
    matrix = purchases.basket_matrix(spark, small_dir, segment=1)
    flags = {(r["customer_id"], r["item_code"]): r["flag"]
             for r in purchases.basket_flags(spark, small_dir, segments=[1]).collect()}
    items = [c for c in matrix.columns if c != "customer_id"]
    for row in matrix.collect():
        for item in items:
            assert row[item] == flags[(row["customer_id"], item)]
    assert len(flags) == matrix.count() * len(items)


def test_fact_table_keeps_every_line_with_distinct_ids(spark, small_dir):
    facts = prepare.build_fact_table(spark, small_dir)
    lines = prepare.drop_null_customers(spark, small_dir)
    assert facts.count() == lines.count()
    assert facts.select("line_id").distinct().count() == facts.count()
    assert facts.where(F.col("customer_id").isNull() | F.col("item_id").isNull()
                       | F.col("segment_id").isNull()).count() == 0
    back = prepare.prepare_star_schema(spark, small_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, facts.drop(*prepare.POSITION).collect()))


def test_merge_keeps_existing_ids_and_appends_each_line_once(spark, small_dir):
    merged = prepare.merge_export_into_star(spark, small_dir)
    positions = merged.select(*prepare.POSITION).distinct().count()
    expected = prepare.drop_null_customers(spark, small_dir).select(*prepare.POSITION).distinct().count()
    assert positions == expected
    assert merged.select("line_id").distinct().count() == merged.count()


def test_merging_a_batch_leaves_what_was_there_and_a_second_time_adds_nothing(spark, small_dir):
    before, after = prepare.merge_steps(spark, small_dir, "202407")
    for name, table in before.items():
        assert table.exceptAll(after[name].select(*table.columns)).isEmpty(), name
    for name, key in {"shoppers": "customer_id", "products": "item_id", "shopper_groups": "segment_id",
                      "country_codes": "country_code", "customer_blocks": "ordinal"}.items():
        ids = sorted(r[key] for r in after[name].select(key).collect())
        assert ids == list(range(len(ids))), name
    star = {name: materialize(table) for name, table in after.items()}
    lines = read_table(spark, small_dir, "export_lines")
    names = read_table(spark, small_dir, "first_names")
    regions = prepare.top_regions(spark, small_dir)
    country = main_country(lines)
    again = prepare.merge_batch(star, lines.where("export_file >= 'export_202407'"), country, names, regions)
    for name, table in star.items():
        assert again[name].count() == table.count(), name


def main_country(lines):
    counts = Counter(r["country"] for r in lines.where("customer_id IS NOT NULL").select("country").collect())
    return counts.most_common(1)[0][0]
