"""Queries over many lines: parts of bounded size, and the rows that a plain version gives."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cartwise.operators import baskets as B
from cartwise.operators import labels
from cartwise.operators import prepare as P


@contextmanager
def setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("broadcast", ["-1", "10485760"])
def test_purchase_view_deals_lines_out_by_their_number(spark, monkeypatch, broadcast):
    monkeypatch.setattr(labels, "LINES_PER_TASK", 1000)
    # a third of all lines belong to customer 7 and some to none or to an unknown one
    customer = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 997)
    facts = spark.range(30_000).select(
        F.col("id").alias("line_id"), F.lit("i").alias("invoice"), (F.col("id") % 5).alias("item_id"),
        customer.cast("long").alias("customer_id"), F.lit(1).cast("long").alias("segment_id"),
        F.lit("2024-01-01").cast("date").alias("purchase_date"), F.lit(1).cast("long").alias("quantity"),
        F.lit(1.0).alias("unit_price"), F.lit(1.0).alias("line_total"))
    shoppers = spark.range(990).select(
        F.col("id").alias("customer_id"), (F.col("id") + 5000).alias("customer_code"), F.lit("n").alias("customer_name"))
    products = spark.createDataFrame([(i, f"c{i}", f"n{i}") for i in range(4)], "item_id long, item_code string, item_name string")
    groups = spark.createDataFrame([(1, 0, "A", "a", "r")], "segment_id long, segment_code long, country_code string, country_name string, region_name string")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
        view = B.purchase_view(facts, products.hint("broadcast"), shoppers, groups.hint("broadcast"))
        got = view.select("line_id", "customer_code", "item_code", F.spark_partition_id().alias("part")).collect()
    want = {r["line_id"]: r["customer_id"] for r in facts.select("line_id", "customer_id").collect()}
    assert len(got) == len(want)
    for r in got:
        c = want[r["line_id"]]
        assert r["customer_code"] == (c + 5000 if c is not None and c < 990 else None)
        assert r["item_code"] == (f"c{r['line_id'] % 5}" if r["line_id"] % 5 < 4 else None)
    if broadcast == "-1":
        sizes = {}
        for r in got:
            sizes[r["part"]] = sizes.get(r["part"], 0) + 1
        assert max(sizes.values()) < 2000


def test_basket_flags_mark_first_last_neighbouring_and_no_items(spark):
    # bought: first and last item, neighbours, everything, nothing that was not returned
    bought = {1: "ae", 2: "bc", 3: "abcde", 4: ""}
    rows = [(s, c, i, 2) for s in (1, 2) for c, items in bought.items() for i in items]
    rows += [(1, 4, "c", -1), (2, 4, "f", 3), (2, 4, "f", -3)]
    lines = spark.createDataFrame(rows, "segment_code long, customer_id long, item string, quantity long")
    got = sorted(map(tuple, B.basket_flags(lines).collect()))
    assert got == sorted((s, c, i, int(i in items)) for s, all_items in ((1, "abcde"), (2, "abcdef"))
                         for c, items in bought.items() for i in all_items)


def test_segments_are_given_without_gathering_the_lines_of_a_country(spark):
    lines = spark.createDataFrame(
        [("A", 7.0, i) for i in range(600)], "country string, customer_id double, row_no long").repartition(6)
    codes = spark.createDataFrame([("A", 3), ("B", 4)], "country string, country_code long")
    blocks = spark.createDataFrame([(8, 41)], "customer_code long, block_code long")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        got = P.segment_override(lines, codes, blocks).select("segment_code", F.spark_partition_id().alias("part")).collect()
    assert [r["segment_code"] for r in got] == [3] * 600
    assert len({r["part"] for r in got}) == 6
