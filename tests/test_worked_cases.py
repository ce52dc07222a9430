"""Jobs over small made-up tables whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from cartwise.operators import similarity
from cartwise.plans import prepare
from cartwise.sources.tables import SCHEMAS


def store(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_star_table_checks_count_each_planted_fault(spark, tmp_path):
    day = dt.date(2024, 5, 1)
    folder = store(
        spark, tmp_path,
        purchase_facts=[
            (0, "a", 1, 1, 1, day, 2, 1.5, 3.0),
            (1, "a", 1, 1, 1, day, 2, 1.5, 3.0),  # the same purchase again
            (1, "b", 9, 1, 1, day, 1, 1.5, 1.5),  # line id used twice, unknown item
            (3, "c", 2, 8, 7, day, 1, None, None),  # unknown customer and segment, two empty cells
            (4, "d", None, 2, 1, day, 1, 1.0, 1.0),  # no item at all
        ],
        products=[(1, "x", "cup"), (2, "y", None), (2, "y", "mug")],  # a repeated key adds no fact rows
        shoppers=[(1, 11, "Ann", "F"), (2, 12, None, None)],
        shopper_groups=[(1, 0, "GB", "United Kingdom", "London")],
    )
    assert {r.check_name: r.value for r in prepare.validate_star_tables(spark, folder).collect()} == {
        "fact_rows": 5, "fact_repeated_line_id": 2, "fact_unknown_item": 2, "fact_unknown_customer": 1,
        "fact_unknown_segment": 1, "fact_null_cells": 3, "fact_repeated_content": 1, "product_null_name": 1,
        "shopper_null_name": 1,
    }


def test_star_table_checks_of_empty_tables_are_zero(spark, tmp_path):
    folder = store(spark, tmp_path, purchase_facts=[], products=[], shoppers=[], shopper_groups=[])
    rows = prepare.validate_star_tables(spark, folder).collect()
    assert len(rows) == 9 and all(r.value == 0 for r in rows)


def test_late_lines_are_those_filed_after_their_month(spark, tmp_path):
    def line(row_no, day, file):
        return ("i", "s", "d", 1, day, 1.0, 1.0, "France", file, "sheet", row_no)

    folder = store(spark, tmp_path, export_lines=[
        line(1, dt.datetime(2024, 1, 31, 23, 59), "export_202401.xlsx"),  # in time
        line(2, dt.datetime(2023, 12, 31), "export_202401.xlsx"),  # a month late, over the turn of the year
        line(2, dt.datetime(2023, 12, 31), "export_202401.xlsx"),  # the same line again
        line(3, dt.datetime(2024, 2, 1), "export_202401.xlsx"),  # filed early
        line(4, dt.datetime(2022, 12, 1), "export_202401.xlsx"),
    ])
    rows = prepare.late_export_lines(spark, folder).collect()
    assert sorted((r.row_no, r.months_late) for r in rows) == [(2, 1), (4, 13)]


def retail_tables(spark, folder, lines, **more):
    """Tables of made-up purchases ``(customer, item code, day)`` in segment 7."""
    codes = sorted({code for _, code, _ in lines})
    facts = [(k, "i", codes.index(code), customer, 1, dt.date.fromisoformat(day), 1, 1.0, 1.0) for k, (customer, code, day) in enumerate(lines)]
    return store(spark, folder, purchase_facts=facts, products=[(k, code, f"name of {code}") for k, code in enumerate(codes)],
                 shopper_groups=[(1, 7, "GB", "United Kingdom", "London")], **more)


@pytest.mark.parametrize("block", [3, 128])
def test_similar_items_equal_brute_force(spark, block):
    rng = random.Random(11)
    bought = {c: set(rng.choices(range(40), weights=range(1, 41), k=rng.randrange(1, 9))) for c in range(60)}
    bought[99] = set(range(40))  # one customer has everything
    rows = [(c, i) for c, items in bought.items() for i in items]
    table = spark.createDataFrame(rows + rows[:50], "customer_id long, item long")
    buyers = {i: {c for c, items in bought.items() if i in items} for i in range(40)}
    shared = {(r.a, r.b): r.shared for r in similarity.shared_customers(table, block).collect()}
    assert shared == {(a, b): len(buyers[a] & buyers[b]) for a in range(40) for b in range(a + 1, 40)}
    expected = set()
    for a in range(40):
        order = sorted((-Fraction(len(buyers[a] & buyers[b]) ** 2, len(buyers[b])), b) for b in range(40) if b != a)
        expected |= {(a, b, k + 1) for k, (_, b) in enumerate(order[:10])}
    assert {(r.item, r.similar, r["rank"]) for r in similarity.most_similar(table).collect()} == expected
