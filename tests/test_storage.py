"""Stored models, delimited round trips, ordinals and restartable streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cartwise.operators.ordinals import with_ordinal


def baskets(spark, rows):
    return spark.createDataFrame(rows, "segment_code bigint, customer_id bigint, items array<string>")


def rule_set(df):
    return {(r["segment_code"], tuple(r["antecedent"]), tuple(r["consequent"])) for r in df.collect()}


def test_ordinals_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    got = with_ordinal(df, [F.col("k")], partitions=7)
    expected = df.withColumn("ordinal", F.row_number().over(Window.orderBy("k")) - 1)
    assert sorted(got.collect()) == sorted(expected.collect())
