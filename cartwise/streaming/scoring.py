"""Suggestions kept current as purchase lines stream in, against fixed rules.

The rules are mined from the whole fact table before the stream first starts,
and stored; later starts go on with the same rules.  The basket of each recent
customer is the stream's state.  A micro-batch yields the whole baskets of just
the customers it touched, scores them and writes their new rows.  The current
suggestions of a customer are the row from the latest batch that touched it,
so a customer's row is replaced, never duplicated, and a re-run batch
rewrites its own rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import scoring as S
from cartwise.operators.baskets import CUSTOMER, ITEM, ITEMS, SEGMENT
from cartwise.plans.common import CHOSEN_SEGMENTS, SINCE, store_root, tables
from cartwise.plans.mining import segment_rules
from cartwise.streaming.common import BATCH, batch_path, read_batches, run_until_caught_up, table_stream, write_batch
from cartwise.streaming.item_counts import coded_purchases

KEY = [SEGMENT, CUSTOMER]


def current_rows(rows: DataFrame) -> DataFrame:
    """Latest row per (segment, customer) over all batches."""
    latest = rows.groupBy(*KEY).agg(F.max_by(F.struct(ITEMS, "suggestions"), F.col(BATCH)).alias("r"))
    return latest.select(*KEY, "r.items", "r.suggestions")


def fixed_rules(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The rules that the stream kept at ``root`` was started with; mined at its first start.

    They are stored before the row that names them, so that a start that was stopped counts as none.
    """
    started = os.path.join(root, "started")
    try:
        run = spark.read.parquet(started).first()["run"]
    except AnalysisException:
        run = uuid.uuid4().hex
        segment_rules(spark, data_dir, segments=CHOSEN_SEGMENTS).select(
            SEGMENT, "antecedent", "consequent").write.parquet(os.path.join(root, f"rules-{run}"))
        spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("overwrite").parquet(started)
    schema = "segment_code bigint, antecedent array<string>, consequent array<string>"
    return spark.read.schema(schema).parquet(os.path.join(root, f"rules-{run}"))


def score_stream(spark: SparkSession, purchases: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """Score the baskets that the streamed ``purchases`` add to; return the current row of every customer."""
    baskets_root, rows_root = os.path.join(root, "baskets"), os.path.join(root, "rows")
    baskets = purchases.groupBy(*KEY).agg(F.array_sort(F.collect_set(ITEM)).alias(ITEMS))

    def process(batch: DataFrame, batch_id: int) -> None:
        # scoring reads baskets more than once
        write_batch(batch, baskets_root, batch_id)
        touched = spark.read.schema(baskets.schema).parquet(batch_path(baskets_root, batch_id))
        write_batch(S.suggest(touched, rules).select(*KEY, ITEMS, "suggestions"), rows_root, batch_id)

    run_until_caught_up(baskets, process, os.path.join(root, "_checkpoint"), mode="update")
    rows = read_batches(spark, rows_root)
    if rows is None:
        return spark.createDataFrame(
            [], "segment_code bigint, customer_id bigint, items array<string>, suggestions array<string>")
    return current_rows(rows)


def stream_score_new_purchases(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """Stream purchase lines and keep each recent customer's suggestions current."""
    products, groups = tables(spark, data_dir, "products", "shopper_groups")
    root = store_root(spark, data_dir, "basket_score_stream")
    chosen = groups.where(F.col(SEGMENT).isin(list(CHOSEN_SEGMENTS)))
    recent = table_stream(spark, data_dir, "purchase_facts").where(F.col("purchase_date") >= F.lit(since).cast("date"))
    return score_stream(spark, coded_purchases(recent, products, chosen), fixed_rules(spark, data_dir, root), root)
