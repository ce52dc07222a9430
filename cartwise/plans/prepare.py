"""Jobs over the raw sales export: cleaning, profiling and building the star schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import as_integer
from cartwise.operators import prepare as P
from cartwise.operators.materialize import materialize
from cartwise.plans.common import save_run, tables
from cartwise.sources import delimited
from cartwise.sources.tables import SCHEMAS, read_table
from cartwise.sources.workbooks import decode_workbooks

POSITION = P.POSITION


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def drop_null_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that carry a customer number, every column unchanged."""
    return P.with_customer(_export(spark, data_dir))


def country_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per country, ranked largest first (ties by country text).

    The rank is taken over the aggregated countries, one row each.
    """
    counts = P.with_customer(_export(spark, data_dir)).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"))
    w = Window.orderBy(F.col("lines").desc(), F.col("country").asc())
    return counts.select("country", "lines", F.row_number().over(w).cast("long").alias("rank"))


def distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct customers per country."""
    lines = P.with_customer(_export(spark, data_dir))
    return lines.groupBy("country").agg(F.countDistinct("customer_id").alias("customers"))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Distinct customers per country from theta sketches.

    Sketches merge map-side, so no (country, customer) pairs are shuffled.  One
    keeps up to ``2 ** log_size`` hashed customers: fewer are counted exactly,
    more with a standard error of about ``2 ** (-log_size / 2)`` (0.8%).
    """
    lines = P.with_customer(_export(spark, data_dir)).select("country", "customer_id")
    sketch = F.theta_sketch_agg(F.col("customer_id").cast("long"), log_size)
    return lines.groupBy("country").agg(F.theta_sketch_estimate(sketch).cast("long").alias("customers"))


def first_seen_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries numbered in order of their first line."""
    return P.first_seen_country_codes(_export(spark, data_dir))


def block_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-country customers in first-seen order split into block segments."""
    return P.block_segments(_export(spark, data_dir))


def segment_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's segment: the customer's block, else the line's country code."""
    seg = P.segment_override(_export(spark, data_dir))
    return seg.select(*POSITION, "customer_code", "country", "segment_code")


def shared_segment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment codes given both to a country and to a customer block, to be settled before training."""
    lines = _export(spark, data_dir)
    return P.shared_segment_codes(P.first_seen_country_codes(lines), P.block_segments(lines), P.main_country(lines))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers numbered by first line in segment order, named by list position."""
    names = read_table(spark, data_dir, "first_names")
    return P.customer_dimension(P.segment_override(_export(spark, data_dir)), names)


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ranked by code with their first non-null description."""
    return P.item_dimension(_export(spark, data_dir))


def region_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """City population summed by country, code and region."""
    return P.region_population(read_table(spark, data_dir, "world_cities"))


def _main_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    (groups,) = tables(spark, data_dir, "shopper_groups")
    return groups.where(F.col("segment_code") == 0).select(F.col("country_name").alias("country")).limit(1)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47 most populous regions of the main country, ranked from 0."""
    cities = read_table(spark, data_dir, "world_cities")
    return P.top_regions(cities, _main_country_name(spark, data_dir))


def segment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments ranked by code and labelled with the region of the same rank."""
    cities = read_table(spark, data_dir, "world_cities")
    regions = P.top_regions(cities, _main_country_name(spark, data_dir))
    return P.segment_dimension(P.segment_override(_export(spark, data_dir)), regions)


def star_from_export(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Customer, item and segment dimensions and the fact table from the export."""
    lines = _export(spark, data_dir)
    names = read_table(spark, data_dir, "first_names")
    cities = read_table(spark, data_dir, "world_cities")
    segmented = P.segment_override(P.with_line_ids(lines), P.first_seen_country_codes(lines), P.block_segments(lines))
    customers = P.customer_dimension(segmented, names)
    items = P.item_dimension(lines)
    segments = P.segment_dimension(segmented, P.top_regions(cities, _main_country_name(spark, data_dir)))
    facts = P.fact_table(segmented, customers, items, segments)
    return {"purchase_facts": facts, "shoppers": customers, "products": items,
            "shopper_groups": segments}


def merge_export_into_star(spark: SparkSession, data_dir: str, split_month: str = "202407") -> DataFrame:
    """Build the star schema from the export files before ``split_month``, then merge the rest.

    The export files are named by the month they cover; the earlier files
    form the existing star tables and the later files the new batch.  Country
    codes and customer blocks of the earlier files stay; the batch only adds
    to them.  Returns the merged fact table; merging a batch again appends
    nothing.
    """
    return merge_steps(spark, data_dir, split_month)[1]["purchase_facts"]


def merge_steps(spark: SparkSession, data_dir: str,
                split_month: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Star tables, country codes and blocks before and after merging the files from ``split_month`` on."""
    lines = _export(spark, data_dir)
    month = F.regexp_extract(F.col("export_file"), r"export_(\d{6})", 1)
    earlier, later = lines.where(month < F.lit(split_month)), lines.where(month >= F.lit(split_month))
    names = read_table(spark, data_dir, "first_names")
    cities = read_table(spark, data_dir, "world_cities")
    regions = P.top_regions(cities, _main_country_name(spark, data_dir))
    country = P.main_country(earlier).first()["country"]
    # each table is stored before the next ones are made from it
    codes = materialize(P.first_seen_country_codes(earlier))
    blocks = materialize(P.block_segments(earlier, country=country))
    seg_before = P.segment_override(P.with_line_ids(earlier), codes, blocks)
    star = {
        "country_codes": codes,
        "customer_blocks": blocks,
        "shoppers": materialize(P.customer_dimension(seg_before, names)),
        "products": materialize(P.item_dimension(earlier)),
        "shopper_groups": materialize(P.segment_dimension(seg_before, regions)),
    }
    star["purchase_facts"] = materialize(P.fact_table(seg_before, star["shoppers"], star["products"],
                                                      star["shopper_groups"]))
    return star, merge_batch(star, later, country, names, regions)


def merge_batch(star: dict[str, DataFrame], batch: DataFrame, country: str, names: DataFrame,
                regions: DataFrame) -> dict[str, DataFrame]:
    """Add export lines to star tables, extending the codes and blocks of main country ``country``."""
    codes, blocks = star["country_codes"], star["customer_blocks"]
    codes = materialize(codes.unionByName(P.first_seen_country_codes(batch, known=codes)))
    blocks = materialize(blocks.unionByName(P.block_segments(batch, country=country, known=blocks)))
    start = (star["purchase_facts"].agg(F.max("line_id")).first()[0] or 0) + 1
    merged = P.merge_star(star, P.segment_override(P.with_line_ids(batch, start), codes, blocks), names, regions)
    return {**merged, "country_codes": codes, "customer_blocks": blocks}


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines with surrogate ids, day and rounded money, one per export line."""
    return star_from_export(spark, data_dir)["purchase_facts"]


def standardize_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase lines: day, integer customer and half-even rounded money."""
    return P.standardize(_export(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes sold under several descriptions, and descriptions shared by several codes."""
    pairs = (_export(spark, data_dir).where(F.col("description").isNotNull())
             .select("stock_code", "description").distinct())

    def conflicts(key: str, other: str, kind: str) -> DataFrame:
        return (
            pairs.groupBy(key).agg(F.array_sort(F.collect_list(other)).alias("others"))
            .where(F.size("others") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "others",
                    F.size("others").cast("long").alias("n_others"))
        )

    return conflicts("stock_code", "description", "code").unionByName(
        conflicts("description", "stock_code", "description"))


def late_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export lines filed in a later month than their invoice date."""
    return P.late_lines(_export(spark, data_dir))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines (customer as bigint) with the ``reason`` why they cannot be used, null for valid ones."""
    columns = [as_integer(F.col(c)).alias(c) if c == "customer_id" else F.col(c)
               for c in SCHEMAS["export_lines"].fieldNames()]
    return lines.select(*columns, P.invalid_reason().alias("reason"))


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid distinct lines (customer as bigint) and quarantined lines with a reason."""
    once = checked_lines(P.distinct_lines(lines))
    return once.where(F.col("reason").isNull()).drop("reason"), once.where(F.col("reason").isNotNull())


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export with its declared schema, quarantine invalid lines, keep valid ones."""
    valid, quarantined = ingest(read_table(spark, data_dir, "export_lines", strict=True))

    def write(path: str) -> None:
        quarantined.write.parquet(os.path.join(path, "quarantine"))
        valid.write.parquet(os.path.join(path, "lines"))

    return spark.read.parquet(os.path.join(save_run(spark, data_dir, "ingested_export", write), "lines"))


def store_workbooks(workbooks: DataFrame, path: str) -> None:
    """Store the lines of all workbooks, and the damaged workbooks with a reason.

    One pass over the files writes both, partitioned by ``damaged``. The files
    are dealt out by their key first, so that few large Parquet row groups do
    not leave most tasks without work.
    """
    decoded = decode_workbooks(workbooks.repartition("workbook_id"), "file_name", key="workbook_id")
    decoded.withColumn("damaged", F.col("reason").isNotNull()).write.partitionBy("damaged").parquet(path)


def read_workbook_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Lines of the workbooks stored at ``path``, and the damaged workbooks with a reason."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["export_lines"])
    stored = spark.read.schema(f"workbook_id bigint, {fields}, reason string, damaged boolean").parquet(path)
    return (stored.where("NOT damaged").drop("damaged", "reason"),
            stored.where("damaged").select("workbook_id", "export_file", "reason"))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all sales workbooks from their stored table; damaged workbooks are kept apart."""
    workbooks = read_table(spark, data_dir, "sales_workbooks")
    lines, _ = read_workbook_lines(spark, save_run(spark, data_dir, "workbook_lines", lambda path: store_workbooks(workbooks, path)))
    return lines.select("workbook_id", *POSITION, *(c for c in SCHEMAS["export_lines"].fieldNames() if c not in POSITION))


def prepare_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the export and write it as ';' delimited files.

    Returns the fact table read back from its written copy.
    """
    star = star_from_export(spark, data_dir)
    star["purchase_facts"] = star["purchase_facts"].drop(*POSITION)
    root = save_run(spark, data_dir, "prepared_star", lambda path: delimited.write_tables(path, star))
    return delimited.read_table(spark, root, "purchase_facts", SCHEMAS["purchase_facts"])


def table_profile(spark: SparkSession, data_dir: str, table: str = "export_lines") -> DataFrame:
    """Row count and each column's type and non-null count, in one pass."""
    df = read_table(spark, data_dir, table)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t.simpleString()).alias("data_type"),
                     F.col(f"_nn_{i}").alias("non_null"))
            for i, (c, t) in enumerate((f.name, f.dataType) for f in df.schema.fields)
        ])).alias("c"))
    return stacked.select("c.column_name", "c.data_type", "c.non_null", F.col("_rows").alias("rows"))


def validate_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine checks on the star tables before training, one row each."""
    facts, products, shoppers, groups = tables(
        spark, data_dir, "purchase_facts", "products", "shoppers", "shopper_groups", strict=True)
    fact_cols = facts.columns
    content = [c for c in fact_cols if c != "line_id"]
    ids = facts.groupBy("line_id").agg(F.count(F.lit(1)).alias("k"))
    copies = facts.groupBy(*content).agg(F.count(F.lit(1)).alias("k"))
    null_cells = sum((F.col(c).isNull().cast("long") for c in fact_cols), F.lit(0))
    dims = {"item": (products, "item_id"), "customer": (shoppers, "customer_id"), "segment": (groups, "segment_id")}

    # one pass over the facts counts rows, null cells and ids that their dimension lacks
    keyed = facts.select(*(key for _, key in dims.values()), null_cells.alias("null_cells"))
    for name, (dim, key) in dims.items():
        keyed = keyed.join(dim.select(key, F.lit(True).alias(f"known_{name}")).distinct(), key, "left")
    counts = {"fact_rows": F.count(F.lit(1)), "fact_null_cells": F.sum("null_cells")}
    counts |= {f"fact_unknown_{name}": F.count_if(F.col(f"known_{name}").isNull()) for name in dims}
    totals = keyed.agg(*(value.alias(name) for name, value in counts.items()))
    rows = F.array(*(F.struct(F.lit(name).alias("check_name"), F.coalesce(name, F.lit(0)).cast("long").alias("value"))
                     for name in counts))

    parts = [
        ("fact_repeated_line_id", ids.where(F.col("k") > 1).agg(F.sum("k").alias("v"))),
        ("fact_repeated_content", copies.where(F.col("k") > 1).agg(F.sum(F.col("k") - 1).alias("v"))),
        ("product_null_name", products.where(F.col("item_name").isNull()).agg(F.count(F.lit(1)).alias("v"))),
        ("shopper_null_name", shoppers.where(F.col("customer_name").isNull()).agg(F.count(F.lit(1)).alias("v"))),
    ]
    out = totals.select(F.inline(rows))
    for name, df in parts:
        row = df.select(F.lit(name).alias("check_name"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("value"))
        out = out.unionByName(row)
    return out


def write_star_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four star tables as ';' delimited text and read the facts back."""
    star = dict(zip(("purchase_facts", "products", "shoppers", "shopper_groups"),
                    tables(spark, data_dir, "purchase_facts", "products", "shoppers", "shopper_groups")))
    root = save_run(spark, data_dir, "star_delimited", lambda path: delimited.write_tables(path, star, verify=True))
    return delimited.read_table(spark, root, "purchase_facts", SCHEMAS["purchase_facts"])
