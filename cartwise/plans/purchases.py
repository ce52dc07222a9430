"""Jobs over the star schema: purchase views, baskets and their shapes.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import model_name, segment_slug
from cartwise.operators import baskets as B
from cartwise.operators.grouping import purchase_groups
from cartwise.operators.ordinals import with_ordinal
from cartwise.operators.similarity import most_similar
from cartwise.plans.common import CHOSEN_SEGMENTS, SINCE, code_lines, tables

SEGMENT, CUSTOMER, ITEM, ITEMS = B.SEGMENT, B.CUSTOMER, B.ITEM, B.ITEMS


def purchase_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact line with its item, customer and segment labels."""
    facts, products, shoppers, groups = tables(
        spark, data_dir, "purchase_facts", "products", "shoppers", "shopper_groups")
    return B.purchase_view(facts, products, shoppers, groups)


# lines of one segment; the segment code is a bound parameter, and the
# tables are passed in as DataFrames that Spark registers for the query
SEGMENT_LINES_SQL = """
SELECT f.line_id, s.customer_code, p.item_code, f.purchase_date, f.quantity
FROM {facts} f
JOIN {groups} g ON g.segment_id = f.segment_id AND g.segment_code = :segment
LEFT JOIN {shoppers} s ON s.customer_id = f.customer_id
LEFT JOIN {products} p ON p.item_id = f.item_id
"""


def segment_lines(spark: SparkSession, data_dir: str, segment: int = 1) -> DataFrame:
    """Lines of one segment, chosen by its code, with customer and item codes."""
    facts, products, shoppers, groups = tables(
        spark, data_dir, "purchase_facts", "products", "shoppers", "shopper_groups")
    return spark.sql(SEGMENT_LINES_SQL, args={"segment": segment}, facts=facts,
                     products=products, shoppers=shoppers, groups=groups)


def chosen_segment_purchases(spark: SparkSession, data_dir: str,
                             segments=CHOSEN_SEGMENTS, since: str | None = SINCE) -> DataFrame:
    """Purchase lines (no returns) of the modelled segments from ``since`` on."""
    facts, groups = tables(spark, data_dir, "purchase_facts", "shopper_groups")
    f = facts.where(F.col("quantity") >= 1)
    if since is not None:
        f = f.where(F.col("purchase_date") >= F.lit(since).cast("date"))
    g = groups.where(F.col(SEGMENT).isin(list(segments))).select("segment_id", SEGMENT)
    return f.join(g, "segment_id").select(
        "line_id", SEGMENT, CUSTOMER, "item_id", "purchase_date", "quantity")


def net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed quantity per segment, customer and item code, so returns cancel."""
    net = B.net_quantity(code_lines(spark, data_dir))
    return net.select(SEGMENT, CUSTOMER, F.col(ITEM).alias("item_code"), "net_quantity", "lines")


def net_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and customer, item codes with net quantity >= 1 (may be empty)."""
    return B.net_baskets(code_lines(spark, data_dir))


def line_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and customer, item codes bought on a line with quantity >= 1."""
    return B.line_baskets(code_lines(spark, data_dir, purchases_only=True))


def basket_matrix(spark: SparkSession, data_dir: str, segment: int = 22) -> DataFrame:
    """Customer-by-item 0/1 matrix of one segment's net baskets.

    The item columns are the segment's own item codes in order; one distinct
    query brings their names, one each, to the driver, as columns need names.
    """
    lines = code_lines(spark, data_dir, segments=[segment])
    items = sorted(r[ITEM] for r in lines.select(ITEM).distinct().collect())
    return B.basket_matrix(lines, segment, items)


def basket_flags(spark: SparkSession, data_dir: str, segments=CHOSEN_SEGMENTS) -> DataFrame:
    """Long form of the net-basket matrix of the modelled segments."""
    return B.basket_flags(code_lines(spark, data_dir, segments=segments))


def basket_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, distinct items and largest basket size per segment."""
    items = B.line_basket_items(code_lines(spark, data_dir, purchases_only=True))
    sizes = items.groupBy(SEGMENT, CUSTOMER).agg(F.count(F.lit(1)).alias("size"))
    per_segment = sizes.groupBy(SEGMENT).agg(
        F.count(F.lit(1)).alias("baskets"), F.max("size").cast("long").alias("largest"))
    distinct_items = items.groupBy(SEGMENT).agg(F.countDistinct(ITEM).alias("items"))
    return per_segment.join(distinct_items, SEGMENT).select(SEGMENT, "baskets", "items", "largest")


def segment_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments present in the purchases, with label, slug and model name."""
    facts, groups = tables(spark, data_dir, "purchase_facts", "shopper_groups")
    present = groups.join(facts.select("segment_id"), "segment_id", "left_semi")
    return present.select(
        SEGMENT, F.col("region_name").alias("segment_name"),
        segment_slug(F.col("region_name")).alias("slug"),
        model_name(F.col("region_name")).alias("model_name"),
    )


def basket_descriptions(spark: SparkSession, data_dir: str, since: str = SINCE) -> DataFrame:
    """For each recent basket, its sorted codes and the set of their descriptions."""
    facts, products, groups = tables(spark, data_dir, "purchase_facts", "products", "shopper_groups")
    lines = B.coded_lines(facts, products, groups, since=since, purchases_only=True)
    items = lines.select(SEGMENT, CUSTOMER, ITEM).distinct()
    named = items.join(products.select(F.col("item_code").alias(ITEM), "item_name"), ITEM, "left")
    return named.groupBy(SEGMENT, CUSTOMER).agg(
        F.array_sort(F.collect_list(ITEM)).alias("codes"),
        F.array_sort(F.collect_set("item_name")).alias("names"),
    )


def customers_in_many_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines fall in at least two segments."""
    facts, groups = tables(spark, data_dir, "purchase_facts", "shopper_groups")
    lines = facts.select(CUSTOMER, "segment_id").join(
        groups.select("segment_id", SEGMENT), "segment_id", "left")
    return (
        lines.groupBy(CUSTOMER)
        .agg(F.array_sort(F.collect_set(SEGMENT)).alias("segments"),
             F.count(F.lit(1)).alias("lines"))
        .where(F.size("segments") >= 2)
    )


def compare_basket_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, how netting returns changes baskets and their item entries.

    One aggregate per (segment, customer, item) yields both the net quantity
    and whether any single line bought a unit, so both basket kinds come from
    one pass over the lines.
    """
    lines = code_lines(spark, data_dir)
    pairs = lines.groupBy(SEGMENT, CUSTOMER, ITEM).agg(
        F.sum("quantity").alias("net"), F.max("quantity").alias("most"))
    in_line, in_net = F.col("most") >= 1, F.col("net") >= 1
    per_customer = pairs.groupBy(SEGMENT, CUSTOMER).agg(
        F.max(in_line).alias("has_line"),
        F.max(in_net).alias("has_net_item"),
        F.sum((in_line & ~in_net).cast("long")).alias("only_line"),
    )
    return per_customer.groupBy(SEGMENT).agg(
        F.sum(F.col("has_line").cast("long")).alias("line_baskets"),
        F.count(F.lit(1)).alias("net_baskets"),
        F.sum((~F.col("has_net_item")).cast("long")).alias("empty_net"),
        F.sum("only_line").cast("long").alias("only_line"),
        F.sum((~F.col("has_line")).cast("long")).alias("only_returns"),
    )


def customer_segment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segments with labels, first and last purchase day and lines."""
    facts, shoppers, groups = tables(spark, data_dir, "purchase_facts", "shoppers", "shopper_groups")
    pairs = facts.groupBy(CUSTOMER, "segment_id").agg(
        F.min("purchase_date").alias("first_date"), F.max("purchase_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"))
    return (
        pairs.join(shoppers.select(CUSTOMER, "customer_code", "customer_name"), CUSTOMER, "left")
        .join(groups.select("segment_id", SEGMENT, F.col("region_name").alias("segment_name")),
              "segment_id", "left")
        .select(CUSTOMER, "customer_code", "customer_name", SEGMENT, "segment_name",
                "first_date", "last_date", "lines")
    )


def item_support_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment's baskets containing each item, for every segment."""
    items = B.line_basket_items(code_lines(spark, data_dir, purchases_only=True))
    sizes = items.groupBy(SEGMENT).agg(F.countDistinct(CUSTOMER).alias("segment_baskets"))
    counts = items.groupBy(SEGMENT, ITEM).agg(F.count(F.lit(1)).alias("baskets"))
    return counts.join(F.broadcast(sizes), SEGMENT).select(
        SEGMENT, F.col(ITEM).alias("item_code"), "baskets",
        (F.col("baskets") / F.col("segment_baskets")).alias("support"), "segment_baskets")


def basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of basket size per segment.

    ``percentile_approx`` keeps a mergeable quantile sketch per segment, so no
    segment's sizes are gathered in one place; with accuracy 10,000 the rank
    error is at most 0.01% of the segment's baskets.
    """
    items = B.line_basket_items(code_lines(spark, data_dir, purchases_only=True))
    sizes = items.groupBy(SEGMENT, CUSTOMER).agg(F.count(F.lit(1)).alias("size"))
    q = sizes.groupBy(SEGMENT).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx("size", [0.5, 0.9], 10000).alias("q"))
    return q.select(SEGMENT, "baskets", F.col("q")[0].cast("long").alias("median"),
                    F.col("q")[1].cast("long").alias("p90"))


def similar_items(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For every item the ten items most often bought by the same customers.

    Works for items that are too rare for rules. Items are compared as
    numbers in the order of their codes, which keeps the pairs small and
    their ties in order.
    """
    facts, products = tables(spark, data_dir, "purchase_facts", "products")
    codes = with_ordinal(products.select("item_code").distinct(), ["item_code"], ITEM)
    numbered = products.select("item_id", "item_code").join(codes, "item_code").select("item_id", ITEM)
    bought = facts.where(F.col("quantity") >= 1).select(CUSTOMER, "item_id").join(numbered, "item_id").select(CUSTOMER, ITEM)
    similar = most_similar(bought, top)
    return (
        similar.join(codes, ITEM)
        .join(codes.select(F.col(ITEM).alias("similar"), F.col("item_code").alias("similar_code")), "similar")
        .select("item_code", "similar_code", "rank", "shared", "similarity")
    )


def customer_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main country's customers in groups of similar baskets, as many as the country has segments.

    Its present segments follow the order of first purchase and say nothing about what customers buy. A
    customer of several of them has one basket here.
    """
    facts, products, groups = tables(spark, data_dir, "purchase_facts", "products", "shopper_groups")
    main = groups.where(F.col(SEGMENT) == 0).select("country_name")
    segments = groups.join(main, "country_name", "left_semi")
    lines = B.coded_lines(facts, products, segments, purchases_only=True)
    baskets = lines.groupBy(CUSTOMER).agg(F.array_sort(F.collect_set(ITEM)).alias(ITEMS))
    return purchase_groups(baskets, segments.count())
