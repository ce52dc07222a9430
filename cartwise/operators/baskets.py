"""Purchase lines and customer baskets.

A basket is everything one customer bought within one segment, not one
invoice.  Two definitions exist and differ on returns:

* line baskets keep an item when any line bought at least one unit, so a
  purchase later returned still counts;
* net baskets sum the signed quantity per item and keep items whose net is at
  least 1; a customer with only returns keeps an empty basket, which still
  counts towards the segment's basket total.

Baskets are keyed by ``(segment_code, customer_id)``; a customer seen in two
segments has two independent baskets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import presence_flag
from cartwise.operators.labels import with_labels

SEGMENT, CUSTOMER, ITEM, ITEMS = "segment_code", "customer_id", "item", "items"


def purchase_view(facts: DataFrame, products: DataFrame, shoppers: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """Every fact line with its item, customer and segment labels.

    Left joins keep lines whose ids have no dimension row; the dimension
    columns are then null.  Customers grow with the lines, so they are joined
    first, while a line is short, and in parts of bounded size.  Items and
    segments are few, so Spark broadcasts them when their measured size is
    under its threshold and falls back to a sort-merge join otherwise.
    """
    p = products.select("item_id", "item_code", "item_name")
    s = shoppers.select("customer_id", "customer_code", "customer_name")
    g = groups.select("segment_id", "segment_code", "country_code", "country_name", "region_name")
    return (
        with_labels(facts, s, "customer_id")
        .join(p, "item_id", "left")
        .join(g, "segment_id", "left")
        .select(
            "line_id", "invoice", "item_code", "item_name", "customer_code", "customer_name",
            "segment_code", "country_code", "country_name", "region_name",
            "purchase_date", "quantity", "unit_price", "line_total",
        )
    )


def coded_lines(facts: DataFrame, products: DataFrame, groups: DataFrame, *,
                item: str = "item_code", segments: Iterable[int] | None = None,
                since: str | None = None, until: str | None = None,
                purchases_only: bool = False) -> DataFrame:
    """Fact lines with the segment code and an item key.

    ``item`` names the products column that identifies an item (the code, or
    the description so that codes sharing a text merge).  Lines whose item has
    no product row or a null key are dropped.  ``since`` is inclusive and
    ``until`` exclusive; ``purchases_only`` keeps lines with quantity >= 1.
    Filters are applied to the fact scan so they reach the Parquet reader.
    """
    f = facts
    if since is not None:
        f = f.where(F.col("purchase_date") >= F.lit(since).cast("date"))
    if until is not None:
        f = f.where(F.col("purchase_date") < F.lit(until).cast("date"))
    if purchases_only:
        f = f.where(F.col("quantity") >= 1)
    g = groups.select("segment_id", SEGMENT)
    if segments is not None:
        g = g.where(F.col(SEGMENT).isin(list(segments)))
    p = products.select("item_id", F.col(item).alias(ITEM)).where(F.col(ITEM).isNotNull())
    return (
        f.select("line_id", "segment_id", "item_id", CUSTOMER, "purchase_date", "quantity")
        .join(g, "segment_id")
        .join(p, "item_id")
        .select("line_id", SEGMENT, CUSTOMER, ITEM, "purchase_date", "quantity")
    )


def line_basket_items(lines: DataFrame) -> DataFrame:
    """Long form of line baskets: distinct (segment, customer, item) bought."""
    return (
        lines.where(F.col("quantity") >= 1)
        .select(SEGMENT, CUSTOMER, ITEM)
        .distinct()
    )


def line_baskets(lines: DataFrame) -> DataFrame:
    """One row per segment and customer with a purchase: sorted distinct items.

    ``collect_set`` is combined map-side, and a basket is bounded by the item
    catalogue, so even the largest customer's group stays small.
    """
    return (
        lines.where(F.col("quantity") >= 1)
        .groupBy(SEGMENT, CUSTOMER)
        .agg(F.array_sort(F.collect_set(ITEM)).alias(ITEMS))
    )


def net_quantity(lines: DataFrame) -> DataFrame:
    """Signed quantity summed per segment, customer and item, with line counts."""
    return lines.groupBy(SEGMENT, CUSTOMER, ITEM).agg(
        F.sum("quantity").cast("long").alias("net_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def net_baskets(lines: DataFrame) -> DataFrame:
    """Items with net quantity >= 1 per segment and customer; may be empty."""
    net = net_quantity(lines)
    return net.groupBy(SEGMENT, CUSTOMER).agg(
        F.array_sort(
            F.collect_list(F.when(F.col("net_quantity") >= 1, F.col(ITEM)))
        ).alias(ITEMS)
    )


def basket_flags(lines: DataFrame) -> DataFrame:
    """Long form of the customer-by-item 0/1 matrix of net baskets.

    One row per segment, customer of the segment and item of the segment.
    Each segment's item list (one row per segment, bounded by the item
    catalogue) is broadcast to the customers' net baskets and exploded there,
    so the rows of a large segment are produced by many tasks, partitioned by
    customer, instead of pairing the segment's customers and items in one.

    The baskets hold the items' places in that list, in order.  Each place
    ends a stretch of the list, in which only the last item is the customer's
    own, so that no row has to be looked up in the basket.
    """
    catalogue = lines.groupBy(SEGMENT).agg(F.array_sort(F.collect_set(ITEM)).alias("catalogue"))
    places = catalogue.select(SEGMENT, F.posexplode("catalogue").alias("place", ITEM))
    placed = lines.join(F.broadcast(places), [SEGMENT, ITEM], "left").withColumn(ITEM, F.col("place"))
    # the list's end closes the last stretch, which has no own item
    ends = F.concat(ITEMS, F.array(F.size("catalogue")))
    start = F.coalesce(F.get("ends", F.col("stretch") - 1) + 1, F.lit(0))
    return (
        net_baskets(placed).join(F.broadcast(catalogue), SEGMENT)
        .select(SEGMENT, CUSTOMER, "catalogue", ends.alias("ends"))
        .select("*", F.posexplode("ends").alias("stretch", "end"))
        .select(SEGMENT, CUSTOMER, "catalogue", "end", start.alias("start"))
        .select(SEGMENT, CUSTOMER, (F.col("end") - F.col("start")).alias("last"),
                F.posexplode(F.slice("catalogue", F.col("start") + 1, F.col("end") - F.col("start") + 1))
                .alias("step", "item_code"))
        .select(SEGMENT, CUSTOMER, "item_code", (F.col("step") == F.col("last")).cast("int").alias("flag"))
    )


def basket_matrix(lines: DataFrame, segment: int, items: list[str]) -> DataFrame:
    """Wide 0/1 matrix of one segment's net baskets, one column for each of ``items``."""
    net = net_quantity(lines.where(F.col(SEGMENT) == F.lit(segment)))
    return net.groupBy(CUSTOMER).pivot(ITEM, items).agg(F.max(presence_flag(F.col("net_quantity")))).na.fill(0)


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """Basket count per segment (empty baskets included)."""
    return baskets.groupBy(SEGMENT).agg(F.count(F.lit(1)).alias("n"))
