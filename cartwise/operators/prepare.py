"""Turning the raw sales export into purchase lines, segments and a star schema.

Row order matters in the export: country codes, customer blocks, customer
ids and item descriptions are decided by the first line in which something
appears.  That order is the source position ``(export_file, sheet_name,
row_no)``, compared as text by code point and then as a number; every
"first" below is a ``min`` of that position, which aggregates map-side
instead of sorting the whole export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import as_integer, purchase_day, round_money
from cartwise.operators.materialize import materialize
from cartwise.operators.ordinals import with_ordinal

POSITION = ["export_file", "sheet_name", "row_no"]

# customer blocks of the main country: [lo, hi) of the first-seen customer
# ordinal -> segment code
MAIN_COUNTRY_BLOCKS: tuple[tuple[int, int, int], ...] = (
    (0, 300, 0), (300, 600, 40), (600, 1200, 41), (1200, 1700, 42), (1700, 2335, 43),
    (2335, 2535, 44), (2535, 2788, 45), (2788, 3088, 46), (3088, 3493, 47),
    (3493, 3852, 48), (3852, 4035, 49),
)


def position() -> Column:
    return F.struct(*[F.col(c) for c in POSITION])


def with_customer(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer number, repeats kept."""
    return lines.where(F.col("customer_id").isNotNull())


def standardize(lines: DataFrame) -> DataFrame:
    """Rename and type export lines into purchase lines; money rounded half-even."""
    return with_customer(lines).select(
        "invoice", F.col("stock_code").alias("item_code"), F.col("description").alias("item_name"),
        "quantity", purchase_day(F.col("invoice_date")).alias("purchase_date"),
        round_money(F.col("price")).alias("unit_price"),
        round_money(F.col("price") * F.col("quantity")).alias("line_total"),
        as_integer(F.col("customer_id")).alias("customer_code"),
        "country", *POSITION,
    )


def with_line_ids(lines: DataFrame, start: int = 0) -> DataFrame:
    """Lines that carry a customer, each with its own ``line_id`` from ``start`` on.

    The id is the line's place in the files read, so it needs neither a sort
    nor a shuffle, and a task that runs again gives the same ids.
    """
    return with_customer(lines).withColumn("line_id", F.monotonically_increasing_id() + F.lit(start))


def first_seen_country_codes(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Countries numbered 0, 1, ... by their first line in export order.

    Given the ``known`` codes of earlier exports, only other countries are
    returned, numbered from the next free code on.
    """
    firsts = with_customer(lines).groupBy("country").agg(F.min(position()).alias("first"))
    if known is None:
        coded = with_ordinal(firsts, [F.col("first")], "country_code", partitions=1)
    else:
        coded = _new_ids(known, "country_code", firsts.join(known, "country", "left_anti"), [F.col("first")])
    return coded.select(
        "country", "country_code",
        F.col("first.export_file").alias("first_row_file"),
        F.col("first.row_no").alias("first_row_no"),
    )


def main_country(lines: DataFrame) -> DataFrame:
    """One-row DataFrame: the country with the most lines (ties: smallest text)."""
    counts = with_customer(lines).groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("country").asc()).limit(1).select("country")


def block_case(ordinal: Column, blocks: Sequence[tuple[int, int, int]]) -> Column:
    """Segment code of a customer ordinal, null outside every block."""
    codes = [b[2] for b in blocks]
    if len(set(codes)) != len(codes):
        raise ValueError("block segment codes must be distinct")
    expr = None
    for lo, hi, code in blocks:
        cond = (ordinal >= lo) & (ordinal < hi)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("long")


def block_segments(lines: DataFrame,
                   blocks: Sequence[tuple[int, int, int]] = MAIN_COUNTRY_BLOCKS,
                   country: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """Main-country customers numbered by first line, with their block code.

    The main country is ``country`` when given, else the one with the most
    lines.  Customers numbered beyond the last block get no row, so their
    lines keep their country's code.  Given the ``known`` blocks of earlier
    exports, only other customers are returned, numbered after those.
    """
    if country is None:
        main = main_country(lines)
    else:
        main = lines.sparkSession.createDataFrame([(country,)], "country string")
    local = with_customer(lines).join(F.broadcast(main), "country", "left_semi")
    firsts = local.groupBy(as_integer(F.col("customer_id")).alias("customer_code")).agg(
        F.min(position()).alias("first"))
    if known is None:
        numbered = with_ordinal(firsts, [F.col("first")], "ordinal")
    else:
        numbered = _new_ids(known, "ordinal", firsts.join(known, "customer_code", "left_anti"), [F.col("first")])
    return (
        numbered.select("customer_code", "ordinal", block_case(F.col("ordinal"), blocks).alias("block_code"))
        .where(F.col("block_code").isNotNull())
    )


def segment_override(lines: DataFrame, codes: DataFrame | None = None,
                     blocks: DataFrame | None = None) -> DataFrame:
    """Each line with a customer: its segment is the customer's block, else its country code.

    Lines keep every export column plus ``customer_code`` and
    ``segment_code``; country codes and blocks are joined by their own keys,
    so repeated lines stay one row each.  Both are short lists (countries, and
    the customers of the blocks), so they are broadcast: dealt out by country,
    most lines would meet in one task.
    """
    codes = codes if codes is not None else first_seen_country_codes(lines)
    blocks = blocks if blocks is not None else block_segments(lines)
    base = with_customer(lines).withColumn("customer_code", as_integer(F.col("customer_id")))
    return (
        base.join(F.broadcast(codes.select("country", "country_code")), "country", "left")
        .join(F.broadcast(blocks.select("customer_code", "block_code")), "customer_code", "left")
        .withColumn("segment_code", F.coalesce(F.col("block_code"), F.col("country_code")).cast("long"))
        .drop("block_code", "country_code")
    )


def shared_segment_codes(codes: DataFrame, blocks: DataFrame, country: DataFrame) -> DataFrame:
    """Segment codes that a country shares with a customer block of the main ``country``.

    With 41 countries the last one gets code 40, which is also a block's code,
    so that one segment holds the customers of both.  The block that keeps the
    main country's own code is no such case.
    """
    taken = blocks.groupBy(F.col("block_code").alias("country_code")).agg(
        F.count(F.lit(1)).alias("block_customers"))
    others = codes.join(F.broadcast(country), "country", "left_anti")
    return others.join(taken, "country_code").select(
        F.col("country_code").alias("segment_code"), "country", "block_customers")


def name_list(names: DataFrame) -> DataFrame:
    """First-name list numbered by popularity (count descending, then name)."""
    return with_ordinal(names, [F.col("name_count").desc(), F.col("name").asc()], "position")


def customer_dimension(segmented: DataFrame, names: DataFrame) -> DataFrame:
    """Customers numbered by first line in segment-sorted order, named by position."""
    firsts = segmented.groupBy("customer_code").agg(
        F.min(F.struct("segment_code", *POSITION)).alias("first"))
    numbered = with_ordinal(firsts, [F.col("first")], "customer_id")
    listed = name_list(names).select(
        F.col("position").alias("customer_id"), F.col("name").alias("customer_name"), "gender")
    return numbered.join(listed, "customer_id", "left").select(
        "customer_id", "customer_code", "customer_name", "gender")


def item_dimension(lines: DataFrame) -> DataFrame:
    """Items ranked by code, described by the first non-null description."""
    named = F.when(F.col("description").isNotNull(), F.struct(*POSITION, "description"))
    firsts = with_customer(lines).groupBy("stock_code").agg(F.min(named).alias("first"))
    ranked = with_ordinal(firsts, [F.col("stock_code")], "item_id")
    return ranked.select("item_id", F.col("stock_code").alias("item_code"),
                         F.col("first.description").alias("item_name"))


def region_population(cities: DataFrame) -> DataFrame:
    """City population summed by country, code and first-level region."""
    return (
        cities.where(F.col("admin_name").isNotNull())
        .groupBy("country", "iso2", "admin_name")
        .agg(F.sum("population").cast("long").alias("population"),
             F.count(F.lit(1)).alias("cities"))
    )


def top_regions(cities: DataFrame, country: DataFrame, top: int = 47) -> DataFrame:
    """The ``top`` most populous regions of ``country`` (a one-row frame), ranked 0..top-1.

    The regions of one country are few, so the final rank is taken over at
    most ``top`` rows.
    """
    regions = region_population(cities.join(F.broadcast(country), "country", "left_semi"))
    order = [F.col("population").desc_nulls_last(), F.col("admin_name").asc(), F.col("iso2").asc()]
    kept = regions.orderBy(*order).limit(top)
    return kept.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias("rank"),
        "country", "iso2", "admin_name", "population",
    )


def segment_dimension(segmented: DataFrame, regions: DataFrame) -> DataFrame:
    """Segments ranked by code, labelled with the region of the same rank."""
    codes = segmented.select("segment_code").distinct()
    ranked = with_ordinal(codes, [F.col("segment_code")], "segment_id", partitions=1)
    labels = regions.select(F.col("rank").alias("segment_id"), F.col("iso2").alias("country_code"),
                            F.col("country").alias("country_name"),
                            F.col("admin_name").alias("region_name"))
    return ranked.join(labels, "segment_id", "left").select(
        "segment_id", "segment_code", "country_code", "country_name", "region_name")


def fact_table(segmented: DataFrame, customers: DataFrame, items: DataFrame,
               segments: DataFrame) -> DataFrame:
    """Fact lines with surrogate ids, day and rounded money; one row per input line.

    ``segmented`` carries the ``line_id`` of ``with_line_ids``.
    """
    return (
        segmented.drop("customer_id").join(customers.select("customer_code", "customer_id"), "customer_code", "left")
        .join(items.select(F.col("item_code").alias("stock_code"), "item_id"), "stock_code", "left")
        .join(F.broadcast(segments.select("segment_code", "segment_id")), "segment_code", "left")
        .select(
            "line_id", "invoice", "item_id", "customer_id", "segment_id",
            purchase_day(F.col("invoice_date")).alias("purchase_date"), "quantity",
            round_money(F.col("price")).alias("unit_price"),
            round_money(F.col("price") * F.col("quantity")).alias("line_total"),
            *POSITION,
        )
    )


def invalid_reason() -> Column:
    """Why an export line cannot be used, or null when it is valid."""
    return (
        F.when(F.col("quantity") == 0, F.lit("zero quantity"))
        .when(F.col("price") < 0, F.lit("negative price"))
        .when(F.trim(F.col("stock_code")) == "", F.lit("empty stock code"))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per source position; re-sent copies of a line are dropped."""
    return lines.dropDuplicates(POSITION)


def late_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines filed in a later month than their invoice month."""
    file_month = F.regexp_extract(F.col("export_file"), r"export_(\d{6})", 1)
    file_index = F.substring(file_month, 1, 4).cast("int") * 12 + F.substring(file_month, 5, 2).cast("int")
    invoice_index = F.year("invoice_date") * 12 + F.month("invoice_date")
    return (
        distinct_lines(lines.select(*POSITION, "invoice", "invoice_date"))
        .withColumn("months_late", (file_index - invoice_index).cast("int"))
        .where(F.col("months_late") > 0)
        .select(*POSITION, "invoice", "invoice_date", "months_late")
    )


def _new_ids(existing: DataFrame, id_col: str, fresh: DataFrame, order: list[Column]) -> DataFrame:
    """Ids for ``fresh`` rows continuing after the largest id in ``existing``."""
    base = existing.agg(F.max(id_col)).first()[0]
    start = 0 if base is None else base + 1
    numbered = with_ordinal(fresh, order, "_k")
    return numbered.withColumn(id_col, (F.lit(start) + F.col("_k")).cast("long")).drop("_k")


def merge_star(star: dict[str, DataFrame], segmented: DataFrame, names: DataFrame,
               regions: DataFrame) -> dict[str, DataFrame]:
    """Add a batch of segmented export lines to existing star tables.

    Existing ids never change.  Customers, items and segments not seen before
    get ids after the current largest one, in the same orders as a full
    build (first line in segment order, item code, segment code).  Fact lines
    are identified by their source position, so lines already in the fact
    table, and copies within the batch, are appended only once.  ``segmented``
    carries line ids above those of the fact table.
    """
    facts, shoppers, products, groups = (star["purchase_facts"], star["shoppers"],
                                         star["products"], star["shopper_groups"])
    # every new table is made from these lines
    lines = materialize(segmented.join(facts.select(*POSITION), POSITION, "left_anti").dropDuplicates(POSITION))

    firsts = (lines.join(shoppers.select("customer_code"), "customer_code", "left_anti")
              .groupBy("customer_code").agg(F.min(F.struct("segment_code", *POSITION)).alias("first")))
    new_customers = _new_ids(shoppers, "customer_id", firsts, [F.col("first")])
    listed = name_list(names).select(F.col("position").alias("customer_id"),
                                     F.col("name").alias("customer_name"), "gender")
    new_customers = new_customers.join(listed, "customer_id", "left").select(*shoppers.columns)

    named = F.when(F.col("description").isNotNull(), F.struct(*POSITION, "description"))
    codes = (lines.join(products.select(F.col("item_code").alias("stock_code")), "stock_code", "left_anti")
             .groupBy("stock_code").agg(F.min(named).alias("first")))
    new_items = _new_ids(products, "item_id", codes, [F.col("stock_code")]).select(
        "item_id", F.col("stock_code").alias("item_code"), F.col("first.description").alias("item_name"))

    seg_codes = (lines.select("segment_code").distinct()
                 .join(groups.select("segment_code"), "segment_code", "left_anti"))
    labels = regions.select(F.col("rank").alias("segment_id"), F.col("iso2").alias("country_code"),
                            F.col("country").alias("country_name"), F.col("admin_name").alias("region_name"))
    new_groups = (_new_ids(groups, "segment_id", seg_codes, [F.col("segment_code")])
                  .join(labels, "segment_id", "left").select(*groups.columns))

    all_customers = shoppers.unionByName(new_customers)
    all_items = products.unionByName(new_items)
    all_groups = groups.unionByName(new_groups)
    appended = fact_table(lines, all_customers, all_items, all_groups)
    return {"purchase_facts": facts.unionByName(appended), "shoppers": all_customers,
            "products": all_items, "shopper_groups": all_groups}
