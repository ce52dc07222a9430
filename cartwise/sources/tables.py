"""Declared schemas and readers for the retail tables.

Every job reads its inputs through :func:`read_table`, so the schema is
declared once rather than inferred on each read, and Catalyst can push
column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "export_lines": _schema(
        ("invoice", _S), ("stock_code", _S), ("description", _S), ("quantity", _L),
        ("invoice_date", T.TimestampNTZType()), ("price", _D), ("customer_id", _D),
        ("country", _S), ("export_file", _S), ("sheet_name", _S), ("row_no", _L),
    ),
    "purchase_facts": _schema(
        ("line_id", _L), ("invoice", _S), ("item_id", _L), ("customer_id", _L),
        ("segment_id", _L), ("purchase_date", T.DateType()), ("quantity", _L),
        ("unit_price", _D), ("line_total", _D),
    ),
    "shoppers": _schema(
        ("customer_id", _L), ("customer_code", _L), ("customer_name", _S), ("gender", _S),
    ),
    "products": _schema(("item_id", _L), ("item_code", _S), ("item_name", _S)),
    "shopper_groups": _schema(
        ("segment_id", _L), ("segment_code", _L), ("country_code", _S),
        ("country_name", _S), ("region_name", _S),
    ),
    "world_cities": _schema(
        ("city_id", _L), ("city", _S), ("city_ascii", _S), ("lat", _D), ("lng", _D),
        ("country", _S), ("iso2", _S), ("admin_name", _S), ("capital", _S),
        ("population", _L),
    ),
    "first_names": _schema(
        ("name", _S), ("gender", _S), ("name_count", _L), ("probability", _D),
    ),
    "basket_uploads": _schema(
        ("upload_id", _L), ("segment_code", _L), ("items", T.ArrayType(_S, True)),
        ("uploaded_at", T.TimestampNTZType()),
    ),
    "upload_customers": _schema(("upload_id", _L), ("customer_id", _L)),
    "sales_workbooks": _schema(("workbook_id", _L), ("file_name", _S), ("content", T.BinaryType())),
}

STAR_TABLES = ("purchase_facts", "products", "shoppers", "shopper_groups")


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    With ``strict`` the stored schema is compared with the declared one first
    (a metadata-only read of the footer) and a mismatch raises
    :class:`SchemaMismatch` instead of surfacing later as a task failure.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")


def star(spark: SparkSession, data_dir: str, strict: bool = False) -> dict[str, DataFrame]:
    """The four star-schema tables keyed by name."""
    return {n: read_table(spark, data_dir, n, strict) for n in STAR_TABLES}
