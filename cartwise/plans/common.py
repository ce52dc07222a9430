"""Settings shared by the jobs and helpers to locate their tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import baskets as B
from cartwise.operators import runs
from cartwise.sources.tables import read_table

# segment codes of the ten modelled segments
CHOSEN_SEGMENTS = (0, 1, 2, 3, 4, 6, 7, 10, 19, 22)
# thresholds of the trained segment models
MIN_SUPPORT = "0.2"
MIN_CONFIDENCE = "0.6"
# segments with fewer baskets are not mined (guards against exponential output)
MIN_BASKETS = 20
# start of the recent window scored for suggestions, and the run date
SINCE = "2024-10-01"
AS_OF = "2024-12-21"


def tables(spark: SparkSession, data_dir: str, *names: str, strict: bool = False) -> list[DataFrame]:
    return [read_table(spark, data_dir, n, strict) for n in names]


def code_lines(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Fact lines with segment code and item key (see ``baskets.coded_lines``)."""
    facts, products, groups = tables(spark, data_dir, "purchase_facts", "products", "shopper_groups")
    return B.coded_lines(facts, products, groups, **kw)


def store_root(spark: SparkSession, data_dir: str, name: str = "models") -> str:
    """Folder holding stored outputs derived from the tables of ``data_dir``.

    The base is the session setting ``spark.cartwise.store.dir`` when given,
    else Spark's warehouse folder; each input folder gets its own subfolder.
    """
    base = spark.conf.get("spark.cartwise.store.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = os.path.basename(os.path.normpath(data_dir))
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:8]
    return f"{base.rstrip('/')}/cartwise/{tag}-{digest}/{name}"


def save_run(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None], label: str = "") -> str:
    """Store a result of the tables of ``data_dir`` and put it in force (see ``operators.runs``); returns its folder."""
    return runs.save_run(spark, store_root(spark, data_dir, name), write, label)


def current_run(spark: SparkSession, data_dir: str, name: str, label: str = "") -> str:
    """Folder of the stored result ``name`` in force."""
    return runs.current_run(spark, store_root(spark, data_dir, name), label)
