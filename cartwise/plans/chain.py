"""From the raw sales export to the labelled suggestion report in one run."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans import prepare, suggestions
from cartwise.plans.common import AS_OF, MIN_CONFIDENCE, MIN_SUPPORT, SINCE, save_run
from cartwise.sources.tables import table_path

log = logging.getLogger(__name__)


def store_star(spark: SparkSession, data_dir: str, path: str) -> None:
    """Build the star tables from the export of ``data_dir`` and store them as a folder that all jobs can read."""
    star = prepare.star_from_export(spark, data_dir)
    star["purchase_facts"] = star["purchase_facts"].drop(*prepare.POSITION)
    star["shared_segment_codes"] = prepare.shared_segment_codes(spark, data_dir)
    for name, table in star.items():
        table.write.parquet(table_path(path, name))


def suggest_from_export(spark: SparkSession, data_dir: str, since: str = SINCE, as_of: str | None = AS_OF, segments=None,
                        min_support=MIN_SUPPORT, min_confidence=MIN_CONFIDENCE, partitions: int | None = None) -> DataFrame:
    """Suggestions for recent purchases, straight from the export.

    Stores the star tables, the segment models made from them and the report of ``as_of`` (today if None), each
    as a run of its own that reads what the stage before put in force. All segments are modelled unless
    ``segments`` names some; ``partitions`` is the number of item groups mined in parallel. Country codes that
    are also the code of a customer block are stored beside the star tables and logged: their customers are
    modelled together.
    """
    day = as_of or dt.date.today().isoformat()
    star = save_run(spark, data_dir, "export_star", lambda path: store_star(spark, data_dir, path))
    for row in spark.read.parquet(table_path(star, "shared_segment_codes")).collect():  # some of at most eleven blocks
        log.warning("segment %s is both %s and a block of %s customers", row["segment_code"], row["country"], row["block_customers"])
    report = save_run(spark, data_dir, "export_report", lambda path: suggestions.run_report(
        spark, star, path, since, day, skip_missing=True, segments=segments, min_support=min_support,
        min_confidence=min_confidence, partitions=partitions), day)
    return suggestions.read_report(spark, report, day)
