"""Continuous ingest of export files: dedupe re-sent lines, set invalid ones aside.

A line is identified by its source position.  The positions seen so far are
the stream's state, so a copy is dropped whether it comes in the same
micro-batch or in a later one.  Lines are stored with the reason that makes
them invalid, if any.  Progress is kept in the checkpoint: a restarted job
resumes after the last committed batch without loss or duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import prepare as P
from cartwise.plans.common import store_root
from cartwise.plans.prepare import checked_lines
from cartwise.streaming.common import BATCH, read_batches, run_until_caught_up, table_stream, write_batch


def ingest_stream(spark: SparkSession, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Run the ingest over all available input; return all stored valid lines and quarantined ones."""
    lines_root = os.path.join(root, "lines")
    checked = checked_lines(P.distinct_lines(stream))
    run_until_caught_up(checked, lambda batch, batch_id: write_batch(batch, lines_root, batch_id),
                        os.path.join(root, "_checkpoint"))
    stored = read_batches(spark, lines_root)
    stored = spark.createDataFrame([], checked.schema) if stored is None else stored.drop(BATCH)
    return stored.where(F.col("reason").isNull()).drop("reason"), stored.where(F.col("reason").isNotNull())


def stream_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a stream; the result equals the batch ingest."""
    stream = table_stream(spark, data_dir, "export_lines")
    return ingest_stream(spark, stream, store_root(spark, data_dir, "export_line_stream"))[0]
