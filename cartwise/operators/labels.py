"""Joining labels to a table of lines that is too large for a fixed number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines that one task joins, more or less.
LINES_PER_TASK = 2_000_000


def with_labels(lines: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Left join of ``labels`` to ``lines`` by ``key``, in as many parts as the number of lines asks for.

    Spark's own number of partitions is a setting and stays the same when the
    lines grow.  The labels are therefore dealt out by the number of lines,
    and Spark deals out the lines likewise, unless the labels are few enough
    to be broadcast.  Keys that alone could fill a part are found in one pass
    and spread over all parts, with a copy of their labels in each; so are
    lines without a key.
    """
    parts = -(-lines.count() // LINES_PER_TASK)
    if parts <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.join(labels, key, "left")
    copies = 4 * parts  # several for each part, as they are dealt out by hash
    frequent = lines.select(key).freqItems([key], 1 / parts).select(
        F.explode(f"{key}_freqItems").alias(key), F.lit(copies).alias("_spread"))
    spread = F.coalesce(F.when(F.col(key).isNull(), copies), "_spread", F.lit(1))
    dealt_lines = lines.join(F.broadcast(frequent), key, "left").withColumn(
        "_part", F.pmod(F.monotonically_increasing_id(), spread).cast("int"))
    dealt_labels = labels.join(F.broadcast(frequent), key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), spread - 1)))
    return (
        dealt_lines.drop("_spread")
        .join(dealt_labels.drop("_spread").repartition(parts, key, "_part"), [key, "_part"], "left")
        .drop("_part")
    )
