"""Dense ordinals 0, 1, 2, ... over a sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort key, sorted within partitions and
numbered locally; the per-partition row counts (one small row per partition)
give each partition its offset.  The numbered rows are materialised first so
that the counts and the local numbers come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.materialize import materialize

_LOCAL_BITS = 33


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (unique keys); ties get distinct but
    arbitrary ordinals.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    local = ranged.withColumn("_mid", F.monotonically_increasing_id())
    if n > 1:
        # range bounds come from a sample whose rows depend on upstream order;
        # materialising fixes one partitioning for the counts and the numbers
        local = materialize(local)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = local.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # one row per partition: the running total is tiny and safe in one task
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    local_index = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        local.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local_index).cast("long"))
        .drop("_mid", "_part", "_offset")
    )
