"""Materialising intermediate results of iterative jobs.

Level-wise mining and ordinal assignment reuse an intermediate result in
several later stages.  When the session names a shared checkpoint folder
(``spark.checkpoint.dir``) the result is checkpointed there, which cuts the
lineage and survives the loss of the executors that computed it.  Without
that setting the result is persisted (memory, spilling to disk), and a lost
block is recomputed from its lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def release(df: DataFrame | None) -> None:
    """Drop a persisted intermediate result (a no-op for checkpoints)."""
    if df is not None and df.is_cached:
        df.unpersist()
