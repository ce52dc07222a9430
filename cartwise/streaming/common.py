"""Micro-batch plumbing shared by the streaming jobs.

What a job must remember of earlier batches (lines seen, baskets so far) lies
in Spark's state store, spread by key over the shuffle partitions, so that a
batch only touches the state of its own keys.  Results go to Parquet tables
with one folder per micro-batch (``batch_id=N``).  When Spark re-runs a batch
after a failure, it starts from the state before that batch and overwrites
the batch's folder, so the rerun replaces its own output instead of adding to
it.  The number of shuffle partitions is fixed by the first start of a stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.tables import SCHEMAS

BATCH = "batch_id"
#: Each micro-batch stores the state of every partition, however few rows it brings, so small files share one.
BATCH_SIZE = 1 << 30
#: State lies on local disk instead of the heap; counting its keys would cost a read for each write.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Stream the files of one table of ``data_dir``, a file or a folder of files, with its declared schema.

    A micro-batch takes new files up to ``batch_size`` bytes in all, one at least.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_size)
    path = f"{data_dir}/{name}.parquet"
    if all(file.rstrip("/").endswith(f"/{name}.parquet") for file in spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of all stored batches with their ``batch_id``, or None if none exist."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return None
    return df if BATCH in df.columns else None


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        mode: str = "append") -> None:
    """Run ``process(batch_df, batch_id)`` over all input available now, then stop.

    ``process`` should read its batch once: each further read updates the state again.
    """
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        # a stream keeps the settings it was started with
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        query = (stream.writeStream.foreachBatch(process).outputMode(mode)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
