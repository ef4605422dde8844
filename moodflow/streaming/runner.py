"""Run streaming queries and keep their results restart-safe.

Results go either to Spark's file sink (exactly-once through its ``_spark_metadata`` log) or,
through ``foreachBatch``, to one ``batch=<id>`` directory per micro-batch written with overwrite,
so a batch replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodflow.sources.storage import Fs, numbered

DEFAULT_INTERVAL_S = 10
DEFAULT_TIMEOUT_S = 120


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source limits allow, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _drained(q: StreamingQuery) -> bool:
    st = q.status
    return q.lastProgress is not None and not st.get("isDataAvailable", True) and not st.get("isTriggerActive", True)


def run_bounded(
    writer: DataStreamWriter,
    checkpoint: str,
    interval_s: float = DEFAULT_INTERVAL_S,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    stop_when_idle: bool = False,
) -> StreamingQuery:
    """Run in processing-time micro-batches every ``interval_s`` seconds for at most ``timeout_s``, then stop.

    With ``stop_when_idle`` the query also stops as soon as a trigger finds no new input.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(processingTime=f"{interval_s} seconds").start()
    deadline = time.monotonic() + timeout_s
    try:
        while q.isActive and time.monotonic() < deadline:
            if stop_when_idle and _drained(q):
                break
            time.sleep(0.1)
    finally:
        q.stop()
    err = q.exception()
    if err is not None:
        raise err
    return q


def run_through(publisher: DataStreamWriter, publisher_checkpoint: str, consumer: DataStreamWriter,
                consumer_checkpoint: str) -> None:
    """Publish all that is available while the consumer reads it; ends when the consumer has read everything.

    When one fails, both are stopped and its error is raised.
    """
    reading = consumer.option("checkpointLocation", consumer_checkpoint).start()
    try:
        run_available(publisher, publisher_checkpoint)
        reading.processAllAvailable()
    finally:
        reading.stop()


def run_together(writers: dict[str, DataStreamWriter], interval_s: float, timeout_s: float) -> None:
    """Run several queries (by checkpoint folder) side by side in micro-batches for ``timeout_s`` seconds.

    When one fails, all are stopped and its error is raised.
    """
    queries = []
    try:
        for checkpoint, writer in writers.items():
            trigger = writer.option("checkpointLocation", checkpoint).trigger(processingTime=f"{interval_s} seconds")
            queries.append(trigger.start())
        deadline = time.monotonic() + timeout_s
        while all(q.isActive for q in queries) and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def batch_dir_writer(root: str, fmt: str = "parquet", transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch (optionally transformed) to ``root/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/batch={batch_id}")

    return write


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """The ids of the ``batch=<id>`` directories under ``root``, ascending."""
    return numbered(Fs(spark, root).children(), "batch=")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All ``batch=<id>`` directories under ``root`` as one table with a ``batch`` column."""
    if not batch_ids(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
    return spark.read.schema(schema).parquet(root)


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The most recent ``batch=<id>`` directory (a snapshot written by a complete-mode query)."""
    ids = batch_ids(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/batch={ids[-1]}")


def read_file_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a file-sink query committed (its metadata log decides which files count)."""
    if not Fs(spark, path).exists("_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
