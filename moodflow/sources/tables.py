"""Read the service's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is kept under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose size grows with the data (the lexicon and the tracked terms have a fixed size).
GROWING = {"status_feed", "api_payloads", "topic_messages", "tweet_archive", "tweet_index"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of a single split over the cluster.

    A small table kept as one Parquet row group is read by a single task; repartitioning it
    lets the per-row work (JSON parsing, tokenising, scoring) use every slot. So at most one split
    (``spark.sql.files.maxPartitionBytes``) is ever shuffled; larger tables are returned unchanged.
    """
    if df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema (never inferred)."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return spread(df) if name in GROWING else df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` landed in folder ``root`` as a stream.

    Reads ``<name>.parquet`` and any ``<name>-*.parquet`` landed beside it, so new arrivals become
    new micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")
