"""Topics of keyed messages, in Kafka or as plain Parquet files in a folder.

A topic's location is ``kafka://host:port[,host:port]`` or a folder. Kafka gets gzip-compressed
messages, acknowledged by all in-sync replicas and partitioned by key; ``options`` go to the
connector as they are (authentication, for example). In a folder, each publish adds
gzip-compressed files, with equal keys in one of them, which Spark's file source then reads as a
batch or as a stream. Either way a failed write fails the publishing job or micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.sources.storage import Fs

KAFKA = "kafka://"
MESSAGE = "key string, value string, timestamp timestamp"
_SENDING = {"kafka.compression.type": "gzip", "kafka.acks": "all"}


def publish(records: DataFrame, location: str, name: str, batch_id: int | None = None, options: dict | None = None) -> None:
    """Append (key, value) records to topic ``name``.

    A stream passes the number of its micro-batch: in a folder, a batch that is already complete is
    left as it is, so a repeated one gives no consumer its messages twice. A folder keeps the records'
    ``timestamp``, where they have one, else the time of publishing; Kafka that of sending.
    """
    key, value = F.col("key").cast("string"), F.col("value").cast("string")
    if location.startswith(KAFKA):
        servers = location.removeprefix(KAFKA)
        settings = {"kafka.bootstrap.servers": servers, "topic": name, **_SENDING, **(options or {})}
        records.select(key.alias("key"), value.alias("value")).write.format("kafka").options(**settings).save()
        return
    path = f"{location.rstrip('/')}/{name}"
    if batch_id is not None:
        path = f"{path}/batch={batch_id}"
        if Fs(records.sparkSession, path).exists("_SUCCESS"):
            return
    time = F.col("timestamp") if "timestamp" in records.columns else F.current_timestamp()
    messages = records.select(key.alias("key"), value.alias("value"), time.alias("timestamp"))
    messages = messages.repartition(F.coalesce("key", "value"))  # messages without a key may go anywhere
    messages.write.mode("append" if batch_id is None else "overwrite").option("compression", "gzip").parquet(path)


def _subscribe(reader, location: str, name: str, options: dict | None) -> DataFrame:
    settings = {"kafka.bootstrap.servers": location.removeprefix(KAFKA), "subscribe": name, "startingOffsets": "earliest",
                "failOnDataLoss": "true", **(options or {})}
    return reader.format("kafka").options(**settings).load().selectExpr(
        "cast(key as string) key", "cast(value as string) value", "timestamp", "topic", "partition", "offset")


def read_topic(spark: SparkSession, location: str, name: str, options: dict | None = None) -> DataFrame:
    """All messages published so far: (key, value, timestamp); from Kafka also topic, partition and offset."""
    if location.startswith(KAFKA):
        return _subscribe(spark.read, location, name, options)
    path = f"{location.rstrip('/')}/{name}"
    if not Fs(spark, path).exists():
        return spark.createDataFrame([], MESSAGE)
    return spark.read.schema(MESSAGE).option("recursiveFileLookup", "true").parquet(path)


def stream_topic(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """The topic as a stream from its first message, with the columns of :func:`read_topic`.

    A folder that doesn't exist is created, so a consumer may start before anything is published.
    """
    if location.startswith(KAFKA):
        return _subscribe(spark.readStream, location, name, options)
    path = f"{location.rstrip('/')}/{name}"
    Fs(spark, path).mkdirs()
    reader = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
