"""A SparkSession configured for moodflow's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "moodflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution (partition coalescing, skew-join splitting), UTC time and a
    RocksDB state store for streams (running totals keep their state on local disk, not the heap).

    On a cluster leave ``master`` unset and let the launcher choose; size ``shuffle_partitions``
    to the data (AQE coalesces small ones at run time). A stream's state-store provider and its
    number of state partitions are fixed when its checkpoint is first created.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
