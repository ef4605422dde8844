"""The JSON-lines tweet archive: one directory per stream micro-batch, one tweet JSON per line.

Archives of other programs have a value on each line. The library's own streams save values as they
came, which may hold line breaks between JSON fields, so their archives end each value with ``END``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions import json as J
from moodflow.sources.storage import Fs

# Ends each value saved by this library: JSON has no record separator character outside of its strings' escapes.
END = "\x1e\n"


def decode_lines(lines: DataFrame, on_malformed: str = "fail", line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Decode archive lines into tweets, dropping lines of the wrong shape.

    Lines that are not JSON (empty lines included) fail the job unless ``on_malformed='drop'``.
    ``keep`` names input columns to carry along beside the seven tweet columns.
    """
    return J.decode_tweets(lines, line_col, on_malformed, keep)


def archive_scan(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Every decodable archive line as a tweet row; repeats across batches are kept."""
    return decode_lines(lines, on_malformed)


def read_archive_dir(spark: SparkSession, root: str, line_sep: str | None = None) -> DataFrame:
    """Read all files under ``root``, a folder or a glob of folders, as (batch, line).

    ``line_sep`` ends a value: by default any line break (also of Windows), ``END`` in archives that
    this library wrote. ``batch`` is the name of the directory a line's file sits in, so both
    ``batch=<n>`` folders and a ``<prefix>-<time>`` layout read the same way.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    if not Fs(spark, root).exists("_spark_metadata"):  # else Spark's file sink wrote it: its log says which files count
        reader = reader.option("recursiveFileLookup", "true")
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return reader.text(root).select(batch.alias("batch"), F.col("value").alias("line"))


def write_archive_batch(lines: DataFrame, root: str, batch: str, line_col: str = "line") -> str:
    """Write one batch directory of lines (overwriting that directory only, so replays are harmless)."""
    path = f"{root.rstrip('/')}/{batch}"
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").text(path, lineSep=END)
    return path


def archive_tweets_from_dirs(spark: SparkSession, root: str, on_malformed: str = "fail", line_sep: str | None = None) -> DataFrame:
    """Tweets decoded from an archive kept as files of JSON lines (see :func:`read_archive_dir`)."""
    return archive_scan(read_archive_dir(spark, root, line_sep), on_malformed)
