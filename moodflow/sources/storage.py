"""Shared folders for job outputs, and small file-system helpers.

Jobs that write (index versions, topic logs, archives, stream checkpoints) put their files under
the folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach. Nothing
here ever deletes a path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the session has none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (created by the first write into it)."""
    return f"{shared_dir(spark)}/moodflow/{name}-{uuid.uuid4().hex[:12]}"


def pin_rows(df: DataFrame) -> DataFrame:
    """Store ``df`` before it is joined with itself on generated row ids.

    Both sides of the join then read the same ids, even after a lost executor. Fails when the
    session has no shared folder, as unstored ids would give wrong rows.
    """
    return materialize(df, "rows")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of recomputing the plan) and,
    unlike an RDD checkpoint, lets later readers prune columns.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Fs:
    """Listing and tiny text files through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, child: str | None):
        return self._path if child is None else self._jvm.org.apache.hadoop.fs.Path(self._path, child)

    def exists(self, child: str | None = None) -> bool:
        """True when the path (or ``child`` under it) exists."""
        return bool(self._fs.exists(self._p(child)))

    def fingerprint(self) -> tuple[int, int]:
        """(latest modification time, number of entries) of the path and the entries directly under it."""
        status = self._fs.getFileStatus(self._path)
        if not status.isDirectory():
            return int(status.getModificationTime()), 1
        entries = list(self._fs.listStatus(self._path))
        latest = max([int(status.getModificationTime())] + [int(e.getModificationTime()) for e in entries])
        return latest, len(entries)

    def mkdirs(self) -> None:
        """Create the folder (and its parents) when missing."""
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Names of the entries directly under the path ([] when it does not exist)."""
        if not self.exists():
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path))

    def write_text(self, child: str, text: str) -> None:
        """Write a small UTF-8 text file ``child`` under the path, replacing it."""
        out = self._fs.create(self._p(child), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, child: str) -> str:
        """Read a small UTF-8 text file ``child`` under the path."""
        stream = self._fs.open(self._p(child))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def numbered(names: list[str], prefix: str) -> list[int]:
    """The integers N of entries named ``<prefix>N``, ascending."""
    out = []
    for n in names:
        if n.startswith(prefix) and n[len(prefix):].isdigit():
            out.append(int(n[len(prefix):]))
    return sorted(out)
