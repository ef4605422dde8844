"""Token counts of documents in flat token files that have no index, only a separator after each one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.token_files import new_file, open_file
from moodflow.llm.tokens import encoder
from moodflow.sources.storage import materialize

#: Token ids in a block, the unit of work of a scan.
BLOCK = 1 << 20


def write_flat_files(docs: DataFrame, folder: str, tokenizer: str, separator: int, width: int = 2) -> DataFrame:
    """Write the ids of each text and then ``separator`` into flat files of ``width``-byte ids.

    Each task writes one file in the order of its rows. Returns (file, position, doc_id), which has
    to be stored before it is used more than once, as each evaluation writes new files. A null text
    is empty. The strings of special tokens are ordinary text, so that no text holds the separator.
    A vocabulary with ids that need more than ``width`` bytes is refused.
    """
    if encoder(tokenizer, special_as_text=True).tokenizer.get_vocab_size() > 1 << 8 * width:
        raise ValueError(f"the ids of {tokenizer} don't fit into {width} bytes")
    kind = f"<u{width}"

    def write(batches):
        encode, end = encoder(tokenizer, special_as_text=True), np.array([separator], kind).tobytes()
        name = out = None
        position = 0
        for batch in batches:
            if out is None:
                name, out = new_file(folder)
            for text in batch["text"].cast(pa.binary()):
                out.write(np.frombuffer(encode(text.as_py() or b""), "<u4").astype(kind).tobytes() + end)
            count = batch.num_rows
            yield pa.record_batch({
                "file": pa.array([name] * count, pa.string()),
                "position": pa.array(range(position, position + count), pa.int64()),
                "doc_id": batch["doc_id"],
            })
            position += count
        if out is not None:
            out.close()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(write, "file string, position long, doc_id long")


def count_tokens(files: DataFrame, folder: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Find the documents of flat token files: (file, position, start, n_tokens, complete).

    ``files`` has a column ``file`` with names in ``folder``. Blocks are searched independently; what
    spans blocks is stitched by running totals over one row for each block. ``start`` counts the ids
    before the document in its file and ``n_tokens`` leaves the separator out. Ids after the last
    separator are a document that is not ``complete``. An empty file has no documents.
    """
    kind = np.dtype(f"<u{width}")

    def deal(batches):
        for batch in batches:
            for name in batch["file"].to_pylist():
                with open_file(folder, name) as file:
                    size = file.size() // width
                starts = range(0, size, block)
                yield pa.record_batch({"file": pa.array([name] * len(starts), pa.string()),
                                       "size": pa.array([size] * len(starts), pa.int64()),
                                       "first": pa.array(starts, pa.int64())})

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(folder, row["file"]) as file:
                    ids = np.frombuffer(file.read_at(block * width, row["first"] * width), kind)
                ends = np.flatnonzero(ids == separator) + row["first"]
                if row["first"] + len(ids) == row["size"] and ids[-1] != separator:
                    ends = np.append(ends, row["size"])
                yield pa.record_batch({"file": [row["file"]], "size": [row["size"]], "first": [row["first"]],
                                       "ends": pa.array([ends], pa.list_(pa.int64()))})

    # with a given number, adaptive execution leaves these few rows apart: each is a whole block to search
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = files.select("file").distinct().repartition(tasks).mapInArrow(deal, "file string, size long, first long")
    blocks = materialize(blocks.repartition(tasks).mapInArrow(
        search, "file string, size long, first long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitches = blocks.select("file", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("positions"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end"))
    found = blocks.join(stitches, ["file", "first"]).select("*", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("last_end")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return found.select(
        "file", (F.col("positions") + F.col("k")).alias("position"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("size")).alias("complete"),
    )
