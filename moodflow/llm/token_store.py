"""A tokenised corpus as compressed binary files, in ascending order of doc_id.

A file is a row of frames and then an index. A frame holds up to ``FRAME`` token ids: five 64-bit
numbers (ids, words, blocks, escaped values, bytes that follow), then the Simple-8b words, the first
word of each block and the escaped values. The index holds each document's id and its number of
token ids; the file ends with the number of documents and the place of the index. All numbers are
little-endian; a document may span frames.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm import simple8b
from moodflow.llm.token_files import new_file, open_file
from moodflow.llm.tokens import encoder

FRAME = 1 << 20
#: Stands for a missing doc_id in a file's index.
NO_ID = -(2**63)


def _write_frame(out, ids: np.ndarray) -> None:
    words, blocks, escaped = simple8b.encode(ids.astype(np.uint64))
    body = words.astype("<u8").tobytes() + blocks.astype("<i8").tobytes() + escaped.astype("<u8").tobytes()
    out.write(np.array([len(ids), len(words), len(blocks), len(escaped), len(body)], "<i8").tobytes() + body)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write each text's token ids and then ``end_id``, sorted by doc_id over all files.

    Returns (part, file, n_tokens), one row for each file; lower parts hold lower doc_ids. Store it
    before using it more than once, as each evaluation writes new files. A null text is empty; a
    row without doc_id comes first, and rows that repeat one follow each other in order of text.
    """
    def write(batches):
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        out, waiting, size, total = None, [], 0, 0
        doc_ids, counts = [], []
        for batch in batches:
            if out is None:
                name, out = new_file(folder)
            doc_ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
            for text in batch["text"].cast(pa.binary()):
                ids = np.frombuffer(encode(text.as_py() or b"") + end, "<u4")
                counts.append(len(ids))
                waiting.append(ids)
                size += len(ids)
                if size >= FRAME:
                    ids = np.concatenate(waiting)
                    for k in range(0, size - FRAME + 1, FRAME):
                        _write_frame(out, ids[k:k + FRAME])
                    waiting = [ids[size - size % FRAME:]]
                    size %= FRAME
        if out is None:
            return
        if size:
            _write_frame(out, np.concatenate(waiting))
        place = out.tell()
        out.write(np.concatenate(doc_ids).astype("<i8").tobytes() + np.array([*counts, len(counts), place], "<i8").tobytes())
        out.close()
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                               "file": [name], "n_tokens": pa.array([sum(counts)], pa.int64())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return docs.mapInArrow(write, "part int, file string, n_tokens long")


def read_documents(folder: str, name: str):
    """(doc_id, pieces of its ids) of each document in a file, in order; take the pieces before going on."""
    with open_file(folder, name) as file:
        count, place = np.frombuffer(file.read_at(16, file.size() - 16), "<i8")
        index = np.frombuffer(file.read_at(16 * int(count), int(place)), "<i8")
        file.seek(0)
        frame, at = np.zeros(0, "<u4"), 0

        def pieces(left: int):
            nonlocal frame, at
            while left:
                if at == len(frame):
                    _, words, blocks, escaped, size = np.frombuffer(file.read(40), "<i8")
                    body = np.frombuffer(file.read(int(size)), "<u8")
                    frame, at = simple8b.decode(body[:words], body[words + blocks:]).astype("<u4"), 0
                piece = frame[at:at + left]
                at, left = at + len(piece), left - len(piece)
                yield piece

        for doc_id, size in zip(index[:count].tolist(), index[count:].tolist()):
            yield (None if doc_id == NO_ID else doc_id), size, pieces(size)


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids_crc32, file), one row for each document.

    ``start`` is the number of ids of all documents before it. ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, size, pieces in read_documents(folder, name):
                    checksum = 0
                    for piece in pieces:
                        checksum = zlib.crc32(piece.tobytes(), checksum)
                    rows.append((doc_id, start, size, checksum, name))
                    start += size
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    # with a given number, adaptive execution leaves these few rows apart: each is a whole file to read
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                           ["doc_id", "start", "n_tokens", "ids_crc32", "file"])
