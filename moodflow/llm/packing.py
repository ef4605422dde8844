"""Harmonic packing of token sequences.

A document is cut into pieces of a half, a third, a quarter, ... of a training sequence, with the
last piece left as it is where it all but fills its share. Pieces that fill a k-th of a sequence form
class k, and any k of them make a full sequence. So no piece is compared with another: workers deal
out numbers within each class, and a number says in which sequence the piece goes. Fewer than k
pieces of each class are left over; these few are packed together, longest first.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.tokens import encoder
from moodflow.sources.storage import materialize

#: A last piece may leave this part of its share of a sequence empty.
SLACK = 1 / 128
#: Rows of (class, task, number) up to which they are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Token ids after which a task hands on the pieces that it has cut.
HELD = 1 << 20


@lru_cache(maxsize=100_000)
def cuts(length: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """(class, length) of the pieces of a document's tail, which is shorter than ``capacity``."""
    pieces = []
    while length:
        share = capacity // length
        if capacity // share - length > SLACK * (capacity // share):
            share += 1
        piece = min(length, capacity // share)
        pieces.append((share, piece))
        length -= piece
    return tuple(pieces)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Place every token of every text, each followed by ``end_id``, in sequences of ``capacity`` ids.

    Returns one row for each piece: doc_id, start (its document's ids before it), length, ids_crc32
    (checksum of its ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset
    (where it begins in its sequence; sequences have no gaps), and with ``with_ids`` the ids, as an
    array. A null text is empty and gives its end id only. Rows that repeat a doc_id, or lack one,
    are packed as documents of their own. An empty table gives an empty result.
    """
    columns = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
               "doc_tokens": pa.int64(), "share": pa.int32(), "number": pa.int64()}

    def pieces(rows: list[tuple], kept: list[bytes], part: int) -> pa.RecordBatch:
        table = {n: pa.array(c, t) for (n, t), c in zip(columns.items(), zip(*rows))}
        table["part"] = pa.array([part] * len(rows), pa.int32())
        if with_ids:
            ends = np.cumsum([0, *map(len, kept)]) // 4
            table["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(kept), "<i4")))
        return pa.record_batch(table)

    def cut(batches):
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, dealt = TaskContext.get().partitionId(), {}
        rows, kept, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids = encode(text.as_py() or b"") + end
                total, start = len(ids) // 4, 0
                whole, tail = divmod(total, capacity)
                for share, length in (*[(1, capacity)] * whole, *cuts(tail, capacity)):
                    piece = ids[4 * start:4 * (start + length)]
                    number = dealt[share] = dealt.get(share, -1) + 1
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, share, number))
                    if with_ids:
                        kept.append(piece)
                    start += length
                    held += length
                    if held >= HELD:
                        yield pieces(rows, kept, part)
                        rows, kept, held = [], [], 0
        if rows:
            yield pieces(rows, kept, part)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, share int, number long, part int"
              + ", ids array<int>" * with_ids)
    return _place(materialize(docs.mapInArrow(cut, schema), "pieces"), capacity)


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Turn the numbers that tasks dealt out into numbers over all tasks, and those into places."""
    before = Window.partitionBy("share").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    dealt = pieces.groupBy("share", "part").agg(F.count("*").alias("n"))
    bases = dealt.select("share", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    # at most one row for each class, of which a capacity has a fixed number
    classes = dealt.groupBy("share").agg(F.sum("n").alias("n"), F.count("*").alias("parts")).collect()
    totals = {r["share"]: r["n"] for r in classes}
    if sum(r["parts"] for r in classes) <= BROADCAST_ROWS:
        bases = F.broadcast(bases)  # the pieces, which may carry their ids, then stay where they are
    numbered = pieces.join(bases, ["share", "part"]).withColumn("number", F.col("number") + F.col("base"))

    full, first = {}, 0
    for share in sorted(totals):
        full[share] = (first, totals[share] // share * share)
        first += totals[share] // share
    classes = pieces.sparkSession.createDataFrame(
        [(share, first_id, whole) for share, (first_id, whole) in full.items()], "share int, first_id long, whole long")
    numbered = numbered.join(F.broadcast(classes), "share").drop("base", "part")
    settled = numbered.where("number < whole").withColumn(
        "sequence_id", F.expr("first_id + number div share")).withColumn("slot", F.expr("number % share"))

    rest = numbered.where("number >= whole")  # fewer than k of each class k
    sizes = sorted(((r["length"], r["share"], r["number"]) for r in rest.select("length", "share", "number").collect()), reverse=True)
    rows, room = [], []
    for length, share, number in sizes:
        k = next((k for k, free in enumerate(room) if free >= length), len(room))
        room[k:k + 1] = [(room[k] if k < len(room) else capacity) - length]
        rows.append((share, number, first + k, len(rows)))
    places = pieces.sparkSession.createDataFrame(rows, "share int, number long, sequence_id long, slot long")
    rest = rest.join(F.broadcast(places), ["share", "number"])

    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = settled.unionByName(rest).withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return placed.drop("share", "number", "first_id", "whole", "slot")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences (sequence_id, doc_ids, ids), from pieces that carry their ids."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(inside.alias("p")).selectExpr(
        "sequence_id", "p.doc_id doc_ids", "flatten(p.ids) ids")
