"""Nearest neighbours by randomly rotated one-bit codes.

Vectors are centred, scaled to length one and rotated by a random rotation; a code keeps the sign of
each coordinate, as one bit. The inner product of a query with a code, divided by the code's own
correction, estimates the inner product with the vector, with a known error. In each block of
vectors only those that may be among the nearest, given that error, are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.sources.storage import materialize

#: Vectors, and queries, that a task compares at a time. All vectors are sent once for each such group of queries.
BLOCK, QUERIES = 32_768, 16_384
#: Standard deviations of the estimate's error that are allowed for.
ERRORS = 3.0


def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, distance from the centre, correction) of each row of ``vectors``."""
    turned = (vectors - centre) @ rotation(len(centre)).T
    lengths = np.linalg.norm(turned, axis=1)
    corrections = np.abs(turned).sum(axis=1) / np.maximum(lengths, 1e-30) / np.sqrt(len(centre))
    return np.packbits(turned > 0, axis=1), lengths, np.maximum(corrections, 1e-6)


def _nearest(query: np.ndarray, table: dict, centre: np.ndarray, turn: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
    """Rows that may be among the ``k`` nearest to the query."""
    turned = turn @ (query - centre)
    length, size = np.linalg.norm(turned), len(turned)
    codes, lengths, corrections = table["codes"], table["lengths"], table["corrections"]
    padded = np.zeros(8 * codes.shape[1])
    padded[:size] = turned
    sums = padded.reshape(-1, 8) @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).T  # of each byte's set bits
    positive = np.zeros(len(codes))
    for place in range(codes.shape[1]):
        positive += sums[place][codes[:, place]]
    product = (2 * positive - turned.sum()) / np.sqrt(size) / corrections * lengths
    error = ERRORS * np.sqrt(np.maximum(1 / corrections**2 - 1, 0) / max(size - 1, 1)) * lengths * length
    squares = lengths**2 + length**2 - 2 * product
    most = np.where(skip, np.inf, squares + 2 * error)
    bound = np.partition(most, k - 1)[k - 1] if len(most) > k else np.inf
    return np.flatnonzero(~skip & (squares - 2 * error <= bound + 1e-9 * (1 + length**2)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding; a query is not its own neighbour. ``score`` is the exact
    Euclidean distance; ties go to the smaller vec_id. Every vector is indexed. One that is null,
    zero, or holds a null or a number that is not finite takes no part; nor does one without a vec_id
    or of another size than most. With fewer than ``k`` others, all are returned. Queries that repeat a
    vec_id are searched for once, by the smallest vector.
    """
    usable = ("vec_id is not null and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x))")
    vectors, queries = (t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable) for t in (vectors, queries))
    found = vectors.agg(F.mode(F.size("embedding")).alias("size"), F.count("*").alias("n")).first()
    size = found["size"] or 1
    vectors, queries = (t.where(F.size("embedding") == size) for t in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    means = vectors.agg(*(F.avg(F.get("embedding", F.lit(i))) for i in range(size))).first()
    centre = np.array([m or 0.0 for m in means])

    def index(batches):
        for batch in batches:
            rows = batch["embedding"].flatten().to_numpy().reshape(-1, size)
            codes, lengths, corrections = encode(rows, centre)
            yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": batch["embedding"],
                                   "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                                   "length": lengths, "correction": corrections})

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right["vec_id"].to_numpy()
        rows = right["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        table = {"codes": np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(ids), -1),
                 "lengths": right["length"].to_numpy(), "corrections": right["correction"].to_numpy()}
        turn, out = rotation(size), []
        if len(ids):
            for query_id, query in zip(left["vec_id"].to_pylist(), left["embedding"]):
                query = query.values.to_numpy()
                near = _nearest(query, table, centre, turn, k, ids == query_id)
                exact = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                out += zip([query_id] * len(best), ids[near][best].tolist(), exact[best].tolist())
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    indexed = materialize(vectors.mapInArrow(
        index, "vec_id long, embedding array<double>, code binary, length double, correction double"), "vector-index")
    blocks, groups = -(-found["n"] // BLOCK) or 1, -(-queries.count() // QUERIES) or 1
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", deal(groups, 1).alias("queries"), every(blocks).alias("block")).groupBy("queries", "block")
    right = indexed.select("*", deal(blocks, 2).alias("block"), every(groups).alias("queries")).groupBy("queries", "block")
    near = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
