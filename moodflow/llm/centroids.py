"""Centroid clustering of vectors in whole numbers, with most centroids ruled out by a few coordinates.

Every vector is stored with its coordinates on the leading principal axes of all vectors, and with
the length of what these leave over. The squared distance in those coordinates, plus the squared
difference of the lengths left over, is never more than the squared distance itself. So a centroid
for which that sum is larger than the distance to another one is no candidate. The others are
compared exactly, in 64-bit integers: results don't depend on the order of rows or on rounding.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.sources.storage import materialize

#: Principal axes whose coordinates are stored.
LEADING = 16
#: The largest size of a scaled component with which all squared distances fit into 64 bits.
LARGEST = 2**27


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def principal_axes(points: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all ``values`` and, as columns, the axes along which they vary most."""
    def add_up(batches):
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.insert(_rows(batch["values"], size).astype(float), 0, 1.0, axis=1)
            total += rows.T @ rows
        yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    sums = points.select("values").mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total"))
    total = np.zeros((size + 1) ** 2)
    for place, value in sums.collect():  # as many rows as a pair of components has values
        total[place] = value
    total = total.reshape(size + 1, size + 1) / max(total[0], 1.0)
    mean = total[0, 1:]
    return mean, np.linalg.eigh(total[1:, 1:] - np.outer(mean, mean))[1][:, :-LEADING - 1:-1]


def project(values: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's coordinates on the axes, and the length of the rest."""
    centred = values - mean
    leading = centred @ axes
    return leading, np.linalg.norm(centred - leading @ axes.T, axis=1)


def nearest_centroid(values: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                     mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each row's nearest centroid; the smaller number on a tie."""
    their_leading, their_rest = project(centroids, mean, axes)
    least = np.stack([((leading - c) ** 2).sum(axis=1) + (rest - r) ** 2 for c, r in zip(their_leading, their_rest)], axis=1)
    sizes = (leading**2).sum(axis=1) + rest**2
    least -= 1e-9 * (sizes[:, None] + (their_leading**2).sum(axis=1) + their_rest**2) + 1  # rounding of the projection
    exact = lambda rows, numbers: ((values[rows] - centroids[numbers]) ** 2).sum(axis=1)

    every, guess = np.arange(len(values)), least.argmin(axis=1)
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    distances[every, guess] = exact(every, guess)
    rivals = np.nonzero(least <= distances[every, guess][:, None])
    distances[rivals] = exact(*rivals)
    nearest = distances.argmin(axis=1)
    return nearest, distances[every, nearest]


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Cluster the vectors (vec_id, embedding) of ``size`` components by their nearest centroid.

    Components become ``floor(scale * x)``. The centroids start as the ``k`` vectors whose vec_id has
    the smallest SHA-256 after ``seed`` and a colon. Each round moves every centroid to the mean of its
    vectors, rounded down; one without vectors stays. Then vectors are assigned once more.

    Returns one row for each vector: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances added up over the cluster and over all), centroid_sha256 (of the centroid's components,
    joined by commas). Vectors that are null or of another size take no part, nor do those with a
    component that is null, not finite, or scaled beyond ``LARGEST``. Rows that repeat a vec_id count
    each for themselves; those without one come last in the choice of first centroids. With fewer
    than ``k`` vectors, each starts a centroid. An empty table gives an empty result.
    """
    usable = f"size(embedding) = {size} and forall(embedding, x -> x is not null and abs({scale} * x) <= {LARGEST})"
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    points = points.where(usable).selectExpr("vec_id", f"transform(embedding, x -> cast(floor({scale} * x) as long)) values")
    mean, axes = principal_axes(points, size)

    def store(batches):
        for batch in batches:
            leading, rest = project(_rows(batch["values"], size), mean, axes)
            yield pa.record_batch({"vec_id": batch["vec_id"], "values": batch["values"],
                                   "leading": pa.array(list(leading), pa.list_(pa.float64())), "rest": rest})

    points = materialize(points.mapInArrow(store, "vec_id long, values array<long>, leading array<double>, rest double"), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "values").limit(k).select("values").collect()
    centroids = np.array([r["values"] for r in first], np.int64).reshape(-1, size)

    def assigned(batch):
        return nearest_centroid(_rows(batch["values"], size), _rows(batch["leading"], axes.shape[1]), batch["rest"].to_numpy(),
                                centroids, mean, axes)

    def add_up(batches):
        totals = np.zeros((len(centroids), size + 1), np.int64)  # sums of the components, then the number of vectors
        for batch in batches:
            if batch.num_rows:
                nearest, _ = assigned(batch)
                np.add.at(totals, nearest, np.insert(_rows(batch["values"], size), size, 1, axis=1))
        number, place = np.nonzero(totals)
        yield pa.record_batch({"cluster": number, "place": place, "total": totals[number, place]})

    def label(batches):
        for batch in batches:
            if batch.num_rows:
                nearest, distance = assigned(batch)
                yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(nearest, pa.int32()), "distance": distance})

    for _ in range(rounds):
        sums = points.drop("vec_id").mapInArrow(add_up, "cluster long, place long, total long")
        sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        totals = [[0] * (size + 1) for _ in centroids]
        for number, place, total in sums.collect():  # at most one row for each component of each centroid
            totals[number][place] = int(total)
        moved = [[t // row[size] for t in row[:size]] if row[size] else list(old) for row, old in zip(totals, centroids)]
        before, centroids = centroids, np.array(moved, np.int64).reshape(-1, size)
        if (before == centroids).all():
            break  # more rounds would change nothing

    found = materialize(points.mapInArrow(label, "vec_id long, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()  # at most k rows
    whole = sum(int(part) for _, part in sums)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    totals = found.sparkSession.createDataFrame(
        [(c, int(part), whole, digest(c)) for c, part in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])
