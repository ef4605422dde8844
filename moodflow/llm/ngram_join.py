"""Exact Jaccard join of texts on their word shingles, by trees over count vectors.

1. Texts with the same set of shingles collapse into one, however many copies there are. A set's
   shingles are hashed into ``GROUPS`` groups; the numbers of shingles in them are its point. Two sets
   have at most as many shingles in common as the smaller coordinates of their points add up to.
2. In this many dimensions a tree over all points would have to visit most of its leaves. So points
   are dealt out first: sets that are similar enough share one of the first shingles of each, in any
   order that is the same for all sets. Every third shingle is counted in all sets and these come
   first, the rarest before the others. A set with enough shingles of its own is then linked with
   nothing, and needs no comparison. Sets that share one of their first shingles meet under the
   smallest of these sets, their hub, and are compared with it.
3. Those that are not linked with their hub are looked up in R-trees over the points under that hub.
   A node has the largest value of each coordinate, which bounds what its points can have in common
   with a set. Pairs that survive are verified on their whole sets; only links leave a task.
4. The links' connected components are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.llm.components import connected_components
from moodflow.llm.shingles import shingle_set
from moodflow.sources.storage import materialize

GROUPS = 256
#: Points in a leaf, and sets that a block to compare holds on average.
LEAF, BLOCK = 16, 1024
#: Shingles that a block's sets have on average.
BLOCK_SHINGLES = 2_000_000
#: Texts from which frequent shingles are learned (about), and how many of these are kept. They come last in the order.
SAMPLE, FREQUENT = 5_000, 100_000
#: One in so many shingles is counted. At 80 % a fifth of a set's shingles are its first, so a third of them mostly suffices.
COUNTED = 3
#: Slots that the ids of wanted texts are hashed into: so many for each, and at most so many.
SLOTS, MOST_SLOTS = 8, 1 << 24


def _needed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of ``n`` and ``m`` have in common at least, if they are similar enough."""
    return -(-percent * (n + m) // (100 + percent))


class Tree:
    """An R-tree over count vectors: a binary tree whose nodes know the largest value of each coordinate."""

    def __init__(self, points: np.ndarray):
        self.points, self.levels = points, []
        nodes = [np.arange(len(points))]
        while True:
            self.levels.append(np.array([points[node].max(axis=0) for node in nodes]))
            if max(map(len, nodes)) <= LEAF:
                break
            halves = []
            for node in nodes:  # along the coordinate that varies most
                node = node[points[node, points[node].var(axis=0).argmax()].argsort(kind="stable")]
                halves += np.array_split(node, 2)
            nodes = halves
        self.leaves = nodes

    def search(self, queries: np.ndarray, percent: int):
        """(rows of ``queries``, rows of the tree's points) of the pairs that may be similar enough."""
        sizes = self.points.sum(axis=1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first in range(0, len(queries), 16):
            part = queries[first:first + 16]
            own = part.sum(axis=1)
            query, node = np.arange(len(part)), np.zeros(len(part), np.int64)
            for depth, largest in enumerate(self.levels):
                if depth:
                    query, node = np.repeat(query, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
                common = np.minimum(part[query], largest[node]).sum(axis=1)
                near = common >= -(-percent * own[query] // 100)  # whatever the other set's size
                query, node = query[near], node[near]
            if len(query):
                row = np.concatenate([self.leaves[k] for k in node])
                query = np.repeat(query, [len(self.leaves[k]) for k in node])
                near = np.minimum(part[query], self.points[row]).sum(axis=1) >= _needed(own[query], sizes[row], percent)
                found.append((query[near] + first, row[near]))
        return tuple(map(np.concatenate, zip(*found)))


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, GROUPS)


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    return len(np.intersect1d(left, right, assume_unique=True)) >= _needed(len(left), len(right), percent)


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ranks) of the shingles that most texts of a sample have, by hash; higher ranks have more."""
    def shingles(batches):
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                yield pa.record_batch({"shingle": shingle_set(text.as_py() or b"").view(np.int64)})

    every = max(1, docs.count() // SAMPLE)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").mapInArrow(shingles, "shingle long")
    counts = sample.groupBy("shingle").count().where("count > 2").orderBy(F.col("count").desc(), "shingle").limit(FREQUENT)
    hashes = np.array([r["shingle"] for r in counts.collect()], np.int64).view(np.uint64)
    order = hashes.argsort()
    return hashes[order], len(hashes) - order


def jaccard_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link all texts whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id (the
    smallest doc_id that a chain of links reaches, itself included). No link is missed.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that repeat a
    doc_id stay rows of their own, also with different texts. A row without a doc_id is linked with
    nothing and has no component_id. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashes, ranks = _frequent(docs)

    def describe(batches):
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                found = shingle_set(text.as_py() or b"")
                rank = np.zeros(len(found), np.int64)
                if len(hashes):
                    place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                    rank = np.where(hashes[place] == found, ranks[place], 0)
                counted = (rank == 0) & (found % np.uint64(COUNTED) == 0)
                first = len(found) + percent * len(found) // -100 + 1 if len(found) else 0
                open_places = first - int(counted.sum())
                others = found[~counted][rank[~counted].argsort(kind="stable")[:max(open_places, 0)]]
                rows.append((len(found), *_fingerprint(found), found[counted].view(np.int64), others.view(np.int64), open_places,
                             np.bincount((found >> np.uint64(8)) % GROUPS, minlength=GROUPS).astype("<i4").tobytes()))
            kinds = (*[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2, pa.int64(), pa.binary())
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns, kinds)],
                                  ["doc_id", "n", "low", "high", "counted", "others", "open_places", "point"])

    key = ["n", "low", "high"]
    features = docs.mapInArrow(describe, "doc_id long, n long, low long, high long, counted array<long>, others array<long>, "
                                         "open_places long, point binary")
    features = materialize(features.withColumn("id", F.monotonically_increasing_id()), "shingle-points")
    sets = features.where("doc_id is not null and n > 0").groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.min("id").alias("id"))
    sets = materialize(sets, "distinct-sets")

    groups = connected_components(_links(sets, features, docs, percent)).toDF("id", "component")
    groups = sets.select("id", "doc_id", *key).join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    lowest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(lowest, "component").select(*key, "component_id")
    found = features.select("doc_id", *key).join(groups, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """Two numbers that tell a set from others."""
    squares = shingles * (shingles | np.uint64(1))
    return int(np.bitwise_xor.reduce(shingles).view(np.int64)), int(np.add.reduce(squares).view(np.int64))


def _among(rows: DataFrame, slot: Column, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose ``slot``, a whole number, is a slot of ``chosen``.

    64 slots make one row of the table that is joined, so it mostly stays small enough to be sent to
    every task, and the wide ``rows`` need not be shuffled to be chosen from.
    """
    marks = chosen.select(F.expr("slot div 64").alias("word"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit"))
    marks = materialize(marks.groupBy("word").agg(F.bit_or("bit").alias("bits")), "marks")
    found = rows.withColumn("slot", slot).withColumn("word", F.expr("slot div 64")).join(marks, "word")
    return found.where("bit_get(bits, cast(slot % 64 as int)) = 1").select(*rows.columns)


def _shingles(sets: DataFrame, ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, shingles) of the sets with these ids, from the texts."""
    def collect(batches):
        for batch in batches:
            rows = []
            for n, text in enumerate(batch["text"].cast(pa.binary())):
                found = shingle_set(text.as_py() or b"")
                if _fingerprint(found) == (batch["low"][n].as_py(), batch["high"][n].as_py()):
                    rows.append((batch["id"][n].as_py(), found.view(np.int64)))
            ids, found = zip(*rows) if rows else ((), ())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "shingles": pa.array(found, pa.list_(pa.int64()))})

    # stored, so that Spark knows its size: while it is small, the texts need not be shuffled
    wanted = materialize(sets.select("id", "doc_id", "low", "high").join(ids.distinct(), "id"), "wanted-sets")
    # once it is large they are, but only those of wanted ids and a few that share a slot with one
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(min(SLOTS * wanted.count() + 1, MOST_SLOTS)))
    docs = _among(docs, slot, wanted.select(slot.alias("slot")))
    return docs.join(wanted, "doc_id").select("id", "low", "high", "text").mapInArrow(collect, "id long, shingles array<long>")


def _first_shingles(features: DataFrame) -> DataFrame:
    """(id, shingle) of each set's first shingles, without those that no other set has.

    ``counted`` are the set's shingles that are counted here, ``open_places`` is how many more or fewer
    its first shingles are, and ``others`` fill the places that are left open.
    """
    counted = features.select("id", F.explode("counted").alias("shingle"))
    counted = counted.withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).where("times > 1")
    repeated = counted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("repeated"))
    found = features.select("id", "others", "open_places").join(repeated, "id", "left")
    # shingles of the set alone come before its repeated ones, and take their places
    first = "slice(repeated.shingle, 1, cast(greatest(open_places + size(repeated), 0) as int))"
    return found.select("id", F.explode(F.expr(f"concat(coalesce({first}, array()), others)")).alias("shingle"))


def _links(sets: DataFrame, features: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different ``sets``, enough to connect every group.

    ``features`` has a row for each of them, and for their copies.
    """
    def may_link(batches):
        for batch in batches:
            left, right = _points(batch["point_a"]), _points(batch["point_b"])
            near = np.minimum(left, right).sum(axis=1) >= _needed(left.sum(axis=1), right.sum(axis=1), percent)
            yield pa.record_batch({c: batch[c].filter(pa.array(near)) for c in ("a", "b")})

    def verify(batches):
        for batch in batches:
            near = [_similar(a.values.to_numpy(), b.values.to_numpy(), percent) for a, b in zip(batch["left"], batch["right"])]
            yield pa.record_batch({c: batch[c].filter(pa.array(near, pa.bool_())) for c in ("a", "b")})

    shared = materialize(_first_shingles(_among(features, F.col("id"), sets.select(F.col("id").alias("slot")))), "first-shingles")
    hubs = shared.groupBy("shingle").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    spokes = shared.join(hubs, "shingle").where("id <> hub").select("hub", "id").distinct()
    spokes = materialize(spokes, "spokes")

    points = features.select("id", "n", "point")  # what it is joined with has only ids of sets
    left, right = (points.toDF(x, f"n_{x}", f"point_{x}") for x in "ab")
    near = spokes.toDF("a", "b").join(left, "a").join(right, "b").where(
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    near = materialize(near.select("a", "b", "point_a", "point_b").mapInArrow(may_link, "a long, b long"), "near-hubs")
    texts = materialize(_shingles(sets, near.select(F.explode(F.array("a", "b")).alias("id")), docs).dropDuplicates(["id"]), "shingles")
    near = near.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    linked = materialize(near.select("a", "b", "left", "right").mapInArrow(verify, "a long, b long"), "hub-links")

    members = spokes.join(linked.toDF("hub", "id").withColumn("linked", F.lit(True)), ["hub", "id"], "left")
    members = members.withColumn("linked", F.coalesce("linked", F.lit(False))).join(points, "id")
    return linked.union(_links_past_hubs(members, sets, docs, percent))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each hub into blocks, and give every pair of blocks to a task (hub, i, j).

    A hub whose members are all linked with it needs no task.
    """
    sizes = members.groupBy("hub").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"), F.count_if(~F.col("linked")).alias("alone"))
    sizes = sizes.where("alone > 0 and size > 1").selectExpr(
        "hub", f"cast(ceil(greatest(size / {BLOCK}, shingles / {BLOCK_SHINGLES})) as int) blocks")
    members = members.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "other", "n")


def _links_past_hubs(members: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between ``members`` (hub, id, n, linked, point) of one hub that it doesn't connect yet."""
    def candidates(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the pairs from the task's two blocks that may be linked, but are not through the hub."""
        points, linked, block = _points(table["point"]), table["linked"].to_numpy(), table["block"].to_numpy()
        one, two = (np.flatnonzero(block == table[x][0].as_py()) for x in "ij")
        if not len(one) or not len(two) or linked.all():
            return one[:0], two[:0]
        a, b = Tree(points[two]).search(points[one], percent)
        a, b = one[a], two[b]
        new = (a != b) & ~(linked[a] & linked[b])
        return a[new], b[new]

    def near(table: pa.Table) -> pa.Table:
        rows = np.unique(np.concatenate(candidates(table)))
        return table.select(["hub", "id"]).take(pa.array(rows))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, found = table["id"].to_numpy(), []
        sets = [row.values.to_numpy() for row in table["shingles"]]
        group = np.where(table["linked"].to_numpy(), -1, np.arange(len(ids)))
        for a, b in zip(*candidates(table)):
            if group[a] != group[b] and _similar(sets[a], sets[b], percent):
                group[group == group[b]] = group[a]
                found.append((ids[a], ids[b]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    chosen = _blocks(members).groupBy("hub", "i", "j").applyInArrow(near, "hub long, id long")
    members = materialize(members.join(chosen.distinct(), ["hub", "id"]), "near-members")
    texts = materialize(_shingles(sets, members.select("id"), docs).dropDuplicates(["id"]), "shingles")
    return _blocks(members).join(texts, "id").groupBy("hub", "i", "j").applyInArrow(link, "a long, b long")
