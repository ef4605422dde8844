"""Near-duplicate documents: banded MinHash candidates, verified batch by batch, then exactly.

1. Every text becomes its set of five-word shingles and a MinHash signature. Texts with the same set
   collapse into one representative, however many copies there are.
2. Representatives that share a band of their signatures fall into one bucket. Each is compared with
   the bucket's smallest member, its hub: a number of pairs in proportion to the texts.
3. Texts that are not linked to their hub are compared with the hub's other texts, in blocks inside
   the tasks; only links leave them. Large groups are first rid of texts with so many shingles of
   their own that they can be linked with none of the others, such as pages of one template.
4. A comparison looks at signatures a batch of values at a time and gives a pair up as soon as the
   posterior probability that it is similar enough falls below ``miss``. Survivors are decided on
   their whole shingle sets.
5. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.components import connected_components
from moodflow.llm.shingles import shingle_set
from moodflow.sources.storage import materialize

BANDS, ROWS = 24, 6
HASHES = BANDS * ROWS
BATCH = 24
#: Texts, and shingles of them, that a block of texts to compare holds on average.
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000


@lru_cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    factors, shifts = rng.integers(0, 2**32, (2, HASHES), dtype=np.uint64).astype(np.uint32)
    return factors | np.uint32(1), shifts


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` permutations over a shingle set."""
    factors, shifts = _permutations()
    high = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(high), 1024):
        np.minimum(lowest, (high[k:k + 1024] * factors + shifts).min(axis=0), out=lowest)
    return lowest


def least_matches(percent: int, miss: float) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) after each batch of a signature.

    With a uniform prior and m matches among n values, the similarity is at least s with the
    probability that n + 1 trials of chance s give at most m successes.
    """
    s, needed = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * s**m * (1 - s) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def alike(left: np.ndarray, right: np.ndarray, needed: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two equally long signature tables can still be similar after all batches."""
    live = np.arange(len(left))
    matches = np.zeros(len(left), np.int32)
    for n, least in needed:
        batch = slice(n - BATCH, n)
        matches = matches + (left[live, batch] == right[live, batch]).sum(axis=1, dtype=np.int32)
        going = matches >= least
        live, matches = live[going], matches[going]
    return live


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _features(batches):
    for batch in batches:
        rows = []
        for text in batch["text"].cast(pa.binary()):
            found = shingle_set(text.as_py() or b"")
            rows.append((len(found), found, signature(found).tobytes() if len(found) else None))
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "_text": batch["_text"],
            "n_shingles": pa.array([r[0] for r in rows], pa.int64()),
            "low": pa.array([int(np.bitwise_xor.reduce(r[1])) - 2**63 for r in rows], pa.int64()),
            "high": pa.array([int(np.add.reduce(r[1] * (r[1] | np.uint64(1)))) - 2**63 for r in rows], pa.int64()),
            "signature": pa.array([r[2] for r in rows], pa.binary()),
        })


def _sets(batches):
    for batch in batches:
        found = [shingle_set(t.as_py() or b"").view(np.int64) for t in batch["text"].cast(pa.binary())]
        yield pa.record_batch({"id": batch["doc_id"], "shingles": pa.array(found, pa.list_(pa.int64()))})


def _within_size(percent: int) -> str:
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group the texts whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the
    smallest doc_id that a chain of links reaches, itself included) and kept (doc_id is that
    component_id). ``miss`` is the probability at which a pair that may still be similar is given up.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that repeat
    a doc_id stay rows of their own. A row without a doc_id is linked with nothing, has no
    component_id and is not kept. Other columns are ignored; an empty table gives an empty result.
    """
    return _groups(docs, percent, miss).drop("_text")


def _groups(docs: DataFrame, percent: int, miss: float) -> DataFrame:
    """The result of :func:`near_duplicates`, with the hash of each row's text as ``_text``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = materialize(
        docs.withColumn("_text", F.xxhash64("text")).mapInArrow(
            _features, "doc_id long, _text long, n_shingles long, low long, high long, signature binary"),
        "signatures",
    )
    key = ["n_shingles", "low", "high"]
    named = features.where("doc_id is not null and n_shingles > 0")
    texts = materialize(
        named.groupBy(key).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "texts"
    )
    links = _links(texts.select("id", F.col("n_shingles").alias("n"), "signature"), docs, percent, miss)
    groups = connected_components(links).toDF("id", "component_id")
    groups = texts.select("id", *key).join(groups, "id", "left")
    groups = groups.select(*key, F.coalesce("component_id", "id").alias("component_id"))
    found = features.select("doc_id", "_text", *key).join(groups, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "_text", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with all their columns: of each group the one with the smallest doc_id.

    Rows without a doc_id can't be linked and all stay. Of rows that repeat a doc_id and its text, one
    stays. Different texts of one doc_id count as parts of one document, which stays or goes as a whole.
    """
    text = F.xxhash64(F.col("text").cast("string"))
    kept = _groups(docs, percent, 1e-4).where("kept").groupBy("doc_id", "_text").agg(F.count("*").alias("_rows"))
    docs_kept = docs.withColumn("_text", text).join(materialize(kept, "kept"), ["doc_id", "_text"])
    repeated = docs_kept.where("_rows > 1").dropDuplicates(["doc_id", "_text"])
    return docs_kept.where("_rows = 1").union(repeated).select(docs.columns).union(docs.where("doc_id is null"))


def _links(texts: DataFrame, docs: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between different texts (id, n, signature), enough to connect every group."""
    needed = least_matches(percent, miss)

    def compare(batches):
        for batch in batches:
            live = alike(_signatures(batch["s_a"]), _signatures(batch["s_b"]), needed)
            yield pa.record_batch({c: batch[c].take(pa.array(live)) for c in ("a", "b")})

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("signature", k * F.lit(4 * ROWS) + 1, F.lit(4 * ROWS))))
    buckets = texts.select("id", F.explode(bands).alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("members"))
    spokes = buckets.join(hubs.where("members > 1"), "bucket").where("id <> hub").select("hub", "id").distinct()
    spokes = materialize(spokes, "spokes")

    ids = spokes.select(F.explode(F.array("hub", "id")).alias("doc_id")).distinct()
    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>")
    sets = materialize(sets.dropDuplicates(["id"]), "shingle-sets")

    left, right = (texts.toDF(x, f"n_{x}", f"s_{x}") for x in "ab")
    pairs = spokes.toDF("a", "b").join(left, "a").join(right, "b")
    pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").select("a", "b", "s_a", "s_b")
    pairs = pairs.mapInArrow(compare, "a long, b long")
    pairs = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    pairs = pairs.withColumn("common", F.size(F.array_intersect("left", "right")))
    linked = pairs.where(f"100 * common >= {percent} * (size(left) + size(right) - common)").select("a", "b")
    linked = materialize(linked, "hub-links")
    return linked.union(_links_past_hubs(spokes, linked, texts, sets, percent, needed))


def _may_link(members: DataFrame, texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` (hub, id, linked) without those of large hubs that can't be linked with another member.

    Similar texts have most shingles in common, so neither can have many that no other set has.
    """
    large = members.groupBy("hub").agg(F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("alone"))
    large = large.where(f"size > {BLOCK} and alone > 0").select("hub", F.lit(True).alias("large"))
    ids = members.join(large, "hub").select("id").distinct()
    shingles = sets.join(ids, "id").select("id", F.explode("shingles").alias("shingle"))
    single = shingles.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("times")).where("times = 1")
    own = single.groupBy("id").agg(F.count("*").alias("own")).join(texts.select("id", "n"), "id")
    unlike = materialize(own.where(f"100 * (n - own) < {percent} * n").select("id"), "unlike-texts")
    members = members.join(large, "hub", "left").join(unlike.withColumn("unlike", F.lit(True)), "id", "left")
    return members.where("large is null or unlike is null").select("hub", "id", "linked")


def _links_past_hubs(spokes: DataFrame, linked: DataFrame, texts: DataFrame, sets: DataFrame, percent: int, needed: list) -> DataFrame:
    """Links that join texts of one hub to those that the hub is linked with, or to each other.

    A hub's texts are dealt into blocks of a bounded size, and a task holds two blocks at a time. It
    leaves out pairs that its links connect already, so a task returns fewer links than it has texts.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, n, block = (table[c].to_numpy() for c in ("id", "n", "block"))
        signatures = _signatures(table["signature"])
        sets = [row.values.to_numpy() for row in table["shingles"]]
        group = np.where(table["linked"].to_numpy(), -1, np.arange(len(ids)))
        second = block == table["j"][0].as_py()
        found = []
        for k in np.flatnonzero(block == table["i"][0].as_py()):
            other = np.flatnonzero(second & (group != group[k])
                                   & (100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k])))
            for m in other[alike(np.broadcast_to(signatures[k], (len(other), HASHES)), signatures[other], needed)]:
                if group[m] != group[k]:
                    common = len(np.intersect1d(sets[k], sets[m], assume_unique=True))
                    if 100 * common >= percent * (n[k] + n[m] - common):
                        group[group == group[m]] = group[k]
                        found.append((ids[k], ids[m]))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    members = spokes.join(linked.toDF("hub", "id").withColumn("linked", F.lit(True)), ["hub", "id"], "left")
    members = members.withColumn("linked", F.coalesce("linked", F.lit(False)))
    members = _may_link(members, texts, sets, percent).join(texts, "id").join(sets, "id")
    sizes = members.groupBy("hub").agg(
        F.count("*").alias("size"), F.sum("n").alias("shingles"), F.count_if(~F.col("linked")).alias("alone"))
    sizes = sizes.where("alone > 0 and size > 1").selectExpr(
        "hub", f"cast(ceil(greatest(size / {BLOCK}, shingles / {BLOCK_SHINGLES})) as int) blocks")
    members = members.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                             "block", "id", "n", "linked", "signature", "shingles")
    return members.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long")
