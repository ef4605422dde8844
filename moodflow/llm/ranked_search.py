"""Ranked search over texts by bit-sliced signatures, with exact scores.

Blocks of documents are stored as bit slices: slice b holds, for every document of the block, whether
one of its terms was hashed to bit b. A term may occur only in documents that have all of its bits,
so the slices never miss an occurrence, but may report one too many. Terms that occur several times
are entered again for each of ``LEVELS`` that they reach. A document's score for a query is then at
most a weighted sum of slices. The documents with the highest bounds are scored first, which gives a
score that every result must reach; all others whose bound reaches it are scored as well.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.sources.storage import materialize

#: A term is entered once for each of these numbers of occurrences that it reaches.
LEVELS = (1, 2, 3, 5, 8, 13, 24)
#: Bits that a term sets, and bits of a document for each of its entries.
HASHES, ROOM = 4, 16
#: Documents in a block, and bits that it may have before it holds fewer documents.
BLOCK, BLOCK_BITS = 1024, 1 << 26
#: Terms whose documents a task counts before it hands the counts on.
COUNTED = 300_000
#: Queries that are searched for at a time.
QUERIES = 256
#: A term's largest share of a score, however often it occurs; weights are multiplied by it.
FULL = 1_000_000

_SPACES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_INDEX = "doc_ids array<long>, lengths array<long>, bits int, slices binary, terms array<binary>, documents array<long>"


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters and digits and other than ASCII characters of a UTF-8 text, A-Z lower-cased."""
    return text.translate(_SPACES).split()


def saturation(tf: int, length: int, documents: int, tokens: int) -> int:
    """What ``tf`` occurrences of a term count in a document of ``length`` terms, in a corpus of that size."""
    return 1000 * FULL * tf // (1000 * tf + 8 * (25 + 75 * length * documents // tokens))


def _bits(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The ``HASHES`` bits of each term's entry of a level, as rows."""
    out = []
    for k in range(HASHES):
        mixed = (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (3 * level + k + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        out.append((mixed >> np.uint64(32)) % np.uint64(bits))
    return np.array(out, np.int64)


def index_texts(docs: DataFrame) -> DataFrame:
    """Store all texts of ``docs`` (doc_id, text) as blocks of bit slices, and how many texts have each term.

    A row has either a block (doc_ids, lengths in terms, bits, slices) or counts (terms, documents).
    """
    def block(found: list[tuple]) -> tuple:
        """A block of (doc_id, length, hashes, occurrences), from documents of similar size."""
        entries = [sum(int((tf >= level).sum()) for level in LEVELS) for *_, tf in found]
        bits = max(64, ROOM * max(entries))
        width = -(-len(found) // 8) * 8
        table = np.zeros((bits, width), bool)
        place = np.repeat(np.arange(len(found)), [len(tf) for *_, tf in found])
        hashes, tf = (np.concatenate([f[k] for f in found]) for k in (2, 3))
        for level, least in enumerate(LEVELS):
            often = tf >= least
            table[_bits(hashes[often], level, bits), place[often]] = True
        return [f[0] for f in found], [f[1] for f in found], bits, np.packbits(table, axis=1).tobytes(), None, None

    def rows(batches):
        held = Counter()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                counts = Counter(terms(text.as_py() or b""))
                if counts:  # a text without terms is never found
                    held.update(counts.keys())
                    found.append((doc_id, counts.total(), hash_array(np.array(list(counts), object), categorize=False),
                                  np.fromiter(counts.values(), np.int64, len(counts))))
                if len(held) >= COUNTED:
                    yield None, None, None, None, list(held), list(held.values())
                    held.clear()
            found.sort(key=lambda f: len(f[2]))
            while found:
                size = int(np.clip(BLOCK_BITS // (ROOM * len(LEVELS) * len(found[-1][2])), 8, BLOCK))
                yield block(found[-size:])
                del found[-size:]
        if held:
            yield None, None, None, None, list(held), list(held.values())

    kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()))
    names = ["doc_ids", "lengths", "bits", "slices", "terms", "documents"]

    def index(batches):
        for row in rows(batches):
            yield pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(index, _INDEX)


def _score(docs: DataFrame, wanted: DataFrame, weights: list[dict[bytes, int]], documents: int, tokens: int) -> DataFrame:
    """Exact scores (query, doc_id, score) above 0 of the documents and queries in ``wanted`` (doc_id, queries)."""
    def score(batches):
        for batch in batches:
            out = []
            for doc_id, text, queries in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["queries"].to_pylist()):
                counts = Counter(terms(text.as_py() or b""))
                length, parts = counts.total(), {}
                for query in queries:
                    total = 0
                    for term in weights[query].keys() & counts.keys():
                        if term not in parts:
                            parts[term] = saturation(counts[term], length, documents, tokens)
                        total += weights[query][term] * parts[term]
                    if total:
                        out.append((query, doc_id, total))
            columns = list(zip(*out)) or [[], [], []]
            yield pa.record_batch({"query": pa.array(columns[0], pa.int32()), "doc_id": pa.array(columns[1], pa.int64()),
                                   "score": pa.array(columns[2], pa.int64())})

    wanted = wanted.select("doc_id", F.explode("queries").alias("query")).groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    found = docs.join(wanted.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return found.select("doc_id", "text", "queries").mapInArrow(score, "query int, doc_id long, score long")


def _search(index: DataFrame, docs: DataFrame, weights: list[dict[bytes, int]], documents: int, tokens: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query: (query, rank, doc_id, score)."""
    numbers = {term: n for n, term in enumerate({t for w in weights for t in w})}
    hashes = hash_array(np.array(list(numbers), object), categorize=False)

    def bounds(batches):
        """(doc_ids, bounds with a row for each query) of each block."""
        table = np.zeros((len(weights), len(numbers)), np.float32)
        for query, terms_of_query in enumerate(weights):
            for term, weight in terms_of_query.items():
                table[query, numbers[term]] = weight
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: column[n].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                slices = np.frombuffer(row["slices"], np.uint8).reshape(row["bits"], -1)
                norm = 8 * (25 + 75.0 * np.array(row["lengths"]) * documents / tokens) - 8
                most, before, held = np.zeros((len(weights), len(norm)), np.float32), 0.0, np.uint8(255)
                for level, next_level in enumerate((*LEVELS[1:], None)):
                    held = held & np.bitwise_and.reduce(slices[_bits(hashes, level, row["bits"])], axis=0)
                    present = np.unpackbits(held, axis=1)[:, :len(norm)].astype(np.float32)
                    share = FULL / (1 + norm / (1000 * (next_level - 1))) if next_level else np.full(len(norm), float(FULL))
                    most += (table @ present) * (share - before)
                    before = share
                yield row["doc_ids"], most * 1.0001  # more than single precision can be off

    def highest(batches):
        best = defaultdict(list)
        for doc_ids, most in bounds(batches):
            for query, row in enumerate(most):
                top = np.argpartition(-row, min(k, len(row)) - 1)[:k]
                best[query] = sorted(best[query] + [(float(row[n]), doc_ids[n] is not None, doc_ids[n]) for n in top if row[n] > 0],
                                     key=lambda b: b[:1] + (b[2] or 0,), reverse=True)[:k]
        rows = [(query, doc_id, bound) for query, found in best.items() for bound, _, doc_id in found]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.record_batch({"query": pa.array(columns[0], pa.int32()), "doc_id": pa.array(columns[1], pa.int64()),
                               "bound": pa.array(columns[2], pa.float64())})

    def ranked(found: DataFrame, *order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    blocks = index.where("slices is not null").select("doc_ids", "lengths", "bits", "slices")
    first = ranked(blocks.mapInArrow(highest, "query int, doc_id long, bound double"), F.col("bound").desc(), "doc_id")
    first = _score(docs, first.select("doc_id", F.array("query").alias("queries")), weights, documents, tokens)
    first = ranked(first, F.col("score").desc()).groupBy("query").agg(F.count("*"), F.min("score")).collect()  # a row a query
    least = np.ones(len(weights))
    for query, count, score in first:
        least[query] = score if count == k else 1

    def reaching(batches):
        for doc_ids, most in bounds(batches):
            may = most >= least[:, None]
            chosen = np.flatnonzero(may.any(axis=0))
            yield pa.record_batch({"doc_id": pa.array([doc_ids[n] for n in chosen], pa.int64()),
                                   "queries": pa.array([np.flatnonzero(may[:, n]) for n in chosen], pa.list_(pa.int32()))})

    wanted = materialize(blocks.mapInArrow(reaching, "doc_id long, queries array<int>"), "search-candidates")
    return ranked(_score(docs, wanted, weights, documents, tokens), F.col("score").desc(), "doc_id")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rank all texts of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns the ``k`` texts with the highest score above 0 of each query, or all if there are fewer:
    item_id, rank, doc_id, score. Equal scores rank by doc_id. A term weighs more the fewer texts have
    it; a text scores by the weights of its query's terms, repeats included, by how often it has them
    and by how short it is. Null texts are empty. Rows that repeat an id, or lack one, are texts and
    queries of their own. An empty table on either side gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = materialize(index_texts(docs), "text-index")
    size = index.select(F.sum(F.size("doc_ids")).cast("long"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)))
    documents, tokens = size.where("true").first()
    held = index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "documents")).alias("t"))
    held = held.groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.documents").alias("documents"))

    results, items = None, iter(queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator())
    while part := list(islice(items, QUERIES)):
        repeats = [Counter(terms((text or "").encode())) for _, text in part]
        asked = docs.sparkSession.createDataFrame([(bytearray(t),) for t in sorted(set().union(*repeats))], "term binary")
        weight = {bytes(t): floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for t, df in held.join(asked, "term").collect()} if documents else {}
        weights = [{t: n * weight[t] for t, n in counts.items() if t in weight} for counts in repeats]
        if not any(weights):
            continue
        names = docs.sparkSession.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(part)], "query int, item_id long")
        found = _search(index, docs, weights, documents, tokens, k).join(F.broadcast(names), "query")
        found = found.select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.unionByName(found)
    if results is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return results
