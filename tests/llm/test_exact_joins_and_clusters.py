"""Clustering, ranked search and the Jaccard join against plain computations. All texts and vectors are made up."""

import hashlib
import re
from collections import Counter
from itertools import combinations
from math import floor, log

import numpy as np
import pytest

from moodflow.llm import ngram_join, ranked_search
from moodflow.llm.centroids import cluster, nearest_centroid, project
from moodflow.llm.ngram_join import Tree, jaccard_groups
from moodflow.llm.ranked_search import search

RNG = np.random.default_rng(11)
SYLLABLES = ["ka", "lo", "mi", "tu", "ran", "vel", "sot", "pim", "é", "中文"]
WORDS = [f"{a}{b}{c}" for a in SYLLABLES for b in SYLLABLES for c in ("", "e", "us")]
COMMON = RNG.zipf(1.4, 100_000) % len(WORDS)


def prose(n: int) -> str:
    at = RNG.integers(len(COMMON) - n)
    return " ".join(WORDS[k] for k in COMMON[at:at + n])


# ---- clusters -----------------------------------------------------------------------------------

def plain_clusters(rows: list[tuple], k: int, rounds: int, scale: int) -> Counter:
    named = lambda vec_id: "~" if vec_id is None else hashlib.sha256(f"3:{vec_id}".encode()).hexdigest()
    kept = sorted(((named(v), [floor(scale * x) for x in e], v) for v, e in rows), key=lambda r: r[:2])
    values = np.array([e for _, e, _ in kept])
    centroids = values[:k].copy()
    distances = lambda: ((values[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for c in set(nearest):
            centroids[c] = values[nearest == c].sum(axis=0) // (nearest == c).sum()
    nearest, least = distances().argmin(axis=1), distances().min(axis=1)
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    return Counter((v, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), name(c))
                   for (_, _, v), c, d in zip(kept, nearest, least))


def test_clusters_against_all_distances(spark):
    points = np.vstack([RNG.normal(size=(300, 6)) + 4 * RNG.integers(3, size=(300, 1)), np.full((80, 6), 0.25)])
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(3, [1.0] * 6), (3, [1.0] * 6), (None, [-9.5] * 6)]
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [1e30] * 6)]
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster int, rest string")
    for k, rounds in ((5, 10), (1, 2), (500, 1)):
        found = cluster(vectors, k, rounds, size=6, scale=64).collect()
        assert Counter(map(tuple, found)) == plain_clusters(rows, k, rounds, 64)
    assert cluster(vectors.limit(0), size=6).collect() == []


def test_few_coordinates_never_hide_the_nearest_centroid():
    values = RNG.integers(-5000, 5000, (2000, 12))
    axes = np.linalg.qr(RNG.normal(size=(12, 12)))[0][:, :3]
    centroids = np.vstack([values[:40], values[:40]])  # each one twice: the smaller number is to win
    nearest, distance = nearest_centroid(values, *project(values, values.mean(axis=0), axes), centroids, values.mean(axis=0), axes)
    every = ((values[:, None] - centroids) ** 2).sum(axis=2)
    assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


# ---- ranked search ------------------------------------------------------------------------------

def plain_search(docs: list[tuple], queries: list[tuple], k: int = 10) -> Counter:
    runs = lambda text: [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
    texts = [(doc_id, Counter(runs(text))) for doc_id, text in docs]
    texts = [(doc_id, tf) for doc_id, tf in texts if tf]
    number, tokens, df = len(texts), sum(tf.total() for _, tf in texts), Counter(t for _, tf in texts for t in tf)
    found = Counter()
    for item_id, text in queries:
        ranking = []
        for doc_id, tf in texts:
            size = 25 + 75 * tf.total() * number // tokens
            score = sum(floor(1000 * log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * size))
                        for t in runs(text) if tf[t])
            if score > 0:
                ranking.append((-score, doc_id))
        found.update((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranking)[:k], 1))
    return found


def test_search_against_scores_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 7)  # several groups of queries
    monkeypatch.setattr(ranked_search, "COUNTED", 500)
    docs = [(k, prose(int(RNG.integers(1, 400)))) for k in range(500)]
    docs += [(k + 1000, docs[k % 3][1]) for k in range(40)]  # ties
    docs += [(7, docs[7][1]), (8, "another text of the same id"), (2000, None), (2001, ""), (2002, " .,!"), (2003, "Zebra ZEBRA. zebra-É " * 3000)]
    queries = [(k, prose(12) + " " + docs[k][1][:60]) for k in range(15)]
    queries += [(20, None), (21, "no_such-term"), (22, "zebra"), (23, "zebra zebra É"), (23, "zebra"), (24, "?")]
    table = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, query int, score double")
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    assert Counter(map(tuple, search(table, asked).collect())) == plain_search(docs, queries)
    assert search(table.limit(0), asked).collect() == [] and search(table, asked.limit(0)).collect() == []


def test_search_finds_texts_without_id(spark):
    table = spark.createDataFrame([(None, "alpha beta"), (1, "beta gamma delta")], "doc_id long, text string")
    found = search(table, spark.createDataFrame([(None, "Alpha")], "item_id long, text string")).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(None, 1, None)]


# ---- Jaccard join ---------------------------------------------------------------------------------

def plain_groups(docs: list[tuple], percent: int) -> Counter:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text in docs]
    group = list(range(len(docs)))
    for a, b in combinations([k for k, (doc_id, _) in enumerate(docs) if doc_id is not None and sets[k]], 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((docs[k][0] for k in range(len(docs)) if group[k] == g and docs[k][0] is not None), default=None) for g in group}
    return Counter((doc_id, len(sets[k]), lowest[group[k]]) for k, (doc_id, _) in enumerate(docs))


@pytest.mark.parametrize("block, sample", [(ngram_join.BLOCK, ngram_join.SAMPLE), (8, 1)])
def test_links_against_all_pairs(spark, monkeypatch, block, sample):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "SAMPLE", sample)
    texts, passage = [], prose(60)
    for _ in range(8):  # chains of ever more changed copies
        words = prose(90).split()
        for _ in range(12):
            words[RNG.integers(90)] = f"new{RNG.integers(10**6)}"
            texts.append(" ".join(words))
    texts += [f"{prose(20)} {passage}" for _ in range(40)]  # one template, near the limit
    texts += [prose(int(n)) for n in RNG.integers(1, 9, 60)] + [texts[0].upper(), texts[0] + " ", "", " \n", None, "a", "A", "b " * 40_000]
    docs = [(3 * k % 1000, text) for k, text in enumerate(texts)]
    docs += [(0, "another text of the same id"), (5, "another text of the same id"), (None, texts[0]), (0, texts[0])]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, id int, shingles string")
    assert Counter(map(tuple, jaccard_groups(table).collect())) == plain_groups(docs, 80)
    assert jaccard_groups(table.limit(0)).collect() == []


def test_only_wanted_texts_are_shuffled(spark):
    found = ngram_join.shingle_set(b"one two three four five six")
    low, high = ngram_join._fingerprint(found)
    docs = spark.range(100_000).selectExpr("id * 7 doc_id", "'One two three four five six' text")
    sets = spark.range(20_000).selectExpr("id", "id * 35 doc_id", f"{low}L low", f"{high}L high")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 60_000)  # too little for the table of wanted texts
    try:
        texts = ngram_join._shingles(sets, sets.select("id"), docs)
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.id, len(r.shingles)) for r in texts.collect()) == [(k, 2) for k in range(20_000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = plan[plan.index("SortMergeJoin"):]
    assert "BroadcastHashJoin" in shuffled  # texts are chosen before they are shuffled


def test_tree_finds_every_pair_that_may_be_similar():
    centres = RNG.poisson(4, (20, ngram_join.GROUPS))
    points = np.abs(centres[RNG.integers(20, size=500)] + (RNG.random((500, ngram_join.GROUPS)) < 0.1)).astype("<i4")
    found = set(zip(*(side.tolist() for side in Tree(points[:400]).search(points[400:], 80))))
    common = np.minimum(points[400:, None], points[:400]).sum(axis=2)
    sizes = points.sum(axis=1)
    assert found == set(zip(*(side.tolist() for side in np.nonzero(180 * common >= 80 * (sizes[400:, None] + sizes[:400])))))
