"""Approximate aggregates against exact answers, the versioned index and topics in folders."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from moodflow.plans import jobs
from moodflow.sources.index import IndexStore, index_query_scan
from moodflow.sources.topic import publish, read_topic, stream_topic
from tests import fixtures as fx
from tests.conftest import data_dir


def test_approx_distinct_hashtags_within_bounds(spark):
    root = data_dir("sf0.01")
    got = {r.stateCode: r for r in jobs.approx_distinct_hashtags_by_state(spark, root).collect()}
    exact_tags = defaultdict(set)
    rows = defaultdict(int)
    for r in jobs.archive_tweets(spark, root).select("stateCode", "hashtags").collect():
        rows[r.stateCode] += 1
        exact_tags[r.stateCode].update(r.hashtags)
    assert set(got) == set(rows)
    for state, r in got.items():
        exact = len(exact_tags[state])
        assert r.tweets == rows[state]
        allowed = 2 if exact < 40 else 0.05 * exact
        assert abs(r.distinct_hashtags - exact) <= allowed, (state, r.distinct_hashtags, exact)


def test_quantiles_meet_rank_bounds(spark):
    root = data_dir("sf0.01")
    got = jobs.state_sentiment_quantiles(spark, root).collect()
    values = defaultdict(list)
    for r in jobs.tweet_sentiment(spark, root).select("stateCode", "sentiment").collect():
        values[r.stateCode].append(r.sentiment)
    for r in got:
        vs = sorted(values[r.stateCode])
        n = len(vs)
        assert r.tweets == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert v in vs and lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, (r.stateCode, q, v)


def test_index_upsert_is_idempotent(spark, scratch):
    store = IndexStore(spark, f"{scratch}/index")
    assert store.read().count() == 0
    store.replace(fx.tweets(spark, [fx.tweet("1", "old"), ("2", None, ["x"], False, "", "", "")]))
    new = fx.tweets(spark, [fx.tweet("1", "first"), fx.tweet("1", "second"), fx.tweet("3", "new")]).withColumn(
        "seq", F.when(F.col("text") == "second", 2).otherwise(1)
    )
    store.upsert(new, ["seq"])
    once = sorted(map(tuple, store.read().collect()))
    store.upsert(new, ["seq"])
    assert sorted(map(tuple, store.read().collect())) == once
    assert [r[1] for r in once] == ["second", None, "new"]
    assert store.versions() == [1, 2, 3]
    assert [r.id for r in index_query_scan(store.read(), "SECOND").collect()] == ["1"]
    assert index_query_scan(store.read(), "").count() == 2


def test_first_upsert_merges_and_writes_once(spark, scratch):
    old = fx.tweets(spark, [fx.tweet("1", "old"), fx.tweet("2", "kept")])
    store = IndexStore(spark, scratch)
    for _ in range(2):
        store.upsert(fx.tweets(spark, [fx.tweet("1", "new")]), first=old)
        assert sorted((r.id, r.text) for r in store.read().collect()) == [("1", "new"), ("2", "kept")]
    assert store.versions() == [1, 2]
    index = f"{scratch}/jobs"
    jobs.index_upsert(spark, data_dir("sf0.001"), index_location=index)
    assert IndexStore(spark, index).versions() == [1]


def test_topic_in_a_folder_keeps_equal_keys_together(spark, scratch):
    import glob

    records = spark.createDataFrame([(str(i % 5), f"v{i}") for i in range(50)] + [(None, "nokey")], "key string, value string")
    publish(records, scratch, "t")
    files = read_topic(spark, scratch, "t").select("key", F.col("_metadata.file_path").alias("file"))
    assert files.where("key is not null").distinct().count() == 5
    publish(records, scratch, "t")
    assert read_topic(spark, scratch, "t").count() == 102
    written = glob.glob(f"{scratch}/t/*.parquet")
    assert written and all(".gz." in f for f in written)


def test_consuming_an_empty_topic(spark, scratch):
    assert read_topic(spark, scratch, "t").count() == 0
    q = stream_topic(spark, scratch, "t").writeStream.format("memory").queryName("empty_topic").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("empty_topic").count() == 0
    assert read_topic(spark, scratch, "t").count() == 0
