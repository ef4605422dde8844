"""Long term lists and lexicons give the rows of short ones; failed and repeated writes do no harm."""

import os

import pytest
from pyspark.sql import functions as F

from moodflow.lexicon import Lexicon
from moodflow.operators import aggregates as A
from moodflow.operators import filters as FL
from moodflow.operators import scoring as S
from moodflow.operators.records import decode_records
from moodflow.plans import jobs
from moodflow.schemas import TRACK_TERMS
from moodflow.sources.archive import END, read_archive_dir, write_archive_batch
from moodflow.sources.index import IndexStore
from moodflow.sources.storage import shared_dir
from moodflow.sources.topic import publish, read_topic, stream_topic
from moodflow.streaming import jobs as streams
from tests import fixtures as fx
from tests.conftest import data_dir


def _sorted(df):
    return sorted(map(str, df.collect()))


def _feed(spark):
    from moodflow.operators.ingest import status_ingest

    return status_ingest(spark.read.parquet(os.path.join(data_dir("sf0.01"), "status_feed.parquet")).repartition(5))


def test_more_terms_than_fit_an_expression(spark):
    terms = spark.read.parquet(os.path.join(data_dir("sf0.01"), "track_terms.parquet"))
    # made-up terms that no text has
    many = terms.union(spark.range(1_001).selectExpr("concat('unheardof', id)"))
    assert _sorted(FL.track_filter(_feed(spark), many)) == _sorted(FL.track_filter(_feed(spark), terms))


def test_lexicon_beyond_the_bound(spark):
    short, long = fx.lexicon(spark), fx.lexicon(spark, inline_limit=3)
    assert short.inline and not long.inline
    assert _sorted(S.tweet_sentiment(_feed(spark), long)) == _sorted(S.tweet_sentiment(_feed(spark), short))


def test_stream_with_many_terms(spark, scratch):
    root = data_dir("sf0.001")
    spark.read.parquet(f"{root}/track_terms.parquet").union(
        spark.range(1_001).selectExpr("concat('unheardof', id)")).write.parquet(f"{scratch}/track_terms.parquet")
    feed = spark.readStream.schema(spark.read.parquet(f"{root}/status_feed.parquet").schema).parquet(f"{root}/status_feed*.parquet")
    assert _sorted(streams.stream_tweets(spark, scratch, source=feed)) == _sorted(streams.stream_tweets(spark, root))


def test_no_shared_folder_is_an_error(spark, monkeypatch):
    monkeypatch.setattr("moodflow.sources.storage.shared_dir", lambda _: shared_dir(_Bare(spark)))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        S.tweet_sentiment(fx.tweets(spark, [fx.tweet("1", "good")]), fx.lexicon(spark, inline_limit=3))


class _Bare:
    """A session without a checkpoint folder."""

    def __init__(self, spark):
        self.sparkContext, self.conf = self, self

    def getCheckpointDir(self):
        return None

    def get(self, key, default=None):
        return default


def test_upsert_after_a_failed_one(spark, scratch):
    store = IndexStore(spark, scratch)
    store.upsert(fx.tweets(spark, [fx.tweet("1", "old")]))
    os.makedirs(f"{scratch}/v=2/_temporary")  # what a write that died leaves behind
    store.upsert(fx.tweets(spark, [fx.tweet("1", "new")]))
    assert [r.text for r in store.read().collect()] == ["new"]


def test_repeated_publish_gives_no_message_twice(spark, scratch):
    records = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")

    def consume():
        query = stream_topic(spark, scratch, "t").writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").option(
            "path", f"{scratch}/out").trigger(availableNow=True).start()
        query.awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()

    publish(records, scratch, "t", batch_id=0)
    assert consume() == 2
    publish(records, scratch, "t", batch_id=0)
    assert consume() == 2
    publish(records, scratch, "t", batch_id=1)
    assert consume() == 4
    assert read_topic(spark, scratch, "t").count() == 4


def test_archive_keeps_values_with_line_breaks(spark, scratch):
    values = ['{"id": "1",\n "text": "a"}', "", "plain"]
    write_archive_batch(spark.createDataFrame([(v,) for v in values], "line string"), scratch, "batch=0")
    assert sorted(r.line for r in read_archive_dir(spark, scratch, END).collect()) == sorted(values)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_archives_of_other_programs_are_read_in_full(spark, scratch, line_end):
    for batch in range(2):  # made-up tweets, five to a file, in folders named by their time
        os.makedirs(f"{scratch}/tweets-{batch}")
        lines = [f'{{"id":"{5 * batch + k}","text":"good","hashtags":[],"retweet":false,"countryCode":"","stateCode":"TX","city":""}}'
                 for k in range(5)]
        with open(f"{scratch}/tweets-{batch}/part-00000", "w", newline="") as file:
            file.write(line_end.join(lines) + line_end * batch)  # the last line of the first file has no end
    with open(f"{scratch}/words.tsv", "w") as file:
        file.write("good\t3\nbad\t-3")
    for archive in (scratch, f"{scratch}/tweets-*"):
        lines = read_archive_dir(spark, archive, None).where("batch like 'tweets-%'")
        assert lines.count() == 10 and lines.select("batch").distinct().count() == 2
    inputs = {"archive": f"{scratch}/tweets-*", "lexicon_file": f"{scratch}/words.tsv", "on_malformed": "fail"}
    assert [tuple(r) for r in jobs.states_by_sentiment(spark, "", **inputs).collect()] == [(1, "TX", 3.0)]
    assert {r.id for r in jobs.most_positive(spark, "", n=10, **inputs).collect()} == {str(k) for k in range(10)}
    report = jobs.sentiment_report(spark, "", indexing=True, index_location=f"{scratch}/index", **inputs)
    assert report.where("section = 'most_positive' and value = 3").count() == 5
    assert IndexStore(spark, f"{scratch}/index").read().count() == 10


def test_running_totals_with_a_lexicon_beyond_the_bound(spark, scratch):
    root, work = data_dir("sf0.01"), f"{scratch}/work"
    messages = spark.read.parquet(f"{root}/topic_messages.parquet").repartition(2)
    messages.write.parquet(f"{scratch}/landed")
    words = spark.read.parquet(f"{root}/checked_lexicon.parquet")
    short, long = Lexicon.from_table(words), Lexicon.from_table(words, inline_limit=1)
    assert not long.inline
    batch = A.state_emotion(S.tweet_emotion(decode_records(messages, on_malformed="drop"), short))

    def run(pattern):
        source = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{pattern}")
        return streams.stream_state_emotion(spark, root, work_dir=work, source=source, lexicon=long)

    assert _sorted(run("lande[d]")) == _sorted(batch)
    messages.limit(100).write.mode("append").parquet(f"{scratch}/landed")
    again = run("lande[d]").agg(F.sum("tweets")).first()[0]  # goes on from the totals of the first run
    assert batch.agg(F.sum("tweets")).first()[0] < again
    board = streams.stream_state_leaderboard(spark, root, lexicon=long)
    assert _sorted(board) == _sorted(streams.stream_state_leaderboard(spark, root, lexicon=short))
    hours = streams.stream_hourly_sentiment(spark, root, lexicon=long)
    assert _sorted(hours.orderBy("hour")) == _sorted(streams.stream_hourly_sentiment(spark, root).orderBy("hour"))
